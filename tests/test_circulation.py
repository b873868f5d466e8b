"""Long-run cab shares against a dense solution. The few trips are made up."""

from __future__ import annotations

import numpy as np
import pytest

from meterlake.operators.circulation import zone_cab_shares

TRIPS = "pickup_location_id int, dropoff_location_id int"


def solved(trips: list[tuple[int, int]]) -> dict[int, float]:
    zones = sorted({zone for trip in trips for zone in trip})
    counts = np.zeros((len(zones), len(zones)))
    for origin, end in trips:
        counts[zones.index(origin), zones.index(end)] += 1
    left = counts.sum(1, keepdims=True)
    chances = np.where(left > 0, 0.85 * counts / np.maximum(left, 1) + 0.15 / len(zones), 1 / len(zones))
    system = np.vstack([chances.T - np.eye(len(zones)), np.ones(len(zones))])
    return dict(zip(zones, np.linalg.lstsq(system, np.r_[np.zeros(len(zones)), 1.0], rcond=None)[0]))


@pytest.mark.parametrize(
    "trips",
    [
        [(1, 1)],
        [(1, 2), (2, 1)] * 3 + [(3, 1)],  # two zones that swap cabs, and one that no trip leads to
        [(1, 2), (1, 3), (2, 3), (2, 3), (4, 4)],  # zone 3 has no pickups; zone 4 keeps its cabs
        [(i, i + 1) for i in range(12)],
    ],
)
def test_shares_equal_the_dense_solution(spark, trips):
    rows = {r["zone_id"]: r for r in zone_cab_shares(spark.createDataFrame(trips * 3, TRIPS), tolerance=1e-4).collect()}
    assert {zone: r["cab_share"] for zone, r in rows.items()} == pytest.approx(solved(trips), rel=1e-4)
    assert sum(r["cab_share"] for r in rows.values()) == pytest.approx(1)
    assert all(r["pickups"] == 3 * sum(a == zone for a, _ in trips) for zone, r in rows.items())
    assert all(r["dropoffs"] == 3 * sum(b == zone for _, b in trips) for zone, r in rows.items())


def test_trips_without_a_zone_do_not_count(spark):
    rows = zone_cab_shares(spark.createDataFrame([(1, 2), (None, 2), (2, None)], TRIPS)).collect()
    assert sorted((r["zone_id"], r["pickups"], r["dropoffs"]) for r in rows) == [(1, 1, 0), (2, 0, 1)]
    assert zone_cab_shares(spark.createDataFrame([], TRIPS)).count() == 0
