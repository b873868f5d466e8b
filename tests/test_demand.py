"""Forecast and drift against plain Python. Trips for the edge cases are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import demand, drift
from meterlake.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale, most", [("sf0.001", 1.01), ("sf0.01", 1.0)])  # few trips teach little
def test_forecast_covers_the_month_and_beats_the_mean(spark, scale, most):
    rows = jobs.zone_demand_forecast(spark, data_dir(scale)).cache()
    zones = rows.select("pickup_location_id").distinct().count()
    assert rows.count() == zones * 31 * 24 == rows.distinct().count()
    errors = [F.sum(F.pow(F.col(c) - F.col("trips"), 2)).alias(c) for c in ("baseline_trips", "predicted_trips")]
    found = rows.agg(*errors, F.min("predicted_trips").alias("least")).first()
    assert found["predicted_trips"] <= most * found["baseline_trips"] and found["least"] >= 0
    assert rows.groupBy("pickup_location_id").agg(F.stddev(F.round("predicted_trips", 9)).alias("s")).where("s = 0").isEmpty()
    silver = jobs.silver_trips(spark, data_dir(scale))
    october = silver.where("_source_file like '%2024-10%'").join(rows.select("pickup_location_id").distinct(), "pickup_location_id")
    assert rows.agg(F.sum("trips")).first()[0] == october.count()


def test_drift_is_the_greatest_gap_between_distributions(spark, small):
    found = {(r["_source_file"], r["measure"]): r for r in jobs.monthly_drift(spark, small).collect()}
    bronze = jobs.bronze_month_load(spark, small).toPandas()
    order = [r["source_file"] for r in jobs.load_history(spark, small).orderBy("version").collect()]
    assert len(found) == 3 * (len(order) - 1)
    for (name, measure), r in found.items():
        new = bronze[bronze["_source_file"] == name][measure].dropna().to_numpy()
        old = bronze[bronze["_source_file"].isin(order[: order.index(name)])][measure].dropna().to_numpy()
        assert (r["new_values"], r["earlier_values"]) == (len(new), len(old))
        at = np.concatenate([new, old])
        gap = np.abs(np.searchsorted(np.sort(new), at, "right") / len(new) - np.searchsorted(np.sort(old), at, "right") / len(old))
        assert abs(r["drift"] - gap.max()) <= 0.01 and r["alert"] == (r["drift"] > 0.1)


def test_files_without_values_have_no_drift(spark):
    nan = float("nan")
    rows = [("a", 1.0, nan, None), ("a", 2.0, nan, None), ("b", 9.0, 1.0, None)]
    bronze = spark.createDataFrame(rows, "_source_file string, fare_amount double, trip_distance double, total_amount double")
    order = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "_source_file string, load_id bigint")
    found = {(r["_source_file"], r["measure"]): tuple(r)[2:] for r in drift.drift(drift.file_profiles(bronze), order).collect()}
    assert found["b", "fare_amount"] == (1, 2, 1.0, True)
    assert found["b", "trip_distance"] == (1, 0, None, None)
    assert found["c", "fare_amount"] == (0, 3, None, None) and len(found) == 6


def test_waits_at_the_borders(spark):
    at = dt.datetime(2024, 3, 10, 1, 59, 59)
    minute = dt.timedelta(minutes=1)
    rows = [  # zone 1 to zone 2; the next pickup in zone 2 comes at once, after 30 minutes, or a second later than that
        (at - minute, at, 1, 2),
        (at, at, 2, 9),  # lasts no time, so it is no drop-off, yet a pickup
        (at, at + minute, 1, 2),
        (at + 31 * minute, at + 90 * minute, 2, 3),
        (at, at + minute - dt.timedelta(seconds=1), 1, 2),
    ]
    silver = spark.createDataFrame(
        rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int"
    )
    found = {(r[0], r[1]): tuple(r)[2:] for r in demand.next_pickup_wait(silver).collect()}
    assert found == {(2, 1): (1, 1, 100.0, 0.0), (2, 2): (2, 1, 50.0, 30.0), (3, 3): (1, 0, 0.0, None)}
