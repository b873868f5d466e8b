"""Hand-built boundary trips through cleaning, gold, staging and the four marts.

The rows are made up for the test: one January file with duplicates, bounds,
unmapped codes, a NULL code, rounding ties, and rows each failing one rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.clock import FixedClock
from meterlake.operators import aggregates, reports
from meterlake.operators.conform import clean_and_conform
from meterlake.plans.layers import with_created_at
from meterlake.schemas import BRONZE

JAN = "yellow_tripdata_2024-01.parquet"
T = dt.datetime


def _row(vendor, pu, do, passengers, distance, payment, fare, tip, total):
    return (
        vendor, pu, do, passengers, distance, 1, "N", 1, 1, payment, fare,
        0.0, 0.5, tip, 0.0, 1.0, total, 0.0, 0.0, JAN, T(2025, 1, 1),
    )


NOON, NOON10 = T(2024, 1, 10, 12), T(2024, 1, 10, 12, 10)
ROWS = [
    _row(1, T(2024, 1, 1), T(2024, 1, 1, 0, 10), 1, 2.0, 1, 10.0, 2.0, 13.0),
    _row(1, T(2024, 1, 1), T(2024, 1, 1, 0, 10), 1, 2.0, 1, 10.0, 2.0, 13.0),
    _row(2, T(2024, 1, 31, 23, 59, 59), T(2024, 2, 1, 0, 20, 29), 2, 100.0, 2, 500.0, 0.0, 501.0),
    _row(6, T(2024, 1, 7, 8), T(2024, 1, 7, 7, 59), 1, 1.0, 0, 5.0, 0.0, 6.0),
    _row(2, T(2024, 1, 7, 8, 30), T(2024, 1, 7, 8, 30, 20), 1, 0.01, None, 0.01, 0.0, 1.01),
    _row(1, NOON, NOON10, 1, 2.0, 1, 0.0, 0.0, 1.0),
    _row(1, NOON, NOON10, 1, 2.0, 1, 500.01, 0.0, 501.01),
    _row(1, NOON, NOON10, 1, 2.0, 1, float("nan"), 0.0, 1.0),
    _row(1, NOON, NOON10, 1, 0.0, 1, 10.0, 0.0, 11.0),
    _row(1, NOON, NOON10, 1, 100.01, 1, 10.0, 0.0, 11.0),
    _row(1, NOON, NOON10, 0, 2.0, 1, 10.0, 0.0, 11.0),
    _row(1, NOON, NOON10, None, 2.0, 1, 10.0, 0.0, 11.0),
    _row(1, T(2024, 2, 1), T(2024, 2, 1, 0, 10), 1, 2.0, 1, 10.0, 0.0, 11.0),
    _row(1, T(2002, 12, 31, 23), T(2002, 12, 31, 23, 10), 1, 2.0, 1, 10.0, 0.0, 11.0),
]


def _marts(spark):
    clock = FixedClock(T(2025, 2, 1))
    bronze = spark.createDataFrame(ROWS, BRONZE)
    silver = clean_and_conform(bronze, clock.stamp())
    out = {}
    for mart, (stg_name, build_mart) in reports.MARTS.items():
        gold_name, build_stg = reports.STAGING[stg_name]
        gold = with_created_at(aggregates.GOLD_BUILDERS[gold_name](silver), clock.stamp())
        out[mart] = [tuple(r) for r in build_mart(build_stg(gold)).collect()]
    return silver, out


def test_cleaning_keeps_five_rows(spark):
    silver, _ = _marts(spark)
    assert silver.count() == 5
    assert sorted(r[0] for r in silver.select("trip_duration_minutes").collect()) == [-1.0, 0.33, 10.0, 10.0, 20.5]


def test_marts_on_boundary_rows(spark):
    _, marts = _marts(spark)
    assert marts["peak_hours"] == [
        (0, 2, 10.0, 2.0, 40.0, "Off Peak"),
        (8, 2, 2.51, 0.51, 40.0, "Morning Rush"),
        (23, 1, 500.0, 100.0, 20.0, "Late Night"),
    ]
    assert marts["revenue_by_payment"] == [
        ("Cash", 1, 501.0, 0.0, 93.82, 20.0),
        ("Credit Card", 2, 26.0, 2.0, 4.87, 40.0),
        ("Unknown", 2, 7.01, 0.0, 1.31, 40.0),
    ]
    assert sorted(marts["vendor_comparison"]) == sorted(
        [
            ("Creative Mobile Technologies", 2, 10.0, 2.0, 10.0, 5.0, 40.0),
            ("VeriFone", 2, 250.01, 50.01, 10.42, 5.0, 40.0),
            ("Unknown", 1, 5.0, 1.0, -1.0, 5.0, 20.0),
        ]
    )
    assert marts["weekly_trends"] == [
        (dt.date(2024, 1, 1), 2, 26.0, 10.0, 2.0, None, None),
        (dt.date(2024, 1, 7), 2, 7.01, 2.51, 0.51, 0, -18.99),
        (dt.date(2024, 1, 31), 1, 501.0, 500.0, 100.0, -1, 493.99),
    ]


def test_daily_window_is_inclusive_and_a_parameter(spark):
    _, _ = _marts(spark)
    clock = FixedClock(T(2025, 2, 1))
    silver = clean_and_conform(spark.createDataFrame(ROWS, BRONZE), clock.stamp())
    gold = with_created_at(aggregates.daily_summary(silver), clock.stamp())
    narrow = reports.stg_daily_summary(gold, dt.date(2024, 1, 7), dt.date(2024, 1, 31))
    assert sorted(r[0] for r in narrow.select("pickup_date").collect()) == [dt.date(2024, 1, 7), dt.date(2024, 1, 31)]


def test_fare_per_mile_is_null_on_zero_distance(spark):
    stg = spark.createDataFrame(
        [("VeriFone", 3, 12.5, 0.0, 4.0, T(2025, 1, 1))],
        "vendor_name string, total_trips long, avg_fare double, avg_distance double, "
        "avg_duration_minutes double, _created_at timestamp_ntz",
    )
    assert reports.vendor_comparison(stg).select("fare_per_mile").first()[0] is None


def test_december_file_rolls_the_year(spark):
    rows = [
        _row(1, T(2024, 12, 31, 23, 59, 59), T(2025, 1, 1, 0, 5), 1, 2.0, 1, 10.0, 0.0, 11.0),
        _row(1, T(2025, 1, 1, 0, 0, 0), T(2025, 1, 1, 0, 5), 1, 2.0, 1, 10.0, 0.0, 11.0),
    ]
    bronze = spark.createDataFrame(rows, BRONZE).withColumn(
        "_source_file", F.lit("yellow_tripdata_2024-12.parquet")
    )
    kept = clean_and_conform(bronze, F.lit(None).cast("timestamp_ntz")).select("pickup_datetime").collect()
    assert [r[0] for r in kept] == [T(2024, 12, 31, 23, 59, 59)]
