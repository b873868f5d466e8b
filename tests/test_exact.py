"""Exact rounding helpers: ties, signs, zero denominators, NULLs and NaN."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.functions import calendar, exact


def test_half_up_div_ties_and_signs(spark):
    df = spark.createDataFrame(
        [(5, 2), (-5, 2), (7, 2), (1, 3), (2, 3), (-2, 3), (4, 0), (None, 3)], "n long, d long"
    )
    got = [r[0] for r in df.select(exact.half_up_div(F.col("n"), F.col("d"))).collect()]
    assert [None if g is None else int(g) for g in got] == [3, -3, 4, 0, 1, -1, None, None]


def test_avg2_is_exact_at_a_tie(spark):
    # 1.00 and 1.01 average to 1.005 exactly; doubles would round it down.
    df = spark.createDataFrame([(1.0,), (1.01,), (None,), (float("nan"),)], "x double")
    row = df.agg(exact.avg2("x").alias("a"), exact.sum2("x").alias("s")).first()
    assert row["a"] == 1.01
    assert row["s"] == 2.01


def test_avg2_negative_tie_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(-1.0,), (-1.01,)], "x double")
    assert df.agg(exact.avg2("x")).first()[0] == -1.01


def test_share_and_ratio(spark):
    df = spark.createDataFrame([(1, 3, 10.0, 4.0), (0, 0, 1.0, 0.0)], "p long, t long, a double, b double")
    rows = df.select(
        exact.share2(F.col("p"), F.col("t")).alias("s"), exact.ratio2(F.col("a"), F.col("b")).alias("r")
    ).collect()
    assert rows[0]["s"] == 33.33 and rows[0]["r"] == 2.5
    assert rows[1]["s"] is None and rows[1]["r"] is None


def test_diff2_is_exact(spark):
    df = spark.createDataFrame([(26.0, 7.01)], "a double, b double")
    assert df.select(exact.diff2(F.col("b"), F.col("a"))).first()[0] == -18.99


def test_duration_rounds_half_to_even_and_keeps_negatives(spark):
    base = dt.datetime(2024, 1, 7, 8, 0, 0)
    rows = [
        (base, base + dt.timedelta(seconds=20)),
        (base, base - dt.timedelta(minutes=1)),
        (base, base + dt.timedelta(minutes=20, seconds=30)),
        (base, base),
    ]
    df = spark.createDataFrame(rows, "pu timestamp_ntz, do timestamp_ntz")
    got = [r[0] for r in df.select(calendar.duration_minutes("pu", "do")).collect()]
    assert got == [0.33, -1.0, 20.5, 0.0]


def test_month_bounds_roll_december(spark):
    df = spark.createDataFrame([("2024-12",), ("2024-01",)], "m string")
    rows = df.select(calendar.month_start("m"), calendar.next_month_start("m")).collect()
    assert rows[0][0] == dt.datetime(2024, 12, 1) and rows[0][1] == dt.datetime(2025, 1, 1)
    assert rows[1][1] == dt.datetime(2024, 2, 1)


def test_valid_month_is_strict(spark):
    args = ["2024-01", "2024-1", "2024-13", " 2024-05", "2024/06", "latest", "", None, "2024-00", "2024-12\n"]
    df = spark.createDataFrame([(a,) for a in args], "m string")
    got = [r[0] for r in df.select(calendar.valid_month("m")).collect()]
    assert got == [True, False, False, False, False, False, False, False, False, False]


def test_duration_ignores_the_session_time_zone_across_a_dst_gap(spark):
    # The session runs in New York, where 02:00-03:00 on 2024-03-10 does not exist.
    rows = [(dt.datetime(2024, 3, 10, 2, 45, 34), dt.datetime(2024, 3, 10, 3, 3, 31))]
    df = spark.createDataFrame(rows, "pu timestamp_ntz, do timestamp_ntz")
    assert df.select(calendar.duration_minutes("pu", "do")).first()[0] == 17.95
    assert df.select(calendar.hour_of_day("pu")).first()[0] == 2
