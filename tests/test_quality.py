"""Data tests count failures the declared way."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.operators import quality


def _nulls(df) -> dict:
    """What the declared not-null tests of the payment report say about a view."""
    return {r["column_name"]: r["failures"] for r in quality.check_not_null({"revenue_by_payment": df}).collect()}


def test_failure_counts_on_a_small_column(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    view = df.select(F.col("v").alias("payment_type"), F.lit(1).alias("total_trips"))
    assert _nulls(view) == {"payment_type": 2, "total_trips": 0}
    assert quality.unique_failures(df, "v").first()[0] == 1
    bad = quality.accepted_value_violations(df, "v", ["a"]).collect()
    assert [(r["value"], r["occurrences"]) for r in bad] == [("b", 1)]


def test_passing_tests_report_zero(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    view = df.select(F.col("v").alias("payment_type"), F.lit(1).alias("total_trips"))
    assert _nulls(view) == {"payment_type": 0, "total_trips": 0}
    assert quality.unique_failures(df, "v").first()[0] == 0
    assert quality.accepted_value_violations(df, "v", ["a", "b"]).count() == 0


def test_suite_flags_only_the_unknown_vendor(spark, small):
    from meterlake.plans.layers import TripLayers

    suite = quality.check_suite(TripLayers(spark, small).views())
    assert suite.count() == 25
    failed = suite.where(~F.col("passed")).collect()
    assert [(r["model"], r["column_name"], r["test"], r["failures"]) for r in failed] == [
        ("stg_vendor_summary", "vendor_name", "accepted_values", 1)
    ]
