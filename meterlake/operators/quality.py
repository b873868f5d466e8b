"""Declarative data tests on report views.

A test is a query returning its failures; it passes when there are none. A
global aggregate always yields one row, so passing tests report 0 failures. The
suite evaluates all not-null and accepted-values tests of a view in one
aggregation and each unique test as one group-by, then unions the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.labels import PAYMENT_LABELS, TIME_PERIODS, VENDOR_NAMES

# The declared tests of the report views: (model, column).
NOT_NULL_TESTS: tuple[tuple[str, str], ...] = (
    ("stg_daily_summary", "pickup_date"),
    ("stg_daily_summary", "total_trips"),
    ("stg_daily_summary", "total_revenue"),
    ("stg_daily_summary", "avg_fare"),
    ("stg_trips_by_hour", "pickup_hour"),
    ("stg_trips_by_hour", "total_trips"),
    ("stg_trips_by_payment", "total_trips"),
    ("stg_vendor_summary", "total_trips"),
    ("peak_hours", "pickup_hour"),
    ("peak_hours", "total_trips"),
    ("revenue_by_payment", "payment_type"),
    ("revenue_by_payment", "total_trips"),
    ("vendor_comparison", "vendor_name"),
    ("vendor_comparison", "total_trips"),
    ("weekly_trends", "pickup_date"),
    ("weekly_trends", "total_trips"),
)

UNIQUE_TESTS: tuple[tuple[str, str], ...] = (
    ("stg_daily_summary", "pickup_date"),
    ("stg_trips_by_hour", "pickup_hour"),
    ("peak_hours", "pickup_hour"),
    ("revenue_by_payment", "payment_type"),
    ("vendor_comparison", "vendor_name"),
    ("weekly_trends", "pickup_date"),
)

# (model, column, accepted values)
ACCEPTED_VALUES_TESTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_trips_by_payment", "payment_type", tuple(dict.fromkeys(PAYMENT_LABELS.values()))),
    ("stg_vendor_summary", "vendor_name", tuple(VENDOR_NAMES.values())),
    ("peak_hours", "time_period", TIME_PERIODS),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-null values occurring more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .agg(F.count_if(F.col("count") > 1).cast("long").alias("failures"))
    )


def accepted_value_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-null value outside the accepted set, with its count.
    Comparison is exact and case-sensitive; NULL passes."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_not_null(views: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared not-null test: (model, column_name, failures)."""
    return check_suite(views, tests=("not_null",)).select("model", "column_name", "failures")


def check_unique(views: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared unique test: (model, column_name, failures)."""
    return check_suite(views, tests=("unique",)).select("model", "column_name", "failures")


def check_accepted_values(views: Mapping[str, DataFrame], tests=ACCEPTED_VALUES_TESTS) -> DataFrame:
    return _union(
        [
            accepted_value_violations(views[m], c, vals).select(
                F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences"
            )
            for m, c, vals in tests
        ]
    )


ALL_TESTS = ("not_null", "unique", "accepted_values")


def _view_tests(model: str, df: DataFrame, tests=ALL_TESTS) -> list[DataFrame]:
    """The declared tests of one view as (model, column_name, test, failures) rows:
    one aggregation for every not-null and accepted-values test of the view, plus
    one group-by per unique test."""
    entries = []
    for m, c in NOT_NULL_TESTS:
        if m == model and "not_null" in tests:
            entries.append((c, "not_null", F.count_if(F.col(c).isNull()).cast("long")))
    for m, c, vals in ACCEPTED_VALUES_TESTS:
        if m == model and "accepted_values" in tests:
            bad = F.col(c).isNotNull() & ~F.col(c).isin(list(vals))
            entries.append((c, "accepted_values", F.count_distinct(F.when(bad, F.col(c))).cast("long")))
    frames = []
    if entries:
        one_row = df.agg(*[expr.alias(f"_t{i}") for i, (_, _, expr) in enumerate(entries)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(c).alias("column_name"),
                    F.lit(test).alias("test"),
                    F.col(f"_t{i}").alias("failures"),
                )
                for i, (c, test, _) in enumerate(entries)
            ]
        )
        frames.append(one_row.select(F.inline(rows)))
    for m, c in UNIQUE_TESTS:
        if m == model and "unique" in tests:
            frames.append(
                unique_failures(df, c).select(
                    F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failures"
                )
            )
    return frames


def check_suite(views: Mapping[str, DataFrame], tests=ALL_TESTS) -> DataFrame:
    """Every declared test (or those of the given kinds):
    (model, column_name, test, failures, passed)."""
    frames = [f for model, df in views.items() for f in _view_tests(model, df, tests)]
    return _union(frames).select(
        "model", "column_name", "test", "failures", (F.col("failures") == 0).alias("passed")
    )
