"""Publishing report views over gold and running the data tests on them.

The four gold tables are exposed as named sources, the staging views are
defined over those sources and the marts over the staging views. All are Spark
temporary views of lazy plans over the current gold versions, which Catalyst inlines
into one plan per query. A later gold refresh publishes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import quality, reports
from meterlake.sources.warehouse import Warehouse

SOURCE_PREFIX = "gold_"


def build_reports(wh: Warehouse, source_prefix: str = SOURCE_PREFIX) -> dict[str, DataFrame]:
    """Register gold sources, staging views and mart views; return the eight views."""
    spark = wh.spark
    wh.published_as = source_prefix
    for gold_name, _ in reports.STAGING.values():
        wh.read_gold(gold_name).createOrReplaceTempView(f"{source_prefix}{gold_name}")
    for name, (gold_name, build) in reports.STAGING.items():
        build(spark.table(f"{source_prefix}{gold_name}")).createOrReplaceTempView(name)
    for name, (stg_name, build) in reports.MARTS.items():
        build(spark.table(stg_name)).createOrReplaceTempView(name)
    return {name: spark.table(name) for name in list(reports.STAGING) + list(reports.MARTS)}


def view_row_counts(views: dict[str, DataFrame]) -> list[tuple[str, int]]:
    return [(name, df.count()) for name, df in views.items()]


def run_checks(views: dict[str, DataFrame]) -> DataFrame:
    """Run every declared data test after the views are built. Failures are
    reported, never undone; callers decide whether a failure fails their run."""
    return quality.check_suite(views)


def failed_tests(suite: DataFrame) -> DataFrame:
    return suite.where(~F.col("passed"))
