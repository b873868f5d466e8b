"""The medallion layers as lazy plans over the landing zone.

`TripLayers` derives bronze, silver, gold, staging and mart frames directly from
the delivered rows and the manifest, without writing anything. The rows equal
what the loading jobs in `meterlake.plans.loads` write and read back (only the
audit stamps differ), so read-only reports can run as one optimised plan:
scan, broadcast manifest join, filter, project, partial aggregate, shuffle,
final aggregate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.clock import Clock
from meterlake.operators import aggregates, cleaning, reports
from meterlake.operators.conform import clean_and_conform
from meterlake.operators.joins import join_lookup
from meterlake.schemas import CREATED_AT, INGESTED_AT, RAW_COLUMNS, SOURCE_FILE
from meterlake.sources import landing as landing_src


def bronze_rows(trips: DataFrame, landing: DataFrame, ingested_at: Column) -> DataFrame:
    """Rows of every accepted delivery, unchanged, stamped with lineage.

    The accepted deliveries are a per-file lookup (one row per delivery), joined
    with a checked broadcast so the trip rows are never shuffled. They are a
    subset of the manifest, so the manifest's row count (answered from Parquet
    footers) bounds the broadcast without running the decision plan twice.
    """
    accepted = landing_src.accepted_deliveries(landing).select(
        "arrival_id", F.col("file_name").alias(SOURCE_FILE)
    )
    return join_lookup(trips, accepted, "arrival_id", known_rows=landing.count()).select(
        *RAW_COLUMNS, SOURCE_FILE, ingested_at.alias(INGESTED_AT)
    )


def with_created_at(df: DataFrame, stamp: Column) -> DataFrame:
    return df.withColumn(CREATED_AT, stamp)


class TripLayers:
    """Lazy bronze, silver, gold, staging and mart frames for one landing zone."""

    def __init__(self, spark: SparkSession, tables_dir: str, clock: Clock | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.clock = clock or Clock()
        # One stamp per instance: every frame derived here carries the same audit
        # times, so repeated sub-plans are identical and Spark reuses their exchanges.
        self.stamp = self.clock.stamp()
        self._gold: dict[str, DataFrame] = {}

    @cached_property
    def trips(self) -> DataFrame:
        return landing_src.read_trips(self.spark, self.tables_dir)

    @cached_property
    def landing(self) -> DataFrame:
        return landing_src.read_landing(self.spark, self.tables_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return landing_src.read_requests(self.spark, self.tables_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_rows(self.trips, self.landing, self.stamp)

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_trips(self.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        return clean_and_conform(self.bronze, self.stamp)

    def gold(self, name: str, silver: DataFrame | None = None) -> DataFrame:
        """A gold table with its `_created_at` stamp, from `silver` (default all)."""
        build = aggregates.GOLD_BUILDERS[name]
        if silver is not None:
            return with_created_at(build(silver), self.stamp)
        if name not in self._gold:
            self._gold[name] = with_created_at(build(self.silver), self.stamp)
        return self._gold[name]

    def staging(self, name: str, silver: DataFrame | None = None) -> DataFrame:
        gold_name, build = reports.STAGING[name]
        return build(self.gold(gold_name, silver))

    def mart(self, name: str, silver: DataFrame | None = None) -> DataFrame:
        stg_name, build = reports.MARTS[name]
        return build(self.staging(stg_name, silver))

    def views(self, silver: DataFrame | None = None) -> dict[str, DataFrame]:
        """The eight report views, keyed by name."""
        out = {n: self.staging(n, silver) for n in reports.STAGING}
        out.update({n: self.mart(n, silver) for n in reports.MARTS})
        return out
