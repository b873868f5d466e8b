"""Maintain the daily gold summary incrementally from silver commits.

The running state is a small Parquet table partitioned by source file. Its rows are exact
partial aggregates per (pickup_date, source file): trip count, decimal sums and non-null
counts of revenue, fare and distance.

Each micro-batch holds the silver files committed since the previous batch, and writes the
daily sums of these files only, each in a folder of its own. A replayed batch replaces exactly
what it wrote before. Partials are exact sums and counts, so the summary, merged from them when
it is read, does not depend on file order or on how files fall into batches. Late and early
pickups simply add a file's partial to a date that already has others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.exact import dec, half_up_div
from meterlake.schemas import SILVER_TABLE, SOURCE_FILE
from meterlake.sources.warehouse import Warehouse, path_exists
from meterlake.streaming.commits import commit_stream, committed_files_in, run_available

STATE_SCHEMA = (
    "pickup_date date, _source_file string, trips bigint, revenue decimal(38,2), revenue_n bigint, "
    "fare decimal(38,2), fare_n bigint, distance decimal(38,2), distance_n bigint"
)


def daily_partials(silver: DataFrame) -> DataFrame:
    """Exact per-(date, file) partial aggregates of silver rows."""
    return silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(dec("total_amount")).cast("decimal(38,2)").alias("revenue"),
        F.count(dec("total_amount")).alias("revenue_n"),
        F.sum(dec("fare_amount")).cast("decimal(38,2)").alias("fare"),
        F.count(dec("fare_amount")).alias("fare_n"),
        F.sum(dec("trip_distance")).cast("decimal(38,2)").alias("distance"),
        F.count(dec("trip_distance")).alias("distance_n"),
    )


def _mean2(total: str, n: str) -> F.Column:
    cents = F.sum(total) * 100
    return (half_up_div(cents, F.sum(n)) / F.lit(100)).cast("double")


def summary_from_partials(state: DataFrame) -> DataFrame:
    """The daily summary from per-file partials: merged per date, then rounded."""
    return state.groupBy("pickup_date").agg(
        F.sum("trips").alias("total_trips"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        _mean2("fare", "fare_n").alias("avg_fare"),
        _mean2("distance", "distance_n").alias("avg_trip_distance"),
    )


class DailyGoldState:
    """The per-date state table under a warehouse."""

    def __init__(self, wh: Warehouse, path: str | None = None):
        self.wh = wh
        self.path = path or f"{wh.root}/gold_state/daily_summary"

    def read(self) -> DataFrame:
        if not path_exists(self.wh.spark, self.path):
            return self.wh.spark.createDataFrame([], STATE_SCHEMA)
        return self.wh.spark.read.schema(STATE_SCHEMA).parquet(self.path)

    def apply_files(self, files: list[str]) -> None:
        """Store the daily sums of committed files, each in a folder of its own.

        A stop leaves other files' sums untouched, and a replay replaces exactly what
        the stopped batch wrote.
        """
        if files:
            sums = daily_partials(self.wh.read_silver().where(F.col(SOURCE_FILE).isin(files)))
            (
                sums.repartition(SOURCE_FILE)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(SOURCE_FILE)
                .parquet(self.path)
            )

    def summary(self) -> DataFrame:
        return summary_from_partials(self.read()).select(
            "pickup_date", "total_trips", "total_revenue", "avg_fare", "avg_trip_distance"
        )


def daily_gold_from_silver_commits(
    wh: Warehouse,
    state: DailyGoldState | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Run the incremental daily-summary stream over every silver commit available now."""
    state = state or DailyGoldState(wh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply_files(committed_files_in(batch))

    return run_available(
        commit_stream(wh, SILVER_TABLE, max_files_per_trigger),
        handle,
        checkpoint or f"{wh.root}/_checkpoints/daily_gold_stream",
    )
