"""Hourly demand per pickup zone, kept current by a stream over silver commits.

Windows last an hour and start every half hour. For each file the stream keeps the trips of every zone
and half hour, in a folder of its own, so a stop or a replay never touches other files' counts. No
trip is dropped, however late. Which ones came after their window had been reported follows from
those counts and the load order alone, not from how files fell into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.calendar import slot_start
from meterlake.schemas import SILVER_TABLE, SOURCE_FILE
from meterlake.sources.warehouse import Warehouse, path_exists
from meterlake.streaming.commits import commit_stream, committed_files_in, run_available

COUNTS = f"pickup_location_id int, half_hour timestamp_ntz, trips bigint, {SOURCE_FILE} string"


def counts_path(wh: Warehouse) -> str:
    return f"{wh.root}/demand_state/half_hours"


def count_files(wh: Warehouse, files: list[str]) -> None:
    """Store the trips of committed files per zone and half hour."""
    if not files:
        return
    trips = wh.read_silver().where(F.col(SOURCE_FILE).isin(files))
    half_hour = slot_start("pickup_datetime", 30).alias("half_hour")
    counted = trips.groupBy("pickup_location_id", half_hour, SOURCE_FILE).agg(F.count("*").alias("trips"))
    (
        counted.repartition(SOURCE_FILE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(counts_path(wh))
    )


def demand_from_silver_commits(wh: Warehouse, max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Count every silver file committed since the last run."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_files(wh, committed_files_in(batch))

    stream = commit_stream(wh, SILVER_TABLE, max_files_per_trigger)
    return run_available(stream, handle, f"{wh.root}/_checkpoints/demand_stream")


def zone_demand(wh: Warehouse) -> DataFrame:
    """Trips per zone and window, and how many of them came late: after a file with a pickup at or
    after the window's end, in any zone, had been loaded."""
    if not path_exists(wh.spark, counts_path(wh)):
        return wh.spark.createDataFrame([], "pickup_location_id int, window_start timestamp_ntz, trips bigint, late_trips bigint")
    counts = wh.spark.read.schema(COUNTS).parquet(counts_path(wh))
    order = [(f, r["load_id"]) for f, r in wh.current_copies(SILVER_TABLE).items()]
    loads = wh.spark.createDataFrame(order, f"{SOURCE_FILE} string, load_id bigint")
    newest = counts.groupBy(SOURCE_FILE).agg(F.max("half_hour").alias("newest"))
    before = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    reported = newest.join(loads, SOURCE_FILE).select(SOURCE_FILE, F.max("newest").over(before).alias("reported"))
    starts = F.array(F.col("half_hour"), F.expr("half_hour - interval 30 minutes"))
    late = F.expr("window_start + interval 1 hour") <= F.col("reported")
    return (
        counts.join(reported, SOURCE_FILE)
        .withColumn("window_start", F.explode(starts))
        .groupBy("pickup_location_id", "window_start")
        .agg(F.sum("trips").alias("trips"), F.sum(F.when(late, F.col("trips")).otherwise(0)).alias("late_trips"))
    )
