"""Catch up on landed monthly files as a stream into bronze and silver.

Landed deliveries sit under a landing folder as `arrival_id=<id>/` directories of
Parquet files with the declared raw schema. A file stream over that folder, with
progress in a checkpoint, discovers new files, in whatever order the storage dates
them. A micro-batch therefore only tells how many deliveries came in. Which ones load
follows from the manifest: as many as were found, the earliest arrived first. Each is
read whole (a partition-pruned read of its directory), passes the bronze checks (schema
against the manifest, file name not yet loaded) and is cleaned into silver before the
next. A delivery split over several batches, or seen again after a restart, is loaded
once: its file name is in the ledger by then.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.plans.loads import load_bronze, load_silver
from meterlake.schemas import BRONZE_TABLE
from meterlake.sources.landing import TRIPS, accepted_deliveries, arrival_order
from meterlake.sources.warehouse import Warehouse, path_exists
from meterlake.streaming.commits import run_available


def landed_stream(wh: Warehouse, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = wh.spark.readStream.schema(TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select("arrival_id")


def ingest_landed(
    wh: Warehouse,
    landing_dir: str,
    manifest: DataFrame,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = 1,
    silver: bool = True,
) -> StreamingQuery:
    """Load every outstanding landed delivery once, in order of arrival; a rerun with nothing
    new does nothing."""
    spark = wh.spark
    # One row per delivery. Which delivery of a name loads follows from the manifest alone.
    waiting = {
        r["arrival_id"]: r["file_name"]
        for r in accepted_deliveries(manifest).orderBy(*arrival_order()).collect()
    }

    def folder(arrival_id: int) -> str:
        return f"{landing_dir.rstrip('/')}/arrival_id={arrival_id}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = {r["arrival_id"] for r in batch.select("arrival_id").distinct().collect()} & waiting.keys()
        loaded = set(wh.committed_files(BRONZE_TABLE))
        landed = (i for i, name in waiting.items() if name not in loaded and path_exists(spark, folder(i)))
        for arrival_id in list(islice(landed, len(found))):
            rows = spark.read.schema(TRIPS).option("basePath", landing_dir).parquet(folder(arrival_id))
            load_bronze(wh, rows, manifest.where(F.col("arrival_id") == arrival_id))
            if silver:
                load_silver(wh)

    return run_available(
        landed_stream(wh, landing_dir, max_files_per_trigger),
        handle,
        checkpoint or f"{wh.root}/_checkpoints/landing_stream",
    )
