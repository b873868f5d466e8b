"""What past job runs left in the shared folder. A report only: nothing is changed or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = "2025-04-01 00:00:00"
RUNNING = "_running"


def run_folders(listing: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Top-level folders of finished runs with their files, bytes, last change and age in days.

    A listing taken while files were written can name a path twice; its newest entry counts. Paths
    ending in `/` mark folders. A run that still has its `_running` file directly in its folder is
    left out. Names compare exactly. Both groupings reduce entries before they are shuffled,
    so one run with very many files costs no task more than others.
    """
    entries = (
        listing.where(F.contains("path", F.lit("/")))
        .groupBy("path")
        .agg(F.max(F.struct("modified_at", "entry_id", "byte_size")).alias("newest"))
        .select("path", "newest.*", F.substring_index("path", "/", 1).alias("run_folder"))
    )
    is_file = ~F.endswith("path", F.lit("/"))
    folders = entries.groupBy("run_folder").agg(
        F.count_if(is_file).alias("files"),
        F.coalesce(F.sum(F.when(is_file, F.col("byte_size"))), F.lit(0)).alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        F.coalesce(F.bool_or(F.col("path") == F.concat("run_folder", F.lit(f"/{RUNNING}"))), F.lit(False)).alias("running"),
    )
    age = F.extract(F.lit("DAY"), F.to_timestamp_ntz(F.lit(as_of)) - F.col("last_modified")).cast("long")
    return folders.where(~F.col("running")).select(
        "run_folder", "files", "total_bytes", "last_modified", F.greatest(age, F.lit(0)).alias("age_days")
    )
