"""Keep silver current from bronze commits as a stream.

Each micro-batch holds the bronze files committed since the previous batch. The
batch cleans and conforms exactly those files (each judged against its own
month), writes them as silver partitions and appends one silver ledger row per
file. A file already in silver is skipped, so no file is cleaned twice, even
when a batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.plans.loads import load_silver_files
from meterlake.schemas import BRONZE_TABLE
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.commits import commit_stream, committed_files_in, run_available


def silver_from_bronze_commits(
    wh: Warehouse, checkpoint: str | None = None, max_files_per_trigger: int | None = 1
) -> StreamingQuery:
    """Run the bronze-to-silver stream over every bronze commit available now."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_silver_files(wh, committed_files_in(batch))

    return run_available(
        commit_stream(wh, BRONZE_TABLE, max_files_per_trigger),
        handle,
        checkpoint or f"{wh.root}/_checkpoints/silver_stream",
    )
