"""Streams driven by the load ledger.

The ledger is an append-only Parquet table with one row per commit. Reading it
as a file stream gives, per micro-batch, the commits made since the last batch,
the way a table format's streaming source follows its transaction log. A batch
then reads the committed files' rows with an ordinary partition-pruned scan.

This never exposes rows of a write that has no ledger row (a crashed attempt),
always hands over whole files even when a file has many part files, and lets a
restart resume from the stream checkpoint. The work per batch is idempotent
(dynamic partition overwrites keyed by source file), so a batch replayed after
a failure leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.schemas import LEDGER
from meterlake.sources.warehouse import Warehouse, make_dirs


def commit_stream(wh: Warehouse, table_name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of new ledger rows for one table."""
    make_dirs(wh.spark, wh.ledger_path)
    reader = wh.spark.readStream.schema(LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(wh.ledger_path).where(F.col("table_name") == table_name)


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in `checkpoint`, so the next run starts where this one
    ended and a rerun with nothing new does nothing.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def committed_files_in(batch: DataFrame) -> list[str]:
    """Source files of a batch of ledger rows, in commit order (bounded by the
    number of commits in the batch)."""
    return [r["source_file"] for r in batch.orderBy("load_id").select("source_file", "load_id").collect()]
