"""Replacing loaded months by corrected deliveries.

A first load takes the earliest delivery of a file and later ones are only reported.
Restating takes the newest one instead, in bronze and silver, and refreshes gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.conform import clean_and_conform
from meterlake.operators.joins import join_lookup
from meterlake.plans.loads import refresh_gold
from meterlake.schemas import BRONZE_TABLE, INGESTED_AT, SILVER_TABLE, SOURCE_FILE
from meterlake.sources.landing import schema_check
from meterlake.sources.warehouse import Warehouse


def newer_deliveries(wh: Warehouse, landing: DataFrame) -> list[tuple[int, str]]:
    """(arrival_id, file_name) of the newest conforming delivery of each loaded file that
    holds another one; bounded by the number of files."""
    newest = (
        schema_check(landing)
        .where("conforms")
        .groupBy("file_name")
        .agg(F.max_by("arrival_id", F.struct("arrived_at", "arrival_id")).alias("newest"))
    )
    behind = wh.deliveries().join(newest, "file_name").where(F.col("newest") != F.col("arrival_id"))
    return [(r["newest"], r["file_name"]) for r in behind.orderBy("file_name").collect()]


def _replacements(wh: Warehouse, table_name: str) -> dict[str, int]:
    """How often each file of a layer was replaced."""
    found: dict[str, int] = {}
    for r in wh.ledger_rows(table_name):
        found[r["source_file"]] = found.get(r["source_file"], 0) + (r["operation"] == "overwrite")
    return found


def restate(wh: Warehouse, trips: DataFrame, landing: DataFrame) -> list[str]:
    """Bring bronze, silver and gold to the newest delivery of every loaded file.

    Each layer switches a file with one ledger row, so a stop leaves the old or the new
    copy whole, and the next call goes on: silver follows every bronze file that was
    replaced more often than its own. Returns the files replaced in silver.
    """
    corrected = newer_deliveries(wh, landing)
    if corrected:
        lookup = wh.spark.createDataFrame(corrected, f"arrival_id bigint, {SOURCE_FILE} string")
        rows = join_lookup(trips, lookup, "arrival_id", known_rows=len(corrected)).select(
            *wh.raw.names, SOURCE_FILE, wh.clock.stamp().alias(INGESTED_AT)
        )
        wh.record_deliveries([(name, arrival) for arrival, name in corrected])
        wh.replace_files(BRONZE_TABLE, rows, [name for _, name in corrected])
    done = _replacements(wh, SILVER_TABLE)
    behind = [name for name, times in _replacements(wh, BRONZE_TABLE).items() if times > done.get(name, 0)]
    if behind:
        bronze = wh.read_bronze().where(F.col(SOURCE_FILE).isin(behind))
        wh.replace_files(SILVER_TABLE, clean_and_conform(bronze, wh.clock.stamp()), behind)
    refresh_gold(wh)
    return behind


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates whose trips or revenue differ between two daily summaries; 0 where a date is missing."""

    def side(daily: DataFrame, name: str) -> DataFrame:
        return daily.select(
            F.col("pickup_date").alias(f"date_{name}"),
            F.col("total_trips").alias(f"trips_{name}"),
            F.col("total_revenue").alias(f"revenue_{name}"),
        )

    def shown(column: str, name: str):
        return F.when(F.col(f"trips_{name}").isNull(), 0).otherwise(F.col(f"{column}_{name}")).alias(f"{column}_{name}")

    both = side(before, "before").join(
        side(after, "after"), F.col("date_before").eqNullSafe(F.col("date_after")), "full"
    )
    same = F.col("trips_before").eqNullSafe(F.col("trips_after")) & F.col("revenue_before").eqNullSafe(
        F.col("revenue_after")
    )
    return both.where(~same).select(
        F.coalesce("date_before", "date_after").alias("pickup_date"),
        *[shown(column, name) for column in ("trips", "revenue") for name in ("before", "after")],
    )
