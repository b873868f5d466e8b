"""Undoing a bad load, and what changed between two versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.loads import refresh_gold
from meterlake.schemas import BRONZE_TABLE, INGESTED_AT, SILVER_TABLE, TRANSFORMED_AT
from meterlake.sources.warehouse import Warehouse


def version_before(wh: Warehouse, table_name: str, source_file: str) -> int | None:
    """The version just before a file came into a table, 0 if it was the first; None if it isn't there."""
    version = None
    copies = wh.current_copies(table_name)
    while source_file in copies:
        version = copies[source_file]["load_id"] - 1
        copies = wh.current_copies(table_name, version)  # has the file too if this was a correction
    return version


def undo_load(wh: Warehouse, source_file: str) -> bool:
    """Take bronze and silver back to before a file was loaded, and refresh gold.

    Files loaded after it are undone as well. Each table goes back by one ledger row, so a stop
    leaves all tables readable and a second call does the rest. Returns whether anything changed.
    """
    undone = False
    for table_name in (SILVER_TABLE, BRONZE_TABLE):
        version = version_before(wh, table_name, source_file)
        if version is not None:
            wh.restore(table_name, version)
            undone = True
    rows = wh.ledger_rows(SILVER_TABLE)
    shown = wh.read_gold("trips_by_hour").agg(F.coalesce(F.sum("total_trips"), F.lit(0))).first()[0]
    if undone or (rows and rows[-1]["total_rows"] != shown):
        refresh_gold(wh)
        undone = True
    return undone


def version_changes(wh: Warehouse, table_name: str, old: int, new: int) -> DataFrame:
    """Rows of bronze or silver that version `new` has more or fewer copies of than `old`.

    `copies_added` is the difference, audit times aside. Files that both versions hold in
    the same copy are not read. The rest is counted in one shuffle, +1 for new and -1 for old rows.
    """
    before = {r["load_id"]: r for r in wh.current_copies(table_name, old).values()}
    after = {r["load_id"]: r for r in wh.current_copies(table_name, new).values()}
    wh.check_version(table_name, min(old, new))

    def side(commits: dict, others: dict, sign: int) -> DataFrame:
        rows = wh.read_commits(table_name, [r for load_id, r in commits.items() if load_id not in others])
        return rows.drop(INGESTED_AT, TRANSFORMED_AT).withColumn("copies_added", F.lit(sign).cast("long"))

    rows = side(before, after, -1).union(side(after, before, 1))
    compared = [c for c in rows.columns if c != "copies_added"]
    return rows.groupBy(*compared).agg(F.sum("copies_added").alias("copies_added")).where("copies_added != 0")
