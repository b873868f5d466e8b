"""Loading jobs: landing -> bronze -> silver -> gold, with a load ledger.

* `load_bronze` loads every outstanding accepted delivery (or one month) in one
  Spark job: a scan of the delivered rows joined with the small list of
  deliveries to load, stamped with lineage and written as one partition per file.
* `load_silver` cleans and conforms the bronze partitions of outstanding months,
  reading only those partitions.
* `refresh_gold` recomputes the four gold tables from all committed silver.

Every write is a dynamic partition overwrite (or a full overwrite for gold)
followed by ledger rows, so a crash between the two leaves rows that readers
ignore and the retry replaces. Only per-file metadata (ledger rows, the list
of deliveries, per-file counts) ever reaches the driver.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import MONTH_CORE, file_name_for_month, month_of_file_name
from meterlake.operators import aggregates
from meterlake.operators.conform import clean_and_conform
from meterlake.operators.joins import join_lookup
from meterlake.plans.layers import with_created_at
from meterlake.schemas import (
    BRONZE_TABLE,
    INGESTED_AT,
    SILVER_TABLE,
    SOURCE_FILE,
)
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse

LOADED = "loaded"
SKIPPED = "skipped"
NO_INPUT = "no_input"
NO_FILE = "no_file"
REJECTED = "rejected"
INVALID_MONTH = "invalid_month"


class InvalidMonth(ValueError):
    pass


def check_month(month: str | None) -> str | None:
    """Validate a `--month` style argument: exactly `YYYY-MM`, month 01 to 12."""
    if month is None:
        return None
    if not isinstance(month, str) or not re.fullmatch(MONTH_CORE, month):
        raise InvalidMonth(f"month must be YYYY-MM, got {month!r}")
    return month


@dataclass
class FileResult:
    source_file: str
    status: str
    rows_in: int = 0
    rows_out: int = 0
    arrival_id: int | None = None


# ------------------------------------------------------------------ bronze


def load_bronze(
    wh: Warehouse,
    trips: DataFrame,
    landing: DataFrame,
    month: str | None = None,
    commit: bool = True,
    months: list[str] | None = None,
) -> list[FileResult]:
    """Load outstanding deliveries into bronze, unchanged, with file lineage.

    Deliveries are judged in arrival order: a non-conforming schema is rejected
    and changes nothing; a file name already in the ledger (or accepted earlier
    in the same run) is skipped; the rest are loaded in one job. With `month`,
    only that month's file is considered; with `months`, only those months, and
    their ledger rows follow the given month order. `commit=False` writes the
    rows but stops before the ledger rows (used to exercise crash recovery).
    """
    check_month(month)
    wanted = [month] if month is not None else months and [check_month(m) for m in months]
    if wanted == []:
        return []
    if wanted:
        landing = landing.where(F.col("file_name").isin([file_name_for_month(m) for m in wanted]))
    loaded = wh.spark.createDataFrame(
        [(f,) for f in wh.committed_files(BRONZE_TABLE)], "file_name string"
    )
    decided = landing_src.delivery_decisions(landing, loaded)
    # One row per delivery: bounded by the number of delivered files.
    deliveries = decided.orderBy(*landing_src.arrival_order()).select(
        "arrival_id", "file_name", "decision"
    ).collect()
    results = [
        FileResult(r["file_name"], REJECTED if r["decision"] == landing_src.REJECTED_SCHEMA else SKIPPED,
                   arrival_id=r["arrival_id"])
        for r in deliveries
        if r["decision"] != landing_src.ACCEPTED
    ]
    accepted = [r for r in deliveries if r["decision"] == landing_src.ACCEPTED]
    if wanted:
        rank = {file_name_for_month(m): i for i, m in enumerate(wanted)}
        accepted.sort(key=lambda r: rank[r["file_name"]])
    if not accepted:
        return results
    lookup = wh.spark.createDataFrame(
        [(r["arrival_id"], r["file_name"]) for r in accepted], f"arrival_id bigint, {SOURCE_FILE} string"
    )
    rows = join_lookup(trips, lookup, "arrival_id", known_rows=len(accepted)).select(
        *wh.raw.names, SOURCE_FILE, wh.clock.stamp().alias(INGESTED_AT)
    )
    files = [r["file_name"] for r in accepted]
    counts = wh.write_partitions(BRONZE_TABLE, rows, files)
    if commit:
        # The ledger row comes last: a stop in between leaves the file outstanding.
        wh.record_deliveries([(r["file_name"], r["arrival_id"]) for r in accepted])
        wh.append_ledger(BRONZE_TABLE, "append", [(f, counts.get(f, 0)) for f in files])
    for r in accepted:
        n = counts.get(r["file_name"], 0)
        results.append(FileResult(r["file_name"], LOADED, n, n, r["arrival_id"]))
    return results


# ------------------------------------------------------------------ silver


def load_silver(wh: Warehouse, month: str | None = None, months: list[str] | None = None) -> list[FileResult]:
    """Clean and conform outstanding bronze months into silver.

    With `month`, only that month's file: skipped when already in silver,
    `no_input` (nothing written) when bronze has no such file. With `months`,
    the outstanding ones among them, in that order, in one job. Without either,
    every bronze file not yet in silver, in bronze load order, in one job. A
    month whose rows all fail cleaning is still recorded, with 0 rows.
    """
    check_month(month)
    bronze_ledger = {f: r["added_rows"] for f, r in wh.current_copies(BRONZE_TABLE).items()}
    in_silver = set(wh.committed_files(SILVER_TABLE))
    if months is not None:
        names = [file_name_for_month(check_month(m)) for m in months]
        todo = [f for f in names if f in bronze_ledger and f not in in_silver]
    elif month is not None:
        name = file_name_for_month(month)
        if name in in_silver:
            return [FileResult(name, SKIPPED)]
        if name not in bronze_ledger or bronze_ledger[name] == 0:
            return [FileResult(name, NO_INPUT)]
        todo = [name]
    else:
        todo = [f for f in bronze_ledger if f not in in_silver]
    return load_silver_files(wh, todo)


def load_silver_files(wh: Warehouse, files: list[str]) -> list[FileResult]:
    """Clean and conform the given committed bronze files into silver, in the given
    order, in one job; files already in silver or without rows in bronze are skipped."""
    bronze_ledger = {f: r["added_rows"] for f, r in wh.current_copies(BRONZE_TABLE).items()}
    in_silver = set(wh.committed_files(SILVER_TABLE))
    todo = [f for f in dict.fromkeys(files) if bronze_ledger.get(f) and f not in in_silver]
    if not todo:
        return []
    bronze = wh.read_bronze().where(F.col(SOURCE_FILE).isin(todo))
    counts = wh.write_partitions(SILVER_TABLE, clean_and_conform(bronze, wh.clock.stamp()), todo)
    wh.append_ledger(SILVER_TABLE, "append", [(f, counts.get(f, 0)) for f in todo])
    return [FileResult(f, LOADED, bronze_ledger[f], counts.get(f, 0)) for f in todo]


# ------------------------------------------------------------------ gold


def refresh_gold(
    wh: Warehouse, month: str | None = None, parallel: int = 4, silver: DataFrame | None = None
) -> list[tuple[str, int, int]]:
    """Recompute the four gold tables from all of silver and overwrite them.

    `silver` defaults to the warehouse's committed silver; any frame of silver
    rows (such as the lazy silver plan over the landing tables) may be given
    instead. Any month argument is ignored. Each table is its own pruned scan of silver
    (three or four columns) and partial aggregation; the four jobs are submitted
    together so the scheduler overlaps them. Row count and trip total are
    observed on each write itself. Ledger rows follow once every table is
    written. Returns (table_name, row_count, total_trips).
    """
    wh.create_namespace("gold")
    silver = wh.read_silver() if silver is None else silver
    planned = []
    for name, build in aggregates.GOLD_BUILDERS.items():
        stats = Observation()
        key = aggregates.GOLD_KEYS[name]
        table = with_created_at(build(silver), wh.clock.stamp()).orderBy(key).observe(
            stats, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_trips"), F.lit(0)).alias("t")
        )
        planned.append((name, table, stats))

    def write(item) -> tuple[str, int, int]:
        name, table, stats = item
        previous = wh.ledger_rows(f"gold.{name}")
        version = (previous[-1]["load_id"] if previous else 0) + 1
        with wh.making(wh.path(f"gold.{name}")):
            table.write.mode("overwrite").parquet(wh.gold_version_path(name, version))
        return name, int(stats.get["n"]), int(stats.get["t"])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = list(pool.map(write, planned))
    wh.append_ledger_many([(f"gold.{name}", "overwrite", [(None, n)]) for name, n, _ in out])
    if wh.published_as is not None:  # published views show the new versions at once
        from meterlake.plans.publish import build_reports

        build_reports(wh, wh.published_as)
    return out


def reconcile_gold(wh: Warehouse) -> DataFrame:
    """Each gold table's trip total as stored, against the rows now in silver."""
    totals = None
    for name in aggregates.GOLD_BUILDERS:
        total = wh.read_gold(name).agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("total_trips"), F.lit(0)).alias("gold_trips")
        )
        totals = total if totals is None else totals.union(total)
    silver_rows = wh.read_silver().count()
    return totals.withColumn("silver_rows", F.lit(silver_rows).cast("long")).withColumn(
        "matches", F.col("gold_trips") == F.col("silver_rows")
    )


def gold_refresh_frame(spark: SparkSession, results: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame(results, "table_name string, row_count bigint, total_trips bigint")


def load_all(wh: Warehouse, trips: DataFrame, landing: DataFrame, per_month_silver: bool = True) -> None:
    """Bronze for every delivery, then silver month by month in bronze load order."""
    load_bronze(wh, trips, landing)
    if per_month_silver:
        for f in wh.committed_files(BRONZE_TABLE):
            load_silver(wh, month_of_file_name(f))
    else:
        load_silver(wh)


# ------------------------------------------------------------------ backfill


def month_range(first: str, last: str) -> list[str]:
    check_month(first)
    check_month(last)
    y, m = int(first[:4]), int(first[5:])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill(
    wh: Warehouse,
    trips: DataFrame,
    landing: DataFrame,
    first: str = "2024-01",
    last: str = "2024-10",
    reports: bool = True,
) -> dict:
    """Load a range of months through bronze and silver, refresh gold once at the
    end, then optionally publish reports and run the data tests.

    Each layer is one job over all outstanding months of the range (a multi-file
    read and a partitioned write), with one ledger row per month in month order,
    which is the same state as loading the months one by one. Loaded months are
    skipped, so a rerun adds nothing.
    """
    from meterlake.plans.publish import build_reports, run_checks

    months = month_range(first, last)
    load_bronze(wh, trips, landing, months=months)
    load_silver(wh, months=months)
    out = {"months": months, "gold": refresh_gold(wh)}
    if reports:
        views = build_reports(wh)
        out["reports"] = views
        out["checks"] = run_checks(views).collect()  # one row per declared test
    return out
