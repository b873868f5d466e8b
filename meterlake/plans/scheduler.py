"""Replay of requested task runs against a warehouse.

Requests run one after another in request order (ties by request id), starting
from empty tables, each seeing only deliveries that had arrived by its request
time. Month arguments are validated before anything is read, and a failed
request changes no table. Downstream tasks (gold refresh, reports, checks) take
no month and run each time they are requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.clock import ntz_literal
from meterlake.functions.calendar import file_name_for_month
from meterlake.plans import loads
from meterlake.plans.publish import build_reports, failed_tests, run_checks
from meterlake.schemas import BRONZE_TABLE, SILVER_TABLE
from meterlake.sources.warehouse import Warehouse

DONE = "done"
RESULT_SCHEMA = "request_id bigint, task string, status string, rows_written bigint"
RUN_SCHEMA = (
    "month string, trips_added bigint, published_trips bigint, published_revenue double, "
    "failed_tests bigint, failed_step string, status string"
)


def _valid(month) -> bool:
    try:
        loads.check_month(month)
        return month is not None
    except loads.InvalidMonth:
        return False


def replay_requests(
    wh: Warehouse, trips: DataFrame, landing: DataFrame, requests: DataFrame
) -> list[tuple[int, str, str, int]]:
    """Run each request in order; returns (request_id, task, status, rows_written)."""
    # One row per requested task run: a scheduler log, not trip data.
    ordered = requests.orderBy("requested_at", "request_id").select(
        "request_id", "requested_at", "task", "month_arg"
    ).collect()
    out = []
    views = None
    for req in ordered:
        task, month, rid = req["task"], req["month_arg"], req["request_id"]
        status, written = DONE, 0
        if task in ("ingest_bronze", "ingest_silver") and not _valid(month):
            status = loads.INVALID_MONTH
        elif task == "ingest_bronze":
            status, written = _ingest_bronze(wh, trips, landing, month, req["requested_at"])
        elif task == "ingest_silver":
            results = loads.load_silver(wh, month)
            status = results[0].status if results else loads.SKIPPED
            written = results[0].rows_out if status == loads.LOADED else 0
        elif task == "ingest_gold":
            loads.refresh_gold(wh)
        elif task == "build_reports":
            views = build_reports(wh)
        elif task == "run_checks":
            run_checks(views or build_reports(wh)).collect()
        out.append((rid, task, status, int(written)))
    return out


def _ingest_bronze(wh: Warehouse, trips, landing, month: str, requested_at) -> tuple[str, int]:
    name = file_name_for_month(month)
    if name in wh.committed_files(BRONZE_TABLE):
        return loads.SKIPPED, 0
    visible = landing.where((F.col("file_name") == name) & (F.col("arrived_at") <= ntz_literal(requested_at)))
    results = loads.load_bronze(wh, trips, visible, month)
    if not results:
        return loads.NO_FILE, 0
    for r in results:
        if r.status == loads.LOADED:
            return loads.LOADED, r.rows_out
    if all(r.status == loads.REJECTED for r in results):
        return loads.REJECTED, 0
    return loads.SKIPPED, 0


def replay_frame(spark: SparkSession, rows: list[tuple[int, str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def run_month(wh: Warehouse, trips: DataFrame, landing: DataFrame, month: str) -> tuple:
    """One monthly run: load the month, refresh gold, publish the reports and test them.

    Without a delivery that conforms the run fails at `ingest_bronze` and stops there. A
    failing data test fails the run too, but everything loaded stays. Returns a row of
    RUN_SCHEMA; the published totals are read from the views as they stand at the end.
    """
    added, failures, failed_step = 0, None, None
    loads.load_bronze(wh, trips, landing, month)
    if wh.is_loaded(BRONZE_TABLE, file_name_for_month(month)):
        added = sum(r.rows_out for r in loads.load_silver(wh, month))
        loads.refresh_gold(wh)
        failures = failed_tests(run_checks(build_reports(wh))).count()
        failed_step = "run_checks" if failures else None
    else:
        failed_step = "ingest_bronze"
    shown, revenue = 0, 0.0
    if wh.published_as is not None:
        shown, revenue = wh.spark.table("revenue_by_payment").agg(
            F.coalesce(F.sum("total_trips"), F.lit(0)),
            F.coalesce(F.sum(F.col("total_revenue").cast("decimal(28,2)")), F.lit(0)).cast("double"),
        ).first()
    return month, added, shown, revenue, failures, failed_step, "failed" if failed_step else "success"


def run_months(wh: Warehouse, trips: DataFrame, landing: DataFrame, first: str, last: str) -> DataFrame:
    """A monthly run for every month of a range, in order; a failed one stops no later one."""
    rows = [run_month(wh, trips, landing, month) for month in loads.month_range(first, last)]
    return wh.spark.createDataFrame(rows, RUN_SCHEMA)
