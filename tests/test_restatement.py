"""Corrected months, the monthly schedule and checked history."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.plans import jobs, loads, restatement
from meterlake.schemas import BRONZE_TABLE, RAW_COLUMNS, SILVER_TABLE, SOURCE_FILE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root

MARCH = "yellow_tripdata_2024-03.parquet"


def _inputs(spark, small):
    return landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_restating_takes_the_newest_delivery_and_keeps_old_versions(spark, small):
    trips, landing = _inputs(spark, small)
    wh = Warehouse(spark, fresh_root(spark, "restate"))
    loads.load_all(wh, trips, landing, per_month_silver=False)
    loads.refresh_gold(wh)
    versions = len(wh.ledger_rows(SILVER_TABLE))
    old, daily = wh.read_silver().count(), wh.read_gold("daily_summary")
    assert restatement.restate(wh, trips, landing) == [MARCH]

    # The same state as if only the newest delivery of March had ever arrived.
    newest = landing.where((F.col("file_name") != MARCH) | (F.col("delivery") == 2))
    other = Warehouse(spark, fresh_root(spark, "newest"))
    loads.load_all(other, trips, newest, per_month_silver=False)
    loads.refresh_gold(other)
    for table in (BRONZE_TABLE, SILVER_TABLE):
        stamps = ("_ingested_at", "_transformed_at")
        assert _same_rows(wh.read_layer(table).drop(*stamps), other.read_layer(table).drop(*stamps))
        last = wh.ledger_rows(table)[-1]
        assert (last["operation"], last["source_file"]) == ("overwrite", MARCH)
        assert last["total_rows"] == wh.read_layer(table).count()
    changes = restatement.daily_changes(daily, wh.read_gold("daily_summary")).collect()
    assert changes and all(r["trips_before"] != r["trips_after"] or r["revenue_before"] != r["revenue_after"] for r in changes)
    assert restatement.daily_changes(other.read_gold("daily_summary"), wh.read_gold("daily_summary")).isEmpty()
    assert wh.read_silver(versions).count() == old

    assert restatement.restate(wh, trips, landing) == []
    assert len(wh.ledger_rows(SILVER_TABLE)) == versions + 1
    checked = jobs.warehouse_history(spark, small, root=wh.root).collect()
    assert all(r["matches"] for r in checked) and sum(r["is_current"] for r in checked) == 2


def test_a_restatement_stopped_after_bronze_goes_on(spark, small, monkeypatch):
    trips, landing = _inputs(spark, small)
    wh = Warehouse(spark, fresh_root(spark, "stopped"))
    loads.load_bronze(wh, trips, landing, "2024-03")
    loads.load_silver(wh)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(restatement, "clean_and_conform", stop)
        try:
            restatement.restate(wh, trips, landing)
        except RuntimeError:
            pass
    wh = Warehouse(spark, wh.root)
    assert wh.read_silver().count() == wh.ledger_rows(SILVER_TABLE)[-1]["total_rows"]
    assert restatement.restate(wh, trips, landing) == [MARCH]


def test_history_reports_rows_that_went_missing_or_came_in(spark, small):
    trips, landing = _inputs(spark, small)
    wh = Warehouse(spark, fresh_root(spark, "tampered"))
    for month in ("2024-01", "2024-02"):
        loads.load_bronze(wh, trips, landing, month)
    extra = wh.read_bronze().where(F.col(SOURCE_FILE).contains("2024-02")).limit(1).select(*RAW_COLUMNS)
    extra.write.mode("append").parquet(f"{wh.path(BRONZE_TABLE)}/{SOURCE_FILE}=yellow_tripdata_2024-02.parquet")
    assert [r["matches"] for r in jobs.warehouse_history(spark, small, root=wh.root).collect()] == [True, False]


def test_monthly_runs_publish_what_they_load(spark, small):
    runs = jobs.monthly_runs(spark, small, "2024-07", "2024-09").collect()
    july, august, september = runs
    assert july["published_trips"] == july["trips_added"] > 0
    # August's only delivery has a column too many.
    assert (august["failed_step"], august["failed_tests"], august["trips_added"]) == ("ingest_bronze", None, 0)
    assert august["published_trips"] == july["published_trips"]
    assert september["published_trips"] == july["trips_added"] + september["trips_added"]
    for run in (july, september):
        assert (run["status"] == "failed") == (run["failed_tests"] > 0) == (run["failed_step"] == "run_checks")
    assert jobs.monthly_runs(spark, small, "2024-09", "2024-07").isEmpty()
