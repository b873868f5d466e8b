"""Plan shapes that matter at scale: pruning, pushdown, broadcast of the
manifest only, partial aggregation, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import uuid

from pyspark.sql import functions as F

from meterlake.plans import jobs, loads
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_bronze_plan_broadcasts_only_the_manifest(spark, small):
    plan = plan_text(jobs.silver_trips(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cleaning_rules_reach_the_scan(spark, small):
    plan = plan_text(jobs.valid_trips(spark, small))
    assert "PushedFilters: [" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, small):
    plan = plan_text(jobs.trips_by_pickup_zone(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan


def test_projection_is_pruned(spark, small):
    plan = plan_text(jobs.trips_by_hour(spark, small))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "fare_amount" in line][0]
    for unused in ("store_and_fwd_flag", "tolls_amount", "extra", "mta_tax", "DOLocationID"):
        assert unused not in read_schema


def test_month_read_prunes_partitions(spark, small):
    wh = Warehouse(spark, fresh_root(spark, f"plan-{uuid.uuid4().hex[:6]}"))
    loads.load_bronze(
        wh, landing_src.read_trips(spark, small), landing_src.read_landing(spark, small), "2024-01"
    )
    df = wh.read_bronze().where(F.col("_source_file") == "yellow_tripdata_2024-01.parquet")
    plan = plan_text(df)
    assert "PartitionFilters: [" in plan and "_source_file" in plan.split("PartitionFilters: [")[1]


def test_view_tests_scan_trips_once_per_gold_table(spark, small, monkeypatch):
    """The tests read stored gold tables; the trips are scanned only to refresh these."""
    scans = []
    write = loads.refresh_gold
    monkeypatch.setattr(loads, "refresh_gold", lambda *a, **k: scans.append(write(*a, **k)) or scans[-1])
    for job in (jobs.check_not_null, jobs.check_unique):
        scans.clear()
        tests = job(spark, small)
        assert [len(tables) for tables in scans] == [4]
        assert not any("taxi_trips" in path for path in tests.inputFiles())
