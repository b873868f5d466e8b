"""Load scenarios: reruns, month arguments, ordering, history, schema rejects,
crash recovery and gold refreshes, each in a fresh warehouse."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from meterlake.plans import loads
from meterlake.schemas import BRONZE_TABLE, SILVER_TABLE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root

JAN = "yellow_tripdata_2024-01.parquet"
FEB = "yellow_tripdata_2024-02.parquet"
MAR = "yellow_tripdata_2024-03.parquet"


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, fresh_root(spark, f"test-{uuid.uuid4().hex[:6]}"))


@pytest.fixture(scope="module")
def inputs(spark, small):
    return landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)


def _trip_rows(trips, landing, name):
    ids = [r[0] for r in landing.where((F.col("file_name") == name) & (F.col("delivery") == 1)).select("arrival_id").collect()]
    return trips.where(F.col("arrival_id").isin(ids)).count()


def test_load_month_twice_changes_nothing(wh, inputs):
    trips, landing = inputs
    first = loads.load_bronze(wh, trips, landing, "2024-01")
    assert [(r.source_file, r.status) for r in first] == [(JAN, loads.LOADED)]
    rows = wh.read_bronze().count()
    second = loads.load_bronze(wh, trips, landing, "2024-01")
    assert [r.status for r in second] == [loads.SKIPPED]
    assert wh.read_bronze().count() == rows == _trip_rows(trips, landing, JAN)
    assert len(wh.ledger_rows(BRONZE_TABLE)) == 1


def test_invalid_month_is_refused_before_reading(wh, inputs):
    trips, landing = inputs
    for bad in ("2024-1", "2024-13", " 2024-05", "2024/06", "latest", ""):
        with pytest.raises(loads.InvalidMonth):
            loads.load_bronze(wh, trips, landing, bad)
    assert wh.ledger().count() == 0


def test_silver_without_bronze_is_no_input(wh):
    result = loads.load_silver(wh, "2024-02")
    assert [(r.source_file, r.status) for r in result] == [(FEB, loads.NO_INPUT)]
    assert wh.read_silver().count() == 0 and wh.ledger().count() == 0


def test_nonconforming_deliveries_are_rejected(wh, inputs):
    trips, landing = inputs
    for month in ("2024-08", "2024-11"):
        result = loads.load_bronze(wh, trips, landing, month)
        assert [r.status for r in result] == [loads.REJECTED]
    assert wh.read_bronze().count() == 0 and wh.ledger().count() == 0


def test_redelivery_is_never_loaded(wh, inputs):
    trips, landing = inputs
    loads.load_bronze(wh, trips, landing)
    files = wh.committed_files(BRONZE_TABLE)
    assert files.count(MAR) == 1 and len(files) == 10
    first_march = landing.where((F.col("file_name") == MAR) & (F.col("delivery") == 1)).first()["arrival_id"]
    assert wh.deliveries().where(F.col("file_name") == MAR).first()["arrival_id"] == first_march
    again = loads.load_bronze(wh, trips, landing)
    assert all(r.status != loads.LOADED for r in again)
    assert len(wh.committed_files(BRONZE_TABLE)) == 10


def test_crash_before_ledger_row_then_retry_leaves_one_copy(wh, inputs):
    trips, landing = inputs
    loads.load_bronze(wh, trips, landing, "2024-01", commit=False)
    assert wh.read_uncommitted_scan(BRONZE_TABLE).count() > 0
    assert wh.read_bronze().count() == 0
    loads.load_bronze(wh, trips, landing, "2024-01")
    assert wh.read_uncommitted_scan(BRONZE_TABLE).count() == _trip_rows(trips, landing, JAN)
    assert len(wh.ledger_rows(BRONZE_TABLE)) == 1


def test_gold_refresh_twice_gives_same_rows(wh, inputs):
    trips, landing = inputs
    loads.load_all(wh, trips, landing, per_month_silver=False)
    first = loads.refresh_gold(wh)
    rows1 = {n: sorted(tuple(r)[:-1] for r in wh.read_gold(n).collect()) for n, _, _ in first}
    second = loads.refresh_gold(wh)
    rows2 = {n: sorted(tuple(r)[:-1] for r in wh.read_gold(n).collect()) for n, _, _ in second}
    assert first == second and rows1 == rows2
    silver_rows = wh.read_silver().count()
    assert all(total == silver_rows for _, _, total in second)
    old = sorted(tuple(r)[:-1] for r in wh.read_gold("daily_summary", as_of=1).collect())
    assert old == rows2["daily_summary"]
    gold_ledger = wh.ledger().where(F.col("table_name") == "gold.daily_summary").orderBy("load_id").collect()
    assert [r["load_id"] for r in gold_ledger] == [1, 2]
    assert all(r["operation"] == "overwrite" and r["total_rows"] == r["added_rows"] for r in gold_ledger)


def test_per_month_silver_equals_one_job(spark, inputs):
    trips, landing = inputs
    a = Warehouse(spark, fresh_root(spark, "per-month"))
    b = Warehouse(spark, fresh_root(spark, "one-job"))
    loads.load_all(a, trips, landing, per_month_silver=True)
    loads.load_all(b, trips, landing, per_month_silver=False)
    cols = [c for c in a.read_silver().columns if c not in ("_ingested_at", "_transformed_at")]
    assert a.read_silver().select(*cols).exceptAll(b.read_silver().select(*cols)).count() == 0
    assert b.read_silver().select(*cols).exceptAll(a.read_silver().select(*cols)).count() == 0
    assert a.committed_files(SILVER_TABLE) == b.committed_files(SILVER_TABLE)


def test_backfill_rerun_adds_nothing(wh, inputs):
    trips, landing = inputs
    out = loads.backfill(wh, trips, landing, "2024-01", "2024-10", reports=True)
    assert sum(not r["passed"] for r in out["checks"]) == 1
    rows = wh.read_silver().count()
    files = wh.committed_files(SILVER_TABLE)
    assert len(files) == 9 and "yellow_tripdata_2024-08.parquet" not in files
    assert files == sorted(files)
    loads.backfill(wh, trips, landing, "2024-01", "2024-10", reports=False)
    assert wh.read_silver().count() == rows and wh.committed_files(SILVER_TABLE) == files


def test_probes_and_schema_enforcement(wh, inputs, spark):
    from meterlake.sources.warehouse import SchemaMismatch

    trips, landing = inputs
    assert not wh.is_loaded(BRONZE_TABLE, JAN) and not wh.has_rows(BRONZE_TABLE, JAN)
    loads.load_bronze(wh, trips, landing, "2024-01")
    assert wh.is_loaded(BRONZE_TABLE, JAN) and wh.has_rows(BRONZE_TABLE, JAN)
    assert not wh.has_rows(BRONZE_TABLE, FEB)
    bad = wh.read_bronze().withColumn("passenger_count", F.col("passenger_count").cast("double"))
    with pytest.raises(SchemaMismatch):
        wh.write_partitions(BRONZE_TABLE, bad, [JAN])
    assert len(wh.ledger_rows(BRONZE_TABLE)) == 1


def test_gold_tables_are_sorted_by_key(wh, inputs):
    trips, landing = inputs
    loads.load_all(wh, trips, landing, per_month_silver=False)
    loads.refresh_gold(wh)
    hours = [r[0] for r in wh.read_gold("trips_by_hour").select("pickup_hour").collect()]
    assert hours == sorted(hours) == list(range(24))


def test_month_with_no_valid_rows_is_recorded_with_zero_rows(spark):
    import datetime as dt

    from meterlake.schemas import STANDARD_FILE_COLUMNS
    from meterlake.sources.landing import MANIFEST, TRIPS

    # A made-up delivery whose every trip has a zero fare.
    manifest = spark.createDataFrame(
        [(1, "yellow_tripdata_2024-05.parquet", "2024-05", 1, dt.datetime(2024, 7, 1), 10, list(STANDARD_FILE_COLUMNS))],
        MANIFEST,
    )
    trip = (1, 1, dt.datetime(2024, 5, 2, 8), dt.datetime(2024, 5, 2, 8, 10), 1, 2.0, 1, "N", 1, 2, 1,
            0.0, 0.0, 0.5, 0.0, 0.0, 1.0, 1.5, 0.0, 0.0)
    trips = spark.createDataFrame([trip, trip], TRIPS)
    wh = Warehouse(spark, fresh_root(spark, "empty-silver"))
    assert [r.status for r in loads.load_bronze(wh, trips, manifest, "2024-05")] == [loads.LOADED]
    result = loads.load_silver(wh, "2024-05")
    assert [(r.status, r.rows_in, r.rows_out) for r in result] == [(loads.LOADED, 2, 0)]
    ledger = wh.ledger_rows(SILVER_TABLE)
    assert [(r["source_file"], r["added_rows"]) for r in ledger] == [("yellow_tripdata_2024-05.parquet", 0)]
    assert wh.read_silver().count() == 0
    assert [r.status for r in loads.load_silver(wh, "2024-05")] == [loads.SKIPPED]
