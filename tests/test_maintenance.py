"""Upkeep, undone loads and changes between versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake.plans import loads, maintenance, restatement, rollback
from meterlake.schemas import BRONZE_TABLE, SILVER_TABLE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import ExpiredVersion, Warehouse, fresh_root

AUDIT = ("_ingested_at", "_transformed_at", "_created_at")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def loaded(spark, small):
    """A warehouse of three months, with a gold refresh after each and small files."""
    trips, landing = landing_src.read_trips(spark, small).repartition(3), landing_src.read_landing(spark, small)
    wh = Warehouse(spark, fresh_root(spark, "upkeep"))
    for month in ("2024-01", "2024-02", "2024-03"):
        loads.load_bronze(wh, trips, landing, month)
        loads.load_silver(wh)
        loads.refresh_gold(wh)
    return wh, trips, landing


def test_upkeep_keeps_rows_and_refuses_old_versions(spark, loaded):
    wh, trips, landing = loaded
    restatement.restate(wh, trips, landing)  # one more version, whose March rows lie beside the old ones
    kept = {v: wh.read_silver(v).toPandas() for v in (3, 4)}
    days = wh.read_gold("daily_summary").toPandas()
    found = {r[0]: r for r in maintenance.maintain(wh, keep=2)}
    assert [found[SILVER_TABLE][i] for i in (1, 2, 3)] == [4, 2, len(kept[4])]
    assert found[SILVER_TABLE][4] > found[SILVER_TABLE][5] == 3  # one file for each month
    assert all(r[5] <= r[4] for r in found.values())
    for wh in (wh, Warehouse(spark, wh.root)):
        for version, rows in kept.items():
            assert same_rows(wh.read_silver(version), spark.createDataFrame(rows, wh.read_silver().schema))
        assert same_rows(wh.read_gold("daily_summary"), spark.createDataFrame(days, wh.read_gold("daily_summary").schema))
        for read in (wh.read_silver, wh.read_bronze, lambda v: wh.read_gold("daily_summary", v)):
            with pytest.raises(ExpiredVersion):
                read(2)
        assert not maintenance.unused_folders(wh, "gold.daily_summary")
    log = len(wh.upkeep())
    again = {r[0]: r for r in maintenance.maintain(wh, keep=2)}
    assert len(wh.upkeep()) == log and all(r[3] == found[t][3] and r[4] == r[5] == found[t][5] for t, r in again.items())
    # Loads go on as usual.
    loads.load_bronze(wh, trips, landing, "2024-04")
    loads.load_silver(wh)
    assert wh.read_silver().count() == wh.ledger_rows(SILVER_TABLE)[-1]["total_rows"] > len(kept[4])


def test_every_merged_file_is_written_by_its_own_task(spark):
    copies = [maintenance.Copy({"source_file": f"month-{i}", "load_id": i}, [50] * (1 + i % 3)) for i in range(12)]
    rows = spark.range(6000).select("id", F.concat(F.lit("month-"), F.col("id") % 12).alias("_source_file"))
    tasks = maintenance._dealt(rows, copies, target=50).groupBy(F.spark_partition_id().alias("task"))
    found = tasks.agg(F.count_distinct("_source_file").alias("files")).collect()
    assert [r["files"] for r in found] == [1] * 24


def test_large_files_stay_apart(loaded):
    wh = loaded[0]
    maintenance.merge_small_files(wh, BRONZE_TABLE, target=8 << 10)
    for copy in maintenance._copies(wh, BRONZE_TABLE):
        assert not copy.small(8 << 10)
    assert wh.read_bronze().count() == wh.ledger_rows(BRONZE_TABLE)[-1]["total_rows"]


@pytest.mark.parametrize("step", ["record_upkeep", "free"])
def test_a_stop_during_upkeep_leaves_every_table_readable(spark, loaded, monkeypatch, step):
    wh = loaded[0]
    calls = []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args)

    real = getattr(wh, step)
    monkeypatch.setattr(wh, step, stop)
    with pytest.raises(RuntimeError):
        maintenance.maintain(wh, keep=1)
    for again in (Warehouse(spark, wh.root), wh):
        for table in (BRONZE_TABLE, SILVER_TABLE):
            assert again.read_layer(table).count() == again.ledger_rows(table)[-1]["total_rows"]
        assert again.read_gold("trips_by_hour").count() == again.ledger_rows("gold.trips_by_hour")[-1]["total_rows"]
    monkeypatch.undo()
    assert {r[0] for r in maintenance.maintain(Warehouse(spark, wh.root), keep=1)} == set(maintenance.TABLES)


def test_other_sessions_files_are_listed_not_deleted(spark, loaded):
    later = Warehouse(spark, loaded[0].root)
    maintenance.maintain(later, keep=1)
    left = maintenance.unused_folders(later, "gold.daily_summary")
    assert len(left) >= 2 and not any(later.free(folder) for folder in left)


def test_an_undone_load_can_be_read_and_loaded_again(spark, loaded):
    wh, trips, landing = loaded
    february = "yellow_tripdata_2024-02.parquet"
    whole, first = wh.read_silver(), wh.read_silver(1)
    rows = whole.drop(*AUDIT).toPandas()
    days = wh.read_gold("daily_summary").drop(*AUDIT).toPandas()
    assert not rollback.undo_load(wh, "yellow_tripdata_2023-01.parquet")
    assert rollback.undo_load(wh, february)
    wh = Warehouse(spark, wh.root)
    assert same_rows(wh.read_silver(), first) and not wh.is_loaded(BRONZE_TABLE, february)
    assert wh.ledger_rows(SILVER_TABLE)[-1]["total_rows"] == first.count()
    assert [r["file_name"] for r in wh.deliveries().collect()] == ["yellow_tripdata_2024-01.parquet"]
    for month in ("2024-02", "2024-03"):
        loads.load_bronze(wh, trips, landing, month)
    loads.load_silver(wh)
    loads.refresh_gold(wh)
    for version in (None, 3):
        assert same_rows(wh.read_silver(version).drop(*AUDIT), spark.createDataFrame(rows, whole.drop(*AUDIT).schema))
    daily = wh.read_gold("daily_summary").drop(*AUDIT)
    assert same_rows(daily, spark.createDataFrame(days, daily.schema))
    assert rollback.undo_load(wh, "yellow_tripdata_2024-01.parquet")
    assert wh.read_bronze().isEmpty() and wh.read_silver().isEmpty() and wh.read_gold("daily_summary").isEmpty()


def test_old_rows_and_changes_make_new_rows(loaded):
    wh, trips, landing = loaded
    restatement.restate(wh, trips, landing)
    changes = rollback.version_changes(wh, SILVER_TABLE, 3, 4)
    assert changes.where("copies_added < 0").count() > 0 and changes.where("copies_added > 0").count() > 0
    old, new = (wh.read_silver(v).drop(*AUDIT) for v in (3, 4))
    columns = old.columns

    def copies(sign):
        return changes.where(f"copies_added * {sign} > 0").selectExpr(
            *columns, f"explode(array_repeat(1, cast({sign} * copies_added as int))) as copy"
        ).drop("copy")

    assert same_rows(old.exceptAll(copies(-1)).union(copies(1)), new)
    back = rollback.version_changes(wh, SILVER_TABLE, 4, 3)
    assert same_rows(back.selectExpr(*columns, "-copies_added as copies_added"), changes)
    assert rollback.version_changes(wh, SILVER_TABLE, 4, 4).isEmpty()
