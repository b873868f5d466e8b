"""Cases that plain reports rarely meet. The few trips here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.__main__ import main
from meterlake.operators import aggregates, cleaning
from meterlake.plans import jobs, loads, publish
from meterlake.schemas import BRONZE_TABLE
from meterlake.session import recommended_conf
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root


def _inputs(spark, small):
    return landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)


def test_an_empty_or_reversed_range_loads_nothing(spark, small):
    wh = Warehouse(spark, fresh_root(spark, "reversed"))
    loads.backfill(wh, *_inputs(spark, small), "2024-10", "2024-01", reports=False)
    assert wh.committed_files(BRONZE_TABLE) == []


def test_views_and_reconciliation_follow_the_tables(spark, small):
    wh = Warehouse(spark, fresh_root(spark, "views"))
    trips, landing = _inputs(spark, small)

    def load(month):
        loads.load_bronze(wh, trips, landing, month)
        loads.load_silver(wh, month)

    def shown():
        return spark.table("peak_hours").agg(F.sum("total_trips")).first()[0]

    load("2024-01")
    loads.refresh_gold(wh)
    publish.build_reports(wh)
    before = shown()
    load("2024-02")
    assert not any(r["matches"] for r in loads.reconcile_gold(wh).collect())
    loads.refresh_gold(wh)
    assert shown() == wh.read_silver().count() > before
    assert all(r["matches"] for r in loads.reconcile_gold(wh).collect())


def test_history_of_an_existing_warehouse(spark, small):
    root = fresh_root(spark, "kept")
    for month in ("2024-01", "2024-02"):
        loads.load_bronze(Warehouse(spark, root), *_inputs(spark, small), month)
    assert jobs.load_history(spark, small, BRONZE_TABLE, root=root).count() == 2


def test_zones_with_colliding_hashes_count_apart(spark):
    day = dt.datetime(2024, 1, 2, 3)
    rows = [(day, zone, 265 - zone) for zone in (46, 174)]
    silver = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int")
    row = aggregates.approx_distinct_zones_by_day(silver).first()
    assert (row["pickup_zones"], row["dropoff_zones"]) == (2, 2)


def test_a_fare_that_is_no_number_is_missing_only(spark, small):
    trips, _ = _inputs(spark, small)
    bronze = trips.limit(1).withColumns(
        {"fare_amount": F.lit(float("nan")), "_source_file": F.lit("yellow_tripdata_2024-01.parquet")}
    )
    row = cleaning.cleaning_rule_profile(bronze).first()
    assert (row["fare_over_500"], row["fare_missing"]) == (0, 1)


def test_fare_outliers_match_sorted_ranks(spark, small):
    silver = jobs.silver_trips(spark, small).withColumn("pickup_hour", F.col("pickup_hour") % 2)
    got = aggregates.fare_outliers(silver).toPandas()
    frame = silver.select("pickup_hour", "fare_amount", "trip_distance").toPandas()
    frame["cents"] = [
        (200 * round(f * 100) + round(d * 100)) // (2 * round(d * 100)) for f, d in zip(frame.fare_amount, frame.trip_distance)
    ]
    outside = 0
    for hour, cents in frame.groupby("pickup_hour")["cents"]:
        ordered = sorted(cents)
        low, high = (ordered[-(-k * len(ordered) // 100) - 1] for k in (1, 99))
        outside += sum(c < low or c > high for c in ordered)
        assert set(got[got.pickup_hour == hour].band_low) <= {low / 100}
    assert len(got) == outside > 0


def test_failing_data_tests_fail_the_run(spark, small):
    with pytest.raises(SystemExit) as stop:
        main(["data_checks_suite", small, "--show", "1"])
    assert stop.value.code


def test_shuffle_partitions_follow_the_cores(spark):
    conf = recommended_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) <= 5 * 8000
