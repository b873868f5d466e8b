"""Landing catch-up stream: a stop midway, a restart and a rerun load every
accepted delivery exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from meterlake.schemas import BRONZE_TABLE, SILVER_TABLE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, shared_folder
from meterlake.streaming.catch_up import ingest_landed


def test_restart_and_rerun_load_each_delivery_once(spark, small, tmp_path):
    root = f"{shared_folder(spark)}/landing-test-{uuid.uuid4().hex[:8]}"
    full = f"{root}/all"
    landing_src.land_deliveries(landing_src.read_trips(spark, small), full)
    manifest = landing_src.read_landing(spark, small)
    order = [r["arrival_id"] for r in manifest.orderBy("arrived_at", "arrival_id").collect()]

    # The landing folder first holds only the first half of the deliveries.
    landing_dir = f"{root}/landing"
    trips = spark.read.parquet(full)
    for aid in order[: len(order) // 2]:
        trips.where(F.col("arrival_id") == aid).drop("arrival_id").coalesce(1).write.parquet(
            f"{landing_dir}/arrival_id={aid}"
        )
    wh = Warehouse(spark, f"{root}/warehouse")
    checkpoint = f"{root}/checkpoint"
    ingest_landed(wh, landing_dir, manifest, checkpoint)
    first = list(wh.committed_files(BRONZE_TABLE))

    for aid in order[len(order) // 2 :]:
        trips.where(F.col("arrival_id") == aid).drop("arrival_id").coalesce(1).write.parquet(
            f"{landing_dir}/arrival_id={aid}"
        )
    ingest_landed(wh, landing_dir, manifest, checkpoint)
    ingest_landed(wh, landing_dir, manifest, checkpoint)

    files = wh.committed_files(BRONZE_TABLE)
    assert files[: len(first)] == first
    assert len(files) == len(set(files)) == 10
    assert wh.committed_files(SILVER_TABLE) == files
    expected = (
        landing_src.read_trips(spark, small)
        .join(landing_src.accepted_deliveries(manifest).select("arrival_id"), "arrival_id", "left_semi")
        .count()
    )
    assert wh.read_bronze().count() == expected


def test_file_times_do_not_decide_which_copy_loads(spark, small):
    """The corrected March copy lands first, yet the earlier delivery is the one to load."""
    root = f"{shared_folder(spark)}/landing-test-{uuid.uuid4().hex[:8]}"
    manifest = landing_src.read_landing(spark, small)
    march = manifest.where(F.col("data_month") == "2024-03")
    order = [r["arrival_id"] for r in march.orderBy(F.desc("arrived_at")).collect()]
    trips = landing_src.read_trips(spark, small)
    for aid in order:
        trips.where(F.col("arrival_id") == aid).drop("arrival_id").write.parquet(f"{root}/landing/arrival_id={aid}")
    wh = Warehouse(spark, f"{root}/warehouse")
    ingest_landed(wh, f"{root}/landing", manifest)
    assert [r["arrival_id"] for r in wh.deliveries().collect()] == [order[-1]]


def test_deliveries_load_in_order_of_arrival(spark, small):
    """All files land at once, so their times say nothing; March arrived before February."""
    root = f"{shared_folder(spark)}/landing-test-{uuid.uuid4().hex[:8]}"
    landing_src.land_deliveries(landing_src.read_trips(spark, small), f"{root}/landing")
    manifest = landing_src.read_landing(spark, small)
    wh = Warehouse(spark, f"{root}/warehouse")
    ingest_landed(wh, f"{root}/landing", manifest)
    arrived = landing_src.accepted_deliveries(manifest).orderBy("arrived_at", "arrival_id").collect()
    names = [r["file_name"] for r in arrived]
    assert names.index("yellow_tripdata_2024-03.parquet") < names.index("yellow_tripdata_2024-02.parquet")
    for table in (BRONZE_TABLE, SILVER_TABLE):
        assert wh.committed_files(table) == names
