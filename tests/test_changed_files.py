"""Bronze takes files that gained a column or changed a type. The changed files are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlake.plans import loads
from meterlake.schemas import ADDED_COLUMNS, ADDED_FILE_COLUMN, BRONZE_TABLE, RETYPED_FILE_COLUMN, STANDARD_FILE_COLUMNS
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root


def test_an_existing_table_gains_the_column(spark, small):
    trips, landing = landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)
    root = fresh_root(spark, "evolving")
    loads.load_bronze(Warehouse(spark, root), trips, landing, "2024-01")
    before = Warehouse(spark, root).read_bronze().count()

    names = [e if not e.startswith("passenger_count") else RETYPED_FILE_COLUMN for e in STANDARD_FILE_COLUMNS]
    both = F.array(*[F.lit(e) for e in [*names, ADDED_FILE_COLUMN]])
    other = F.array(*[F.lit(e) for e in [*STANDARD_FILE_COLUMNS, "tip_percent double"]])
    february = F.col("data_month") == "2024-02"
    changed = landing.where(F.col("data_month").isin("2024-02", "2024-04")).withColumn(
        "file_columns", F.when(february, both).otherwise(other)
    )
    arrival = changed.where(february).first()["arrival_id"]
    folder = fresh_root(spark, "files")
    rows = trips.where(F.col("arrival_id") == arrival)
    rows.withColumns(
        {"passenger_count": F.col("passenger_count").cast("double"), "cbd_congestion_fee": F.lit(0.75)}
    ).write.partitionBy("arrival_id").parquet(folder)

    wh = Warehouse(spark, root, added_columns=ADDED_COLUMNS)
    read = landing_src.read_changed_files(spark, folder, changed)
    results = loads.load_bronze(wh, read, landing_src.accept_known_changes(changed))
    assert {r.source_file[-10:-8]: r.status for r in results} == {"02": loads.LOADED, "04": loads.REJECTED}
    bronze = wh.read_bronze()
    assert dict(bronze.dtypes)["passenger_count"] == "bigint"
    assert bronze.where("cbd_congestion_fee IS NULL").count() == before
    assert bronze.where("cbd_congestion_fee = 0.75").count() == rows.count() > 0
    assert len(wh.ledger_rows(BRONZE_TABLE)) == 2
    loads.load_silver(wh)
    loads.refresh_gold(wh)
    assert all(r["matches"] for r in loads.reconcile_gold(wh).collect())
