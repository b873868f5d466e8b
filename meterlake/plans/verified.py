"""Loading only deliveries that match the sender's control records.

A file that lost rows or amounts on its way is refused before any of its rows enters bronze, and a
later delivery of the same name can still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.plans.loads import load_bronze
from meterlake.schemas import BRONZE_TABLE
from meterlake.sources.landing import arrival_order, schema_check
from meterlake.sources.warehouse import Warehouse

LOADED = "loaded"


def check_deliveries(trips: DataFrame, landing: DataFrame, controls: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every delivery with its declared and found rows and cents, and what happens to it.

    Decisions follow the order of arrival. `loaded` names the files in bronze. Trips are summed per
    delivery in one scan of two columns.
    """
    cents = F.rint(F.round(F.nanvl("total_amount", F.lit(0.0)), 2) * 100).cast("long")
    found = trips.groupBy("arrival_id").agg(F.count("*").alias("found_rows"), F.sum(F.coalesce(cents, F.lit(0))).alias("found_cents"))
    declared = controls.groupBy("arrival_id").agg(
        F.sum("row_count").alias("declared_rows"), F.sum("total_cents").alias("declared_cents")
    )
    checked = (
        schema_check(landing)
        .join(found, "arrival_id", "left")
        .join(declared, "arrival_id", "left")
        .join(loaded.withColumn("in_bronze", F.lit(True)), "file_name", "left")
        .fillna(0, ["found_rows", "found_cents"])
    )
    matches = (F.col("declared_rows") == F.col("found_rows")) & (F.col("declared_cents") == F.col("found_cents"))
    good = F.col("conforms") & F.coalesce(matches, F.lit(False))
    earlier = Window.partitionBy("file_name").orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max(good).over(earlier), F.lit(False)) | F.col("in_bronze").isNotNull()
    decision = (
        F.when(~F.col("conforms"), "rejected_schema")
        .when(before, "duplicate_name")
        .when(F.col("declared_rows").isNull(), "no_controls")
        .when(~good, "mismatch")
        .otherwise(LOADED)
    )
    return checked.select(
        "arrival_id", "file_name", "declared_rows", "found_rows", "declared_cents", "found_cents", decision.alias("decision")
    )


def load_verified(wh: Warehouse, trips: DataFrame, landing: DataFrame, controls: DataFrame) -> list:
    """Load the deliveries that match into bronze; the decision on every delivery, one row each."""
    loaded = wh.spark.createDataFrame([(f,) for f in wh.committed_files(BRONZE_TABLE)], "file_name string")
    decisions = check_deliveries(trips, landing, controls, loaded)
    decided = decisions.collect()  # bounded by the number of deliveries
    good = [(r["arrival_id"],) for r in decided if r["decision"] == LOADED]
    if good:
        load_bronze(wh, trips, join_lookup(landing, wh.spark.createDataFrame(good, "arrival_id bigint"), "arrival_id"))
    return decided
