"""Drift of monthly files: is a new month distributed like those before it?

Every loaded file leaves one small profile, a quantile sketch of each measure. Sketches merge, so any
months can be compared later without reading their trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schemas import SOURCE_FILE

MEASURES = ("fare_amount", "trip_distance", "total_amount")
SKETCH_K = 2048  # ranks are right within about 0.2 percent
STEPS = 1000  # quantiles that stand for a distribution when two are compared
ALERT = 0.1


def file_profiles(bronze: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """(_source_file, measure, n, sketch) from one scan; NULL and NaN are no values."""
    sketches = [F.kll_sketch_agg_double(F.nanvl(F.col(m), F.lit(None)), F.lit(k)).alias(m) for m in MEASURES]
    counts = [F.count(F.nanvl(F.col(m), F.lit(None))).alias(f"n_{m}") for m in MEASURES]
    entries = [F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n"), F.col(m).alias("sketch")) for m in MEASURES]
    return bronze.groupBy(SOURCE_FILE).agg(*sketches, *counts).select(SOURCE_FILE, F.inline(F.array(*entries)))


def drift(profiles: DataFrame, order: DataFrame, alert: float = ALERT) -> DataFrame:
    """Each file's greatest distance in distribution from all files loaded before it.

    `order` has _source_file and load_id. The distance is the largest difference between the shares
    of values up to any number. Shares are read off the quantiles of both sides, each within 1 / STEPS.
    """
    files = order.withColumn("measure", F.explode(F.array(*[F.lit(m) for m in MEASURES])))
    files = files.join(profiles, [SOURCE_FILE, "measure"], "left")
    files = files.withColumn("n", F.coalesce("n", F.lit(0)))
    before = files.select("measure", F.col("load_id").alias("earlier"), F.col("n").alias("m"), F.col("sketch").alias("old"))
    # One row per file, measure and earlier file.
    merged = (
        files.join(before, "measure")
        .where("earlier < load_id")
        .groupBy(SOURCE_FILE, "measure")
        .agg(F.sum("m").alias("m"), F.kll_merge_agg_double(F.when(F.col("m") > 0, F.col("old"))).alias("old"))
    )
    pairs = merged.join(files.select(SOURCE_FILE, "measure", "n", "sketch"), [SOURCE_FILE, "measure"])
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    key = [SOURCE_FILE, "measure"]
    both = pairs.where("n > 0 and m > 0")

    def shares(side: str, name: str) -> DataFrame:
        quantiles = both.select(*key, F.posexplode(F.kll_sketch_get_quantile_double(side, steps)).alias("step", "value"))
        return quantiles.groupBy(*key, "value").agg(F.max("step").alias(name))

    up_to = Window.partitionBy(*key).orderBy("value")  # at most 2 * STEPS + 2 rows
    new, old = (F.coalesce(F.max(name).over(up_to), F.lit(0)) / STEPS for name in ("new", "earlier"))
    distance = (
        shares("sketch", "new")
        .join(shares("old", "earlier"), [*key, "value"], "full")
        .withColumn("gap", F.abs(new - old))
        .groupBy(*key)
        .agg(F.max("gap").alias("drift"))
    )
    return pairs.join(distance, key, "left").select(
        *key, F.col("n").alias("new_values"), F.col("m").alias("earlier_values"), "drift", (F.col("drift") > alert).alias("alert")
    )
