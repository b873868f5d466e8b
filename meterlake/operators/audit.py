"""Data-quality audits on raw deliveries: late rows, repeats, unmapped codes and
corrected redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.calendar import month_text
from meterlake.functions.labels import PAYMENT_LABELS, VENDOR_NAMES
from meterlake.operators.cleaning import keep_mask, own_month_ok
from meterlake.operators.joins import join_lookup
from meterlake.schemas import RAW, RAW_COLUMNS, SOURCE_FILE


def out_of_month_trips(bronze: DataFrame) -> DataFrame:
    """Rows whose pickup lies outside their file's month, counted per file and the
    calendar month the pickup really belongs to (corrupt years included)."""
    return (
        bronze.where(~own_month_ok() & F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(SOURCE_FILE, month_text("tpep_pickup_datetime").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _hashable(name: str) -> Column:
    # 0.0 and -0.0 compare equal, so fold the sign of zero before hashing.
    if name in RAW.fieldNames() and isinstance(RAW[name].dataType, T.DoubleType):
        return F.col(name) + F.lit(0.0)
    return F.col(name)


def row_hash(columns=RAW_COLUMNS) -> Column:
    return F.xxhash64(*[_hashable(c) for c in columns])


def duplicate_trip_rows(bronze: DataFrame) -> DataFrame:
    """Exact repeated rows within a file (all 19 raw columns equal, NULL equal to
    NULL and NaN to NaN), one row per distinct repeated row with its copy count.

    Rows are grouped once, on the file and the full row; map-side counts keep a row
    that is repeated often from piling up in one task.
    """
    return (
        bronze.groupBy(SOURCE_FILE, *RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(
            SOURCE_FILE,
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "PULocationID",
            "fare_amount",
            "total_amount",
            "copies",
            keep_mask().alias("kept_in_silver"),
        )
    )


def unmapped_code_counts(bronze: DataFrame) -> DataFrame:
    """Per file, raw vendor and payment codes that decode to Unknown (NULL included;
    payment code 5 is mapped), with all rows and kept rows carrying them."""
    vendor_unmapped = ~F.coalesce(F.col("VendorID").isin(list(VENDOR_NAMES)), F.lit(False))
    payment_unmapped = ~F.coalesce(F.col("payment_type").isin(list(PAYMENT_LABELS)), F.lit(False))
    entries = F.array(
        F.struct(
            F.lit("vendor").alias("code_kind"),
            F.col("VendorID").cast("long").alias("code"),
            vendor_unmapped.alias("unmapped"),
        ),
        F.struct(
            F.lit("payment").alias("code_kind"),
            F.col("payment_type").cast("long").alias("code"),
            payment_unmapped.alias("unmapped"),
        ),
    )
    return (
        bronze.where(vendor_unmapped | payment_unmapped)
        .select(SOURCE_FILE, keep_mask().alias("_kept"), F.inline(entries))
        .where(F.col("unmapped"))
        .groupBy(SOURCE_FILE, "code_kind", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_kept").alias("kept_rows"))
    )


def redelivery_report(trips: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compare each repeated delivery of a file name with the delivery that was loaded.

    `decisions` is the manifest with its load decisions (one row per delivery).
    For every delivery of a repeated name except the first in arrival order, the
    rows of that delivery and of the loaded one are compared as multisets over the
    19 raw columns. Rows are tagged with a small (delivery -> comparison) lookup,
    counted per distinct row value on both sides in one aggregation, and the
    surplus on each side is summed per comparison.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("file_name").orderBy(F.col("arrived_at"), F.col("arrival_id"))
    ranked = decisions.select(
        "file_name",
        "arrival_id",
        "decision",
        F.row_number().over(order).alias("_nth"),
        F.count(F.lit(1)).over(Window.partitionBy("file_name")).alias("_deliveries"),
        F.max(F.when(F.col("decision") == "accepted", F.col("arrival_id")))
        .over(Window.partitionBy("file_name"))
        .alias("loaded_arrival_id"),
    )
    pairs = ranked.where((F.col("_deliveries") > 1) & (F.col("_nth") > 1)).select(
        "file_name", "arrival_id", "loaded_arrival_id"
    )
    sides = pairs.select(
        F.col("arrival_id").alias("_pair"), F.col("arrival_id").alias("_from"), F.lit("new").alias("_side")
    ).unionByName(
        pairs.where(F.col("loaded_arrival_id").isNotNull()).select(
            F.col("arrival_id").alias("_pair"),
            F.col("loaded_arrival_id").alias("_from"),
            F.lit("loaded").alias("_side"),
        )
    )
    tagged = join_lookup(trips.withColumnRenamed("arrival_id", "_from"), sides, "_from")
    per_row = tagged.groupBy("_pair", *RAW_COLUMNS).agg(
        F.count_if(F.col("_side") == "loaded").alias("_l"),
        F.count_if(F.col("_side") == "new").alias("_n"),
    )
    per_pair = per_row.groupBy(F.col("_pair").alias("arrival_id")).agg(
        F.sum("_l").alias("rows_loaded"),
        F.sum("_n").alias("rows_new"),
        F.sum(F.greatest(F.col("_l") - F.col("_n"), F.lit(0))).alias("only_in_loaded"),
        F.sum(F.greatest(F.col("_n") - F.col("_l"), F.lit(0))).alias("only_in_new"),
    )
    return pairs.join(per_pair, "arrival_id", "left").select(
        "file_name",
        "arrival_id",
        "loaded_arrival_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows_loaded", "rows_new", "only_in_loaded", "only_in_new")
        ],
    )


def lineage_audit(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per layer and file: rows, distinct ingest stamps (1 when correct), distinct
    transform stamps (silver only) and whether silver carried bronze's ingest
    stamp unchanged. Both sides reduce to one row per file before they meet."""
    b = bronze.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_ingested_at").alias("ingest_stamps"),
        F.min("_ingested_at").alias("_b_min"),
        F.max("_ingested_at").alias("_b_max"),
    )
    s = silver.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_ingested_at").alias("ingest_stamps"),
        F.count_distinct("_transformed_at").alias("transform_stamps"),
        F.min("_ingested_at").alias("_s_min"),
        F.max("_ingested_at").alias("_s_max"),
    )
    matches = (
        F.coalesce(
            (F.col("_s_min") == F.col("_b_min"))
            & (F.col("_s_max") == F.col("_b_max"))
            & (F.col("_b_min") == F.col("_b_max")),
            F.lit(False),
        )
    )
    silver_rows = s.join(b.select(SOURCE_FILE, "_b_min", "_b_max"), SOURCE_FILE, "left").select(
        F.lit("silver").alias("layer"),
        SOURCE_FILE,
        "rows",
        "ingest_stamps",
        "transform_stamps",
        matches.alias("ingest_matches_bronze"),
    )
    bronze_rows = b.select(
        F.lit("bronze").alias("layer"),
        SOURCE_FILE,
        "rows",
        "ingest_stamps",
        F.lit(None).cast("long").alias("transform_stamps"),
        F.lit(None).cast("boolean").alias("ingest_matches_bronze"),
    )
    return bronze_rows.unionByName(silver_rows)
