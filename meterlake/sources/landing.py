"""The landing zone: delivered trip rows and the manifest of file deliveries.

`taxi_trips` holds the rows of every delivered monthly file, tagged with the
`arrival_id` of its delivery. `landing_files` is the manifest: one row per
delivery with its file name, arrival time and the delivered file's schema as
`name type` entries. Deliveries are judged in arrival order against the declared
raw schema before anything is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.schemas import ADDED_COLUMNS, ADDED_FILE_COLUMN, RAW, RETYPED_FILE_COLUMN, STANDARD_FILE_COLUMNS
from meterlake.sources.warehouse import path_exists

TRIPS = T.StructType([T.StructField("arrival_id", T.LongType())] + list(RAW.fields))

MANIFEST = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("data_month", T.StringType()),
        T.StructField("delivery", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("file_columns", T.ArrayType(T.StringType())),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("task", T.StringType()),
        T.StructField("month_arg", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("run_conf", T.StringType()),
    ]
)

CONTROLS = T.StructType([T.StructField(n, T.LongType()) for n in ("control_id", "arrival_id", "row_count", "total_cents")])

SHARED_FILES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

ACCEPTED = "accepted"
REJECTED_SCHEMA = "rejected_schema"
DUPLICATE_NAME = "duplicate_name"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One input table, read with its declared schema (no inference pass)."""
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trip rows, read with the declared schema (never inferred)."""
    return read_table(spark, tables_dir, "taxi_trips", TRIPS)


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files", MANIFEST)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_requests", REQUESTS)


def _standard() -> Column:
    return F.array(*[F.lit(e) for e in STANDARD_FILE_COLUMNS])


def arrival_order() -> list[Column]:
    """Deliveries are handled in arrival time order, ties broken by arrival id."""
    return [F.col("arrived_at").asc(), F.col("arrival_id").asc()]


def schema_check(landing: DataFrame) -> DataFrame:
    """Per delivery: entries beyond and missing from the standard schema (sorted,
    exact and case-sensitive) and whether the delivery conforms."""
    cols = F.coalesce(F.col("file_columns"), F.array().cast("array<string>"))
    return landing.withColumns(
        {
            "extra_columns": F.array_sort(F.array_except(cols, _standard())),
            "missing_columns": F.array_sort(F.array_except(_standard(), cols)),
        }
    ).withColumn(
        "conforms", (F.size("extra_columns") == 0) & (F.size("missing_columns") == 0)
    )


def delivery_decisions(landing: DataFrame, loaded_names: DataFrame | None = None) -> DataFrame:
    """Decide, in arrival order, which deliveries load.

    `rejected_schema` when the delivery does not conform; `duplicate_name` when an
    earlier conforming delivery of the same file name was accepted, or the name is
    already in `loaded_names` (a one-column `file_name` frame, e.g. from the
    ledger); otherwise `accepted`. A corrected redelivery is therefore reported,
    never loaded. The window is partitioned by file name, so the manifest is
    never pulled into a single task.
    """
    checked = schema_check(landing)
    earlier = (
        Window.partitionBy("file_name")
        .orderBy(*arrival_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted_before = F.coalesce(F.max(F.col("conforms").cast("int")).over(earlier), F.lit(0)) > 0
    if loaded_names is not None:
        flagged = loaded_names.select("file_name").distinct().withColumn("_already_loaded", F.lit(True))
        checked = checked.join(flagged, "file_name", "left")
        accepted_before = accepted_before | F.coalesce(F.col("_already_loaded"), F.lit(False))
    decided = checked.withColumn(
        "decision",
        F.when(~F.col("conforms"), REJECTED_SCHEMA)
        .when(accepted_before, DUPLICATE_NAME)
        .otherwise(ACCEPTED),
    )
    return decided.drop("_already_loaded") if loaded_names is not None else decided


def accepted_deliveries(landing: DataFrame, loaded_names: DataFrame | None = None) -> DataFrame:
    """Deliveries to load: `arrival_id`, `file_name`, `arrived_at`."""
    return (
        delivery_decisions(landing, loaded_names)
        .where(F.col("decision") == ACCEPTED)
        .select("arrival_id", "file_name", "arrived_at")
    )


def land_deliveries(trips: DataFrame, landing_dir: str) -> None:
    """Write delivered rows as landed files, one `arrival_id=<id>` folder per delivery."""
    trips.write.partitionBy("arrival_id").parquet(landing_dir)


def accept_known_changes(landing: DataFrame) -> DataFrame:
    """The manifest with the two known schema changes taken for standard columns, so that
    only files with any other difference are rejected."""
    standard = next(e for e in STANDARD_FILE_COLUMNS if e.split()[0] == RETYPED_FILE_COLUMN.split()[0])
    columns = F.col("file_columns")
    # A file that has the column in both types is not a retyped one.
    retyped = F.transform(columns, lambda e: F.when(e == RETYPED_FILE_COLUMN, standard).otherwise(e))
    known = F.when(F.array_contains(columns, standard), columns).otherwise(retyped)
    return landing.withColumn("file_columns", F.array_remove(known, ADDED_FILE_COLUMN))


def read_changed_files(spark: SparkSession, landing_dir: str, landing: DataFrame) -> DataFrame:
    """Rows of all landed files that conform up to the known changes, in standard types.

    `landing_dir` has one `arrival_id=<id>` folder per delivery. Files are read by the
    schema that the manifest names for them, one scan per schema. The added column is
    NULL for files without it.
    """
    conforming = schema_check(accept_known_changes(landing)).where("conforms").select("arrival_id")
    # One row per delivery, in at most four groups.
    groups = (
        landing.join(conforming, "arrival_id")
        .groupBy(
            F.array_contains("file_columns", RETYPED_FILE_COLUMN).alias("retyped"),
            F.array_contains("file_columns", ADDED_FILE_COLUMN).alias("added"),
        )
        .agg(F.collect_list("arrival_id").alias("ids"))
        .collect()
    )
    wanted = T.StructType([*TRIPS.fields, *ADDED_COLUMNS.fields])
    retyped_name = RETYPED_FILE_COLUMN.split()[0]
    rows = spark.createDataFrame([], wanted)
    for group in groups:
        folders = [f"{landing_dir}/arrival_id={i}" for i in group["ids"]]
        folders = [f for f in folders if path_exists(spark, f)]  # a delivery without rows has none
        if not folders:
            continue
        fields = [
            T.StructField(f.name, T.DoubleType()) if group["retyped"] and f.name == retyped_name else f
            for f in (wanted if group["added"] else TRIPS)
        ]
        found = spark.read.schema(T.StructType(fields)).option("basePath", landing_dir).parquet(*folders)
        if not group["added"]:
            found = found.withColumns({f.name: F.lit(None) for f in ADDED_COLUMNS})
        rows = rows.union(found.select(*[F.col(f.name).cast(f.dataType) for f in wanted]))
    return rows
