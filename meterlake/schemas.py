"""Declared schemas of every layer.

Raw trip files are read with an explicit schema (never inferred), so files that
differ in integer width or column case still read the same way. Bronze adds two
lineage columns, silver conforms names and decodes codes, gold holds one row per
group with a creation stamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a standard monthly trip file, as `name type` entries in file order.
# A delivery whose manifest lists exactly these entries (order ignored) conforms.
STANDARD_FILE_COLUMNS: tuple[str, ...] = (
    "VendorID int",
    "tpep_pickup_datetime timestamp_ntz",
    "tpep_dropoff_datetime timestamp_ntz",
    "passenger_count bigint",
    "trip_distance double",
    "RatecodeID bigint",
    "store_and_fwd_flag string",
    "PULocationID int",
    "DOLocationID int",
    "payment_type bigint",
    "fare_amount double",
    "extra double",
    "mta_tax double",
    "tip_amount double",
    "tolls_amount double",
    "improvement_surcharge double",
    "total_amount double",
    "congestion_surcharge double",
    "Airport_fee double",
)

RAW_COLUMNS: tuple[str, ...] = tuple(e.split(" ")[0] for e in STANDARD_FILE_COLUMNS)

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(spec: str) -> T.StructType:
    """Build a flat, all-nullable schema from `name type, name type, ...` text."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


RAW = struct(", ".join(STANDARD_FILE_COLUMNS))

# How later files may differ: one more column, and passenger counts written as double.
ADDED_FILE_COLUMN = "cbd_congestion_fee double"
ADDED_COLUMNS = struct(ADDED_FILE_COLUMN)
RETYPED_FILE_COLUMN = "passenger_count double"

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
TRANSFORMED_AT = "_transformed_at"
CREATED_AT = "_created_at"

BRONZE = T.StructType(
    list(RAW.fields)
    + [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(INGESTED_AT, T.TimestampNTZType()),
    ]
)

SILVER = struct(
    "vendor_name string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_hour bigint, pickup_day_of_week bigint, passenger_count bigint, "
    "trip_distance double, trip_duration_minutes double, pickup_location_id int, "
    "dropoff_location_id int, ratecode_id bigint, store_and_fwd_flag string, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, congestion_surcharge double, "
    "airport_fee double, total_amount double, payment_type string, "
    "_source_file string, _ingested_at timestamp_ntz, _transformed_at timestamp_ntz"
)

LEDGER = struct(
    "table_name string, load_id bigint, source_file string, operation string, "
    "committed_at timestamp, added_rows bigint, total_rows bigint"
)

# Gold tables: one row per key, each with its creation stamp.
GOLD = {
    "trips_by_hour": struct(
        "pickup_hour bigint, total_trips bigint, avg_fare double, avg_trip_distance double, "
        "_created_at timestamp_ntz"
    ),
    "trips_by_payment": struct(
        "payment_type string, total_trips bigint, total_revenue double, avg_tip double, "
        "_created_at timestamp_ntz"
    ),
    "vendor_summary": struct(
        "vendor_name string, total_trips bigint, avg_fare double, avg_distance double, "
        "avg_duration_minutes double, _created_at timestamp_ntz"
    ),
    "daily_summary": struct(
        "pickup_date date, total_trips bigint, total_revenue double, avg_fare double, "
        "avg_trip_distance double, _created_at timestamp_ntz"
    ),
}

# Table names as they appear in the load ledger.
BRONZE_TABLE = "bronze.yellow_taxi_raw"
SILVER_TABLE = "silver.yellow_taxi_cleaned"
GOLD_TABLES: tuple[str, ...] = ("trips_by_hour", "trips_by_payment", "vendor_summary", "daily_summary")
