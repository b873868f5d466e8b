"""Cleaning rules of the raw-to-silver step.

A raw trip is kept when all four rules pass:

* fare: 0 < fare_amount <= 500
* distance: 0 < trip_distance <= 100
* passengers: passenger_count > 0 (no upper bound)
* own month: pickup lies in [first instant of the file's month, first instant of
  the next month); the dropoff is not tested

A NULL or NaN in a tested column fails its rule (NaN passes `> 0` in Spark, but
fails the upper bound). Repeated rows are kept as often as they occur. All rules
are row-local, so cleaning is one narrow stage: no shuffle, and Catalyst pushes
the comparisons into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import in_file_month
from meterlake.functions.labels import vendor_name
from meterlake.schemas import RAW_COLUMNS, SOURCE_FILE

FARE_MAX = 500.0
DISTANCE_MAX = 100.0


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def fare_ok(fare: str = "fare_amount", upper: float = FARE_MAX) -> Column:
    return _ok((F.col(fare) > 0) & (F.col(fare) <= upper))


def distance_ok(distance: str = "trip_distance", upper: float = DISTANCE_MAX) -> Column:
    return _ok((F.col(distance) > 0) & (F.col(distance) <= upper))


def passengers_ok(passengers: str = "passenger_count") -> Column:
    return _ok(F.col(passengers) > 0)


def own_month_ok(pickup: str = "tpep_pickup_datetime", source_file: str = SOURCE_FILE) -> Column:
    return _ok(in_file_month(pickup, source_file))


def keep_predicate() -> Column:
    """Filter condition for rows passing every rule. NULL (a NULL or NaN tested
    value) drops the row in a filter, so no coalescing is needed here, and the
    plain comparisons are pushed into the Parquet scan."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    return (
        (fare > 0)
        & (fare <= FARE_MAX)
        & (dist > 0)
        & (dist <= DISTANCE_MAX)
        & (F.col("passenger_count") > 0)
        & in_file_month("tpep_pickup_datetime", SOURCE_FILE)
    )


def keep_mask() -> Column:
    """True for rows that pass every cleaning rule, false otherwise (never NULL)."""
    return _ok(keep_predicate())


def valid_trips(bronze: DataFrame) -> DataFrame:
    """Raw rows passing the four rules, unchanged: the 19 raw columns and `_source_file`."""
    return bronze.where(keep_predicate()).select(*RAW_COLUMNS, SOURCE_FILE)


def with_rule_flags(bronze: DataFrame) -> DataFrame:
    """Adds one boolean per rule, true when the row fails it."""
    return bronze.withColumns(
        {
            "bad_fare": ~fare_ok(),
            "bad_distance": ~distance_ok(),
            "bad_passengers": ~passengers_ok(),
            "outside_month": ~own_month_ok(),
        }
    )


def cleaning_rejects(bronze: DataFrame) -> DataFrame:
    """Quarantine: every row failing at least one rule, with the rules it fails."""
    flagged = with_rule_flags(bronze)
    return flagged.where(
        F.col("bad_fare") | F.col("bad_distance") | F.col("bad_passengers") | F.col("outside_month")
    ).select(
        SOURCE_FILE,
        "tpep_pickup_datetime",
        "fare_amount",
        "trip_distance",
        "passenger_count",
        "bad_fare",
        "bad_distance",
        "bad_passengers",
        "outside_month",
    )


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def cleaning_rule_profile(bronze: DataFrame) -> DataFrame:
    """Per file: how many rows fail each rule (a row may count under several),
    how many survive, and two signals among the survivors. Spark ranks NaN above all
    numbers; here it is only missing."""
    kept = keep_mask()
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    return bronze.groupBy(SOURCE_FILE).agg(
        F.count_if(fare <= 0).alias("fare_at_most_0"),
        F.count_if((fare > FARE_MAX) & ~F.isnan(fare)).alias("fare_over_500"),
        F.count_if(_missing("fare_amount")).alias("fare_missing"),
        F.count_if(dist <= 0).alias("distance_at_most_0"),
        F.count_if((dist > DISTANCE_MAX) & ~F.isnan(dist)).alias("distance_over_100"),
        F.count_if(_missing("trip_distance")).alias("distance_missing"),
        F.count_if(~passengers_ok()).alias("passengers_0_or_null"),
        F.count_if(~own_month_ok()).alias("outside_month"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (vendor_name("VendorID") == "Unknown")).alias("unknown_vendor"),
        F.count_if(kept & (F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"))).alias(
            "negative_duration"
        ),
    )


def load_metrics(bronze: DataFrame) -> DataFrame:
    """Per file: rows in, rows kept by cleaning and rows dropped."""
    return (
        bronze.groupBy(SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(keep_mask()).alias("rows_out"))
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out"))
    )
