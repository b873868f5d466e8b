"""Conforming projection from raw rows to the silver schema.

One `select`: six columns renamed to snake case, two codes replaced by labels,
four derived time features, lineage carried and a transform stamp added. It runs
in the same narrow stage as cleaning, so enrichment only ever sees kept rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import (
    calendar_date,
    duration_minutes,
    hour_of_day,
    weekday_monday0,
)
from meterlake.functions.labels import payment_label, vendor_name
from meterlake.operators.cleaning import keep_predicate
from meterlake.schemas import INGESTED_AT, SOURCE_FILE, TRANSFORMED_AT

PU, DO = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def time_features(valid: DataFrame) -> DataFrame:
    """Duration in minutes, pickup hour, weekday and date for raw rows."""
    return valid.select(
        F.col(PU).alias("pickup_datetime"),
        F.col(DO).alias("dropoff_datetime"),
        duration_minutes(PU, DO).alias("trip_duration_minutes"),
        hour_of_day(PU).alias("pickup_hour"),
        weekday_monday0(PU).alias("pickup_day_of_week"),
        calendar_date(PU).alias("pickup_date"),
    )


def conform(valid: DataFrame, transformed_at: Column) -> DataFrame:
    """Project already cleaned bronze rows onto the silver schema."""
    return valid.select(
        vendor_name("VendorID").alias("vendor_name"),
        F.col(PU).alias("pickup_datetime"),
        F.col(DO).alias("dropoff_datetime"),
        hour_of_day(PU).alias("pickup_hour"),
        weekday_monday0(PU).alias("pickup_day_of_week"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        duration_minutes(PU, DO).alias("trip_duration_minutes"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("RatecodeID").alias("ratecode_id"),
        F.col("store_and_fwd_flag"),
        F.col("fare_amount"),
        F.col("extra"),
        F.col("mta_tax"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("improvement_surcharge"),
        F.col("congestion_surcharge"),
        F.col("Airport_fee").alias("airport_fee"),
        F.col("total_amount"),
        payment_label("payment_type").alias("payment_type"),
        F.col(SOURCE_FILE),
        F.col(INGESTED_AT),
        transformed_at.alias(TRANSFORMED_AT),
    )


def clean_and_conform(bronze: DataFrame, transformed_at: Column) -> DataFrame:
    """Bronze rows to silver rows: the cleaning filter, then the conforming projection."""
    return conform(bronze.where(keep_predicate()), transformed_at)
