"""Staging views and report marts over the gold tables.

Staging keeps every gold column (its `_created_at` included), filters out rows a
report must not show and re-rounds float measures. Marts drop `_created_at` and
add shares of total, a time-of-day band, fare per mile or the change from the
previous day.

Gold tables hold one row per hour, label or date, so the unpartitioned windows
used for totals and previous-day values run over a few hundred rows at most.
Never apply them at trip grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import diff2, ratio2, round2, share2
from meterlake.functions.labels import time_period
from meterlake.schemas import CREATED_AT

DEFAULT_WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 10, 31))


def _all() -> Window:
    # Gold-sized frames only: an unpartitioned window over one row per group.
    return Window.partitionBy()


def stg_trips_by_hour(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("pickup_hour").between(0, 23)).select(
        "pickup_hour",
        "total_trips",
        round2("avg_fare").alias("avg_fare"),
        round2("avg_trip_distance").alias("avg_trip_distance"),
        CREATED_AT,
    )


def stg_trips_by_payment(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("payment_type").isNotNull()).select(
        "payment_type",
        "total_trips",
        round2("total_revenue").alias("total_revenue"),
        round2("avg_tip").alias("avg_tip"),
        CREATED_AT,
    )


def stg_vendor_summary(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("vendor_name").isNotNull()).select(
        "vendor_name",
        "total_trips",
        round2("avg_fare").alias("avg_fare"),
        round2("avg_distance").alias("avg_distance"),
        round2("avg_duration_minutes").alias("avg_duration_minutes"),
        CREATED_AT,
    )


def stg_daily_summary(
    gold: DataFrame, start: dt.date = DEFAULT_WINDOW[0], end: dt.date = DEFAULT_WINDOW[1]
) -> DataFrame:
    """Gold daily rows inside the reporting window, both ends inclusive."""
    return gold.where(F.col("pickup_date").between(F.lit(start), F.lit(end))).select(
        "pickup_date",
        "total_trips",
        round2("total_revenue").alias("total_revenue"),
        round2("avg_fare").alias("avg_fare"),
        round2("avg_trip_distance").alias("avg_trip_distance"),
        CREATED_AT,
    )


def peak_hours(stg: DataFrame) -> DataFrame:
    """Hourly demand with each hour's share of all trips and its time-of-day band,
    busiest first (ties by hour)."""
    return stg.select(
        "pickup_hour",
        "total_trips",
        "avg_fare",
        "avg_trip_distance",
        share2(F.col("total_trips"), F.sum("total_trips").over(_all())).alias("pct_of_daily_trips"),
        time_period("pickup_hour").alias("time_period"),
    ).orderBy(F.desc("total_trips"), "pickup_hour")


def revenue_by_payment(stg: DataFrame) -> DataFrame:
    """Revenue and trip shares per payment label, from the rounded values shown;
    highest revenue first (ties by label)."""
    total_revenue = F.sum(F.col("total_revenue").try_cast("decimal(18,2)")).over(_all())
    return stg.select(
        "payment_type",
        "total_trips",
        "total_revenue",
        "avg_tip",
        share2(F.col("total_revenue"), total_revenue).alias("pct_of_total_revenue"),
        share2(F.col("total_trips"), F.sum("total_trips").over(_all())).alias("pct_of_total_trips"),
    ).orderBy(F.desc("total_revenue"), "payment_type")


def vendor_comparison(stg: DataFrame) -> DataFrame:
    """Vendors side by side: fare per mile of the rounded averages (NULL on a zero
    distance) and market share; most trips first (ties by name)."""
    return stg.select(
        "vendor_name",
        "total_trips",
        "avg_fare",
        "avg_distance",
        "avg_duration_minutes",
        ratio2(F.col("avg_fare"), F.col("avg_distance")).alias("fare_per_mile"),
        share2(F.col("total_trips"), F.sum("total_trips").over(_all())).alias("market_share_pct"),
    ).orderBy(F.desc("total_trips"), "vendor_name")


def weekly_trends(stg: DataFrame) -> DataFrame:
    """Daily trend: change in trips and revenue from the previous reported day
    (the nearest earlier date present; gaps are skipped)."""
    by_date = Window.orderBy("pickup_date")
    return stg.select(
        "pickup_date",
        "total_trips",
        "total_revenue",
        "avg_fare",
        "avg_trip_distance",
        (F.col("total_trips") - F.lag("total_trips").over(by_date)).alias("trips_vs_prev_day"),
        diff2(F.col("total_revenue"), F.lag("total_revenue").over(by_date)).alias("revenue_vs_prev_day"),
    ).orderBy("pickup_date")


STAGING = {
    "stg_trips_by_hour": ("trips_by_hour", stg_trips_by_hour),
    "stg_trips_by_payment": ("trips_by_payment", stg_trips_by_payment),
    "stg_vendor_summary": ("vendor_summary", stg_vendor_summary),
    "stg_daily_summary": ("daily_summary", stg_daily_summary),
}

MARTS = {
    "peak_hours": ("stg_trips_by_hour", peak_hours),
    "revenue_by_payment": ("stg_trips_by_payment", revenue_by_payment),
    "vendor_comparison": ("stg_vendor_summary", vendor_comparison),
    "weekly_trends": ("stg_daily_summary", weekly_trends),
}
