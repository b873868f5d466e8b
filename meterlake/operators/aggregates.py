"""Aggregates over silver trips.

Each is a single `groupBy` on a low-cardinality key (hour, label, date, zone,
file), so Spark runs a partial aggregation in every scan task and shuffles only
per-group state; a hot key (one pickup zone holds about a tenth of all trips)
collapses to one partial row per task before the shuffle and never lands on one
reducer as raw rows. Only the aggregate functions that merge partially are used
(count, exact decimal sums, HyperLogLog++, quantile sketches).

Counts include every row, repeats included; sums and means skip NULLs and use the
exact decimal helpers of `meterlake.functions.exact`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import month_of_file
from meterlake.functions.exact import avg2, cents, half_up_div, share2, sum2
from meterlake.functions.labels import payment_label, time_period, vendor_name
from meterlake.schemas import SOURCE_FILE


def _trips():
    return F.count(F.lit(1)).alias("total_trips")


def trips_by_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_hour").agg(
        _trips(),
        avg2("fare_amount").alias("avg_fare"),
        avg2("trip_distance").alias("avg_trip_distance"),
    )


def trips_by_payment(silver: DataFrame) -> DataFrame:
    return silver.groupBy("payment_type").agg(
        _trips(),
        sum2("total_amount").alias("total_revenue"),
        avg2("tip_amount").alias("avg_tip"),
    )


def vendor_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("vendor_name").agg(
        _trips(),
        avg2("fare_amount").alias("avg_fare"),
        avg2("trip_distance").alias("avg_distance"),
        avg2("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        _trips(),
        sum2("total_amount").alias("total_revenue"),
        avg2("fare_amount").alias("avg_fare"),
        avg2("trip_distance").alias("avg_trip_distance"),
    )


GOLD_BUILDERS = {
    "trips_by_hour": trips_by_hour,
    "trips_by_payment": trips_by_payment,
    "vendor_summary": vendor_summary,
    "daily_summary": daily_summary,
}

GOLD_KEYS = {
    "trips_by_hour": "pickup_hour",
    "trips_by_payment": "payment_type",
    "vendor_summary": "vendor_name",
    "daily_summary": "pickup_date",
}


def _with_share_of_all(df: DataFrame, name: str) -> DataFrame:
    # The frame is already aggregated to one row per group (bounded by the key's
    # cardinality), so an unpartitioned window total is cheap here.
    return df.withColumn(name, share2(F.col("total_trips"), F.sum("total_trips").over(Window.partitionBy())))


def trips_by_time_period(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and share of all trips per named time-of-day band."""
    agg = silver.groupBy(time_period("pickup_hour").alias("time_period")).agg(
        _trips(), avg2("fare_amount").alias("avg_fare")
    )
    return _with_share_of_all(agg, "pct_of_trips")


def trips_by_weekday_hour(silver: DataFrame) -> DataFrame:
    """Demand grid: trips and mean fare per (weekday, hour) pair with trips."""
    return silver.groupBy("pickup_day_of_week", "pickup_hour").agg(
        _trips(), avg2("fare_amount").alias("avg_fare")
    )


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Per loaded monthly file: trips, revenue, mean fare and mean distance."""
    return (
        silver.groupBy(SOURCE_FILE)
        .agg(
            _trips(),
            sum2("total_amount").alias("total_revenue"),
            avg2("fare_amount").alias("avg_fare"),
            avg2("trip_distance").alias("avg_trip_distance"),
        )
        .select(
            month_of_file(SOURCE_FILE).alias("month"),
            "total_trips",
            "total_revenue",
            "avg_fare",
            "avg_trip_distance",
        )
    )


def trips_by_pickup_zone(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and distance, and share of all trips per pickup zone.

    The hot zone is handled by the partial aggregation: each task emits at most
    one row per zone, so the shuffle carries zones x tasks rows, not trips.
    """
    agg = silver.groupBy("pickup_location_id").agg(
        _trips(),
        sum2("total_amount").alias("total_revenue"),
        avg2("fare_amount").alias("avg_fare"),
        avg2("trip_distance").alias("avg_trip_distance"),
    )
    return _with_share_of_all(agg, "pct_of_trips")


def approx_fare_quantiles_by_hour(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile fare per hour from a mergeable quantile sketch.

    The returned values are actual fares whose rank is within n / accuracy of the
    target rank; the sketch merges partially, so no hour's fares are gathered in
    one task.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        silver.groupBy("pickup_hour")
        .agg(_trips(), q.alias("_q"))
        .select(
            "pickup_hour",
            "total_trips",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p90"),
        )
    )


def approx_distinct_zones_by_day(silver: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct pickup and dropoff zones per pickup date, never above the
    trip count. The sketches hold 2 ** `lg_k` registers and count small sets exactly."""

    def zones(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(lg_k))), F.lit(0))

    return (
        silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            _trips(),
            zones("pickup_location_id").alias("_pu"),
            zones("dropoff_location_id").alias("_do"),
        )
        .select(
            "pickup_date",
            "total_trips",
            F.least(F.col("_pu"), F.col("total_trips")).alias("pickup_zones"),
            F.least(F.col("_do"), F.col("total_trips")).alias("dropoff_zones"),
        )
    )


def fare_outliers(silver: DataFrame) -> DataFrame:
    """Trips whose fare per mile lies outside the 1st to 99th percentile of their pickup hour.

    Ranks come from running counts over the distinct values of each hour, in cents, so no
    task sorts an hour's trips.
    """
    fare, distance = (F.round(F.col(c) * 100).cast("long") for c in ("fare_amount", "trip_distance"))
    # Both have two decimals: halves are rounded up in whole numbers.
    cents = F.call_function("div", 200 * fare + distance, 2 * distance)
    trips = silver.withColumn("cents", cents)
    values = trips.groupBy("pickup_hour", "cents").agg(F.count("*").alias("n"))
    hour = Window.partitionBy("pickup_hour")
    ranked = values.withColumn("rank", F.sum("n").over(hour.orderBy("cents"))).withColumn("all", F.sum("n").over(hour))
    bands = ranked.groupBy("pickup_hour").agg(
        F.min(F.when(F.col("rank") * 100 >= F.col("all"), F.col("cents"))).alias("low"),
        F.min(F.when(F.col("rank") * 100 >= F.col("all") * 99, F.col("cents"))).alias("high"),
    )
    outside = trips.join(F.broadcast(bands), "pickup_hour").where("cents < low or cents > high")  # 24 bands
    return outside.select(
        "_source_file",
        "pickup_datetime",
        "pickup_hour",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "fare_amount",
        (F.col("cents") / 100).alias("fare_per_mile"),
        (F.col("low") / 100).alias("band_low"),
        (F.col("high") / 100).alias("band_high"),
    )


def decoded_labels(valid: DataFrame) -> DataFrame:
    """Valid trips per raw (vendor, payment) code pair with the labels they decode to."""
    return (
        valid.groupBy(F.col("VendorID").alias("vendor_code"), F.col("payment_type").alias("payment_code"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "vendor_code",
            "payment_code",
            vendor_name("vendor_code").alias("vendor_name"),
            payment_label("payment_code").alias("payment_label"),
            "trips",
        )
    )


def trips_by_route(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per (pickup zone, dropoff zone)
    route. Routes out of the hot pickup zone are many distinct keys, so the
    partial aggregation spreads them over reducers by the full route key."""
    return silver.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(),
        sum2("total_amount").alias("total_revenue"),
        avg2("fare_amount").alias("avg_fare"),
        avg2("trip_distance").alias("avg_trip_distance"),
    )


def daily_vendor_share(silver: DataFrame) -> DataFrame:
    """Per pickup date and vendor label: trips and the vendor's share of that
    day's trips. The window is partitioned by date, so each day is totalled on
    its own and no task ever holds more than one day's few vendor rows."""
    per_day = silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "vendor_name").agg(_trips())
    day_total = F.sum("total_trips").over(Window.partitionBy("pickup_date"))
    return per_day.withColumn("share_of_day_pct", share2(F.col("total_trips"), day_total))


def revenue_with_subtotals(silver: DataFrame) -> DataFrame:
    """Trips, revenue and means per month, vendor and payment label, with every subtotal.

    `grouped_by` names the columns that a row is about, comma-joined; the others are NULL
    and the grand total's is empty. Trips are read and grouped once. The eight groupings
    then add up whole cents and counts of those few groups, so means stay exact.
    """
    keys = ["month", "vendor_name", "payment_type"]
    amounts = {"revenue": "total_amount", "fare": "fare_amount", "tip": "tip_amount"}
    groups = silver.groupBy(SOURCE_FILE, "vendor_name", "payment_type").agg(
        _trips(),
        *[F.sum(cents(column)).alias(name) for name, column in amounts.items()],
        *[F.count(cents(column)).alias(f"n_{name}") for name, column in amounts.items()],
    )

    def mean(name: str):
        return (half_up_div(F.sum(name), F.sum(f"n_{name}")) / 100).cast("double")

    return (
        groups.withColumn("month", month_of_file(SOURCE_FILE))
        .cube(*keys)
        .agg(
            F.concat_ws(",", *[F.when(F.grouping(key) == 0, F.lit(key)) for key in keys]).alias("grouped_by"),
            F.sum("total_trips").alias("total_trips"),
            (F.sum("revenue") / 100).cast("double").alias("total_revenue"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
        )
        .select("grouped_by", *keys, "total_trips", "total_revenue", "avg_fare", "avg_tip")
    )


def busiest_routes_by_hour(silver: DataFrame, k: int = 10, tracked: int = 8192) -> DataFrame:
    """The `k` most frequent routes of each pickup hour, from a mergeable sketch.

    A task's memory for an hour is bounded by `tracked`, however many routes there are. While
    an hour has at most so many routes, counts are exact; beyond it they are off by at most
    3.5 / `tracked` of the hour's trips. Trips without a zone don't count. Equal counts rank
    by zone; if they stand at the last place, any of these routes may take it.
    """
    route = F.shiftleft(F.col("pickup_location_id").cast("long"), 32) + F.col("dropoff_location_id")
    found = (
        silver.where(route.isNotNull())
        .groupBy("pickup_hour")
        .agg(F.call_function("approx_top_k", route, F.lit(k), F.lit(tracked)).alias("routes"))
    )
    ordered = F.array_sort(
        F.transform("routes", lambda r: F.struct((-r["count"]).alias("count"), r["item"].alias("item")))
    )
    dropoff = F.shiftright(F.shiftleft("route.item", 32), 32)
    return found.select("pickup_hour", F.posexplode(ordered).alias("place", "route")).select(
        "pickup_hour",
        (F.col("place") + 1).alias("rank"),
        F.shiftright(F.col("route.item") - dropoff, 32).cast("int").alias("pickup_location_id"),
        dropoff.cast("int").alias("dropoff_location_id"),
        (-F.col("route.count")).alias("trips"),
    )
