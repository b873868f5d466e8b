"""Where and when cabs are wanted: waits for the next passenger, and a forecast of pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import month_of_file, month_start, next_month_start, slot_start
from meterlake.functions.exact import half_up_div, share2
from meterlake.schemas import SOURCE_FILE

MAX_WAIT_MINUTES = 30
# Trips' worth of belief that a zone's day looks like the whole city's.
PRIOR_TRIPS = 200


def clock_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock time since 1970, without any time zone."""
    gap = (F.col(ts) if isinstance(ts, str) else ts) - F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60}
    whole = sum((F.extract(F.lit(part), gap).cast("long") * seconds for part, seconds in parts.items()), F.lit(0))
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def next_pickup_wait(silver: DataFrame, max_minutes: int = MAX_WAIT_MINUTES) -> DataFrame:
    """How often a drop-off is followed by a pickup in the same zone within `max_minutes`, and after
    what wait, for each zone and hour of the drop-off.

    Trips are first reduced to distinct moments of each zone. These are dealt by zone and a time slot as
    long as the longest wait, with every pickup in its own slot and the one before, so a drop-off
    finds its next pickup in its own slot. A task's share is bounded by the length of a slot,
    however busy a zone is.
    """
    longest = max_minutes * 60 * 1_000_000
    dropoffs = (
        silver.where("dropoff_datetime > pickup_datetime")
        .groupBy(F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"))
        .agg(F.count("*").alias("dropoffs"))
        .select("zone", clock_micros("at").alias("at"), F.hour("at").cast("long").alias("hour"), "dropoffs")
        .withColumn("slot", F.call_function("div", "at", F.lit(longest)))
    )
    pickups = (
        silver.select(F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("at"))
        .distinct()
        .select("zone", clock_micros("at").alias("at"))
    )
    slot = F.call_function("div", "at", F.lit(longest))
    nothing = [F.lit(None).cast("long").alias(name) for name in ("hour", "dropoffs")]
    events = dropoffs.unionByName(pickups.select("zone", "at", *nothing, F.explode(F.array(slot, slot - 1)).alias("slot")))
    # From late to early, pickups first: the last pickup so far is the next one in time.
    later = Window.partitionBy("zone", "slot").orderBy(F.desc("at"), F.asc_nulls_first("dropoffs"))
    pickup = F.when(F.col("dropoffs").isNull(), F.col("at"))
    wait = F.last(pickup, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)) - F.col("at")
    found = events.withColumn("wait", wait).where("dropoffs is not null")
    followed = F.when(F.col("wait") <= longest, F.col("dropoffs")).otherwise(0)
    totals = found.groupBy(F.col("zone").alias("dropoff_location_id"), F.col("hour").alias("dropoff_hour")).agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.sum(followed).alias("followed"),
        F.sum((followed * F.when(F.col("wait") <= longest, F.col("wait"))).cast("decimal(38,0)")).alias("waited"),
    )
    return totals.select(
        "dropoff_location_id",
        "dropoff_hour",
        "dropoffs",
        "followed",
        share2(F.col("followed"), F.col("dropoffs")).alias("pct_followed"),
        (half_up_div(F.col("waited") * 100, F.col("followed") * 60_000_000) / 100).cast("double").alias("avg_wait_minutes"),
    )


def zone_demand_forecast(silver: DataFrame, month: str = "2024-10", prior: int = PRIOR_TRIPS) -> DataFrame:
    """Pickups of every zone and hour of a month, forecast from the files of the months before.

    A zone's mean is scaled by how busy the whole city is at that weekday and hour, and by how the
    zone's own day differs from the city's, as far as it has trips to show it. `baseline_trips`
    is the plain mean.
    """
    trips = silver.select(
        F.col("pickup_location_id").alias("zone"),
        F.weekday("pickup_datetime").alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
        slot_start("pickup_datetime", 60).alias("hour_start"),
        month_of_file(SOURCE_FILE).alias("month"),
    )
    # One row per zone, month, weekday and hour of day; all that follows is as small.
    learned = trips.where(F.col("month") < month).groupBy("zone", "month", "weekday", "hour").count()
    days = F.sequence(F.to_date(month_start("month")), F.date_sub(F.to_date(next_month_start("month")), 1))
    calendar = learned.select("month").distinct().select(F.explode(days).alias("day"))
    calendar = calendar.groupBy(F.weekday("day").alias("weekday")).agg(F.count("*").alias("days"))
    calendar = calendar.withColumn("hours", 24 * F.sum("days").over(Window.partitionBy()))
    city = learned.groupBy("weekday", "hour").agg(F.sum("count").alias("city_trips"))
    by_hour = learned.groupBy("hour").agg(F.sum("count").alias("hour_trips"))
    own = learned.groupBy("zone", "hour").agg(F.sum("count").alias("own_trips"))
    zones = learned.groupBy("zone").agg(F.sum("count").alias("zone_trips"))
    zones = zones.withColumn("all", F.sum("zone_trips").over(Window.partitionBy()))
    start = f"timestamp_ntz'{month}-01 00:00:00'"
    hours = F.expr(f"sequence({start}, {start} + interval 1 month - interval 1 hour, interval 1 hour)")
    seen = trips.where(F.col("month") == month).groupBy("zone", "hour_start").agg(F.count("*").alias("trips"))
    rows = (
        zones.withColumn("hour_start", F.explode(hours))
        .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        .join(calendar, "weekday")
        .join(city, ["weekday", "hour"], "left")
        .join(by_hour, "hour", "left")
        .join(own, ["zone", "hour"], "left")
        .join(seen, ["zone", "hour_start"], "left")
    )
    mean = F.col("zone_trips") / F.col("hours")
    busy = F.coalesce(F.col("city_trips") * F.col("hours") / (F.col("days") * F.col("all")), F.lit(0.0))
    expected = F.col("zone_trips") * F.coalesce("hour_trips", F.lit(0)) / F.col("all")
    habit = (F.coalesce("own_trips", F.lit(0)) + prior) / (expected + prior)
    return rows.select(
        F.col("zone").alias("pickup_location_id"),
        "hour_start",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        mean.alias("baseline_trips"),
        (mean * busy * habit).alias("predicted_trips"),
    )
