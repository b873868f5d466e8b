"""Where cabs end up when they keep taking the trips that were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.sources.warehouse import stored

# Chance that a cab's next move is a trip as observed; else it turns up in any zone.
FOLLOWS_TRIPS = 0.85
TOLERANCE = 1e-9
_MOVES_PER_PASS = 4


def zone_cab_shares(silver: DataFrame, follows: float = FOLLOWS_TRIPS, tolerance: float = TOLERANCE) -> DataFrame:
    """Pickups, drop-offs and the long-run share of cabs of every zone.

    A cab leaves a zone by one of its trips with chance `follows`, and moves to any zone otherwise
    or if the zone has no pickups. Repeating such moves leads to one distribution, whatever the start.

    Trips are read once and reduced to one row per pair of zones. Each pass then moves the shares a
    few times and stores them. The distance to the result shrinks by `follows` with every move at least,
    so the change of a pass bounds what is left. Passes end when no share can be off by more than
    `tolerance` of itself. Trips that lack a zone don't count; no trips give no rows.
    """
    pair = [F.col("pickup_location_id").alias("origin"), F.col("dropoff_location_id").alias("zone_id")]
    trips = stored(silver.select(*pair).dropna().groupBy("origin", "zone_id").agg(F.count("*").alias("trips")), "zone-trips")
    starts = trips.select(F.col("origin").alias("zone_id"), F.col("trips").alias("pickups"), F.lit(0).alias("dropoffs"))
    ends = starts.union(trips.select("zone_id", F.lit(0), "trips")).groupBy("zone_id")
    zones = stored(ends.agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")), "zones")
    count = zones.count()
    if not count:
        return zones.withColumn("cab_share", F.lit(None).cast("double"))

    left = zones.select(F.col("zone_id").alias("origin"), "pickups")
    chances = trips.join(left, "origin").select("origin", "zone_id", (follows * F.col("trips") / F.col("pickups")).alias("chance"))
    # Every zone stays in the result of a move, also one that no trip leads to.
    itself = zones.select(F.col("zone_id").alias("origin"), "zone_id", F.lit(0.0).alias("chance"))
    moves = stored(chances.union(itself), "zone-moves")

    def moved(shares: DataFrame) -> DataFrame:
        arrived = moves.join(shares.withColumnRenamed("zone_id", "origin"), "origin").groupBy("zone_id")
        arrived = arrived.agg(F.sum(F.col("chance") * F.col("cab_share")).alias("arrived"))
        others = (1 - F.sum("arrived").over(Window.partitionBy())) / count
        return arrived.select("zone_id", (F.col("arrived") + others).alias("cab_share"))

    shrinks = follows**_MOVES_PER_PASS
    # A share is (1 - follows) / count at least. Doubles can't settle below the last figure.
    enough = max(tolerance * (1 - follows) / count * (1 - shrinks) / shrinks, 1e-14)
    shares, change = zones.select("zone_id", F.lit(1 / count).alias("cab_share")), 1.0
    while change > enough:
        later = shares
        for _ in range(_MOVES_PER_PASS):
            later = moved(later)
        later = stored(later, "cab-shares")
        gap = F.abs(F.col("cab_share") - F.col("before"))
        change = later.join(shares.withColumnRenamed("cab_share", "before"), "zone_id").agg(F.sum(gap)).first()[0]
        shares = later
    return zones.join(shares, "zone_id")
