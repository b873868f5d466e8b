"""Approximate reports checked against brute force, and the fare model against
its baseline on a held-out month."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meterlake.operators.aggregates import busiest_routes_by_hour
from meterlake.plans import jobs


def test_fare_quantiles_are_within_rank_bound(spark, small):
    silver = jobs.silver_trips(spark, small).select("pickup_hour", "fare_amount").toPandas()
    got = jobs.approx_fare_quantiles_by_hour(spark, small).toPandas().set_index("pickup_hour")
    for hour, fares in silver.groupby("pickup_hour")["fare_amount"]:
        ordered = sorted(fares)
        n = len(ordered)
        row = got.loc[hour]
        assert row["total_trips"] == n
        assert row["fare_p50"] <= row["fare_p90"]
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[col]]
            assert ranks, f"{col} is not an actual fare of hour {hour}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_zone_estimates_are_within_five_percent(spark, small):
    silver = jobs.silver_trips(spark, small)
    exact = silver.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count_distinct("pickup_location_id").alias("pu"), F.count_distinct("dropoff_location_id").alias("do")
    )
    got = jobs.approx_distinct_zones_by_day(spark, small).join(exact, "pickup_date")
    for r in got.collect():
        assert abs(r["pickup_zones"] - r["pu"]) <= 0.05 * r["pu"]
        assert abs(r["dropoff_zones"] - r["do"]) <= 0.05 * r["do"]
        assert r["pickup_zones"] <= r["total_trips"] and r["dropoff_zones"] <= r["total_trips"]


def test_busiest_routes_are_exact_while_all_fit(spark, small):
    route = ["pickup_hour", "pickup_location_id", "dropoff_location_id"]
    exact = {tuple(r)[:3]: r[3] for r in jobs.silver_trips(spark, small).groupBy(*route).count().collect()}
    hours: dict = {}
    for r in jobs.busiest_routes_by_hour(spark, small).orderBy("pickup_hour", "rank").collect():
        assert exact[r.pickup_hour, r.pickup_location_id, r.dropoff_location_id] == r.trips
        hours.setdefault(r.pickup_hour, []).append((r.rank, r.trips))
    assert set(hours) == {hour for hour, *_ in exact}
    for hour, found in hours.items():
        most = sorted((n for (h, *_), n in exact.items() if h == hour), reverse=True)[:10]
        assert found == list(enumerate(most, 1))


def test_busiest_routes_keep_their_error_bound(spark):
    # Made up: three busy routes among 20,000 that occur once, and trips without a zone.
    rare = spark.range(20_000).selectExpr("id % 200 + 10", "id div 200 + 10")
    busy = spark.range(6_000).selectExpr("CASE WHEN id < 3000 THEN 1 WHEN id < 5000 THEN 2 ELSE 3 END", "7")
    odd = spark.range(9_000).selectExpr("CAST(NULL AS BIGINT)", "7")
    trips = rare.union(busy).union(odd).toDF("pickup_location_id", "dropoff_location_id").repartition(5)
    trips = trips.withColumn("pickup_hour", F.lit(8))
    found = busiest_routes_by_hour(trips, k=3, tracked=512).orderBy("rank").collect()
    assert [(r.pickup_location_id, r.dropoff_location_id) for r in found] == [(1, 7), (2, 7), (3, 7)]
    assert all(abs(r.trips - n) <= 3.5 / 512 * 26_000 for r, n in zip(found, (3000, 2000, 1000)))
    assert busiest_routes_by_hour(trips.limit(0)).count() == 0


def test_fare_model_halves_the_baseline_error(spark, small):
    row = jobs.fare_estimate_model(spark, small).first()
    silver = jobs.silver_trips(spark, small)
    assert row["test_rows"] == silver.where(F.col("_source_file").contains("2024-10")).count()
    assert row["train_rows"] + row["test_rows"] <= silver.count()
    assert row["mae"] <= 0.5 * row["baseline_mae"]
