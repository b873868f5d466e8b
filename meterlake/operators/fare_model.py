"""Fare estimation from trip features, scored on a held-out month.

A linear model of the metered fare on distance and duration (clipped to a sane
range so corrupt meter times do not dominate), plus terms for pickup hour,
weekday, pickup zone and dropoff zone. Training is Spark ML's distributed least squares: one pass that
aggregates the normal equations across partitions, so the trip rows never
leave the executors. The baseline predicts the median training fare for every
trip. Both errors are mean absolute errors over the held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import month_of_file
from meterlake.schemas import SOURCE_FILE

# Longer durations, mostly meters left running, count as this many minutes.
MAX_MINUTES = 240.0
CATEGORIES = ["hour", "weekday", "pickup_zone", "dropoff_zone"]


def _prepared(silver: DataFrame) -> DataFrame:
    minutes = F.least(F.greatest(F.col("trip_duration_minutes"), F.lit(0.0)), F.lit(MAX_MINUTES))
    return silver.select(
        month_of_file(SOURCE_FILE).alias("_month"),
        F.col("fare_amount").alias("label"),
        F.col("trip_distance").alias("distance"),
        minutes.alias("minutes"),
        F.coalesce(F.col("pickup_hour"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(F.col("pickup_day_of_week"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("pickup_location_id"), F.lit(0)).cast("double").alias("pickup_zone"),
        F.coalesce(F.col("dropoff_location_id"), F.lit(0)).cast("double").alias("dropoff_zone"),
    )


def fare_estimate_model(silver: DataFrame, test_month: str = "2024-10") -> DataFrame:
    """Train on months before `test_month`, score on `test_month`; one row with
    train_rows, test_rows, mae and baseline_mae."""
    data = _prepared(silver)
    train = data.where(F.col("_month") < test_month)
    test = data.where(F.col("_month") == test_month)
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=CATEGORIES, outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["distance", "minutes", *[f"{c}_vec" for c in CATEGORIES]], outputCol="features"
            ),
            # A little shrinkage keeps zones that rarely occur from taking wild values.
            LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-3),
        ]
    )
    model = pipeline.fit(train)
    # The baseline is one number: the median training fare from a quantile sketch.
    median_fare, train_rows = train.agg(F.percentile_approx("label", 0.5, 10_000), F.count("*")).first()
    predictions = model.transform(test)
    errors = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(median_fare) - F.col("label"))).alias("baseline_mae"),
    )
    return errors.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("test_rows").cast("long"),
        "mae",
        "baseline_mae",
    )
