"""Session settings sized for the data.

The jobs rely on Adaptive Query Execution: it coalesces small shuffle
partitions after the per-key partial aggregates, splits skewed join partitions,
and turns a join into a broadcast at runtime when a side proves small. The
scan split size is a few hundred MB. Aggregates shuffle far less than they read, so
the initial shuffle partition count follows the input only up to a few rounds of all
cores; beyond that, every map task would write mostly empty index entries.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024
# Shuffle partitions for each core at most.
MAX_ROUNDS = 4


def recommended_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings for a job reading about `input_bytes` on `cores` cores."""
    partitions = min(max(cores * 2, math.ceil(input_bytes / TARGET_PARTITION_BYTES)), cores * MAX_ROUNDS)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
