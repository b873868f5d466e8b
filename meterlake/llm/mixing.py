"""Mixing sources to target weights by repeating and thinning documents.

Every source gets a share of the corpus' words by weight. A source smaller than
its share is repeated, a larger one is thinned, and no source is repeated more
than `max_rate` times: what it leaves over goes to the other sources by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored, word_count
from meterlake.operators.joins import join_lookup

WEIGHTS = (5, 2, 1)
MAX_RATE = 3
SEED = 20_240_501


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE
) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    `weights` repeat over the sources in code-point order, null last. Sources that
    reach `max_rate` form a prefix when sorted by size per weight, so the level at
    which the others settle follows from running sums. The windows run over one row
    per source, never over documents.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    level = (
        F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
        .withColumn("level", level)
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everyone))
        .withColumn(
            "target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight"))
        )
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") == 0, 0.0)
            .when(F.col("capped"), float(max_rate))
            .otherwise(F.col("target") / F.col("source_size"))
            .alias("rate"),
        )
    )


def _chance(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_rate: float = MAX_RATE,
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """(doc, size, source_size, target, rate, copies) for every document.

    `doc` holds the input row as a struct, so its column names can't clash with the
    added ones. A document is taken floor(rate) times, plus once more with the
    probability of the remaining fraction, drawn from a hash of its key: reruns and
    retried tasks agree. Repeated keys draw alike, null keys count as one key, a
    null text has size 0, null sources form a source of their own, and a source
    without any word is not taken. An empty table gives an empty result.
    """
    sized = docs.select(
        F.struct("*").alias("doc"), word_count(F.col(text)).alias("size"), F.col(source).alias("source")
    )
    targets = stored(source_targets(sized.select("source", "size"), weights, max_rate), "source-targets")
    matched = join_lookup(
        sized.withColumn("source", _group(F.col("source"))),
        targets.withColumn("source", _group(F.col("source"))),
        "source",
        "left",
    )
    extra = _chance(F.col(f"doc.{key}"), seed) < F.col("rate") - F.floor("rate")
    return matched.select(
        "doc",
        "size",
        "source_size",
        "target",
        "rate",
        (F.floor("rate") + extra.cast("long")).alias("copies"),
    )


def _group(source: Column) -> Column:
    """A join key under which null equals null."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every document's row as often as the mix takes it."""
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
