"""Property tests: the exact helpers agree with Python's Decimal arithmetic on
random two-decimal amounts, including negatives and ties."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions import exact

CENTS = st.integers(min_value=-5_000_000, max_value=5_000_000)


def _half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(CENTS, st.none()), min_size=1, max_size=40))
def test_sum_and_mean_match_decimal(spark, values):
    rows = [(None if v is None else v / 100,) for v in values]
    df = spark.createDataFrame(rows, "x double")
    got = df.agg(exact.sum2("x").alias("s"), exact.avg2("x").alias("a")).first()
    present = [Decimal(v) / 100 for v in values if v is not None]
    if not present:
        assert got["s"] is None and got["a"] is None
        return
    assert got["s"] == float(sum(present))
    assert got["a"] == _half_up(sum(present) / len(present))


@settings(max_examples=25, deadline=None)
@given(CENTS, CENTS, st.integers(min_value=0, max_value=10_000), st.integers(min_value=0, max_value=10_000))
def test_ratio_and_share_match_decimal(spark, a, b, part, total):
    df = spark.createDataFrame([(a / 100, b / 100, part, total)], "a double, b double, p long, t long")
    got = df.select(
        exact.ratio2(F.col("a"), F.col("b")).alias("r"),
        exact.share2(F.col("p"), F.col("t")).alias("s"),
        exact.diff2(F.col("a"), F.col("b")).alias("d"),
    ).first()
    assert got["r"] == (None if b == 0 else _half_up(Decimal(a) / Decimal(b)))
    assert got["s"] == (None if total == 0 else _half_up(Decimal(100 * part) / Decimal(total)))
    assert got["d"] == float((Decimal(a) - Decimal(b)) / 100)
