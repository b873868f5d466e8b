"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, rows of two long columns.

    `component` is the smallest node reachable. Each pass points all larger
    neighbours of a node to its smallest neighbour, then does the same for the
    smaller ones, which halves distances without ever gathering a neighbourhood in
    one place: neighbourhoods are reduced to their minimum before they are shuffled.
    The table of links never grows, and passes end when it no longer changes.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    pairs = stored(pairs.filter("node > to").distinct(), "links")
    before = None
    while (state := _signature(pairs)) != before:
        before = state
        pairs = stored(_point_smaller(_point_larger(pairs)), "links")
    members = pairs.select("node", F.col("to").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _signature(pairs: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, which tell a changed table."""
    return tuple(
        pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    )


def _point_larger(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    smallest = pairs.groupBy("node").agg(F.min("to").alias("least"))
    # A node without a smaller neighbour is the smallest of its own neighbourhood.
    return (
        pairs.select(F.col("to").alias("node"), F.col("node").alias("larger"))
        .join(smallest, "node", "left")
        .select(F.col("larger").alias("node"), F.coalesce("least", "node").alias("to"))
        .distinct()
    )


def _point_smaller(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("to").alias("least"))
    moved = pairs.join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(smallest.select("node", "least")).filter("node > to").distinct()
