"""Near-duplicate vectors through a pivot-permutation index.

A sample of vectors serves as pivots; it grows with the root of their number, and so do the
lists, which keeps both searches in balance at every size. Every vector is described by its nearest
pivots in order, and inverted lists hold the vectors of each pivot. Two vectors that share
enough pivots are candidates, and their exact cosine decides whether they are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.tables import stored

MIN_COSINE = 0.95
# Nearest pivots that describe a vector, and how many of them candidates share.
NEAREST = 8
MIN_SHARED = 2
# Pivots for each root of the number of vectors.
PIVOTS_PER_ROOT = 4
# Pivots at least this close to another are left out, so that near copies agree on their nearest ones.
PIVOT_COSINE = 0.9
# Vectors of a list that are compared in one block; longer lists are split.
BLOCK = 2048
# Blocks whose vectors visit another block together.
VISITING_BLOCKS = 8
_ROWS = 256


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, scaled by powers of two so that no square overflows or vanishes."""
    vectors = _matrix(lists).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray, closest: float = PIVOT_COSINE) -> np.ndarray:
    """The sampled unit vectors in order, without those too close to one that was kept."""
    kept, n = np.empty_like(sample), 0
    for start in range(0, len(sample), _ROWS):
        some = sample[start : start + _ROWS]
        some = some[(some @ kept[:n].T).max(1, initial=-1) < closest]
        close = some @ some.T >= closest
        chosen: list[int] = []
        for i in range(len(some)):
            if not close[i, chosen].any():
                chosen.append(i)
        kept[n : n + len(chosen)] = some[chosen]
        n += len(chosen)
    return kept[:n]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """Each vector's nearest pivots by cosine, the closest first."""
    nearest = min(nearest, len(pivots))
    units = _unit(vectors).astype(pivots.dtype)
    found = np.empty((len(units), nearest), np.int32)
    for start in range(0, len(units), _ROWS):
        likeness = units[start : start + _ROWS] @ pivots.T
        some = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
        order = np.argsort(-np.take_along_axis(likeness, some, 1), axis=1, kind="stable")
        found[start : start + _ROWS] = np.take_along_axis(some, order, 1)
    return found


def _links(
    pivot: int, vectors: np.ndarray, near: np.ndarray, members: int, home: bool, min_cosine: float, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of one block: its first `members` rows against the visitors after them, each pair once.

    At `home` the members are also compared with each other. A pair that shares several
    pivots stands in several lists; only the list of its smallest shared pivot reports it.
    """
    units, found = _unit(vectors), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0 if home else members, len(vectors), _ROWS):
        likeness = units[start : start + _ROWS] @ units[:members].T
        i, j = np.nonzero(likeness >= min_cosine - 1e-9)
        likeness = likeness[i, j]
        i += start
        once = i > j
        i, j, likeness = i[once], j[once], likeness[once]
        # Rounding differs between blocks, so pairs at the edge are computed in one fixed way.
        edge = np.flatnonzero(likeness < min_cosine + 1e-9)
        a, b = vectors[i[edge]], vectors[j[edge]]
        likeness[edge] = np.einsum("nd,nd->n", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        common = (near[i][:, :, None] == near[j][:, None, :]).any(2)
        smallest = np.where(common, near[i], np.iinfo(near.dtype).max).min(1, initial=np.iinfo(near.dtype).max)
        # Vectors with fewer pivots than `min_shared` share all they have.
        good = (likeness >= min_cosine) & (common.sum(1) >= min(min_shared, near.shape[1])) & (smallest == pivot)
        found.append((i[good], j[good]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links lead to."""
    labels = np.arange(n)
    while True:
        smaller = labels.copy()
        np.minimum.at(smaller, i, labels[j])
        np.minimum.at(smaller, j, labels[i])
        smaller = smaller[smaller]
        if (smaller == labels).all():
            return labels
        labels = smaller


def _compare_block(min_cosine: float, min_shared: int):
    """Link counts and one spanning link for every vector of a block that has a link."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("visits", "ascending"), ("id", "ascending")])
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        vectors, near = _vectors(table.column("vector")), _matrix(table.column("near"))
        members = len(ids) - sum(table.column("visits").to_pylist())
        pivot = table.column("pivot")[0].as_py()
        home = table.column("home")[0].as_py()
        i, j = _links(pivot, vectors, near, members, home, min_cosine, min_shared)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = _smallest_reachable(len(ids), i, j)
        linked = links > 0
        columns = {"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    return run


def _describe(pivots: dict[int, tuple[int, np.ndarray]], nearest: int):
    """Add the nearest pivots to rows of (id, copies, vector).

    `pivots` has those of every vector length, with the number of the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths):
                first, own = pivots[int(length)]
                some = batch.filter(pa.array(lengths == length))
                near = first + nearest_pivots(_vectors(some.column(2)), own, nearest)
                yield some.append_column("near", pa.array(near.tolist(), pa.list_(pa.int32())))

    return run


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    nearest: int = NEAREST,
    min_shared: int = MIN_SHARED,
    block: int = BLOCK,
) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding).

    `n_links` counts the other vectors found with a cosine of `min_cosine` or more, equal
    ones included; the smallest vec_id reachable by links names a component. Equal vectors
    are compared once. Vectors that are null, empty, zero or hold null or non-finite
    numbers have no links; vectors of different lengths have none with each other.
    A null vec_id has no links either. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding")
    comparable = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    usable = rows.filter(comparable)
    distinct = stored(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("embedding")).count().collect()}  # by vector length
    if not sizes:
        return _alone(rows)
    pivots, first = {}, 0
    for size, number in sorted(sizes.items()):
        wanted = PIVOTS_PER_ROOT * math.isqrt(number) + nearest
        same = distinct.filter(F.size("embedding") == size)
        sample = same.orderBy(F.xxhash64("embedding"), "id").limit(wanted).select("embedding").toArrow()
        pivots[size] = first, spread_pivots(_unit(_vectors(sample.column(0))).astype(np.float32))
        first += len(pivots[size][1])
    kind = dict(rows.dtypes)["embedding"]
    described = distinct.select("id", "copies", F.col("embedding").alias("vector")).mapInArrow(
        _describe(pivots, nearest), f"id long, copies long, vector {kind}, near array<int>"
    )
    listed = stored(described, "described-vectors").withColumn("pivot", F.explode("near"))
    lengths = listed.groupBy("pivot").agg(F.count("*").alias("length"))  # at most one row for each pivot
    # A vector is a member of its own block and visits those before it. Visitors come in parts,
    # and the members meet each part in a task of its own.
    count = F.ceil(F.col("length") / block)
    own = F.pmod(F.xxhash64("id"), count)
    part = F.floor(F.col("own") / VISITING_BLOCKS)
    last_part = F.floor((F.col("count") - 1) / VISITING_BLOCKS)
    visited = F.filter(F.sequence(F.lit(0).cast("long"), F.col("own")), lambda b: b < F.col("own"))
    places = F.concat(
        F.transform(visited, lambda b: F.struct(b.alias("block"), part.alias("part"), F.lit(True).alias("visits"))),
        F.transform(
            F.sequence(part, last_part),
            lambda p: F.struct(F.col("own").alias("block"), p.alias("part"), F.lit(False).alias("visits")),
        ),
    )
    blocks = (
        listed.join(F.broadcast(lengths), "pivot")
        .withColumn("count", count)
        .withColumn("own", own)
        .withColumn("place", F.explode(places))
        .select("pivot", "place.*", "id", "copies", "vector", "near")
        .withColumn("home", F.col("part") == F.floor(F.col("block") / VISITING_BLOCKS))
    )
    found = stored(
        blocks.groupBy("pivot", "block", "part").applyInArrow(
            _compare_block(min_cosine, min_shared), "id long, links long, root long"
        ),
        "vector-links",
    )
    groups = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    linked = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("embedding").alias("same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    known = usable.join(linked, F.col("embedding") == F.col("same")).select("vec_id", "n_links", "component_id")
    return known.union(_alone(rows.filter(~comparable)))


def _alone(rows: DataFrame) -> DataFrame:
    """Rows of vectors without links."""
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
