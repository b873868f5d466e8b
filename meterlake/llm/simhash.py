"""SimHash near-duplicates, found with BK-trees.

A text's fingerprint is the bitwise majority over the hashes of its word shingles.
Fingerprints within `radius` bits are linked. Of `radius + 1` blocks of bits, two
linked fingerprints agree on one at least, so fingerprints are dealt out by block
value and each of these buckets is searched with BK-trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.tables import map_rows, stored, utf8

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
# Fingerprints in one tree; larger buckets are searched as several trees.
TREE_SIZE = 4096
# Trees whose members visit another tree in one task; more of them visit a copy of it elsewhere.
VISITING_TREES = 16
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, A-Z lower-cased; 0 for a text without words.

    Repeated shingles count each time. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, count, _CHUNK):
        size = min(_CHUNK, count - start)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(size)), np.dtype("<u8"), size
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


class BkTree:
    """Numbers under the Hamming distance: each child hangs on its distance to the parent."""

    def __init__(self, values: list[int]):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        for new in range(1, len(values)):
            node = 0
            while True:
                distance = (values[new] ^ values[node]).bit_count()
                child = self.children[node].setdefault(distance, new)
                if child == new:
                    break
                node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all values at most `radius` bits away."""
        waiting = [0] if self.values else []
        while waiting:
            node = waiting.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            if edges:
                for edge in range(distance - radius, distance + radius + 1):
                    if edge in edges:
                        waiting.append(edges[edge])


def _bucket_links(members: list[int], visitors: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """A spanning set of the links among tree members and from visitors to them."""
    tree = BkTree(members)
    everyone = members + visitors
    parent = list(range(len(everyone)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(everyone):
        for hit in tree.within(value, radius):
            a, b = root(i), root(hit)
            if a != b:
                parent[a] = b
                yield value, members[hit]


def _search_buckets(radius: int):
    """Search sorted (block, value, tree, part, visits, fp) rows, one part of a tree's visitors at a time."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, visitors, found = None, [], [], []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        def search() -> None:
            links = _bucket_links(members, visitors, radius)
            found.extend((_signed(a), _signed(b)) for a, b in links)

        for batch in batches:
            for *bucket, visits, fp in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != key:
                    search()
                    key, members, visitors = bucket, [], []
                (visitors if visits else members).append(fp % (1 << BITS))
            yield flush()
        search()
        yield flush()

    return run


def _blocks(fp: Column, radius: int) -> Column:
    """The fingerprint cut into radius + 1 blocks of bits, as an array of numbers."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[
            F.shiftrightunsigned(fp, low).bitwiseAND(F.lit(_signed((1 << (high - low)) - 1)))
            for low, high in zip(edges, edges[1:])
        ]
    )


def tree_visits(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """The searches to do: (block, value, tree, part, visits, fp) for every member and visitor of a tree.

    Buckets beyond `tree_size` are split into several trees; every fingerprint then also
    visits the trees before its own, so no pair is missed. The visitors of a tree come in
    parts, each with a copy of the tree, so a part has about `tree_size * (VISITING_TREES + 1)`
    rows at most, however large the bucket is.
    """
    keyed = fingerprints.select("fp", F.posexplode(_blocks(F.col("fp"), radius)).alias("block", "value"))
    shared = keyed.groupBy("block", "value").count().filter("count > 1")
    trees = F.ceil(F.col("count") / tree_size)
    first, last = (F.call_function("div", n, F.lit(VISITING_TREES)) for n in (F.col("own"), F.col("trees") - 1))
    place = lambda tree, part, visits: F.struct(tree.alias("tree"), part.alias("part"), F.lit(visits).alias("visits"))
    home = F.transform(F.sequence(first, last), lambda part: place(F.col("own"), part, False))
    earlier = F.filter(F.sequence(F.lit(0).cast("long"), F.col("own")), lambda tree: tree < F.col("own"))
    return (
        keyed.join(shared, ["block", "value"])
        .withColumn("trees", trees)
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("trees")))
        .withColumn("at", F.explode(F.concat(home, F.transform(earlier, lambda tree: place(tree, first, True)))))
        .select("block", "value", "at.tree", "at.part", "at.visits", "fp")
    )


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) within `radius` bits.

    A tree and a part of its visitors yield a spanning set of their links, at most one for
    each fingerprint, not all pairs.
    """
    task = ["block", "value", "tree", "part"]
    buckets = tree_visits(fingerprints, radius, tree_size).repartition(*task).sortWithinPartitions(*task)
    return buckets.mapInArrow(_search_buckets(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """(key, fp, component_id) for every document; the smallest key names a component.

    Texts without words (null, empty, blank) share the fingerprint 0 and link like any
    other. Repeated rows are kept. A null key is never the smallest unless a component
    has no other. An empty table gives an empty result.
    """

    groups = _groups(docs, key, text, shingle_words, radius)
    return groups.select(F.col("id").alias(key), "fp", "component_id")


def _groups(docs: DataFrame, key: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """(id, fp, body, component, component_id): `body` is a hash of the text, `component` the
    smallest fingerprint of the group."""

    def build():
        return lambda id_, body, text: (id_, _signed(fingerprint(text, shingle_words)), body)

    kind = dict(docs.dtypes)[key]
    rows = docs.select(key, _body(text), utf8(F.col(text)))
    prints = stored(map_rows(rows, build, f"id {kind}, fp long, body long"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    linked = distinct.join(
        connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fp"), "fp", "left"
    ).withColumn("component", F.coalesce("component", "fp"))
    named = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("fp", "component", "component_id"), "fp")


def _body(text: str) -> Column:
    """A hash that tells texts apart; null is empty."""
    return F.xxhash64(utf8(F.col(text))).alias("body")


def hex_fingerprint(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def one_of_each(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: the one with the smallest key.

    A null key counts as the largest. Every group keeps exactly one row, also where rows of
    different groups share a key or have none, and where equal rows are repeated.
    """
    groups = _groups(docs, key, text, shingle_words, radius)
    order = F.struct(F.col("id").isNull().alias("missing"), F.col("id").alias(key), "body")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.*")
    # The documents are shuffled once for both steps.
    packed = docs.select(_plain_key(docs, key), _body(text), F.struct("*").alias("doc"))
    kept = packed.join(first.select(_plain_key(first, key), "body"), ["plain", "body"], "left_semi")
    return kept.dropDuplicates(["plain", "body"]).select("doc.*")


def _plain_key(docs: DataFrame, key: str) -> Column:
    """A key as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("null")).alias("plain")
