"""A Merkle tree over a table, whose root and proofs show any change to a row.

Rows fall into groups, each with a tree of its own; the groups' roots form one more tree. A
node is the SHA-256 digest, in hex, of up to FANOUT digests below it, joined as text.

No row is sorted to find its place. The ids of a group are kept as bitmaps of 32,768 ids each,
merged from partial bitmaps, with a directory of the ids before each one. The place of a row is
that number plus the bits below its own. Rows then go by place to blocks of FANOUT ** LEVELS
slots, and a block works out several levels of the tree at once, so even a very large group
needs few passes and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

FANOUT = 3
LEVELS = 7
_BITS = 15  # ids in one bitmap, as a power of two: the size that Spark's bitmap functions have
_NODE = "_"  # where a node stands among its siblings in a proof


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row in hex. Each value is preceded by its length in UTF-8 bytes, so no two
    rows look alike; null is `-`."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def merge_repeated(rows: DataFrame, digests: Sequence[str]) -> DataFrame:
    """One row for each (part, id), with the number of `rows` it stands for.

    Ids should be unique. Where several rows share one, null included, their digests are summed
    and hashed, so that a change to any of them still shows, whatever their order.
    """

    def merged(name: str) -> Column:
        parts = [F.conv(F.substring(name, at, 16), 16, 10).cast("decimal(38,0)") for at in (1, 17, 33, 49)]
        sums = F.concat_ws(",", *[F.sum(part).cast("string") for part in parts])
        return F.when(F.count("*") == 1, F.min(name)).otherwise(F.sha2(sums, 256)).alias(name)

    return rows.groupBy("part", "id").agg(F.count("*").alias("rows"), *[merged(name) for name in digests])


def _places(leaves: DataFrame) -> DataFrame:
    """Add `place`, the number of smaller ids in the same part, and `size`, the part's number of ids."""
    smallest = F.lit(-(1 << 63))
    number = F.coalesce("id", smallest)
    keyed = leaves.withColumns(
        {"bucket": F.shiftright(number, _BITS), "bit": number.bitwiseAND(F.lit((1 << _BITS) - 1))}
    )
    bitmaps = stored(keyed.groupBy("part", "bucket").agg(F.bitmap_construct_agg("bit").alias("ids")), "id-bitmaps")
    before = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = bitmaps.select("part", "bucket", F.bitmap_count("ids").alias("n"))
    directory = counts.select("part", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    sizes = counts.groupBy("part").agg(F.sum("n").alias("size"))
    # Whole bytes before the bit, then the lower bits of its own byte.
    byte = F.shiftright("bit", 3).cast("int")
    own = F.conv(F.hex(F.substring("ids", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = own.bitwiseAND(F.expr("shiftleft(1, cast(bit & 7 as int)) - 1"))
    rank = F.bitmap_count(F.substring("ids", F.lit(1), byte)) + F.bit_count(lower)
    index = bitmaps.join(directory, ["part", "bucket"]).join(sizes, "part")
    return (
        keyed.join(index, ["part", "bucket"])
        .withColumn("place", F.col("before") + rank)
        .drop("bucket", "bit", "ids", "before")
    )


def _levels(size: int, fanout: int, most: int) -> int:
    """Levels until `size` nodes have become one, or `most`."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // fanout), levels + 1
    return levels


def _block(rows: pa.Table, fanout: int, most: int) -> tuple[list[int], list[list[str]]]:
    """The slots of a block's rows, and its digests level by level up to the top."""
    slots = [place % fanout**most for place in rows.column("place").to_pylist()]
    digests = [""] * len(slots)
    for slot, digest in zip(slots, rows.column("digest").to_pylist()):
        digests[slot] = digest
    levels = [digests]
    for _ in range(_levels(rows.column("size")[0].as_py(), fanout, most)):
        below = levels[-1]
        runs = ["".join(below[i : i + fanout]) for i in range(0, len(below), fanout)]
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return slots, levels


def _tops(fanout: int, most: int):
    """A block's top digest, which is one node of the next pass."""

    def run(rows: pa.Table) -> pa.Table:
        _, levels = _block(rows, fanout, most)
        size, place = rows.column("size")[0].as_py(), rows.column("place")[0].as_py()
        return pa.table(dict(
            part=rows.column("part")[:1],
            place=pa.array([place // fanout**most], pa.int64()),
            size=pa.array([-(-size // fanout**most)], pa.int64()),
            digest=pa.array(levels[-1], pa.string()),
        ))

    return run


def _with_siblings(fanout: int, most: int):
    """Every node of a block with the runs it lies in, followed by those above the block."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        slots, levels = _block(rows, fanout, most)
        rest = above.column("proof")[0].as_py()
        proofs = []
        for slot in slots:
            proof = []
            for level in levels[:-1]:
                first = slot - slot % fanout
                proof.append("".join(level[first:slot]) + _NODE + "".join(level[slot + 1 : first + fanout]))
                slot //= fanout
            proofs.append(proof + rest)
        return pa.table(dict(
            part=rows.column("part"),
            place=rows.column("place"),
            group_root=pa.repeat(above.column("group_root")[0], len(slots)),
            root=pa.repeat(above.column("root")[0], len(slots)),
            proof=pa.array(proofs, pa.list_(pa.string())),
            row=rows.column("row"),
        ))

    return run


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], fanout: int, most: int) -> DataFrame:
    """(part, place, group_root, root, proof, row) for nodes (part, place, size, digest, row).

    `finish` does the same for the parts' last nodes.
    """
    if nodes.filter("size > 1").isEmpty():
        return finish(nodes)
    block = F.expr(f"place div {fanout**most}")
    row_type = nodes.schema["row"].dataType.simpleString()
    slim = nodes.select("part", "place", "size", "digest").groupBy("part", block)
    tops = slim.applyInArrow(_tops(fanout, most), "part string, place long, size long, digest string")
    tops = stored(tops, "tree-level").withColumn("row", F.lit(0))
    above = _prove(tops, finish, fanout, most)
    return (
        nodes.groupBy("part", block)
        .cogroup(above.groupBy("part", "place"))
        .applyInArrow(
            _with_siblings(fanout, most),
            f"part string, place long, group_root string, root string, proof array<string>, row {row_type}",
        )
    )


def _root(top: DataFrame) -> DataFrame:
    """The last node of all has no siblings."""
    return top.select(
        "part",
        "place",
        F.lit("").alias("group_root"),
        F.col("digest").alias("root"),
        F.array().cast("array<string>").alias("proof"),
        "row",
    )


def merkle_tree(
    leaves: DataFrame, digest: str = "leaf", fanout: int = FANOUT, levels: int = LEVELS
) -> DataFrame:
    """Add `group_root`, `root` and `proof` to a table of leaves.

    `leaves` has `part` (the group, a string), `id` (a long) and the leaf's digest, and no
    two rows with equal part and id; `merge_repeated` sees to that. Leaves stand by rising id,
    groups by name in byte order; null comes first in both. A proof has one text for each level
    up to the root: the digests that are hashed together there, with `_` for the one from below.
    An empty table gives an empty result.
    """
    # Null and empty names must differ, and null must come first.
    named = leaves.withColumn("part", F.coalesce(F.concat(F.lit("="), "part"), F.lit("")))
    placed = _places(stored(named, "leaves"))
    nodes = placed.select("part", "place", "size", F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("row"))
    nodes = stored(nodes, "placed-leaves")

    def join_groups(tops: DataFrame) -> DataFrame:
        """One more tree, over the groups' roots."""
        # One row for each group.
        groups = tops.select(
            F.lit("").alias("part"),
            (F.row_number().over(Window.orderBy("part")) - 1).cast("long").alias("place"),
            F.count("*").over(Window.partitionBy()).alias("size"),
            "digest",
            F.struct("part", "digest", "row").alias("row"),
        )
        proved = _prove(stored(groups, "group-roots"), _root, fanout, levels)
        return proved.select(
            F.col("row.part").alias("part"),
            F.lit(0).cast("long").alias("place"),
            F.col("row.digest").alias("group_root"),
            "root",
            "proof",
            F.col("row.row").alias("row"),
        )

    proved = _prove(nodes, join_groups, fanout, levels)
    part = F.when(F.col("part") != "", F.expr("substring(part, 2)")).alias("part")
    others = [F.col(f"row.{name}").alias(name) for name in leaves.columns if name != "part"]
    return proved.select(part, *others, "group_root", "root", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.replace(run, F.lit(_NODE), node), 256))


def siblings(proof: Column) -> Column:
    """The other digests of a proof in order, joined."""
    return F.replace(F.array_join(proof, ""), F.lit(_NODE), F.lit(""))
