"""Merkle trees against a plain Python version. All rows are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from meterlake.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(digests):
    """(root, siblings of every leaf in order) of a list of digests."""
    paths, at, nodes = [""] * len(digests), list(range(len(digests))), digests
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            paths[leaf] += "".join(nodes[first:i] + nodes[i + 1 : first + 3])
            at[leaf] = i // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_trees_and_proofs_match_plain_python(spark):
    sizes = {None: 31, "": 1, "b": 3, "é": 100, "a": 4, "B": 2}
    rows = [(s, i * 7919 - 40000 + k, f"{s} {i}\n") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    frame = spark.createDataFrame(rows[::-1], "part string, id long, text string").repartition(5)
    leaves = frame.select("part", "id", merkle.row_digest([F.col("id"), F.col("text")]).alias("leaf"))
    groups = {}
    for part, i, text in rows:
        leaf = digest(f"{len(str(i))}:{i}{len(text.encode())}:{text}")
        groups.setdefault(part, []).append((i, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    for levels in (1, 2, 7):
        found = merkle.merkle_tree(leaves, levels=levels)
        shown = found.select("*", merkle.siblings(F.col("proof")).alias("others"), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"))
        by_id = {(r.part, r.id): r for r in shown.collect()}
        assert len(by_id) == len(rows)
        for s in order:
            for (i, leaf), path in zip(sorted(groups[s]), trees[s][1]):
                r = by_id[s, i]
                assert (r.leaf, r.group_root, r.root, r.folded) == (leaf, trees[s][0], root, root)
                assert r.others == path + above[order.index(s)]


def test_repeated_and_missing_ids_share_a_leaf_that_shows_any_change(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", None, "p"), ("a", None, "q"), ("a", 2, "z"), ("b", 2, "z"), ("b", 2, "z")]

    def root(rows):
        frame = spark.createDataFrame(rows, "part string, id long, text string")
        leaves = merkle.merge_repeated(frame.select("part", "id", F.sha2("text", 256).alias("leaf")), ["leaf"])
        found = merkle.merkle_tree(leaves).collect()
        assert sum(r.rows for r in found) == len(rows) and len(found) == 4
        return found[0].root

    first = root(rows)
    assert first == root(rows[::-1])
    for i in range(len(rows)):
        assert first != root([*rows[:i], (*rows[i][:2], "changed"), *rows[i + 1 :]])


def test_empty_tables_and_null_fields(spark):
    frame = spark.createDataFrame([], "part string, id long, leaf string")
    assert merkle.merkle_tree(frame).count() == 0
    row = spark.createDataFrame([(None, "")], "a string, b string").select(merkle.row_digest([F.col("a"), F.col("b")]))
    assert row.first()[0] == digest("-0:")
