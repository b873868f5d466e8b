"""Removal of long repeated passages with families of sparse suffix arrays.

A text's suffixes are sampled at anchors: the positions whose next HEAD bytes have the
smallest hash within some window of `span` bytes. Equal windows have equal anchors, so two
documents that share a window also share an anchor's head at the same place in it.

Documents come in batches. Each batch's suffix array (its anchors' heads in sorted order) is
dealt over shards. A shard keeps a logarithmic family of arrays: a new array is merge-scanned
against all levels, then levels of equal size are merged. Heads that the scans find twice
return to the batches, which send the texts around these anchors to compare their windows.
Only distinct heads and texts leave a batch, so a passage that many documents share costs
one entry for each batch. A head with very many texts around it would burden one shard with all
of them, so their windows are dealt by their own hashes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import utf8

SPAN = 50
HEAD = 16
# Text in one batch and sampled suffixes in one shard. A task takes up to some 30 times as much memory.
BATCH_BYTES = 4 << 20
SHARD_ANCHORS = 4 << 20
# Texts around one head that a shard compares; beyond that their windows are dealt one by one.
HOT_TEXTS = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` bytes in a row, joined from hashes of powers of two."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    part, width, factor = data.astype(np.uint64) + np.uint64(1), 1, int(_BASE)
    joined, done = None, 0
    while True:
        if size & width:
            if joined is None:
                joined = part
            else:
                n = len(data) - done - width + 1
                joined = joined[:n] * np.uint64(factor) + part[done : done + n]
            done += width
        if done == size:
            break
        part = part[:-width] * np.uint64(factor) + part[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    joined = (joined ^ (joined >> np.uint64(32))) * _MIX
    return joined ^ (joined >> np.uint64(29))


def _running(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every `size` values in a row."""
    width = 1
    while 2 * width <= size:
        values, width = best(values[:-width], values[width:]), 2 * width
    return best(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def anchors(data: np.ndarray, span: int = SPAN, head: int = HEAD) -> tuple[np.ndarray, np.ndarray]:
    """(positions, head hashes) of a text's anchors; every window of `span` bytes has one."""
    if len(data) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    heads = window_hashes(data, head)
    choices = span - head + 1
    smallest = _running(np.minimum, heads, choices)
    # A head is chosen if it is the smallest of some window, that is, of the largest of these minima.
    edge = np.zeros(choices - 1, np.uint64)
    chosen = _running(np.maximum, np.concatenate([edge, smallest, edge]), choices) == heads
    positions = np.flatnonzero(chosen)
    # Chosen hashes are small; another factor spreads them evenly over all numbers again.
    return positions, heads[positions] * _BASE


def _find(heads: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each head stands in a sorted array, and whether it is there at all."""
    if not len(among):
        return np.zeros(len(heads), np.int64), np.zeros(len(heads), bool)
    at = np.minimum(np.searchsorted(among, heads), len(among) - 1)
    return at, among[at] == heads


class ArrayFamily:
    """Sorted arrays of heads whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, heads: np.ndarray) -> np.ndarray:
        """Take in a sorted array without repeats; return its heads that were there before."""
        known = np.zeros(len(heads), bool)
        for level in self.levels:
            known |= _find(heads, level)[1]
        new = heads[~known]
        while len(new) and self.levels and len(self.levels[-1]) < 2 * len(new):
            new = np.concatenate([self.levels.pop(), new])
            new.sort(kind="stable")  # merges two sorted runs
        if len(new):
            self.levels.append(new)
        return heads[known]


def _ranges(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted 64-bit keys into the ranges of the shards: (shard, slice), empty ones left out."""
    width = (1 << 64) // shards + 1
    edges = np.searchsorted(keys, np.array([i * width for i in range(1, shards)], np.uint64))
    edges = [0, *edges.tolist(), len(keys)]
    for shard, (start, end) in enumerate(zip(edges, edges[1:])):
        if end > start:
            yield shard, slice(start, end)


class _Batch:
    """The texts of one batch by rising document id, with their anchors."""

    def __init__(self, table: pa.Table, span: int, head: int):
        table = table.sort_by("id")
        self.ids = table.column("id").to_numpy()
        self.texts = [np.frombuffer(t, np.uint8) for t in table.column("text").to_pylist()]
        self.span, self.head = span, head

    @cached_property
    def anchors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [anchors(text, self.span, self.head) for text in self.texts]


def _suffix_arrays(span: int, head: int, shards: int):
    """A batch's distinct heads in sorted order, cut by shard, and how many times each occurs.

    `twice` are those in two documents.
    """

    def run(table: pa.Table) -> pa.Table:
        batch = table.column("batch")[0].as_py()
        nothing = np.empty(0, np.uint64)
        found = [heads for _, heads in _Batch(table, span, head).anchors]
        heads, times = np.unique(np.concatenate([nothing, *found]), return_counts=True)
        every = np.sort(np.concatenate([nothing, *map(np.unique, found)]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        out = [(shard, heads[cut], times[cut].astype(np.uint32)) for shard, cut in _ranges(heads, shards)]
        again = {shard: twice[cut] for shard, cut in _ranges(twice, shards)}
        return pa.table(dict(
            shard=pa.array([shard for shard, _, _ in out], pa.int64()),
            batch=pa.array([batch] * len(out), pa.int64()),
            heads=pa.array([h.tobytes() for _, h, _ in out], pa.binary()),
            times=pa.array([t.tobytes() for _, _, t in out], pa.binary()),
            twice=pa.array([again.get(shard, nothing).tobytes() for shard, _, _ in out], pa.binary()),
        ))

    return run


def _shared_heads(hot_texts: int):
    """For every batch of a shard, its heads in two documents or more; `hot` are those with many texts."""

    def run(table: pa.Table) -> pa.Table:
        family, shared = ArrayFamily(), []
        arrays = [np.frombuffer(h, np.uint64) for h in table.column("heads").to_pylist()]
        for heads, twice in zip(arrays, table.column("twice").to_pylist()):
            shared += [family.add(heads), np.frombuffer(twice, np.uint64)]
        known = np.unique(np.concatenate(shared))
        total = np.zeros(len(known), np.int64)
        for heads, times in zip(arrays, table.column("times").to_pylist()):
            at, hit = _find(heads, known)
            total[at[hit]] += np.frombuffer(times, np.uint32)[hit]
        answers = [[], []]
        for heads in arrays:
            at, hit = _find(heads, known)
            hot = total[at] > hot_texts if len(known) else hit
            answers[0].append(heads[hit & ~hot].tobytes())
            answers[1].append(heads[hit & hot].tobytes())
        return pa.table(dict(
            batch=table.column("batch"), heads=pa.array(answers[0], pa.binary()), hot=pa.array(answers[1], pa.binary())
        ))

    return run


def _contexts(batch: _Batch, shared: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """(document, start, head's hash, text) around each anchor whose head is shared.

    The text holds all windows that contain the head.
    """
    for i, (positions, heads) in enumerate(batch.anchors if len(shared) else []):
        _, hit = _find(heads, shared)
        if not hit.any():
            continue
        text = batch.texts[i].tobytes()
        before, after = batch.span - batch.head, batch.span
        for position, name in zip(positions[hit].tolist(), heads[hit].tolist()):
            start = max(0, position - before)
            yield i, start, name, text[start : position + after]


def _heads_of(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(h, np.uint64) for h in column.to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def _distinct_contexts(batch: _Batch, shared: np.ndarray) -> dict[tuple[int, bytes], int]:
    """Every different text around a shared head, with the first document that has it."""
    first: dict[tuple[int, bytes], int] = {}
    for i, _, name, text in _contexts(batch, shared):
        first.setdefault((name, text), i)
    return first


def _send_contexts(span: int, head: int, shards: int):
    """The distinct texts around a batch's shared heads, cut by shard, in the heads' order.

    Hot heads send the hashes of their windows to further shards, without `lengths`.
    """

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows and answers.num_rows:
            number = table.column("batch")[0].as_py()
            batch = _Batch(table, span, head)
            found = sorted(_distinct_contexts(batch, _heads_of(answers.column("heads"))).items())
            names = np.array([name for (name, _), _ in found], np.uint64)
            for shard, cut in _ranges(names, shards):
                texts = [text for (_, text), _ in found[cut]]
                owners = np.array([batch.ids[i] for _, i in found[cut]], np.int64)
                lengths = np.array([len(t) for t in texts], np.int64)
                packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
                rows.append((shard, number, packed, lengths.tobytes(), owners.tobytes()))
            hashes, owners = _hot_windows(batch, _heads_of(answers.column("hot")))
            for shard, cut in _ranges(hashes, shards):
                rows.append((shards + shard, number, hashes[cut].tobytes(), None, owners[cut].tobytes()))
        shard, number, texts, lengths, owners = zip(*rows) if rows else ((),) * 5
        return pa.table(dict(
            shard=pa.array(shard, pa.int64()),
            batch=pa.array(number, pa.int64()),
            texts=pa.array(texts, pa.binary()),
            lengths=pa.array(lengths, pa.binary()),
            owners=pa.array(owners, pa.binary()),
        ))

    return run


def _window_starts(lengths: np.ndarray, span: int) -> np.ndarray:
    """Where the windows of texts of these lengths start, when the texts stand in a row."""
    windows = lengths - span + 1
    skipped = np.cumsum(lengths) - lengths - (np.cumsum(windows) - windows)
    return np.arange(windows.sum()) + np.repeat(skipped, windows)


def _text_hashes(texts: bytes, lengths: np.ndarray, span: int) -> np.ndarray:
    """The hashes of all windows of texts that stand in a row."""
    return window_hashes(np.frombuffer(texts, np.uint8), span)[_window_starts(lengths, span)]


def _hot_windows(batch: _Batch, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows around hot heads by rising hash, and the smallest document id of each."""
    found = _distinct_contexts(batch, hot)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = np.array([len(text) for _, text in found], np.int64)
    hashes = _text_hashes(b"".join(text for _, text in found), lengths, span=batch.span)
    owners = np.repeat(batch.ids[list(found.values())], lengths - batch.span + 1)
    hashes, first = np.unique(hashes, return_index=True)  # texts come by rising document id
    return hashes, owners[first]


def _compare_windows(span: int):
    """Mark the windows of every text that a document before the text's first owner has too."""

    def run(table: pa.Table) -> pa.Table:
        columns = [table.column(name).to_pylist() for name in ("texts", "lengths", "owners")]
        hashes, owners = [], []
        for texts, lengths, ids in zip(*columns):
            ids = np.frombuffer(ids, np.int64)
            if lengths is None:
                hashes.append(np.frombuffer(texts, np.uint64))
                owners.append(ids)
            else:
                sizes = np.frombuffer(lengths, np.int64)
                hashes.append(_text_hashes(pa.decompress(texts, int(sizes.sum()), "zstd", asbytes=True), sizes, span))
                owners.append(np.repeat(ids, sizes - span + 1))
        ends = np.cumsum([len(h) for h in hashes])
        every, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        first = np.minimum.reduceat(owner[order], starts)
        before = np.empty(len(every), bool)
        before[order] = np.repeat(first, np.diff(np.r_[starts, len(every)])) < owner[order]
        return pa.table(
            dict(
                batch=table.column("batch"),
                shard=table.column("shard"),
                data=pa.array([part.tobytes() for part in np.split(before, ends[:-1])], pa.binary()),
            )
        )

    return run


def _remove(span: int, head: int):
    """Take the covered bytes out of a batch's documents and describe what is left."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _Batch(table, span, head)
        kind = answers.column("shard").to_numpy()
        shared, hot = (_heads_of(answers.filter(pa.array(kind == k)).column("data")) for k in (-1, -2))
        marks = answers.filter(pa.array(kind >= 0)).sort_by("shard").column("data").to_pylist()
        marks = np.frombuffer(b"".join(marks), bool)
        covered = [np.zeros(len(text) if len(text) >= span else 0, bool) for text in batch.texts]
        texts = {}
        at = 0
        for (name, text), owner in sorted(_distinct_contexts(batch, shared).items()):
            end = at + len(text) - span + 1
            texts[name, text] = batch.ids[owner], marks[at:end]
            at = end
        for i, start, name, text in _contexts(batch, shared):
            owner, marked = texts[name, text]
            windows = covered[i][start : start + len(marked)]
            if owner < batch.ids[i]:
                windows[:] = True
            else:
                windows |= marked
        hashes, owners = _hot_windows(batch, hot)
        marks = marks[at:]
        for i, start, _, text in _contexts(batch, hot):
            place = np.searchsorted(hashes, window_hashes(np.frombuffer(text, np.uint8), span))
            covered[i][start : start + len(place)] |= marks[place] | (owners[place] < batch.ids[i])
        rows = [_without(text, windows, span) for text, windows in zip(batch.texts, covered)]
        n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
        return pa.table(
            dict(
                id=pa.array(batch.ids, pa.int64()),
                n_bytes=pa.array(n_bytes, pa.int64()),
                n_removed=pa.array(n_removed, pa.int64()),
                n_spans=pa.array(n_spans, pa.int64()),
                kept=pa.array(kept, pa.binary()),
            )
        )

    return run


def _without(text: np.ndarray, windows: np.ndarray, span: int) -> tuple[int, int, int, bytes]:
    """(bytes, removed bytes, removed runs, what is left) for covered window starts."""
    if not windows.any():
        return len(text), 0, 0, text.tobytes()
    count = np.cumsum(windows)
    count[span:] = count[span:] - count[:-span]
    removed = count > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(text), int(removed.sum()), runs, text[~removed].tobytes()


def remove_repeats(
    docs: DataFrame,
    span: int = SPAN,
    head: int = HEAD,
    batch_bytes: int = BATCH_BYTES,
    shard_anchors: int = SHARD_ANCHORS,
    hot_texts: int = HOT_TEXTS,
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with `kept` the bytes that stay.

    A byte goes if it lies in `span` bytes that also occur in a document with a smaller
    doc_id. Windows are told apart by 64-bit hashes. A null text is empty. A null doc_id
    counts as larger than any other; documents with equal ids take nothing from each
    other. An empty table gives an empty result.
    """
    largest = (1 << 63) - 1
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = math.ceil(total / batch_bytes) or 1
    shards = math.ceil(2 * total / (span - head + 2) / shard_anchors) or 1
    texts = docs.select(F.coalesce("doc_id", F.lit(largest)).alias("id"), utf8(F.col("text")).alias("text"))
    by_batch = texts.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))).groupBy("batch")
    shared = (
        by_batch.applyInArrow(
            _suffix_arrays(span, head, shards), "shard long, batch long, heads binary, times binary, twice binary"
        )
        .groupBy("shard")
        .applyInArrow(_shared_heads(hot_texts), "batch long, heads binary, hot binary")
    )
    # Texts around anchors take more room than heads, so they go to more shards.
    contexts = by_batch.cogroup(shared.groupBy("batch")).applyInArrow(
        _send_contexts(span, head, 16 * shards), "shard long, batch long, texts binary, lengths binary, owners binary"
    )
    marks = contexts.groupBy("shard").applyInArrow(_compare_windows(span), "batch long, shard long, data binary")
    kinds = [
        F.struct(F.lit(kind).cast("long").alias("shard"), F.col(name).alias("data"))
        for kind, name in ((-1, "heads"), (-2, "hot"))
    ]
    answers = shared.select("batch", F.inline(F.array(*kinds))).union(marks)
    cleaned = by_batch.cogroup(answers.groupBy("batch")).applyInArrow(
        _remove(span, head), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cleaned.select(F.nullif("id", F.lit(largest)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
