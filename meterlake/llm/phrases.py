"""Collocations: phrases whose words occur together far more often than apart.

Texts are parsed into chunks that end wherever the hash of OVERLAP words in a row is a multiple of
CHUNK_WORDS. Equal passages are thus cut alike wherever they stand, and collapse into one dictionary
entry with the number of times it was parsed. Neighbouring chunks share the words at the cut, so
every phrase lies whole in a chunk; where it lies in two, the later one counts it.

Phrases are then counted inside the distinct chunks, weighted. Hashes are counted first, length by
length: longer phrases only where all shorter ones in them are frequent enough, which a bit filter of
fixed size tells. Texts are made and counted only for phrases that pass the filters of all lengths. A
filter may let a rare one pass, which costs a row and no more, as the texts' counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

LONGEST = 4
OVERLAP = LONGEST - 1
CHUNK_WORDS = 16
MIN_COUNT = 30
SCALE = 2_000_000
COVERED = 80  # percent of a phrase's occurrences within one longer phrase that make it redundant
TOP = 2000
FILTER_BITS = 1 << 27
BATCH_BYTES = 16 << 20
TEXT_BYTES = 4 << 20  # texts parsed at a time, which takes many times their size
RANGE_BITS = 1 << 17  # bits of the filter that one group of hashes fills
HELD_HASHES = 4 << 20  # counted hashes that a task holds before it passes them on
HELD_TEXT_BYTES = 64 << 20  # the same for counted texts of all languages
HELD_ROWS = 1 << 16  # counted texts in one batch
PART_WORDS = 1 << 20  # words whose phrases are looked for at a time

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(
    bytes(range(65, 91)) + _BREAKS + b"\t", bytes(range(97, 123)) + b"\n" * len(_BREAKS) + b" "
)


def pieces(texts: list[bytes]) -> bytes:
    """Lower-case pieces of texts, one a line, with single spaces between their words."""
    joined = (b"\n" + b"\n".join(texts) + b"\n").translate(_CLEAN)
    while b"  " in joined:
        joined = joined.replace(b"  ", b" ")
    joined = joined.replace(b" \n", b"\n").replace(b"\n ", b"\n")
    while b"\n\n" in joined:
        joined = joined.replace(b"\n\n", b"\n")
    return joined[1:]


class Words:
    """The words of some lines as numbers, with the place of each."""

    def __init__(self, lines: bytes, seed: int = 0):
        self.lines = lines
        data = np.frombuffer(lines, np.uint8)
        self.ends = np.flatnonzero((data == 32) | (data == 10))
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        last = data[self.ends] == 10
        self.line = np.cumsum(last) - last
        # Words from here to the end of the line, this one included.
        self.left = np.flatnonzero(last)[self.line] - np.arange(len(last)) + 1
        offsets = np.concatenate([[0], self.ends + 1]).astype(np.int32)
        spaced = pa.py_buffer(lines.replace(b"\n", b" "))
        words = pa.Array.from_buffers(pa.binary(), len(last), [None, pa.py_buffer(offsets), spaced])
        coded = words.dictionary_encode()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.vocabulary = [word[:-1] for word in coded.dictionary.to_pylist()]
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary], np.uint64)


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hashes of sequences with one more word."""
    joined = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + more
    joined = (joined ^ (joined >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return joined ^ (joined >> np.uint64(31))


def chunks(lines: bytes, every: int = CHUNK_WORDS) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all lines, and which of them end their line."""
    words = Words(lines)
    word = words.hashes[words.codes]
    n = len(word)
    trigger = word.copy()
    for k in range(1, OVERLAP):
        trigger[: n - k] = _mixed(trigger[: n - k], word[k:])
    first = np.concatenate([[True], words.line[1:] != words.line[:-1]])
    cut = first | ((trigger % np.uint64(every) == 0) & (words.left > OVERLAP))
    starts = np.flatnonzero(cut)
    following = np.append(starts[1:], n)
    last = np.append(first[starts[1:]], True)
    ends = np.where(last, following, np.minimum(following + OVERLAP, n)) - 1
    bounds = zip(words.starts[starts].tolist(), words.ends[ends].tolist())
    return [lines[start:end] for start, end in bounds], last


def _cut_by_size(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about `size` bytes of its second column at a time."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
    edges = np.flatnonzero(np.diff(ends // size, prepend=0, append=-1))
    for start, end in zip([0, *edges], edges):
        if start < end:
            yield batch.slice(start, end - start)


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, pa.Table]]:
    """Batches joined or cut to about `size` bytes, and split by their first column, the language."""

    def by_language(held: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
        table = pa.Table.from_batches(held)
        coded = table.column(0).combine_chunks().dictionary_encode()
        order = np.argsort(coded.indices.to_numpy(), kind="stable")
        edges = np.cumsum(np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)))
        for language, start, end in zip(coded.dictionary.to_pylist(), [0, *edges], edges):
            yield language, table.take(pa.array(order[start:end]))

    held, total = [], 0
    for batch in (part for whole in batches for part in _cut_by_size(whole, size)):
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield from by_language(held)
            held, total = [], 0
    if held:
        yield from by_language(held)


def _parse(every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, table in _gathered(batches, TEXT_BYTES):
            lines = pieces(table.column(1).to_pylist())
            found, last = chunks(lines, every) if lines else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(language, len(found)), pa.array(found, pa.binary()), pa.array(last, pa.bool_())],
                names=["lang", "chunk", "last"],
            )

    return run


def parse_documents(docs: DataFrame, every: int = CHUNK_WORDS) -> DataFrame:
    """(lang, chunk, last, times): the distinct chunks of all texts and how often each was parsed."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    parsed = texts.filter("text is not null").mapInArrow(_parse(every), "lang string, chunk binary, last boolean")
    return parsed.groupBy("lang", "chunk", "last").agg(F.count("*").alias("times"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with their words as numbers, many in one row, so that texts are split only once."""
    for language, table in _gathered(batches, BATCH_BYTES):
        words = Words(b"\n".join(table.column(1).to_pylist()) + b"\n", xxhash.xxh32_intdigest(language))
        sizes = np.bincount(words.line).astype(np.int32)
        last, times = table.column(2).to_numpy(), table.column(3).to_numpy()
        # The words at a cut belong to the next chunk.
        total = (times * (sizes - np.where(last, 0, OVERLAP))).sum()
        vocabulary = b" ".join(words.vocabulary)
        arrays = (words.hashes, words.codes.astype(np.int32), sizes, last, times)
        yield pa.RecordBatch.from_pydict(
            dict(zip(ENCODED.names, ([x] for x in (language, int(total), vocabulary, *(a.tobytes() for a in arrays))))),
            schema=ENCODED,
        )


ENCODED = pa.schema(
    [("lang", pa.string()), ("n", pa.int64())]
    + [(name, pa.binary()) for name in ("vocabulary", "hashes", "codes", "sizes", "last", "times")]
)


def _encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Buffer]]:
    """The columns of each encoded row, as they lie in the batch: rows are large, and copies would add up."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [column[i].as_buffer() for column in batch.columns]
            pa.default_memory_pool().release_unused()  # or a worker keeps it through all its later tasks


class _Phrases:
    """Phrases in some chunks of an encoded row, each counted where it is owned."""

    @classmethod
    def parts(cls, *row: pa.Buffer, words: int = PART_WORDS) -> Iterator[_Phrases]:
        """The chunks of a row, about `words` words at a time, as the work on a word takes many times its size."""
        types = (np.uint64, np.int32, np.int32, bool, np.int64)
        hashes, codes, size, last, times = (np.frombuffer(column, kind) for column, kind in zip(row, types))
        ends = np.cumsum(size, dtype=np.int64)
        edges = np.flatnonzero(np.diff(ends // words, prepend=0, append=-1))
        for a, b in zip([0, *edges], edges):
            if a < b:
                yield cls(hashes, codes[ends[a] - size[a] : ends[b - 1]], size[a:b], last[a:b], times[a:b])

    def __init__(self, hashes: np.ndarray, codes: np.ndarray, size: np.ndarray, last: np.ndarray, times: np.ndarray):
        self.codes = codes
        self.words = hashes[codes]
        # Words from here to the end of the chunk, this one included.
        self.left = np.repeat(np.cumsum(size), size) - np.arange(len(self.codes))
        # The words at a cut belong to the next chunk, so phrases that start there are left to it.
        self.owned = np.repeat(last, size) | (self.left > OVERLAP)
        self.times = np.repeat(times, size)

    def by_length(self, longest: int, filters: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(starts, hashes) of the phrases of 1, 2, ... words that pass the filter of their length, if
        there is one, and so do all shorter ones in them."""
        starts, hashes = np.arange(len(self.codes)), self.words
        for length in range(1, longest + 1):
            if length > 1:
                passing = np.zeros(len(self.codes) + 1, bool)
                passing[starts] = True
                longer = (self.left[starts] >= length) & passing[starts + 1]
                starts = starts[longer]
                hashes = _mixed(hashes[longer], self.words[starts + length - 1])
            if length <= len(filters):
                passed = _passes(filters[length - 1].value, hashes)
                starts, hashes = starts[passed], hashes[passed]
            yield starts, hashes


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their times, and a place where each stands."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times, order[first]


def _counted_once(hashes: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes with their times, summed. Those of chunks parsed once need no more than a sort, so they come apart."""
    once = np.sort(hashes[times == 1])
    first = np.flatnonzero(np.append(True, once[1:] != once[:-1])) if len(once) else np.zeros(0, np.int64)
    yield once[first], np.diff(np.append(first, len(once)))
    yield _summed(hashes[times != 1], times[times != 1])[:2]


def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each hash in a filter of `bits` bits, a power of two. Keeps the order of the hashes."""
    return (hashes >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def _passes(filtered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = _slot(hashes, 8 * len(filtered))
    return (filtered[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _count_hashes(length: int, filters: list, min_count: int, ranges: int):
    """Count the hashes of phrases of `length` words. A row holds many, all of one range of hashes."""

    starts = np.arange(1, ranges, dtype=np.uint64) << np.uint64(65 - ranges.bit_length())  # of all ranges but the first
    step = max(1, ranges // 16)

    def edges(hashes: np.ndarray, first: int = 0, last: int = ranges) -> np.ndarray:
        return np.concatenate([[0], np.searchsorted(hashes, starts[first : last - 1]), [len(hashes)]])

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """One row for each range. Some ranges are summed at a time, as sorting takes several times their size."""
        places = [edges(hashes) for hashes, _ in held]
        for a in range(0, ranges, step):
            some = [(h[e[a] : e[a + step]], t[e[a] : e[a + step]]) for (h, t), e in zip(held, places)]
            hashes, times, _ = _summed(*map(np.concatenate, zip(*some)))
            times = np.minimum(times, min_count).astype(np.int32)
            cuts = edges(hashes, a, a + step)
            found = [(i, x, y) for i, x, y in zip(range(a, a + step), cuts[:-1], cuts[1:]) if x < y]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _, _ in found], pa.int32()),
                    pa.array([hashes[x:y].tobytes() for _, x, y in found], pa.binary()),
                    pa.array([times[x:y].tobytes() for _, x, y in found], pa.binary()),
                ],
                names=["part", "hashes", "times"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for row in _encoded_rows(batches):
            for phrases in _Phrases.parts(*row):
                *_, (found, hashes) = phrases.by_length(length, filters)
                owned = phrases.owned[found]
                for distinct, times in _counted_once(hashes[owned], phrases.times[found[owned]]):
                    held.append((distinct, np.minimum(times, min_count).astype(np.int32)))  # more makes no difference
                    total += len(distinct)
                if total >= HELD_HASHES:
                    yield from rows(held)
                    held, total = [], 0
        if total:
            yield from rows(held)

    return run


def _frequent_bits(min_count: int, bits: int, ranges: int):
    """The part of a bit filter that one range of hashes fills."""

    def run(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        times = np.frombuffer(b"".join(table.column("times").to_pylist()), np.int32)
        keys, sums, _ = _summed(hashes, times.astype(np.int64))
        found = np.zeros(bits // ranges, bool)
        found[_slot(keys[sums >= min_count], bits) % len(found)] = True
        return pa.table(
            {"part": table.column("part").slice(0, 1), "bits": [np.packbits(found, bitorder="little").tobytes()]}
        )

    return run


def _with_texts(vocabulary: pa.Array, phrases: _Phrases, filters: list) -> Iterator[pa.Table]:
    """The texts of the phrases that pass the filters, with their times, length by length."""
    numbers = np.zeros(len(phrases.codes), np.int64)
    for length, (starts, _) in enumerate(phrases.by_length(len(filters), filters), 1):
        # Exact numbers for the phrases: that of the one without the last word, and the last word's.
        pairs = numbers[starts] * len(vocabulary) + phrases.codes[starts + length - 1]
        numbers[starts] = np.unique(pairs, return_inverse=True)[1]
        starts = starts[phrases.owned[starts]]
        _, times, first = _summed(numbers[starts], phrases.times[starts])
        words = [vocabulary.take(pa.array(phrases.codes[starts[first] + i])) for i in range(length)]
        yield pa.table({"phrase": pc.binary_join_element_wise(*words, b" "), "times": times})


def _count_texts(filters: list, held_bytes: int = HELD_TEXT_BYTES):
    """Count the phrases of all lengths that pass the filters, by their texts. A task adds up what its
    rows hold, and passes on those of the largest language whenever all reach `held_bytes`."""

    def rows(language: str, counted: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in counted.to_batches(max_chunksize=HELD_ROWS):
            columns = [pa.repeat(language, batch.num_rows), batch.column("phrase"), batch.column("times")]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pa.Table] = {}
        for language, vocabulary, *row in _encoded_rows(batches):
            language = bytes(language).decode()
            words = pa.array(bytes(vocabulary).split(b" "), pa.binary())
            for phrases in _Phrases.parts(*row):
                found = [*_with_texts(words, phrases, filters), *([held[language]] if language in held else [])]
                summed = pa.concat_tables(found).group_by("phrase").aggregate([("times", "sum")])
                held[language] = summed.rename_columns(["phrase", "times"])
                while sum(table.nbytes for table in held.values()) >= held_bytes:
                    largest = max(held, key=lambda name: held[name].nbytes)
                    yield from rows(largest, held.pop(largest))
        for language, counted in held.items():
            yield from rows(language, counted)

    return run


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, every: int = CHUNK_WORDS, filter_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """(lang, words, phrase, times) of all phrases up to LONGEST words that occur `min_count` times or
    more, and (lang, n) with the number of all words. `filter_bits` is a power of two."""
    arrays = "hashes binary, codes binary, sizes binary, last binary, times binary"
    encoded = parse_documents(docs, every).mapInArrow(_encode, f"lang string, n long, vocabulary binary, {arrays}")
    encoded = stored(encoded, "parsed-chunks")
    numbers = encoded.select("hashes", "codes", "sizes", "last", "times")
    ranges = max(1, filter_bits // RANGE_BITS)
    filters = []
    for length in range(1, LONGEST + 1):
        counted = numbers.mapInArrow(
            _count_hashes(length, filters, min_count, ranges), "part int, hashes binary, times binary"
        )
        parts = counted.groupBy("part").applyInArrow(
            _frequent_bits(min_count, filter_bits, ranges), "part int, bits binary"
        )
        found = np.zeros((ranges, filter_bits // ranges // 8), np.uint8)
        for row in parts.collect():  # `filter_bits` in all, however many phrases there are
            found[row.part] = np.frombuffer(row.bits, np.uint8)
        filters = [*filters, docs.sparkSession.sparkContext.broadcast(found.reshape(-1))]
    texts = encoded.select("lang", "vocabulary", *numbers.columns).mapInArrow(
        _count_texts(filters), "lang string, phrase binary, times long"
    )
    frequent = texts.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).filter(F.col("times") >= min_count)
    phrase = F.col("phrase").cast("string")
    found = frequent.select("lang", F.size(F.split(phrase, " ")).alias("words"), phrase.alias("phrase"), "times")
    return stored(found, "frequent-phrases"), encoded.groupBy("lang").agg(F.sum("n").alias("n"))


def _parts(sizes: range) -> Column:
    """The phrases of 2 words or more that lie within the phrases of `sizes` words."""
    words = F.split("phrase", " ")
    within = [
        F.when(F.col("words") == size, F.array_join(F.slice(words, start, length), " "))
        for size in sizes
        for length in range(2, size)
        for start in range(1, size - length + 2)
    ]
    return F.array_compact(F.array(*within))


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    every: int = CHUNK_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The `top` phrases of 2 to LONGEST words of every language by how closely their words belong together.

    `docs` has text and lang. Words are split at spaces and tabs; phrases don't cross `.,;:!?` or
    line ends; A-Z count as a-z. Cutting a phrase in two gives its score, SCALE times its
    occurrences by those of both parts together; the weakest cut counts, the first of equal ones. A
    phrase is left out if a longer one covers COVERED percent of its occurrences.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the parts), n (all words of
    the language) and score. A null lang is `und`, a null text has no words, repeated rows count each
    time, and an empty table gives an empty result.
    """
    found, totals = frequent_phrases(docs, min_count, every, filter_bits)
    phrases = found.filter("words > 1")
    cuts = phrases.select(
        "lang",
        "phrase",
        F.col("times").alias("a"),
        F.explode(F.expr("sequence(1, words - 1)")).alias("k"),
        F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"),
    )
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    rests = found.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    score = F.expr(f"({SCALE} * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))")
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = phrases.select("lang", F.explode(_parts(range(3, LONGEST + 1))).alias("phrase"), F.col("times").alias("within"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = scored.join(covered, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("within").cast("decimal(20, 0)") < COVERED * F.col("a"), F.lit(True))
    )
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task ranks all of a large one.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
