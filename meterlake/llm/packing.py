"""Packing tokenized documents into sequences of fixed length.

Documents are cut only where they exceed a sequence. The pieces are dealt over
partitions and each partition packs its own by best-fit decreasing. A lower bound from
dual-feasible functions certifies how many sequences each partition needs at least.
Partitions give up their emptiest sequences, one for each above the bound and one for
their remainder; the documents in these are exchanged and packed again in ever fewer
partitions.
"""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import map_rows, stored, utf8

CAPACITY = 4096
END_ID = 1
# Pieces packed together in one partition, and how many partitions then pool what they give up.
PARTITION_PIECES = 100_000
POOLED = 8
# Words a task remembers the ids of.
CACHE_WORDS = 600_000
# Longer words are rare and would fill the cache.
CACHED_BYTES = 64


class WordIds(dict):
    """Each word's token ids, packed as little-endian 32-bit numbers.

    The tokenizer must lower-case and never join characters across white space, nor
    letters with punctuation, so that a text's ids are those of its parts in a row. Most
    rare words are plain letters, which go straight to the tokenizer's model; this takes
    a quarter of the time of its whole chain of steps.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters: dict[str, str] = {}

    def _letter(self, letter: str) -> str:
        """How the model spells a letter; empty if it isn't one letter after normalizing."""
        plain = self.tokenizer.normalizer.normalize_str(letter)
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        self.letters[letter] = spelled[0][0] if len(plain) == len(spelled) == 1 and plain.isalpha() else ""
        return self.letters[letter]

    def __missing__(self, word: bytes) -> bytes:
        packed = self._ids(word.decode())
        if len(word) <= CACHED_BYTES:
            self[word] = packed
        return packed

    def _ids(self, text: str) -> bytes:
        body = text.rstrip(punctuation)
        # A last letter that becomes a letter and a mark may join the punctuation.
        if body.isalpha() and (body == text or self.letters.get(body[-1]) or self._letter(body[-1])):
            if len(body) < len(text):
                return self[body.encode()] + self[text[len(body) :].encode()]
            spelled = [self.letters.get(c) or self._letter(c) for c in text]
            if all(spelled):
                ids = [token.id for token in self.model.tokenize("".join(spelled))]
                return struct.pack(f"<{len(ids)}I", *ids)
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        if len(self) > CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    """One per Python worker, which keeps its words from task to task."""
    return WordIds(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document's pieces.

    `ids` holds little-endian 32-bit token ids. A document ends with `end_id`, so null and
    empty texts have one token. Repeated rows give repeated pieces.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def build():
        words = _word_ids(tokenizer_file)

        def cut(id_, text):
            ids = words.encode(text) + end
            return id_, [ids[i : i + width] for i in range(0, len(ids), width)]

        return cut

    kind = dict(docs.dtypes)["doc_id"]
    cut = map_rows(docs.select("doc_id", utf8(F.col("text"))), build, f"doc_id {kind}, pieces array<binary>")
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these lengths need at least.

    For every t up to half a sequence, count lengths above capacity - t as whole
    sequences and drop those below t: no sequence can then hold more than it did.
    """
    number = np.bincount(lengths, minlength=capacity + 1)
    tokens = number * np.arange(capacity + 1)
    up_to, tokens_up_to = np.cumsum(number), np.cumsum(tokens)
    t = np.arange(1, capacity // 2 + 1)
    whole = up_to[capacity] - up_to[capacity - t]
    rest = tokens_up_to[capacity - t] - tokens_up_to[t - 1]
    return int(np.max(whole + -(-rest // capacity), initial=-(-int(tokens.sum()) // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit for lengths in falling order: (sequence, offset) of each, free room of each sequence."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r tokens
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(free)
            free.append(capacity)
        sequences[i], offsets[i] = sequence, capacity - room
        left = free[sequence] = room - length
        if left:
            with_room[left].append(sequence)
            rooms |= 1 << left
    return sequences, offsets, np.array(free, np.int64)


def _pack_partition(capacity: int, round_: int, last: bool):
    """Pack one partition's rows, sorted by falling length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        lengths = rows.column("length").to_numpy()
        sequences, offsets, free = best_fit(lengths, capacity)
        given_up = np.zeros(len(free), bool)
        if not last:
            above = len(free) - lower_bound(lengths, capacity)
            emptiest = np.argsort(-free, kind="stable")[: above + 1]
            given_up[emptiest[free[emptiest] > 0]] = True
        first = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        rows = (
            rows.append_column("sequence_id", pa.array(sequences + first))
            .append_column("offset", pa.array(offsets))
            .append_column("given_up", pa.array(given_up[sequences]))
        )
        yield from rows.to_batches()

    return run


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PARTITION_PIECES,
    by: list[str] | None = None,
) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each lies, without gaps from 0.

    `length` is a row's token count, from 1 to `capacity`; other columns come along, null
    or not. The columns `by`, by default all, decide which pieces meet. Equal rows are
    packed each. An empty table gives an empty result.
    """
    columns, by = pieces.columns, by or pieces.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    schema += ", sequence_id long, offset long, given_up boolean"
    partitions = math.ceil(pieces.count() / partition_pieces)
    packed, waiting, round_ = None, pieces, 0
    while True:
        last = partitions <= 1
        dealt = waiting.repartition(max(partitions, 1), F.xxhash64(*by)) if not last else waiting.coalesce(1)
        ordered = dealt.sortWithinPartitions(F.desc("length"), *by)
        done = stored(ordered.mapInArrow(_pack_partition(capacity, round_, last), schema), "packed")
        settled = done.filter("not given_up").drop("given_up")
        packed = settled if packed is None else packed.union(settled)
        if last:
            return packed
        waiting = done.filter("given_up").select(*columns)
        partitions, round_ = partitions // POOLED, round_ + 1


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids, pieces): each sequence's token ids, from placed pieces with `ids`.

    `pieces` tells in order which part of which document lies where in the sequence.
    """
    about = ["offset", "length", "doc_id", "piece", "start"]
    found = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*about, "ids"))).alias("found"))
    return found.select(
        "sequence_id",
        F.aggregate("found.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.transform("found", lambda piece: F.struct(*[piece[name].alias(name) for name in about])).alias("pieces"),
    )


def training_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES
) -> DataFrame:
    """Pack the pieces of `token_pieces` and build the sequences, as `packed_sequences` gives them.

    Only a hash of the token ids takes part in packing; the ids follow when all places are known.
    """
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    slim = numbered.withColumn("ids", F.xxhash64("ids"))
    placed = pack(slim, capacity, partition_pieces, by=pieces.columns).drop("ids")
    return packed_sequences(placed.join(numbered.select("row", "ids"), "row"))


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
