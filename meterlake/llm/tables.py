"""Shared steps of the corpus operators: intermediate tables, row packing, words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.warehouse import fresh_root

# A word is a run of anything but ASCII white space; bytes.split() cuts the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet in the session's shared folder and read back.

    Later steps reread the files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_long(words: list, longest: int = 64) -> list:
    """Words in order, those of more than `longest` letters or bytes cut into parts of that length.

    Text without spaces is one word to `split`. In parts all of it counts, and caches of words
    stay bounded in bytes.
    """
    if not words or max(map(len, words)) <= longest:
        return words
    return [word[i : i + longest] for word in words for i in range(0, len(word), longest)]


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """A text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_rows(
    df: DataFrame, build: Callable[[], Callable[..., tuple]], schema: str
) -> DataFrame:
    """Apply a plain function to every row, one Arrow batch at a time.

    `build()` runs once in each task and returns the function, so a model or
    tokenizer is loaded once; the function takes the row's columns in order and
    returns the result's columns in order. Columns come and go by position, which
    keeps clashing names of other columns out of the way.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    result = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = build()
        for batch in batches:
            rows = [apply(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            columns = list(zip(*rows)) or [()] * len(result)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, result)], schema=result
            )

    return df.mapInArrow(run, schema)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_bytes: int = 200_000
) -> list[tuple]:
    """About `per_label` (text, label) rows of each label, for fitting a small model.

    Both tables have a doc_id, whose hash decides, so reruns agree. Documents are chosen
    from the labels alone; only this bounded choice is broadcast to find its texts. Texts
    beyond `max_bytes` are not used for fitting.
    """
    labels = labels.select("doc_id", label).filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.create_map(
        *[F.lit(x) for name, n in sorted(counts.items()) for x in (name, min(1.0, per_label / n))]
    )
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labels.filter(chance < share[F.col(label)])
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= max_bytes)
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", label).collect()
    return [(r[1], r[2]) for r in sorted(found)]
