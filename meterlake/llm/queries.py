"""One job per corpus operator: (spark, tables_dir) -> DataFrame over the whole table.

The tables are Parquet: `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `embeddings` (vec_id, embedding, label) and `pages` (page_id,
url, html). The operators keep their own results; these jobs reduce texts, token ids and
archives to digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    language_codes,
    line_labels,
    mixing,
    packing,
    phrases,
    pivot_index,
    private_data,
    simhash,
    subword_classifier,
    suffix_index,
    warc,
)
from meterlake.sources.warehouse import fresh_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a digest of the exact kinds, and spans."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))
    both = F.array("exact", "added")
    return found.select(
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        F.sha2("exact", 256).alias("base_sha256"),
        F.array_join(F.filter(both, lambda s: s != ""), ",").alias("spans"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = line_labels.line_model(docs, read_table(spark, tables_dir, "labels"))
    return line_labels.judge_documents(docs, model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc.doc_id",
        "size",
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences, with a digest of their ids."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), packing.default_tokenizer())
    slim = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(packing.stored(slim, "pieces"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of documents with smaller ids."""
    cleaned = suffix_index.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def _held_out() -> Column:
    """Every fourth document by a checksum of its id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out())
    scored = subword_classifier.score_documents(docs, subword_classifier.fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_codes.language_model(docs.filter(~_held_out()))
    found = language_codes.identify_languages(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, read these back and describe every record."""
    folder = fresh_root(spark, "warc")
    manifest = warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(manifest, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors: links and group of each, and whether it stands for its group."""
    found = pivot_index.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most closely."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
