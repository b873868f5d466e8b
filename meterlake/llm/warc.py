"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Pages are range-sorted by id, so each task writes a run of neighbouring ids to files of
about equal compressed size. The borders between runs depend on the pages alone, so the same
pages always give the same files. A file is written under a temporary name, moved to its final
one when it is complete, and listed in a manifest that Spark commits last. Readers open only
what the manifest lists, so a lost or repeated task leaves no trace in the archive.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import utf8
from meterlake.sources.warehouse import make_dirs

FILE_BYTES = 32 << 20
# Payload that one task writes; beyond MAX_RANGES tasks each of them writes more.
RANGE_BYTES = 64 << 20
MAX_RANGES = 10_000
_MARKS_PER_RANGE = 16
MIN_SHARED_BYTES = 100
RECORD_DATE = "2024-01-01T00:00:00Z"
_READ_BYTES = 1 << 20
MANIFEST = "file string, records long, bytes long, sha256 string"
PAGE = "page_id long, url string, payload binary, digest string, record_type string, refers_to long"


def _record_id(name: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, name + digest)}>"


def record_bytes(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str = RECORD_DATE,
) -> bytes:
    """One record as a gzip member of its own: an HTTP response with its header.

    A revisit names its original and has the header only.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    name = "none" if page_id is None else str(page_id)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(name, digest)),
        ("WARC-Date", date),
        ("WARC-Page-ID", name),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", _record_id(str(refers_to), digest)))
        fields.append(("WARC-Refers-To-Page-ID", str(refers_to)))
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{key}: {value}\r\n" for key, value in fields)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of an archive, one record in memory at a time."""
    unpacker, data, parts = zlib.decompressobj(31), source.read(_READ_BYTES), []
    while data:
        parts.append(unpacker.decompress(data))
        if unpacker.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")[1:]
            headers = dict(line.split(": ", 1) for line in lines)
            yield headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
            data, unpacker, parts = unpacker.unused_data, zlib.decompressobj(31), []
        else:
            data = b""
        data = data or source.read(_READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


class _RollingWriter:
    """Writes records to one file after another, each complete before it gets its name."""

    def __init__(self, folder: str, partition: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.partition, self.file_bytes, self.number = partition, file_bytes, 0
        self.sink = None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.sink is None:
            self.temporary = posixpath.join(self.folder, f".writing-{uuid.uuid4().hex}")
            self.sink = self.store.open_output_stream(self.temporary)
            self.records, self.size, self.digest = 0, 0, hashlib.sha256()
        self.sink.write(record)
        self.digest.update(record)
        self.records += 1
        self.size += len(record)
        if self.size >= self.file_bytes:
            yield self.finish()

    def finish(self) -> tuple:
        self.sink.close()
        self.sink = None
        name = f"pages-{self.partition:06d}-{self.number:05d}.warc.gz"
        self.store.move(self.temporary, posixpath.join(self.folder, name))
        self.number += 1
        return name, self.records, self.size, self.digest.hexdigest()


def _write_partition(folder: str, file_bytes: int):
    """Write sorted rows; a page's row follows the marker that makes it a revisit, if any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = _RollingWriter(folder, TaskContext.get().partitionId(), file_bytes)
        done, originals, last = [], {}, object()
        for batch in batches:
            for page_id, digest, original, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != last:
                    originals, last = {}, page_id
                if original is not None:
                    originals[digest] = original
                else:
                    done += writer.add(record_bytes(page_id, url, html, digest, originals.get(digest)))
        if writer.sink:
            done.append(writer.finish())
        names = ("file", "records", "bytes", "sha256")
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*done)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def _borders(rows: DataFrame, range_bytes: int) -> list[float]:
    """Ids that cut the pages into ranges of about `range_bytes`, the same for the same pages.

    Pages whose hash is low for their size are marks, some `_MARKS_PER_RANGE` in each range. Only
    these ids come to the driver, so their number is bounded by `MAX_RANGES`.
    """
    sizes = rows.select(F.col("page_id").cast("double").alias("at"), "page_id", F.octet_length("html").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    step = max(range_bytes, total / MAX_RANGES) / _MARKS_PER_RANGE
    chance = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    marks = sizes.filter(F.col("page_id").isNotNull() & (chance < F.col("size") / F.lit(step))).select("at").distinct()
    return sorted(r["at"] for r in marks.collect())[_MARKS_PER_RANGE::_MARKS_PER_RANGE]


def _by_range(rows: DataFrame, borders: list[float]) -> DataFrame:
    """Send each range of ids to a task of its own; rows without an id go to the first."""
    if not borders:
        return rows.repartitionById(1, F.lit(0))
    infinity = float("inf")
    cut = Bucketizer(splits=[-infinity, *borders, infinity], inputCol="at", outputCol="range")
    placed = cut.transform(rows.withColumn("at", F.coalesce(F.col("page_id").cast("double"), F.lit(-infinity))))
    return placed.repartitionById(len(borders) + 1, F.col("range").cast("int")).drop("at", "range")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_shared_bytes: int = MIN_SHARED_BYTES,
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write (page_id, url, html) rows to `folder` and return the manifest, one row a file.

    Of equal payloads of at least `min_shared_bytes`, the one with the smallest page_id
    is written whole and the others refer to it. A null html is empty and a null page_id
    is never referred to, nor does it refer. Equal rows of one page_id are all written
    whole if they are the first. An empty table gives an archive without files.

    `folder` is a new folder in a store that all executors reach.
    """
    make_dirs(pages.sparkSession, folder)
    payload = utf8(F.col("html"))
    rows = pages.select("page_id", F.sha2(payload, 256).alias("digest"), "url", payload.alias("html"))
    long_enough = rows.filter((F.octet_length("html") >= min_shared_bytes) & F.col("page_id").isNotNull())
    ids = long_enough.select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    # Only markers of revisits are joined; the pages themselves are shuffled once, by range.
    markers = (
        ids.join(first.filter("n > 1"), "digest")
        .filter("page_id > original")
        .select("page_id", "digest", "original", F.lit(None).cast("string").alias("url"), F.lit(b"").alias("html"))
    )
    every = markers.union(rows.select("page_id", "digest", F.lit(None).cast("long"), "url", "html"))
    ordered = _by_range(every, _borders(rows, range_bytes)).sortWithinPartitions(
        "page_id", F.asc_nulls_last("original"), "digest", "url"
    )
    manifest = f"{folder.rstrip('/')}/manifest"
    ordered.mapInArrow(_write_partition(folder, file_bytes), MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(MANIFEST).parquet(manifest)


def _number(text: str | None) -> int | None:
    return None if text in (None, "none") else int(text)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for every record in the files that the manifest lists.

    `payload` is null for revisits; `payload_bytes` and `digest` describe the full payload.
    A response whose body doesn't match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(posixpath.join(root, name), compression=None) as source:
                    rows, held = [], 0
                    for headers, body in read_records(source):
                        rows.append(_page(headers, body))
                        held += len(body)
                        if held > 8 * _READ_BYTES:
                            yield _page_batch(rows)
                            rows, held = [], 0
                    yield _page_batch(rows)

    spread = manifest.select("file").repartition(max(1, manifest.count()))  # a task for each file
    return spread.mapInArrow(run, f"{PAGE}, payload_bytes long")


def _page(headers: dict[str, str], body: bytes) -> tuple:
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    response = headers["WARC-Type"] == "response"
    if response and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"record {headers['WARC-Record-ID']}: the body doesn't match its digest")
    return (
        _number(headers["WARC-Page-ID"]),
        headers.get("WARC-Target-URI"),
        body if response else None,
        digest,
        headers["WARC-Type"],
        _number(headers.get("WARC-Refers-To-Page-ID")),
        int(headers["WARC-Payload-Length"]),
    )


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string(), pa.int64(), pa.int64())
    names = ("page_id", "url", "payload", "digest", "record_type", "refers_to", "payload_bytes")
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
