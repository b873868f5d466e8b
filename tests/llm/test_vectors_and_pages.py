"""Vector groups and web archives. All vectors and pages are made up for the tests."""

import gzip
import hashlib

import numpy as np

from meterlake.llm import pivot_index, warc
from meterlake.sources.warehouse import fresh_root


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + 0.12 * rng.normal(size=(n, 16)) for c, n in zip(centres, [60, *[4] * 39])])
    vectors = np.concatenate([vectors, vectors[:5], 2 * vectors[5:8]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist() + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    wanted = linked.sum(1) - 1
    for block in (2048, 16):
        found = {r.vec_id: r for r in pivot_index.near_vectors(frame, block=block).collect()}
        assert len(found) == len(rows)
        links = np.array([found[i].n_links for i in range(len(vectors))])
        assert (links <= wanted).all() and links.sum() >= 0.95 * wanted.sum()
        assert all(found[i].component_id <= i for i in range(len(vectors)))
        alone = [found[i] for i in range(len(vectors), len(rows))]
        assert all(r.n_links == 0 and r.component_id == r.vec_id for r in alone)
    assert pivot_index.near_vectors(frame.limit(0)).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(2)
    near = rng.normal(size=64) + 0.15 * rng.normal(size=(1000, 64))
    vectors = np.concatenate([near, rng.normal(size=(2000, 64))]).astype(np.float32)
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    wanted = (exact @ exact.T >= 0.95).sum(1) - 1
    rows = {r.vec_id: r for r in pivot_index.near_vectors(frame, block=64).collect()}
    links = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (links <= wanted).all() and links.sum() >= 0.95 * wanted.sum()
    assert {rows[i].component_id for i in range(1000)} == {0}


def test_vectors_of_any_magnitude_are_compared(spark):
    rows = [(i, [scale * x for x in (3.0, 4.0, 1.0)]) for i, scale in enumerate((1.0, 1e200, 1e-200, -1e200))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in pivot_index.near_vectors(frame).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3)}


def test_pivots_are_spread_like_one_by_one():
    sample = np.random.default_rng(3).normal(size=(1500, 4))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    kept: list[np.ndarray] = []
    for vector in sample:
        if all(vector @ other < 0.9 for other in kept):
            kept.append(vector)
    assert np.array_equal(pivot_index.spread_pivots(sample, 0.9), np.array(kept))


def test_archive_round_trip(spark):
    long, short = "<p>" + "é" * 200, "<p>short"
    html = [long, short, None, "", short, long, "x" * 5000, long, "a\r\n\r\nb" * 30, "y" * 100, "y" * 100, "z" * 99, "z" * 99]
    urls = [None if i % 3 == 0 else f"http://example.com/{i}\r\n" for i in range(len(html))]
    rows = [(i, u, h, "extra") for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = fresh_root(spark, "archive-test")
    manifest = warc.write_archive(pages, folder, file_bytes=600)
    assert manifest.count() > 1
    found = {r.page_id: r for r in warc.read_archive(manifest, folder).collect()}
    assert len(found) == len(rows)
    first = {}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        original = first.setdefault(payload, i) if len(payload) >= 100 else i
        r = found[i]
        assert r.digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert (bytes(r.payload) == payload) if original == i else r.payload is None


def test_archives_are_the_same_each_time(spark):
    pages = spark.range(20_000).selectExpr("id * id AS page_id", "'u' AS url", "repeat(concat('page ', id), 40) AS html")
    runs = []
    for parts in (4, 7):
        folder = fresh_root(spark, "archive-test")
        manifest = warc.write_archive(pages.repartition(parts), folder, file_bytes=50_000, range_bytes=1 << 20)
        runs.append({tuple(r) for r in manifest.collect()})
    assert runs[0] == runs[1] and sum(r[1] for r in runs[0]) == 20_000
    ranges = {r[0].split("-")[1] for r in runs[0]}
    assert 5 <= len(ranges) <= 20 and len(runs[0]) > len(ranges)
    assert warc.read_archive(manifest, folder).agg({"page_id": "sum"}).first()[0] == sum(i * i for i in range(20_000))


def test_records_are_http_responses():
    page = b"<p>" + b"x" * 200
    digest = hashlib.sha256(page).hexdigest()
    first, again = (gzip.decompress(warc.record_bytes(i, "http://example.com/", page, digest, to)) for i, to in ((1, None), (2, 1)))
    field = lambda record, name: next(v for k, _, v in (line.partition(b": ") for line in record.split(b"\r\n")) if k == name)
    assert field(again, b"WARC-Refers-To") == field(first, b"WARC-Record-ID") != field(again, b"WARC-Record-ID")
    for record, body in ((first, page), (again, b"")):
        block = record.split(b"\r\n\r\n", 1)[1].removesuffix(b"\r\n\r\n")
        assert len(block) == int(field(record, b"Content-Length")) and block.startswith(b"HTTP/1.1 200 OK\r\n")
        assert block.split(b"\r\n\r\n", 1)[1] == body


def test_empty_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_root(spark, "archive-test")
    assert warc.read_archive(warc.write_archive(pages, folder), folder).count() == 0
