"""Phrase mining against a plain count. All texts are made up for the tests."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from meterlake.llm import phrases


def plain(rows, min_count, top):
    """The same result from counters over all phrases."""
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        total = sum(c for p, c in counts.items() if len(p) == 1)
        candidates = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        covered = set()
        for p, c in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    if 100 * c >= 80 * candidates[p[i : i + n]]:
                        covered.add(p[i : i + n])
        kept = []
        for p, a in candidates.items():
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in covered:
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_texts():
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}" for a in "bdfgklmé" for b in ("a", "o", "en", "İ", "<x>")])
    common = "The quick\tbrown  fox jumps over every lazy dog and then sleeps in the warm sun for hours"
    rows = []
    for i in range(400):
        chosen = words[(rng.pareto(1, rng.integers(0, 120)) % len(words)).astype(int)]
        marks = rng.choice([" ", "  ", "\t", ". ", ",", "\n", " ; "], len(chosen), p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.02, 0.02])
        text = "".join(w + m for w, m in zip(chosen, marks))
        rows.append((("en", "de", None)[i % 3], text + common * (i % 4 == 0)))
    return [*rows, *rows[:50], ("en", None), ("de", ""), ("fr", " .. \n"), ("en", "x " * 3000), ("de", "一" * 5000)]


def test_counts_and_ranks_match_a_plain_count(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n long").repartition(3)
    for top, bits in ((40, 1 << 15), (2000, 1 << 20)):  # the small filter lets rare phrases pass
        found = phrases.collocations(frame, min_count=9, top=top, filter_bits=bits)
        assert sorted(map(tuple, found.collect())) == plain(rows, 9, top)


def test_chunks_cover_every_phrase_once():
    lines = phrases.pieces([text.encode() for _, text in made_up_texts() if text])
    found, last = phrases.chunks(lines, every=5)
    assert len(set(found)) < len(found)
    for n in range(1, 5):
        whole, parsed = Counter(), Counter()
        for line in lines.split(b"\n"):
            words = line.split()
            whole.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        for chunk, ends in zip(found, last):
            words = chunk.split(b" ")
            starts = range(len(words) - n + 1) if ends else range(len(words) - phrases.OVERLAP)
            parsed.update(tuple(words[i : i + n]) for i in starts)
        assert parsed == whole


def test_texts_are_counted_for_frequent_phrases_only(spark, monkeypatch):
    rows = [("en", " ".join(f"{w}{i % 7}" for w in "abcd") + f" only{i}") for i in range(70)]  # made up
    passing, counted = [], phrases._count_texts

    def watched(filters):
        passing.extend(int(np.unpackbits(f.value).sum()) for f in filters)
        return counted(filters)

    monkeypatch.setattr(phrases, "_count_texts", watched)
    found, _ = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=10)
    assert found.count() == 7 * (4 + 3 + 2 + 1)
    assert passing == [28, 21, 14, 7]  # none with a word that occurs once


def test_a_task_passes_each_text_on_once():
    made_up = {"lang": ["en"] * 2, "chunk": [b"a b c d", b"a b x"], "last": [True] * 2, "times": [3, 4]}
    (encoded,) = phrases._encode(iter([pa.RecordBatch.from_pydict(made_up | {"chunk": pa.array(made_up["chunk"])})]))
    encoded = encoded.select(["lang", *phrases.ENCODED.names[2:]])
    every = [SimpleNamespace(value=np.full(1 << 10, 255, np.uint8))] * phrases.LONGEST  # filters that all phrases pass
    expected = Counter()
    for words, times in (("abcd", 6), ("abx", 8)):
        expected.update({" ".join(words[i:j]): times for i in range(4) for j in range(i + 1, len(words) + 1)})
    for held, at_once in ((1 << 20, True), (1, False)):
        found = pa.Table.from_batches(phrases._count_texts(every, held)(iter([encoded, encoded])))
        sums = Counter()
        for phrase, times in zip(found["phrase"].to_pylist(), found["times"].to_pylist()):
            sums[phrase.decode()] += times
        assert sums == expected
        assert (found.num_rows == len(expected)) == at_once


def test_large_batches_are_cut_before_they_are_parsed():
    made_up = [("en" if i % 3 else "de", b"%d " % i * (i % 50)) for i in range(2000)] + [("en", b"long " * 4000)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([lang for lang, _ in made_up]), pa.array([text for _, text in made_up])], names=["lang", "text"]
    )
    parts = [(lang, table["text"].to_pylist()) for lang, table in phrases._gathered(iter([batch, batch[:0], batch]), 9000)]
    assert all(sum(len(text) for text in texts if len(text) < 20000) < 18000 for _, texts in parts)
    for lang in ("en", "de"):
        assert [t for name, texts in parts if name == lang for t in texts] == [t for name, t in made_up * 2 if name == lang]


def test_counts_of_all_languages_together_are_bounded():
    chunk = b" ".join(b"w%d" % i for i in range(500))  # made up
    batches = []
    for lang in ("de", "en", "fr", "it"):
        made_up = {"lang": [lang], "chunk": pa.array([chunk]), "last": [True], "times": [1]}
        (encoded,) = phrases._encode(iter([pa.RecordBatch.from_pydict(made_up)]))
        batches.append(encoded.select(["lang", *phrases.ENCODED.names[2:]]))
    every = [SimpleNamespace(value=np.full(1 << 10, 255, np.uint8))] * phrases.LONGEST  # filters that all phrases pass
    one = sum(b.nbytes for b in phrases._count_texts(every)(iter(batches[:1])))
    read = []
    first = next(phrases._count_texts(every, 2 * one)(read.append(b) or b for b in batches))
    assert first.num_rows == 500 + 499 + 498 + 497 and len(read) < len(batches)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
