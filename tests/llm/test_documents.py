"""Operators on documents against brute-force versions. All texts are made up for the tests."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm import (
    language_codes,
    line_labels,
    mixing,
    packing,
    private_data,
    simhash,
    subword_classifier,
    suffix_index,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, doc string"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with columns whose names clash with what the operators add."""
    rows = [(i, t, "xx", sources[i % len(sources)], len(t or ""), "big", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "x " * 3000, "é" * 200, "!!! ??? 123"]


@pytest.mark.parametrize("seed, hot_texts", [(1, 1 << 16), (2, 1 << 16), (1, 6)])
def test_repeated_passages_match_brute_force(spark, seed, hot_texts):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 120))) for _ in range(12)]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    texts += [None, "", "a" * 120, "a" * 50, "b" + "a" * 49]
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    found = suffix_index.remove_repeats(documents(spark, texts), batch_bytes=2000, shard_anchors=100, hot_texts=hot_texts)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < i:
                gone.update(range(at, at + 50))
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        runs = sum(at - 1 not in gone for at in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(data), len(gone), runs)
        assert bytes(rows[i].kept) == kept


def test_texts_around_a_common_line_are_spread(spark, monkeypatch):
    rng = random.Random(13)
    line = "".join(rng.choice("abcdefgh ") for _ in range(60))
    texts = [line + "".join(rng.choice("abcdefgh ") for _ in range(100)) for _ in range(300)]
    compare = suffix_index._compare_windows

    def limited(span):
        def run(table):
            found = compare(span)(table)
            assert sum(map(len, found.column("data").to_pylist())) < 3000, "one task compares too many windows"
            return found

        return run

    monkeypatch.setattr(suffix_index, "_compare_windows", limited)
    found = suffix_index.remove_repeats(documents(spark, texts), batch_bytes=5000, shard_anchors=200, hot_texts=50)
    assert [r.n_removed for r in found.orderBy("doc_id").collect()][0] == 0
    assert found.filter("n_removed >= 60").count() == 299


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice(["red", "Green", "blue", "É", "fox"]) + str(rng.randint(0, 99)) for _ in range(300)] for _ in range(8)]
    texts = list(ODD_TEXTS)
    for _ in range(80):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].fp % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == group
    kept = simhash.one_of_each(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_large_buckets_are_split_without_losing_links(spark):
    rng = random.Random(4)
    values = sorted({rng.getrandbits(9) for _ in range(150)})
    frame = spark.createDataFrame([(v,) for v in values], "fp long")

    def groups(tree_size):
        links = simhash.fingerprint_links(frame, tree_size=tree_size)
        return {tuple(r) for r in simhash.connected_components(links).collect()}

    assert groups(4) == groups(8) == groups(10_000)


def test_no_search_holds_a_whole_bucket(spark):
    frame = spark.range(20_000).withColumnRenamed("id", "fp")  # the upper two blocks of bits are all equal
    sizes = simhash.tree_visits(frame, 2, 50).groupBy("block", "value", "tree", "part").count()
    assert sizes.agg({"count": "max"}).first()[0] < 1.5 * 50 * (simhash.VISITING_TREES + 1)


def test_exact_private_data_matches_the_patterns():
    rng = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@-+% (") for _ in range(rng.randint(0, 25)))
        spans = private_data.exact_spans(text)
        assert spans["email"] == [m.span() for m in email.finditer(text)]
        wanted = [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert spans["ip"] == wanted


def test_private_data_is_found_and_masked(spark):
    # Invented addresses, numbers and tokens; the card number is the well-known test number.
    token = 'token = "0f3a9c47d1e85b6620fa3a9c47d1e85b6620fa11" and more'
    texts = ["write to é.b@mail.example.com now", "call +1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.300 10.0.0.3"]
    texts += [token.replace("0f", f"{i:02x}") + f" {i}" for i in range(30)]
    texts += ["number 1234567890123456 and words"] * 30 + ODD_TEXTS
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    assert [found[i].exact for i in range(4)] == ["email:10:29", "phone:5:22", "card:0:19", "ip:11:19"]
    assert all(found[i].added == "secret:9:49" for i in range(4, 34))
    assert not any(found[i].added or found[i].exact for i in range(34, len(texts)))
    masked = {r.doc_id: r for r in private_data.mask_private_data(docs).collect()}
    assert masked[1].text == "call [PHONE]" and masked[1].n_chars == 12
    assert masked[4].text.startswith('token = "[SECRET]"')
    assert masked[40].text == texts[40] and masked[64].text is None


def test_line_counts_match_brute_force(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "b", "c d", " ", "\n", "# ", "é"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += ODD_TEXTS
    model = line_labels.fit_line_model([])
    rows = {r.doc_id: r for r in line_labels.judge_documents(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        counts = (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert counts == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(inside) > len(words))


def test_viterbi_finds_the_best_labels():
    rng = random.Random(7)
    model = line_labels.LineModel(tuple(rng.uniform(-2, 2) for _ in range(8)), 0.7, -0.2)

    def total(features, labels):
        steps = sum(model.stay if a == b else model.change for a, b in zip(labels, labels[1:]))
        return steps + sum(model.lines[f] for f, y in zip(features, labels) if y)

    for n in range(1, 9):
        features = [rng.randrange(8) for _ in range(n)]
        best = max(total(features, [x >> i & 1 for i in range(n)]) for x in range(1 << n))
        assert total(features, model.decode(features)) == pytest.approx(best)


def test_boilerplate_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(8)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))

    prose = [" ".join(word() for _ in range(90)) + "." for _ in range(40)]
    menus = ["\n".join(f"{word()} | {word()} |" for _ in range(60)) for _ in range(40)]
    model = line_labels.fit_line_model([(t, 1) for t in prose[:20]] + [(t, 0) for t in menus[:20]])
    docs = documents(spark, prose[20:] + menus[20:])
    assert sorted(r.doc_id for r in line_labels.keep_good(docs, model).collect()) == list(range(20))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(9)
    texts = [" ".join(["w"] * rng.randint(1, 9)) for _ in range(3000)] + ODD_TEXTS[:5]
    sources = ["s1"] * 6 + ["s2"] * 3 + [None] * 20 + ["s0"]
    mixed = mixing.mix_sources(documents(spark, texts, sources)).withColumn("source", F.col("doc.source"))
    rows = mixed.groupBy("source").agg(
        F.first("source_size"), F.first("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies")
    )
    found = {r[0]: r[1:] for r in rows.collect()}
    total = sum(r[0] for r in found.values())
    # Share by weight 5, 2, 1, 5 in turn; what goes beyond three times a source's size is shared anew.
    targets, open_ = {}, dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    while True:
        left = total - sum(targets.values())
        over = [s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * found[s][0]]
        if not over:
            break
        targets |= {s: 3 * found[s][0] for s in over}
        open_ = {s: w for s, w in open_.items() if s not in over}
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for source, (size, target, taken, copies) in found.items():
        assert target == pytest.approx(targets[source])
        assert abs(taken - target) < 0.12 * target + 100 and copies <= 3
    copies = mixing.emit_copies(mixed.drop("source"))
    assert copies.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(10)
    texts = [" ".join(["word,", "Étude", "don't", "12"][rng.randrange(4)] for _ in range(rng.randint(0, 90))) for _ in range(300)]
    tokenizer_file = packing.default_tokenizer()
    docs = documents(spark, texts + ODD_TEXTS)
    pieces = packing.token_pieces(docs, tokenizer_file, capacity=64)
    placed = packing.pack(pieces, capacity=64, partition_pieces=100)
    rows = placed.collect()
    whole = packing.WordIds(tokenizer_file).tokenizer
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, {})[r.piece] = r
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts + ODD_TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [by_document[i][k] for k in range(len(by_document[i]))]
        assert b"".join(bytes(p.ids) for p in parts) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert [p.start for p in parts] == list(range(0, len(ids), 64))
    for spans in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(by_sequence) <= 1.02 * least + 1
    assert packing.packed_sequences(placed).count() == len(by_sequence)


def test_pipeline_ends_with_the_tokens_of_all_documents(spark):
    texts = ["a few words", "Étude no. 12 " * 2000, "a few words", *ODD_TEXTS]
    docs = documents(spark, texts)
    sequences = corpus_pipeline.pack_sequences(spark, docs.union(docs.limit(2)), "").collect()
    whole = packing.WordIds(packing.default_tokenizer()).tokenizer
    found = Counter()
    for s in sequences:
        assert len(s.ids) == 4 * sum(p.length for p in s.pieces) <= 4 * packing.CAPACITY
        for p in s.pieces:
            found[p.doc_id, p.start, bytes(s.ids[4 * p.offset : 4 * (p.offset + p.length)])] += 1
    wanted = Counter()
    for i, text in [*enumerate(texts), *enumerate(texts[:2])]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), packing.CAPACITY):
            part = ids[start : start + packing.CAPACITY]
            wanted[i, start, b"".join(n.to_bytes(4, "little") for n in part)] += 1
    assert found == wanted


def test_lower_bound_never_exceeds_a_packing():
    import numpy as np

    rng = np.random.default_rng(11)
    for _ in range(200):
        lengths = np.sort(rng.integers(1, 21, rng.integers(1, 30)))[::-1]
        assert packing.lower_bound(lengths, 20) <= len(packing.best_fit(lengths, 20)[2])
    assert packing.lower_bound(np.array([11] * 7), 20) == 7


def labelled(rng, letters, n):
    return [" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40)) for _ in range(n)]


def test_classifiers_learn_from_examples(spark):
    rng = random.Random(12)
    kinds = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu", "dd": "vwxyzäö", "ee": "éèçabno", "ff": "ßklmxyz"}
    texts = {k: labelled(rng, letters, 40) for k, letters in kinds.items()}
    model = language_codes.fit_language_model([(t, k) for k, ts in texts.items() for t in ts[:30]])
    docs = documents(spark, [t for ts in texts.values() for t in ts[30:]] + ODD_TEXTS)
    rows = {r.doc_id: r for r in language_codes.identify_languages(docs, model).collect()}
    right = sum(rows[10 * i + j].lang_pred == k for i, k in enumerate(texts) for j in range(10))
    assert right >= 57
    assert [rows[60 + i].lang_pred for i in range(3)] == ["und"] * 3 and len(rows) == 68
    quality = subword_classifier.fit_subword_model([(t, k == "aa") for k in ("aa", "bb") for t in texts[k][:30]])
    scores = {r.doc_id: r.score for r in subword_classifier.score_documents(docs, quality).collect()}
    assert min(scores[i] for i in range(10)) > 0.5 > max(scores[i] for i in range(10, 20))
    assert all(0 <= s <= 1 for s in scores.values())


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    line = line_labels.fit_line_model([])
    results = [
        suffix_index.remove_repeats(docs),
        simhash.near_duplicates(docs),
        simhash.one_of_each(docs),
        private_data.find_private_data(docs),
        private_data.mask_private_data(docs),
        line_labels.judge_documents(docs, line),
        line_labels.keep_good(docs, line),
        mixing.mix_sources(docs),
        packing.pack(packing.token_pieces(docs, packing.default_tokenizer())),
        language_codes.identify_languages(docs, language_codes.language_model(docs)),
        subword_classifier.score_documents(docs, subword_classifier.fit_subword_model([])),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_shared_heads_take_time_by_their_number_not_by_batches():
    heads = np.unique(np.random.default_rng(5).integers(0, 1 << 62, 1 << 20, dtype=np.uint64))

    def seconds(batches):
        parts = [np.sort(np.concatenate([p, heads[:: 1 << 12]])) for p in (heads[i::batches] for i in range(batches))]
        parts = [np.unique(p) for p in parts]
        table = pa.table(dict(
            batch=list(range(batches)),
            heads=pa.array([p.tobytes() for p in parts], pa.binary()),
            times=pa.array([np.ones(len(p), np.uint32).tobytes() for p in parts], pa.binary()),
            twice=pa.array([p.tobytes() for p in parts], pa.binary()),
        ))
        start = time.process_time()
        found = suffix_index._shared_heads(1 << 16)(table)
        assert all(a == b for a, b in zip(found.column("heads").to_pylist(), table.column("heads").to_pylist()))
        return time.process_time() - start

    assert seconds(256) < 3 * seconds(32) + 0.2
