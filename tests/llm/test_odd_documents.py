"""Odd rows that are easily lost: missing ids, text without spaces, rare letters, mixed vectors.

All texts and vectors are made up for the tests.
"""

import random

import numpy as np

from meterlake.llm import language_codes, line_labels, packing, pivot_index, simhash, subword_classifier


def test_ids_are_those_of_the_tokenizer():
    file = packing.default_tokenizer()
    words = packing.WordIds(file)
    chance = random.Random(4)
    letters = ["İ", "ı", "ß", "é", "é", "̇", "Ǆ", "ﬁ", "a", "B", ".", ",", "'", "-", ")", "7", "一", "😀", "x" * 70]
    for _ in range(20_000):
        text = "".join(chance.choices(letters, k=chance.randint(1, 6)))
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids, text
    assert max(map(len, words)) <= packing.CACHED_BYTES


def test_different_texts_without_an_id_all_stay(spark):
    texts = ["one text about the sea and its ships", "another text on mountains, snow and goats", "a third on baking bread at home"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (None, texts[2]), (5, texts[0]), (5, texts[0]), (None, None)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, texts[0]), (None, texts[1]), (5, texts[2]), (None, None)], key=str)


def test_the_end_of_a_text_without_spaces_counts():
    plain, marked = "一" * 200, "一" * 150 + "二" * 50
    quality = subword_classifier.fit_subword_model([(plain, 0), (marked, 1)] * 20).scorer()
    assert quality(marked.encode()) > quality(plain.encode())
    language = language_codes.fit_language_model([(plain, "a"), (marked, "b")] * 20).predictor()
    assert (language(plain)[0], language(marked)[0]) == ("a", "b")


def test_many_languages_get_distant_codewords():
    code = language_codes.codewords(120)
    apart = (code.shape[1] - (code @ code.T - 1000 * np.eye(120)).max()) / 2
    assert apart >= code.shape[1] / 5


def test_vectors_of_every_length_are_linked(spark):
    random_ = np.random.default_rng(6)
    vectors = []
    for size, number in ((16, 60), (8, 30), (3, 2), (5, 1)):
        base = random_.normal(size=(number, size))
        vectors += [*base, *(base + 0.01 * random_.normal(size=base.shape))]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in pivot_index.near_vectors(frame).collect()}
    wanted = []
    for v in vectors:
        likeness = [v @ w / np.linalg.norm(v) / np.linalg.norm(w) if len(v) == len(w) else 0 for w in vectors]
        wanted.append(sum(x >= 0.95 for x in likeness) - 1)
    assert [found[i].n_links for i in range(len(vectors))] == wanted


def test_a_menu_inside_prose_is_boilerplate_and_the_prose_is_content():
    chance = random.Random(8)
    words = [f"{a}{b}" for a in "bdfglmnprst" for b in ("ar", "en", "ido", "ulat", "ost")]

    def prose(n):
        return [" ".join(chance.choices(words, k=chance.randint(12, 30))).capitalize() + "." for _ in range(n)]

    def menu(n):
        return [" ".join(chance.choices(words, k=chance.randint(1, 3))).capitalize() for _ in range(n)]

    good = ["\n".join(prose(3) + menu(chance.choice([0, 4])) + prose(5)) for _ in range(100)]
    bad = ["\n".join(menu(9) + prose(chance.choice([0, 2])) + menu(9)) for _ in range(100)]
    model = line_labels.fit_line_model([(t, 1) for t in good] + [(t, 0) for t in bad])
    mixed = "\n".join(prose(1) + menu(6) + prose(2)).encode()
    assert model.decode(line_labels.label_lines(mixed)[0]) == [1] + [0] * 6 + [1] * 2
    assert 0 < model.stay < 5
