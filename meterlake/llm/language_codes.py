"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier on character n-grams predicts
each bit, and decoding chooses the codeword with the smallest loss over all bits, where bits
that were learned more reliably weigh more. A single wrong classifier is outvoted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import cut_long, labelled_texts, map_rows

BUCKETS = 1 << 15
NGRAMS = (2, 3)
UNKNOWN = "und"
# Documents of each language used for fitting.
TRAINING_DOCUMENTS = 300
CACHE_WORDS = 400_000
# Words looked up at once; a part of a long text always fits an empty cache.
PART_WORDS = 100_000
# A prediction is ambiguous if the runner-up's loss is within this share of a bit.
MIN_MARGIN = 0.1


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """`n` rows of -1 and 1 that differ in many places; no column is constant.

    Up to five languages get every way to split them in two, more get the most distant of
    many random codes.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        splits = np.arange(1, 1 << (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    best, distance = None, -1
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (n, length))
        same = code @ code.T - 3 * length * np.eye(n)
        apart = (length - same.max()) / 2  # places in which the two most alike differ
        if apart > distance and (abs(code.sum(0)) < n).all():
            best, distance = code, apart
    return best


def grams(word: str) -> list[int]:
    """Hashed character n-grams of a word with marked ends."""
    marked = f"<{word}>"
    return [crc32(marked[i : i + n].encode()) % BUCKETS for n in NGRAMS for i in range(len(marked) - n + 1)]


def _document(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct n-grams and the weight of each in the mean over its words."""
    counts = Counter(cut_long(text.lower().split()))
    total, weights = sum(counts.values()), Counter()
    for word, n in counts.items():
        features = grams(word)
        for f in features:
            weights[f] += n / total / len(features)
    return np.fromiter(weights, np.int64, len(weights)), np.fromiter(weights.values(), float, len(weights))


@dataclass(frozen=True)
class LanguageModel:
    """`weights` has a row for each n-gram bucket and a column for each bit of the code."""

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Each language's mean logistic loss over the bits, weighted by their reliability."""
        return np.logaddexp(0, -self.code * margins) @ self.reliability

    def predictor(self):
        """A function from a text to (language, confidence from 0 to 1, ambiguous)."""
        weights = self.weights
        rows = np.empty((CACHE_WORDS, weights.shape[1]))

        class WordRows(dict):
            """Where each word's mean over its n-grams stands in `rows`."""

            def __missing__(self, word: str) -> int:
                features = grams(word)
                self[word] = row = len(self)
                np.divide(np.add.reduce(weights.take(features, axis=0)), len(features), out=rows[row])
                return row

        known = WordRows()

        def predict(text: str | None) -> tuple[str, float, bool]:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, True
            words = cut_long(text.lower().split())
            total = np.zeros(weights.shape[1])
            for start in range(0, len(words), PART_WORDS):
                part = words[start : start + PART_WORDS]
                if len(known) + len(part) > CACHE_WORDS:
                    known.clear()
                total += np.add.reduce(rows.take([known[word] for word in part], axis=0))
            losses = self.losses(total / len(words) + self.bias)
            chances = np.exp(-len(self.reliability) * (losses - losses.min()))
            best = int(losses.argmin())
            runner_up = np.partition(losses, 1)[1] if len(losses) > 1 else np.inf
            ambiguous = bool(runner_up - losses[best] < MIN_MARGIN)
            return self.languages[best], float(chances[best] / chances.sum()), ambiguous

        return predict


def fit_language_model(
    examples: Iterable[tuple[str, str]], epochs: int = 4, rate: float = 20.0, seed: int = 5
) -> LanguageModel:
    """Train one logistic classifier for each bit of the code, all in one pass over the texts.

    A bit's reliability is its accuracy over chance on a fifth of the examples, which the
    training leaves out. Without examples every text is of unknown language.
    """
    examples = [(text, label) for text, label in examples if text and text.split()]
    languages = tuple(sorted({label for _, label in examples}))
    code = codewords(len(languages))
    documents = [(*_document(text), languages.index(label)) for text, label in examples]
    random = np.random.default_rng(seed)
    order = random.permutation(len(documents))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    weights, bias = np.zeros((BUCKETS, code.shape[1])), np.zeros(code.shape[1])
    for _ in range(epochs):
        for i in random.permutation(order):
            features, shares, language = documents[i]
            truth = code[language]
            pull = truth / (1 + np.exp(np.clip(truth * (shares @ weights[features] + bias), -500, 500)))
            weights[features] += rate * shares[:, None] * pull
            bias += 0.01 * pull
    right = np.zeros(code.shape[1])
    for i in held:
        features, shares, language = documents[i]
        right += (shares @ weights[features] + bias) * code[language] > 0
    reliability = np.maximum(right / max(1, len(held)) - 0.5, 0) + 1e-3
    return LanguageModel(languages, code, reliability / reliability.sum(), weights, bias)


def language_model(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on up to about `per_language` documents of each known language in `docs`."""
    return fit_language_model(labelled_texts(docs, docs, "lang", per_language))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every whole text.

    Texts that are null or have no letter are `und` with score 0. Repeated rows are
    judged each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        predict = shared.value.predictor()
        return lambda id_, text: (id_, *predict(text))

    kind = dict(docs.dtypes)["doc_id"]
    return map_rows(
        docs.select("doc_id", F.col("text")), build, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"
    )
