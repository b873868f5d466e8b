"""A text classifier on learned subword vectors.

Every word is a set of hashed features: the word itself and its character n-grams. Each
feature has a learned vector; a word is the mean of its features, a document the mean of its
words, and a softmax over the document's vector gives the class probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import cut_long, labelled_texts, map_rows, utf8

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (1, 2, 3)
# Documents of each class used for fitting.
TRAINING_DOCUMENTS = 600
CACHE_WORDS = 400_000
PART_WORDS = 100_000
# Stands for a word that is the same as the one before it.
REPEATED = b"\x00again"


def subwords(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its n-grams, with marked ends."""
    marked = b"<" + word + b">"
    grams = [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [crc32(word, 1) % BUCKETS, *(crc32(g) % BUCKETS for g in grams)]


def words_of(text: bytes) -> tuple[list[bytes], int]:
    """A text's words, long ones in parts, and how many of them equal the word before."""
    words = cut_long(text.split())
    return words, sum(map(bytes.__eq__, words, words[1:]))


def _document(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct features and the weight of each in its mean."""
    words, repeats = words_of(text)
    counts = Counter(words)
    if repeats:
        counts[REPEATED] = repeats
    total = sum(counts.values())
    weights: dict[int, float] = {}
    for word, n in counts.items():
        features = subwords(word)
        share = n / total / len(features)
        for f in features:
            weights[f] = weights.get(f, 0.0) + share
    return np.fromiter(weights, np.int64, len(weights)), np.fromiter(weights.values(), np.float32, len(weights))


@dataclass(frozen=True)
class SubwordModel:
    """Each feature's share in the log odds of class 1, and the log odds of an empty text.

    The output is linear in the document's mean, so the vectors and the output weights
    fold into one number for each feature once the model is trained.
    """

    features: np.ndarray
    bias: float

    def scorer(self):
        """A function from a UTF-8 text to the probability of class 1."""
        features, bias = self.features.tolist(), self.bias

        class WordScores(dict):
            def __missing__(self, word: bytes) -> float:
                parts = subwords(word)
                self[word] = score = sum(map(features.__getitem__, parts)) / len(parts)
                return score

        scores = WordScores()

        def score(text: bytes) -> float:
            words, repeats = words_of(text)
            total = repeats * scores[REPEATED]
            for start in range(0, len(words), PART_WORDS):
                if len(scores) > CACHE_WORDS:
                    scores.clear()
                total += sum(map(scores.__getitem__, words[start : start + PART_WORDS]))
            odds = bias + total / max(1, len(words) + repeats)
            return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return score


def fit_subword_model(
    examples: Iterable[tuple[str, int]], epochs: int = 12, rate: float = 4.0, seed: int = 7
) -> SubwordModel:
    """Train vectors and output weights by stochastic gradient descent over the examples.

    Without examples every text gets 0.5; with examples of one class only, the model
    follows that class.
    """
    examples = list(examples)
    documents = [(*_document(text.encode()), int(label)) for text, label in examples]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            features, weights, label = documents[i]
            mean = weights @ vectors[features]
            odds = mean @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            # A feature's own step grows with the document's size, as its weight falls with it.
            size = np.float32(min(50.0, 1 / float(weights @ weights + 1e-6))) if len(weights) else 0
            back = output @ error
            output -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            vectors[features] -= (0.1 * step * size) * weights[:, None] * back
            done += 1
    odds = output[:, 1] - output[:, 0]
    return SubwordModel((vectors @ odds).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> SubwordModel:
    """Fit on up to about `per_label` documents of either quality."""
    return fit_subword_model(labelled_texts(docs, labels, "quality", per_label))


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, score) with the probability of class 1 for every whole text.

    Null, empty and blank texts get the model's base rate. Repeated rows are scored each;
    an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        score = shared.value.scorer()
        return lambda id_, text: (id_, score(text))

    kind = dict(docs.dtypes)["doc_id"]
    return map_rows(docs.select("doc_id", utf8(F.col("text"))), build, f"doc_id {kind}, score double")
