"""Quality rules: word and line counts, and line labels from a conditional random field.

A linear-chain conditional random field marks each line of a document as content or
boilerplate, and the share of words in content lines decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import labelled_texts, map_rows

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# Documents of each label used to fit the line model.
TRAINING_DOCUMENTS = 1500
# How often the labels of lines are revised, and what a text's quality adds to their log odds.
RELABELLINGS = 2
EVIDENCE = 1.0
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
N_FEATURES = 10


def line_features(line: bytes, words: list[bytes], seen_before: bool) -> int:
    """What a line looks like, as a number whose bits are yes-or-no features."""
    n = len(words)

    def among(characters: bytes) -> int:
        return len(line) - len(line.translate(None, characters))

    upper = among(_UPPER)
    return (
        (n < 4)
        | (n >= 12) << 1
        | (10 * among(SYMBOLS) > 3 * n) << 2
        | (10 * line.count(b"!") > 3 * n) << 3
        | line.rstrip(SPACES).endswith((b".", b"?", b"!")) << 4
        | (upper > among(_LOWER)) << 5
        | (n > 4 and 5 * len(set(words)) < 3 * n) << 6
        | seen_before << 7
        | (10 * among(_DIGITS) > len(line)) << 8
        | (len(line) > 15 * n) << 9
    )


def label_lines(text: bytes) -> tuple[list[int], list[int], int]:
    """(features, word counts, repeated lines) of the lines that have a word."""
    features, sizes, seen, repeats = [], [], set(), 0
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            features.append(line_features(line, words, again))
            sizes.append(len(words))
    return features, sizes, repeats


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, first occurrences included."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:  # three numbers side by side would overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= repeated
    return int(covered.sum())


@dataclass(frozen=True)
class LineModel:
    """A two-label chain: content is 1, boilerplate is 0.

    `lines[features]` is how much a line favours content over boilerplate; `stay` and
    `change` score neighbouring lines with equal and different labels.
    """

    lines: tuple[float, ...]
    stay: float = 0.0
    change: float = 0.0

    def decode(self, features: list[int]) -> list[int]:
        """The labels of highest total score (Viterbi), content at a tie."""
        back, content, other = [], 0.0, 0.0
        for f in features:
            to_content = content + self.stay >= other + self.change
            to_other = content + self.change >= other + self.stay
            back.append((to_other, to_content))
            content, other = (
                self.lines[f] + (content + self.stay if to_content else other + self.change),
                content + self.change if to_other else other + self.stay,
            )
        label = int(content >= other)
        labels = []
        for step in reversed(back):
            labels.append(label)
            label = int(step[label])
        return labels[::-1]


def fit_line_model(examples: Iterable[tuple[str, int]], rounds: int = 150, rate: float = 2.0) -> LineModel:
    """Fit the chain by gradient ascent on the likelihood of whole label sequences.

    Each example is a text and its quality, 1 or 0. The labels of its lines are hidden: good texts
    have some boilerplate and bad ones some prose. They start as the text's quality, and after
    every fit each line takes the label that its own look suggests, with the text's quality as
    further evidence. How strongly neighbours agree is thus learned as well. Without examples of
    both kinds every line counts as content.
    """
    chains = [(label_lines(text.encode())[0], int(label)) for text, label in examples]
    chains = [(f[i : i + 32], y) for f, y in chains for i in range(0, len(f), 32)]
    if len({y for _, y in chains}) < 2:
        return LineModel((0.0,) * (1 << N_FEATURES))
    longest = max(len(f) for f, _ in chains)
    bits = np.zeros((len(chains), longest, N_FEATURES + 1))
    there = np.zeros((len(chains), longest), bool)
    for i, (f, _) in enumerate(chains):
        there[i, : len(f)] = True
        bits[i, : len(f), 0] = 1
        bits[i, : len(f), 1:] = (np.array(f)[:, None] >> np.arange(N_FEATURES)) & 1
    quality = np.array([y for _, y in chains])[:, None]
    truth = np.broadcast_to(quality, there.shape).astype(float)
    weights, link = np.zeros(N_FEATURES + 1), 0.0
    total = there.sum()
    for fit in range(RELABELLINGS + 1):
        equal = truth[:, 1:] == truth[:, :-1]
        for _ in range(rounds):
            content, together = _expected(bits @ weights, there, link)
            weights += rate * (np.einsum("ct,ctf->f", (truth - content) * there, bits) / total - 1e-4 * weights)
            if fit:  # at first all neighbours have equal labels, which says nothing
                link += rate * (((equal - together) * there[:, 1:]).sum() / total - 1e-2 * link)
        truth = (bits @ weights + np.where(quality == 1, EVIDENCE, -EVIDENCE) >= 0).astype(float)
    patterns = (np.arange(1 << N_FEATURES)[:, None] >> np.arange(N_FEATURES)) & 1
    return LineModel(tuple((weights[0] + patterns @ weights[1:]).tolist()), float(link), 0.0)


def _expected(scores: np.ndarray, there: np.ndarray, link: float) -> tuple[np.ndarray, np.ndarray]:
    """P(content) of each line and P(equal labels) of each pair of neighbours.

    Messages between neighbours are kept as log odds of content against boilerplate.
    """

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(link + odds, 0.0) - np.logaddexp(odds, link)

    scores = scores * there
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    for t in range(1, scores.shape[1]):
        ahead[:, t] = passed(ahead[:, t - 1] + scores[:, t - 1])
        behind[:, -t - 1] = passed(behind[:, -t] + scores[:, -t]) * there[:, -t]
    content = 1 / (1 + np.exp(-np.clip(ahead + behind + scores, -500, 500)))
    left, right = (ahead + scores)[:, :-1], (behind + scores)[:, 1:]
    equal = np.logaddexp(link + left + right, link)
    return content, np.exp(equal - np.logaddexp(equal, np.logaddexp(left, right)))


def judge(text: bytes, characters: int, model: LineModel) -> tuple:
    """All counts of one text, its content share, and whether it fails the base rules."""
    words = text.split()
    features, sizes, repeats = label_lines(text)
    repeated = repeated_words(words)
    content = sum(n for n, label in zip(sizes, model.decode(features)) if label)
    n = len(words)
    return (
        n,
        characters - len(text) + len(text.translate(None, SPACES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeats,
        repeated,
        n < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n,
        content / n if n else 0.0,
    )


COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double"
)


def judge_documents(docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """(doc_id, counts, base_failed, content_share, kept) of every document.

    A document is kept if it passes the base rules and at least `min_content_share` of
    its words are in content lines. Null, empty and blank texts have no words and fail.
    Repeated rows are judged each; an empty table gives an empty result.
    """

    def build():
        return lambda id_, text: (id_, *judge((text or "").encode(), len(text or ""), model))

    kind = dict(docs.dtypes)["doc_id"]
    judged = map_rows(docs.select("doc_id", "text"), build, f"doc_id {kind}, {COUNTS}")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content_share))


def keep_good(docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """The rows of `docs` that the rules keep, unchanged and judged row by row."""

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            judged = (judge((text or "").encode(), len(text or ""), model) for text in texts)
            keep = [not failed and share >= min_content_share for *_, failed, share in judged]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def line_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on up to about `per_label` documents of either quality."""
    return fit_line_model(labelled_texts(docs, labels, "quality", per_label))
