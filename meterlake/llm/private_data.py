"""Personal data and secrets in texts.

Four kinds have exact patterns: email, ip, card and phone. Other long codes and
numbers are only candidates. For these, simple labelers vote (a shape pattern, word
lists and the characters around), expectation-maximisation estimates from all votes
of the corpus how reliable each labeler is, and a span classifier trained on the
resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import map_rows, stored

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("secret", "number")
MIN_PROBABILITY = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What a secret looks like: a long code with a digit in it.
_CODE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+")
_RANDOM = re.compile(r"(?:[0-9a-f]{24,}|[0-9A-F]{24,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]{2}).{20,})")
# Names that announce a private value, and names of harmless codes and numbers.
PRIVATE_NAMES = frozenset(
    "access account apikey auth bearer bic card credential iban key mobile passport password passwd "
    "phone pin pwd secret session ssn tel telephone token".split()
)
HARMLESS_NAMES = frozenset(
    "article build checksum chapter commit digest file isbn issn item md5 no number order page part "
    "revision serial sha sha1 sha256 version".split()
)
_NAME = re.compile(r"([A-Za-z0-9]+)[^A-Za-z0-9]*$")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from their @ signs so that long texts stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _EMAIL.match(text, start) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield match.span()
        at = text.find("@", free)


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) in code points of the kinds that a pattern and a check settle."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if "@" in text:
        spans["email"] = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans["ip"].append(m.span())
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans["card"].append(m.span())
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


YES, NO, NONE = 2, 1, 0


def _shape_vote(value: str, before: str) -> int:
    if _RANDOM.fullmatch(value):
        return YES
    return NO if sum(c.isdigit() for c in value) <= 2 else NONE


def _name_vote(value: str, before: str) -> int:
    name = _NAME.search(before)
    name = name[1].lower() if name else ""
    return YES if name in PRIVATE_NAMES else NO if name in HARMLESS_NAMES else NONE


def _context_vote(value: str, before: str) -> int:
    near = before.rstrip(" \"'")
    return YES if near.endswith(("=", ":")) else NO if before.endswith(("/", ".", "#")) else NONE


def _change_vote(value: str, before: str) -> int:
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return YES if changes >= 6 else NO if changes <= 2 else NONE


LABELERS = (_shape_vote, _name_vote, _context_vote, _change_vote)
N_FEATURES = 5


def _features(value: str, before: str, number: bool) -> int:
    """Yes-or-no features of a span, which the final classifier weighs."""
    return (
        number
        | (len(value) >= 24) << 1
        | before.endswith(('"', "'")) << 2
        | (before.rstrip(" \"'")[-1:] in ("=", ":")) << 3
        | bool(_RANDOM.fullmatch(value)) << 4
    )


def candidate_spans(text: str, taken: dict[str, list[tuple[int, int]]]) -> Iterator[tuple[str, int, int, int]]:
    """(kind, start, end, pattern) of codes and numbers that no exact span touches.

    `pattern` packs the labelers' votes and the classifier's features into one number.
    """
    if not _DIGIT.search(text):
        return
    busy = sorted(span for spans in taken.values() for span in spans)
    found = [("secret", *m.span()) for m in _CODE.finditer(text) if not m[0].isdigit()]
    found += [("number", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 9]
    next_free, at = 0, 0
    for kind, start, end in sorted(found, key=lambda f: (f[1], -f[2])):
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if start < next_free or at < len(busy) and busy[at][0] < end:
            continue
        next_free = end
        value, before = text[start:end], text[max(0, start - 40) : start]
        pattern = 0
        for labeler in LABELERS:
            pattern = pattern * 3 + labeler(value, before)
        yield kind, start, end, pattern << N_FEATURES | _features(value, before, kind == "number")


def accepted_patterns(counts: dict[int, int], min_probability: float = MIN_PROBABILITY) -> list[int]:
    """The candidate patterns that the trained classifier takes for private data.

    `counts` has the number of candidates of each pattern in the whole corpus. First,
    expectation-maximisation finds each labeler's chance of every vote on private and on
    harmless spans, starting from labelers that are right more often than not. Then a
    logistic classifier learns the spans' features from the resulting probabilities.
    """
    if not counts:
        return []
    patterns = np.array(sorted(counts))
    number = np.array([counts[p] for p in sorted(counts)], float)
    votes = np.array([[(p >> N_FEATURES) // 3**i % 3 for i in range(len(LABELERS))] for p in patterns.tolist()])
    cast = np.eye(3)[votes]
    # Imagined votes that keep the two classes apart: none, no, yes on harmless, private spans.
    prior = np.array([[5.0, 4.0, 1.0], [5.0, 1.0, 4.0]])
    chance = np.repeat((prior / prior.sum(1, keepdims=True))[:, None, :], len(LABELERS), axis=1)
    share = 0.5
    for _ in range(100):
        score = np.einsum("plv,clv->pc", cast, np.log(chance)) + np.log([1 - share, share])
        private = 1 / (1 + np.exp(score[:, 0] - score[:, 1]))
        weight = np.stack([1 - private, private]) * number
        chance = np.einsum("cp,plv->clv", weight, cast) + prior[:, None, :]
        chance /= chance.sum(2, keepdims=True)
        share = (weight[1].sum() + 1) / (number.sum() + 2)
    # Patterns weigh in by the root of their count, so that a mass of one kind leaves room for others.
    weight = np.sqrt(number) / np.sqrt(number).sum()
    features = np.column_stack([np.ones(len(patterns)), cast[:, :, 2] - cast[:, :, 1]])
    features = np.column_stack([features, (patterns[:, None] >> np.arange(N_FEATURES)) & 1])
    weights = np.zeros(features.shape[1])
    for _ in range(3000):
        predicted = 1 / (1 + np.exp(-features @ weights))
        weights += 2.0 * (features.T @ (weight * (private - predicted)) - 1e-4 * weights)
    return patterns[1 / (1 + np.exp(-features @ weights)) >= min_probability].tolist()


def _digest(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def _corpus_patterns(patterns: DataFrame) -> dict[int, int]:
    """Candidates by pattern; there are at most a few thousand different patterns."""
    return {r[0]: r[1] for r in patterns.groupBy("pattern").count().collect()}


def find_private_data(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, exact, added) of every document.

    `exact` lists the spans of the four exact kinds as kind:start:end, by kind and start;
    `added` lists those that the classifier accepts. Null and empty texts have none.
    Repeated rows are searched each; an empty table gives an empty result.
    """

    def build():
        def search(id_, text):
            spans = exact_spans(text or "")
            found = [(f"{k}:{a}:{b}", p) for k, a, b, p in candidate_spans(text or "", spans)]
            return (id_, *(len(spans[k]) for k in KINDS), _digest(spans), found)

        return search

    kind = dict(docs.dtypes)["doc_id"]
    found = stored(
        map_rows(
            docs.select("doc_id", "text"),
            build,
            f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, exact string, "
            "candidates array<struct<span: string, pattern: long>>",
        ),
        "private-data",
    )
    accepted = accepted_patterns(
        _corpus_patterns(found.select(F.explode("candidates.pattern").alias("pattern"))), min_probability
    )
    return found.withColumn("added", _accepted_spans(F.col("candidates"), accepted)).drop("candidates")


def _accepted_spans(candidates: Column, accepted: list[int]) -> Column:
    """The spans of accepted candidates, by kind and start."""
    good = F.filter(candidates, lambda c: c["pattern"].isin(accepted) if accepted else F.lit(False))

    def of_kind(kind: str) -> Column:
        return F.filter(good, lambda c: c["span"].startswith(f"{kind}:"))

    by_kind = [of_kind(kind) for kind in EXTRA_KINDS]
    return F.array_join(F.concat(*by_kind)["span"], ",")


def mask(text: str, accepted: frozenset[int]) -> str:
    """`text` with every private span replaced by its kind in square brackets."""
    exact = exact_spans(text)
    spans = [(a, b, kind) for kind in KINDS for a, b in exact[kind]]
    spans += [(a, b, kind) for kind, a, b, pattern in candidate_spans(text, exact) if pattern in accepted]
    parts, done = [], 0
    for start, end, kind in sorted(spans):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = end  # what sticks out of an overlapping span goes as well
    return "".join(parts) + text[done:]


def mask_private_data(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """`docs` with private data masked in `text`; all other columns and null texts stay.

    The texts are read twice: once to learn from the whole corpus' candidates, once to
    mask. `n_chars`, if there is one, follows the new text.
    """

    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(p for *_, p in candidate_spans(text, exact_spans(text)))
            patterns = [p for p, n in seen.items() for _ in range(n)]
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.int64())], names=["pattern"])

    accepted = frozenset(
        accepted_patterns(_corpus_patterns(docs.select("text").mapInArrow(count, "pattern long")), min_probability)
    )

    def rewrite(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and mask(t, accepted) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    masked = docs.mapInArrow(rewrite, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked
