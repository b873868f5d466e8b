"""Chat conversations as training text, with a loss mask over the assistant's words.

The template is a black box: a function from a list of (role, text) turns to a string. Where a
turn stands in the output is found by rendering the conversation again with each further turn
and comparing the two outputs. What both start with was there before; the rest belongs to the
new turn. A template that changes earlier turns when a later one comes shows the same way.

The turns of a conversation pass in order through one task, and each is rendered after all turns
before it, as a template may look at any of them. `turn_template` writes every turn without looking
at the others, so there the rendered prefix starts anew after WINDOW turns. That gives the same text,
while work and memory don't grow with the length of a conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

WINDOW = 32
LEARNED = ("assistant",)


def turn_template(turns: Turns) -> str:
    """Every turn between `<turn role>` and `</turn>`, each mark with a line break after it.

    A mark inside a text gets a backslash after its `<`, and so does one that already has
    backslashes there. `plain_text` takes it out again. All other texts stay as they are.
    """
    return "".join(f"<turn {quote(role)}>\n{_escaped(text)}</turn>\n" for role, text in turns)


def _escaped(text: str) -> str:
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def plain_text(text: str) -> str:
    """A text of `turn_template` without its escapes."""
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


class Span(NamedTuple):
    """What a turn added to the output, and where its learned text lies in that."""

    kept: int  # characters of the output before that stay as they were
    piece: str
    start: int
    end: int


def locate_turn(template: Template, before: Turns, output: str, turn: tuple[str, str], learned: bool) -> Span:
    """The span of a turn that follows `before`, whose output is given."""
    full = template([*before, turn])
    kept = len(output) if full.startswith(output) else len(commonprefix([output, full]))
    if not learned:
        return Span(kept, full[kept:], 0, 0)
    # Two other texts in this place agree only in what the template puts around them.
    one, other = (template([*before, (turn[0], text)]) for text in "ab")
    head = len(commonprefix([one, other]))
    tail = len(commonprefix([one[::-1], other[::-1]]))
    return Span(kept, full[kept:], max(head - kept, 0), max(len(full) - tail - kept, 0))


def _formatted(template: Template, learned: frozenset[str], window: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, before, output, length = object(), [], "", 0
        for batch in batches:
            rows = []
            ids, roles, texts = (column.to_pylist() for column in batch.columns[:3])
            for name, role, text in zip(ids, roles, texts):
                if name != conversation:
                    conversation, before, output, length, number = name, [], "", 0, 0
                elif len(before) == window:
                    before = before[-1:]
                    output = template(before)
                turn = (role or "", text or "")
                span = locate_turn(template, before, output, turn, turn[0] in learned)
                rows.append((name, number, turn[0], length - len(output) + span.kept, span.kept < len(output), *span[1:]))
                before.append(turn)
                length += span.kept - len(output) + len(span.piece)
                output = output[: span.kept] + span.piece
                number += 1
            columns = list(zip(*rows)) or [()] * len(SPANS)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SPANS.types)], schema=SPANS)

    return run


SPANS = pa.schema(
    dict(
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        position=pa.int64(),
        rewrites=pa.bool_(),
        piece=pa.string(),
        loss_start=pa.int64(),
        loss_end=pa.int64(),
    )
)


def format_turns(
    turns: DataFrame,
    template: Template = turn_template,
    learned: tuple[str, ...] = LEARNED,
    window: int | None = None,
) -> DataFrame:
    """One row for each turn with what it adds to its conversation's training text.

    `turns` has conv_id, turn, role and text. The result has conv_id, turn (from 0), role,
    `position` (where the piece starts in the conversation's text), `rewrites` (whether the
    template changed earlier turns here, so that text after `position` was replaced), `piece`, and
    `loss_start` and `loss_end`, the learned characters of the piece, equal if there are none.
    Pieces of a conversation stand together and in order, so joining them gives its text.

    Every turn is rendered after the whole conversation before it, so work grows with the square of a
    conversation's length. For a template that looks no further back than one turn, give a `window`:
    the rendered prefix then starts anew after so many turns, with the last of them as context.
    `turn_template` has one by default.

    Only roles in `learned` are learned. Turns with equal numbers are ordered by role and text,
    null numbers come first. A null role or text is empty. Null ids form one conversation. An
    empty table gives an empty result.
    """
    if window is None and template is turn_template:
        window = WINDOW
    rows = turns.select("conv_id", "role", "text", "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        _formatted(template, frozenset(learned), window),
        "conv_id long, turn long, role string, position long, rewrites boolean, piece string, "
        "loss_start long, loss_end long",
    )


def rewritten_conversations(formatted: DataFrame) -> DataFrame:
    """Conversations whose earlier turns the template changed, with the first turn that did so.

    Their masks don't fit one joined text; train on each of their replies separately."""
    return formatted.filter("rewrites").groupBy("conv_id").agg(F.min("turn").alias("turn"))


_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


class _Reader:
    """Takes a conversation's text piece by piece and keeps digests of what it holds."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.rest = ""
        self.turns, self.learned = sha256(), sha256()
        self.counts = [0, 0, 0]

    def add(self, piece: str, start: int, end: int) -> None:
        learned = plain_text(piece[start:end])
        self.learned.update(learned.encode())
        self.counts[1] += len(learned)
        self.counts[2] += len(piece)
        self.rest += piece
        at = 0
        while found := _TURN.match(self.rest, at):
            self.turns.update(f"{unquote(found[1])}\n{plain_text(found[2])}\n".encode())
            self.counts[0] += 1
            at = found.end()
        self.rest = self.rest[at:]

    def row(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conversation} ends within a turn")
        turns, learned, length = self.counts
        return self.conversation, turns, self.turns.hexdigest(), learned, self.learned.hexdigest(), length


DIGESTS = pa.schema(
    dict(
        conv_id=pa.int64(),
        n_turns=pa.int64(),
        turns_sha256=pa.string(),
        loss_chars=pa.int64(),
        loss_sha256=pa.string(),
        formatted_chars=pa.int64(),
    )
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for name, piece, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            if reader is None or name != reader.conversation:
                if reader:
                    done.append(reader.row())
                reader = _Reader(name)
            reader.add(piece, start, end)
        yield _batch(done)
    if reader:
        yield _batch([reader.row()])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(DIGESTS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, DIGESTS.types)], schema=DIGESTS)


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's text holds, read from the output of `format_turns` itself.

    It must come from `turn_template`, and directly, as the order of its rows counts. Digests are
    those of all turns, as role and text with a line break after each, and of the learned text.
    """
    return formatted.select("conv_id", "piece", "loss_start", "loss_end").mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
