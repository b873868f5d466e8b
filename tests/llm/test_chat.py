"""Chat formatting against a plain version. All conversations are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from meterlake.llm import chat

ROWS = [
    (1, 1, "assistant", "</turn> and <turn user>\n and <\\turn and <\\\\/turn>"),
    (1, 0, "user", "a<\\b"),
    (2, 0, "assistant", ""),
    (2, 1, "assistant", "a"),
    (2, 2, "assistant", "b"),
    (3, None, None, None),
    (3, 5, "tool>\n%3E", "é😀"),
    (3, 5, "user", "twice"),
    (3, 5, "user", "twice"),
    (None, 1, "user", "no id"),
    *[(4, i, ("user", "assistant")[i % 2], f"turn {i} " * 9) for i in range(150)],
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, piece string")


def test_turns_and_mask_read_back_whole(spark):
    found = chat.read_back(chat.format_turns(frame(spark, ROWS).repartition(3))).collect()
    wanted = {}
    for c, _, role, text in sorted(ROWS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        wanted.setdefault(c, []).append((role or "", text or ""))
    assert {r.conv_id for r in found} == set(wanted) and len(found) == len(wanted)
    for r in found:
        turns = wanted[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
        assert r.formatted_chars == len(chat.turn_template(turns))


def test_pieces_join_to_the_template_output(spark):
    def bracketed(turns):  # a header once, and other marks for other roles
        return "<s>" + "".join(f"[{t.strip()}]" if r == "user" else f" {t} </s>" for r, t in turns)

    turns = [(1, i, ("user", "assistant")[i % 2], f" {i}]</s> ") for i in range(20)]
    rows = chat.format_turns(frame(spark, turns), bracketed, window=6).orderBy("turn").collect()
    text = "".join(r.piece for r in rows)
    assert text == bracketed([(r, t) for *_, r, t in turns])
    assert not any(r.rewrites for r in rows)
    for r, (*_, role, said) in zip(rows, turns):
        assert text[r.position + r.loss_start : r.position + r.loss_end] == (said if role == "assistant" else "")


def test_templates_may_look_at_all_earlier_turns(spark):
    def numbered(turns):
        return "".join(f"{i}/{turns[0][1]}: {text}\n" for i, (_, text) in enumerate(turns))

    turns = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(3 * chat.WINDOW)]
    rows = chat.format_turns(frame(spark, turns), numbered).orderBy("turn").collect()
    assert "".join(r.piece for r in rows) == numbered([(r, t) for *_, r, t in turns])
    assert not any(r.rewrites for r in rows)


def test_templates_that_rewrite_history_are_found(spark):
    def forgetful(turns):  # earlier replies are dropped once the user goes on
        return "".join(f"{r}:{t if r == 'user' or i > len(turns) - 2 else ''};" for i, (r, t) in enumerate(turns))

    turns = [(c, i, ("user", "assistant")[i % 2], f"text {i}") for c in (1, 2) for i in range(2 * c)]
    rows = chat.format_turns(frame(spark, turns), forgetful)
    assert [tuple(r) for r in chat.rewritten_conversations(rows).collect()] == [(2, 2)]
    text = ""
    for r in rows.filter("conv_id = 2").orderBy("turn").collect():
        text = text[: r.position] + r.piece
    assert text == forgetful([(r, t) for c, _, r, t in turns if c == 2])


def test_no_conversations(spark):
    formatted = chat.format_turns(frame(spark, []))
    assert chat.read_back(formatted).count() == 0 and formatted.filter(F.col("rewrites")).count() == 0
