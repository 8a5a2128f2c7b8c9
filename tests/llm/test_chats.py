"""Conversations are formatted and read back, compared with plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopflow.llm.chats import ChatTemplate, format_chats, formatted_text, learned_text, read_turns
from shopflow.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string, turns int, segments string"


def made_up_turns() -> list[tuple]:
    """Conversations made up for the test: scraps of control strings, backslashes, nulls, repeated and unordered turns."""
    rng = random.Random(3)
    scraps = ["\\", "#", "##", "### ", "### User: ", "### Assistant: ", "</turn>", "<", "/turn>", "</role>", "### Role: ", "é", "\U0001f600", "\n", "ok", "$0", "\\Q"]
    roles = ["user", "assistant", "system", None, "", "tool", "</role>", "User"]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(scraps, k=rng.randrange(9)))) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(100, 0, "user", None), (100, 1, "assistant", ""), (101, 1, "assistant", "x" * 300_000), (101, 0, "user", "again"), (101, 0, "user", "again")]
    rows += [(102, None, "user", "no turn"), (102, 3, "assistant", "last"), (None, 0, "user", "no id")]
    return [(*row, 1, "s") for row in rows]


def expected() -> dict:
    chats = {}
    for conv, turn, role, text, *_ in made_up_turns():
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(turns)] for conv, turns in chats.items()}


def test_turns_are_read_back_and_only_answers_are_learned(spark):
    chats = format_chats(spark.createDataFrame(made_up_turns(), SCHEMA).repartition(3))
    text = chats.select("conv_id", formatted_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    rows = {r.conv_id: r for r in text.withColumn("back", read_turns(F.col("text"))).collect()}
    for conv, turns in expected().items():
        assert [tuple(turn) for turn in rows[conv].back] == turns
        assert rows[conv].learned == "".join(t for role, t in turns if role == "assistant")
        assert rows[conv].text.count("</turn>") == len(turns)
        assert sum(rows[conv].text.count(mark) for mark in ("### System: ", "### User: ", "### Assistant: ", "### Role: ")) == len(turns)
    assert len(rows) == len(expected())


def test_digests(spark):
    for r in chat_digests(spark.createDataFrame(made_up_turns(), SCHEMA)).collect():
        turns = expected()[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), sha(learned))


@pytest.mark.parametrize(("roles", "fine"), [
    ("user assistant", True), ("system user assistant user assistant", True), ("user", False), ("assistant", False), ("user user assistant", False),
    ("user assistant system", False), ("system assistant", False), ("user tool assistant", False),
])
def test_order_of_roles(spark, roles, fine):
    turns = [(1, i, role, "x") for i, role in enumerate(roles.split())]
    assert format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first().in_order is fine


def test_another_template(spark):
    template = ChatTemplate(marks={"human": "[[H]]", "bot": "[[B]]"}, other="[[O]]", named="[]]", end="<>", learned=frozenset({"bot"}), moves={("start", "human"): "end"}, done=frozenset({"end"}))
    chats = format_chats(spark.createDataFrame([(1, 0, "human", "[[B]]<>\\"), (2, 0, "x[]]", "<<>>")], "conv_id long, turn long, role string, text string"), template)
    back = chats.select("conv_id", "in_order", read_turns(formatted_text(F.col("segments")), template).alias("turns")).orderBy("conv_id").collect()
    assert [(r.in_order, *map(tuple, r.turns)) for r in back] == [(True, ("human", "[[B]]<>\\")), (False, ("x[]]", "<<>>"))]


@pytest.mark.parametrize("wrong", [{"end": "x"}, {"end": "\\end"}, {"end": "--"}, {"marks": {"user": "### Role: x"}}])
def test_templates_that_cannot_be_read_back_are_refused(wrong):
    with pytest.raises(ValueError):
        ChatTemplate(**wrong)


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
