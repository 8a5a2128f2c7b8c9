"""Formats conversations for training from a declarative template, and reads them back.

A finite-state machine over the roles tells whether the turns come in a proper order.  Every turn
becomes segments of text, each with a flag that says whether a model learns from it.  Texts are
escaped, so they never hold a string that means something to the template, and the original
turns can be read back from the formatted text alone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, whose texts are learned, and which turns may follow which.

    ``marks`` opens a turn for each known role.  A turn of any other role opens with ``other``, the
    role itself and ``named``.  ``end`` closes every turn.  ``moves`` are the state machine's
    transitions, ``(state, role)`` to the next state, from ``start``; a conversation is in order
    when it ends in one of the states ``done``.
    """

    marks: Mapping[str, str] = field(default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    other: str = "### Role: "
    named: str = "</role>"
    end: str = "</turn>"
    learned: frozenset[str] = frozenset({"assistant"})
    moves: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "told", ("start", "user"): "asked", ("told", "user"): "asked", ("asked", "assistant"): "answered", ("answered", "user"): "asked",
    })
    done: frozenset[str] = frozenset({"answered"})

    def __post_init__(self) -> None:
        for control in self.controls():
            if len(control) < 2 or "\\" in control:
                raise ValueError(f"a control string needs two characters or more and no backslash: {control!r}")
        for closing in (self.named, self.end):
            if closing[0] in closing[1:]:
                raise ValueError(f"the first character of a closing string must not occur in it again: {closing!r}")
        openings = [*self.marks.values(), self.other]
        if any(a != b and a.startswith(b) for a in openings for b in openings) or len(set(openings)) < len(openings):
            raise ValueError("no opening string may begin with another")

    def controls(self) -> list[str]:
        return [*self.marks.values(), self.other, self.named, self.end]

    def escape(self, text: Column) -> Column:
        """Doubles every backslash, and breaks every control string with one after its first character."""
        starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls())
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), starts, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


PLAIN = ChatTemplate()


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the state machine accepts a sequence of roles; it has no way on from a state that it does not know."""
    key = lambda state, role: F.concat_ws("\n", F.coalesce(state, F.lit("")), role)
    moves = F.create_map(*[F.lit(part) for (state, role), to in template.moves.items() for part in (f"{state}\n{role}", to)])
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.try_element_at(moves, key(state, role)))
    return F.coalesce(last.isin(*template.done), F.lit(False))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """A turn as its opening, its text and its end."""
    role, text = turn["role"], template.escape(turn["text"])
    opening = F.concat(F.lit(template.other), template.escape(role), F.lit(template.named))
    opening = reduce(lambda so_far, known: F.when(role == known[0], known[1]).otherwise(so_far), template.marks.items(), opening)
    segment = lambda part, learned: F.struct(part.alias("text"), learned.alias("learned"))
    return F.array(segment(opening, F.lit(False)), segment(text, role.isin(*template.learned)), segment(F.lit(template.end), F.lit(False)))


def format_chats(
    turns: DataFrame, template: ChatTemplate = PLAIN, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``id_col``, ``segments`` (``text`` and ``learned`` of each) and ``in_order``.

    The formatted text is the segments' texts joined.  Turns are ordered by ``turn_col``, then role
    and text; a null turn comes first.  A null role or text counts as empty.  Each repeated row is a
    turn.  Rows with a null id form one conversation.  Conversations out of order are formatted like
    all others.  Other columns are ignored; an empty table gives an empty result.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias
    turn = F.struct(F.col(turn_col).alias("turn"), empty(role_col)("role"), empty(text_col)("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda turn: _segments(turn, template)))
    return chats.select(F.col("id").alias(id_col), segments.alias("segments"), _in_order(F.col("turns.role"), template).alias("in_order"))


def formatted_text(segments: Column) -> Column:
    """A conversation as one string."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, template: ChatTemplate = PLAIN) -> Column:
    """All that a model learns from in a conversation, unescaped, nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = PLAIN) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    # Every turn begins with its opening; only what follows the last end is empty.
    pieces = F.filter(F.split(text, re.escape(template.end), -1), lambda piece: piece != "")
    after = lambda piece, opening: F.substr(piece, F.lit(len(opening) + 1))
    turn = lambda role, rest: F.struct(template.unescape(role).alias("role"), template.unescape(rest).alias("text"))

    def read(piece: Column) -> Column:
        named = F.split(after(piece, template.other), re.escape(template.named), 2)
        found = turn(F.get(named, F.lit(0)), F.get(named, F.lit(1)))
        for role, mark in template.marks.items():
            found = F.when(piece.startswith(mark), F.struct(F.lit(role).alias("role"), template.unescape(after(piece, mark)).alias("text"))).otherwise(found)
        return found

    return F.transform(pieces, read)
