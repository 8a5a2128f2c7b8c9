"""Labelling of free-text gender answers from the survey.

The rules are ordered searches in the lower-cased answer; the first rule that matches
anywhere in the text gives the label.  ``^`` and ``$`` mean the ends of the whole text and
``.`` is one character other than a line break.  Null answers get the default label.

The same rules are offered three ways: as a built-in column expression (the fast path),
as a Python row function for a UDF, and as a function registered in the session catalog.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.text import first_matching_label

# Ordered gender rules (pattern, label) and the label used when none matches.
GENDER_RULES = [
    ("^f$|f.m|w.m", "Female"),
    ("^m$|ma|m.l", "Male"),
]
GENDER_DEFAULT = "Unknown"

_LINE_BREAKS = "\n\r\x85\u2028\u2029"


def _java_pattern(pattern: str) -> str:
    # Java's '.' already excludes line breaks; '$' must mean the very end of the text.
    return pattern.replace("$", r"\z")


def _python_pattern(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == ".":
            out.append(f"[^{_LINE_BREAKS}]")
        elif ch == "$":
            out.append(r"\Z")
        else:
            out.append(ch)
    return "".join(out)


def gender_label(answer: Column) -> Column:
    """Female / Male / Unknown label of a free-text answer, as a built-in expression."""
    rules = [(_java_pattern(p), label) for p, label in GENDER_RULES]
    return first_matching_label(F.lower(answer), rules, GENDER_DEFAULT)


def _row_function(rules: list[tuple[re.Pattern, str]], default: str) -> Callable[[str | None], str]:
    # A closure travels to the workers by value, so they need no installed copy of this package.
    def label_of(answer: str | None) -> str:
        """The same labelling for one Python value; used as a row function."""
        text = (answer or "").lower()
        return next((label for pattern, label in rules if answer is not None and pattern.search(text)), default)

    return label_of


parse_gender = _row_function([(re.compile(_python_pattern(p)), label) for p, label in GENDER_RULES], GENDER_DEFAULT)
