"""Text column expressions: case changes, trimming, numerals, words, patterns and labels.

Everything here is a built-in Spark expression and runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, carriage return, form feed and
# vertical tab.
WORD_PATTERN = r"[^ \t\n\r\f\x0B]+"

# Characters removed from both ends by strip_chars' default.
DEFAULT_STRIP_SET = " .,!?-"

# Named extraction patterns for free text; digits and letters are ASCII only.
TEXT_PATTERNS = {
    "quad": r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}\.[0-9]{3}",
    "digits": r"[0-9]+",
    "capitalized": r"[A-Z][a-z]+",
}


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _with_small_sigmas(text: Column) -> Column:
    """The text with every capital sigma as the whole text's lower case has it.

    It is the only letter whose lower case depends on its neighbours, beyond punctuation too, so it
    has to be settled before the text is cut.  All but one letter keep their length in lower case;
    that one, a dotted capital I, is exchanged for a plain one to keep places equal.
    """
    characters = lambda value: F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    lowered = characters(F.lower(F.translate(text, "\u0130", "I")))
    settled = F.zip_with(characters(text), lowered, lambda c, low: F.when(c == "\u03a3", low).otherwise(c))
    return F.when(text.contains("\u03a3"), F.array_join(settled, "")).otherwise(text)


def title_case(text: Column) -> Column:
    """Title-case each letter that starts the text or follows a non-letter; other letters are as in ``lower(text)``.

    The text is cut into alternating runs of letters and non-letters; a letter run gets its
    first letter title-cased and the rest in lower case, and non-letter runs are kept as they are
    (so numerals with case forms, such as Roman numerals, stay unchanged).
    """
    runs = F.regexp_extract_all(_with_small_sigmas(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    styled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.initcap(F.left(r, F.lit(1))), F.substr(F.lower(r), F.length(F.lower(F.left(r, F.lit(1)))) + 1))
        ).otherwise(r),
    )
    return F.array_join(styled, "")


def strip_chars(text: Column, chars: str = DEFAULT_STRIP_SET) -> Column:
    """Remove every character of ``chars`` from both ends of the text."""
    return F.btrim(text, F.lit(chars))


def strip_numerics(text: Column) -> Column:
    """Remove characters of Unicode category N (digits of any script, letter and other numbers)."""
    return F.regexp_replace(text, r"\p{N}", "")


def reverse_words(text: Column) -> Column:
    """The words of the text in reverse order, joined by single spaces."""
    return F.array_join(F.reverse(words(text)), " ")


def distinct_chars(text: Column) -> Column:
    """Number of distinct Unicode code points in the text."""
    return F.size(F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)))


def term_count(text: Column, term: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``term``, counted left to right."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))
    return (removed / F.lit(len(term))).cast("int")


def first_position(text: Column, term: str, start: int = 0) -> Column:
    """0-based code-point index of the first occurrence at or after ``start``; -1 when none."""
    return (F.locate(term, text, start + 1) - 1).cast("int")


def value_after(text: Column, keyword: str, cut: str = "(") -> Column:
    """The word after the first word equal to ``keyword``, cut before ``cut``; null when absent."""
    ws = words(text)
    pos = F.array_position(ws, keyword)
    following = F.get(ws, pos.cast("int"))
    return F.when(pos > 0, F.substring_index(following, cut, 1))


def extract_all(text: Column, pattern: str) -> Column:
    """Every non-overlapping, leftmost-longest match of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def first_matching_label(text: Column, rules: list[tuple[str, str]], default: str) -> Column:
    """Label of the first ``(pattern, label)`` rule whose pattern is found in ``text``."""
    expr = None
    for pattern, label in rules:
        expr = (F.when(text.rlike(pattern), label) if expr is None else expr.when(text.rlike(pattern), label))
    return F.lit(default) if expr is None else F.coalesce(expr.otherwise(None), F.lit(default))
