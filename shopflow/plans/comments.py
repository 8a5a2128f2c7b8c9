"""Text jobs over the free-text ``comments`` of ``survey_responses``.

Each job is one projection of built-in string, regex and array expressions, so whole
comments of any length are processed inside generated code, row by row, with no Python
workers.  A null comment gives nulls (or no rows, for extraction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import (
    TEXT_PATTERNS,
    distinct_chars,
    extract_all,
    first_position,
    reverse_words,
    strip_chars,
    strip_numerics,
    term_count,
    title_case,
    value_after,
)
from shopflow.workspace import load


def _comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "survey_responses").select("response_id", "comments")


def pattern_matches(df: DataFrame, id_col: str, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """One row per row, pattern and match: ``pattern`` name, 1-based ``match_index`` and ``match``."""
    per_pattern = F.array(*[
        F.struct(F.lit(name).alias("pattern"), extract_all(F.col(text_col), regex).alias("matches"))
        for name, regex in patterns.items()
    ])
    rows = df.where(F.col(text_col).isNotNull()).select(id_col, F.explode(per_pattern).alias("p"))
    return rows.select(
        id_col, F.col("p.pattern").alias("pattern"), F.posexplode(F.col("p.matches")).alias("pos", "match")
    ).select(id_col, "pattern", (F.col("pos") + 1).cast("int").alias("match_index"), "match")


def comment_pattern_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every match of the dotted-quad, digit-run and capitalised-word patterns in each comment."""
    return pattern_matches(_comments(spark, sf_dir), "response_id", "comments", TEXT_PATTERNS)


def comment_text_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upper, lower, title-cased and end-stripped forms of each comment."""
    c = F.col("comments")
    return _comments(spark, sf_dir).select(
        "response_id",
        F.upper(c).alias("upper_text"),
        F.lower(c).alias("lower_text"),
        title_case(c).alias("title_text"),
        strip_chars(c).alias("stripped_text"),
    )


def comment_strip_numerics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each comment without its numeric characters (Unicode category N)."""
    return _comments(spark, sf_dir).select("response_id", strip_numerics(F.col("comments")).alias("stripped"))


VERSION_TERM = "version"


def comment_term_occurrences(spark: SparkSession, sf_dir: str, term: str = VERSION_TERM, start: int = 0) -> DataFrame:
    """Per comment: non-overlapping occurrences of ``term`` and the 0-based index of the first (-1 when none)."""
    c = F.col("comments")
    return _comments(spark, sf_dir).select(
        "response_id", term_count(c, term).alias("term_count"), first_position(c, term, start).alias("first_position")
    )


def comment_reverse_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each comment's words in reverse order, joined by single spaces."""
    return _comments(spark, sf_dir).select("response_id", reverse_words(F.col("comments")).alias("reversed"))


def comment_distinct_chars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of distinct code points in each comment."""
    return _comments(spark, sf_dir).select("response_id", distinct_chars(F.col("comments")).alias("distinct_chars"))


def comment_version_token(spark: SparkSession, sf_dir: str, keyword: str = VERSION_TERM) -> DataFrame:
    """The word after the first word 'version', cut before '(' -- a version number such as 3.9.7.8."""
    return _comments(spark, sf_dir).select("response_id", value_after(F.col("comments"), keyword).alias("version"))
