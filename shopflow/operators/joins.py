"""Joins: enrichment with a catalog, co-bucketed joins, rule matching and group failure counts.

Broadcasting is used only behind a size check (``small_enough``): one job counts the rows
and the bytes of text of at most ``limit(n + 1)`` rows, so it stops as soon as the side is
known to be too big.  Above the bound the join stays a shuffle join, where adaptive
execution splits skewed keys (a stock code on a tenth of all lines) and may still pick a
broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.workspace import session_settings

# Largest side a join broadcasts without being told to: rows, and bytes of raw values.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20
# Characters of the text pieces by which values and wildcard patterns meet.
PIECE = 3


def with_own_shuffle(df: DataFrame) -> DataFrame:
    """An aggregate made ready to meet a skewed table in a join.

    Adaptive execution splits a hot key only when both join inputs come straight from a shuffle;
    spreading the (small) aggregate first gives the join a shuffle of its own.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def small_enough(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                 max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` of values.

    Text counts its UTF-8 bytes and every other value 8 bytes.  The check reads no more than
    ``max_rows + 1`` rows.
    """
    width = F.lit(0)
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            width = width + F.lit(8)
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged."""
    return F.broadcast(df) if small_enough(df, max_rows, max_bytes) else df


def enrich(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
           rename: Mapping[str, str] | None = None, fallbacks: Mapping[str, Column] | None = None,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``right`` onto ``left`` by key columns, renaming clashing right columns first.

    ``fallbacks`` maps an output column to the expression used when it is null after the
    join (for example, a name falling back to an id).  Key columns appear once.
    """
    if rename:
        right = right.withColumnsRenamed(dict(rename))
    joined = left.join(maybe_broadcast(right, max_broadcast_rows), on=on, how=how)
    if fallbacks:
        joined = joined.withColumns({c: F.coalesce(F.col(c), fb) for c, fb in fallbacks.items()})
    return joined


def shuffle_join(left: DataFrame, right: DataFrame, key: str, partitions: int, target: str) -> DataFrame:
    """Inner sort-merge join on ``key`` with exactly ``partitions`` shuffle partitions, written to ``target``.

    Spark decides a join's shuffle parallelism when the plan is executed, from the session's
    ``spark.sql.shuffle.partitions`` (adaptive execution may then merge partitions), so the
    setting is applied -- and partition merging turned off -- only while this join is
    written, then restored.  The join is never broadcast.  Returns the written result.
    """
    spark = left.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined = left.join(right.hint("merge"), on=key, how="inner")
        joined.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def join_bucketed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join of two tables bucketed alike on ``key``: sort-merge, no broadcast, no exchange."""
    return left.join(right.hint("merge"), on=key, how="inner")


def wildcard_to_like(pattern: Column) -> Column:
    """A wildcard pattern ('*' = any run) as a LIKE pattern: ``\\``, ``%`` and ``_`` become literals."""
    escaped = F.regexp_replace(pattern, r"([\\%_])", r"\\$1")
    return F.replace(escaped, F.lit("*"), F.lit("%"))


def rule_patterns(rules: DataFrame, text_col: str = "rule_text") -> DataFrame:
    """One row per pattern of each rule: rule text split on runs of white space.

    ``piece`` is the beginning of the pattern's longest text between stars; a matching value contains it.
    """
    trimmed = F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "")
    patterns = rules.select(F.explode(F.split(trimmed, r"\s+", -1)).alias("pattern")).where(F.length("pattern") > 0)
    texts = F.transform(F.split("pattern", r"\*", -1), lambda t: F.struct(F.length(t).alias("n"), F.substring(t, 1, PIECE).alias("piece")))
    return patterns.select(wildcard_to_like(F.col("pattern")).alias("like_pattern"), F.array_max(texts)["piece"].alias("piece")).distinct()


def pieces(value: Column) -> Column:
    """All distinct substrings of up to ``PIECE`` characters, the empty one included."""
    longest = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{PIECE}}}))"), F.lit(1))
    every = F.flatten(F.transform(longest, lambda p: F.array(*[F.substring(p, 1, n) for n in range(1, PIECE + 1)])))
    return F.array_distinct(F.concat(F.array(F.lit("")), every))


def match_wildcards(df: DataFrame, col: str, rules: DataFrame, out: str = "matched",
                    text_col: str = "rule_text", max_broadcast_rows: int = 100_000) -> DataFrame:
    """Adds ``out``: true when the whole value of ``col`` matches any pattern of any rule.

    Values and patterns meet by a short piece of text that both contain, so a value is tried
    only against patterns that may match, however many there are.  A null value never matches.
    """
    patterns = maybe_broadcast(rule_patterns(rules, text_col), max_broadcast_rows)
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
    tried = values.select("value", F.explode(pieces(F.col("value"))).alias("piece")).join(patterns, "piece")
    hits = tried.where(F.like("value", F.col("like_pattern"))).select(F.col("value").alias(col)).distinct()
    found = df.join(with_own_shuffle(hits.withColumn(out, F.lit(True))), col, "left")
    return found.select(*df.columns, F.coalesce(out, F.lit(False)).alias(out))


def memberships(groups: DataFrame, group_col: str, members_col: str, member: str = "member",
                distinct: bool = True) -> DataFrame:
    """``(group, member)`` pairs from a list column, distinct unless told otherwise; null and empty lists give none.

    Callers that only count distinct groups or members downstream pass ``distinct=False`` and
    save a shuffle.
    """
    pairs = groups.select(group_col, F.explode(members_col).alias(member)).where(F.col(member).isNotNull())
    return pairs.distinct() if distinct else pairs


def failure_summary(groups: DataFrame, states: DataFrame, group_col: str = "cluster",
                    members_col: str = "servers", member_col: str = "server", state_col: str = "state",
                    failed_value: int = 0) -> DataFrame:
    """Counts groups holding at least one failed member and the distinct failed members in any group."""
    pairs = memberships(groups, group_col, members_col, member_col, distinct=False)
    failed = states.where(F.col(state_col) == failed_value).select(member_col).distinct()
    hits = pairs.join(failed, on=member_col, how="left_semi")
    return hits.agg(
        F.count_distinct(group_col).alias("failed_clusters"),
        F.count_distinct(member_col).alias("failed_servers"),
    )
