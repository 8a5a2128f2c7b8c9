"""Quality rules as a short-circuit cascade: the rules that reject most per cost run first.

All rules are column expressions.  On a sample each rule's running time and rejections are
measured; the rules are then chained in order of rejections per second, and a document meets a
rule only while all earlier ones let it pass.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import stored

WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: How often each rule is timed, on how many copies of the sample, and the least cost that can be told from none.
TIMINGS, SAMPLE_COPIES, LEAST_SECONDS = 3, 5, 0.001


def text_statistics(rows: DataFrame) -> DataFrame:
    """Adds word and line statistics of the column ``text`` to ``rows``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    the words inside three-word windows that occur more than once in the text.
    """
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = rows.withColumns({"_words": words, "_lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # Each window's hash makes room in its low bits for the window's position; sorting then puts
    # equal windows side by side, and the full hashes confirm them.
    bits = F.length(F.bin(F.size("_hashes"))).cast("int")
    rows = rows.withColumns({
        "_windows": F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
        "_bits": bits,
    })
    packed = F.transform("_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))
    rows = rows.withColumns({"_sorted": F.sort_array(packed), "_mask": F.expr("shiftleft(1L, _bits) - 1")})

    def place(packed_window: Column) -> Column:
        return packed_window.bitwiseAND(F.col("_mask")).cast("int")

    def same(a: Column, b: Column) -> Column:
        alike = F.call_function("shiftright", a.bitwiseXOR(b), F.col("_bits")) == 0
        return alike & (F.get("_windows", place(a)) == F.get("_windows", place(b)))

    twice = F.filter("_sorted", lambda w, i: F.coalesce(same(w, F.get("_sorted", i + 1)), F.lit(False)) | F.coalesce(same(w, F.get("_sorted", i - 1)), F.lit(False)))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(twice, place)))
    covered = F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3))))
    rows = rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))
    return rows.drop("_lines", "_hashes", "_windows", "_bits", "_sorted", "_mask", "_starts")


def default_rules() -> dict[str, Column]:
    """Names and conditions under which a document is rejected, over ``text`` and its statistics."""
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return {
        "symbols": share(F.col("n_symbols"), F.col("word_chars")) > 0.1,
        "repeated lines": share(F.col("n_dup_lines"), F.size(F.split("text", "\n"))) > 0.5,
        "word length": ~share(F.col("word_chars"), F.col("n_words")).between(2, 20),
        "shouting": share(F.regexp_count("text", F.lit(r"\b\p{Lu}{2,}\b")), F.col("n_words")) > 0.5,
        "no letters": share(F.regexp_count("text", F.lit(r"(?<!\p{L})\p{L}")), F.col("n_words")) < 0.5,
        "stuck words": share(F.regexp_count("text", F.lit(r"(?<!\S)(\S+)(?= \1(?!\S))")), F.col("n_words")) > 0.3,
    }


def _seconds(sample: DataFrame, rejects: Column) -> tuple[float, int]:
    """The least time that a rule takes over the sample, and how many texts it rejects."""
    times = []
    for _ in range(TIMINGS):
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        times.append(time.perf_counter() - began)
    return min(times), rejected


def ordered_rules(texts: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejected documents per second, most first, measured on about ``sample_rows`` rows.

    A rule's cost is what it takes longer than a rule that looks at text and statistics but does nothing
    with them, which is timed first and so warms up as well.  The sample stays in memory meanwhile, several times
    over, so that the rules' own work shows.  Rows are drawn where they are read, so no text is
    moved.  Rules of the same rate keep their given order.  An empty table leaves the order as it is.
    """
    part = min(1.0, sample_rows / max(1, texts.count()))
    sample = stored(text_statistics(texts.sample(part, seed=1)), "rule-sample")
    sample = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_COPIES)))).cache()
    nothing, _ = _seconds(sample, F.length("text") + F.col("n_words") < 0)
    rates = {}
    for name, rejects in rules.items():
        seconds, rejected = _seconds(sample, rejects)
        rates[name] = rejected / max(seconds - nothing, LEAST_SECONDS)
    sample.unpersist()
    return sorted(rules, key=lambda name: -rates[name])


def quality_verdicts(docs: DataFrame, rules: Mapping[str, Column] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its statistics, ``base_failed`` (too few words or mostly repeated ones) and ``kept``.

    ``kept`` is true when the base checks and every rule let the document pass.  A null text has no
    words and fails; null and repeated ids are carried along; other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order, rows = ordered_rules(texts, rules), text_statistics(texts)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~base_failed
    for name in order:
        kept = kept & ~rules[name]
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(F.col("id").alias(id_col), *measures, base_failed.alias("base_failed"), kept.alias("kept"))
