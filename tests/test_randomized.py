"""Column expressions against plain-Python versions on many generated values (made-up inputs)."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from shopflow.functions import dates, text
from shopflow.operators.joins import match_wildcards

SEED = 20240611


def _py_invoice_time(s):
    m = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{1,2})\.([0-9]{2})", s or "")
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def _py_slash_date(s):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s or "")
    if not m:
        return None
    mo, d, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _noisy_dates(rng, n):
    out = []
    for _ in range(n):
        d, mo, y = rng.randint(0, 32), rng.randint(0, 13), rng.choice([1999, 2000, 2010, 2012, 2100, 20100])
        h, mi = rng.randint(0, 25), rng.randint(0, 61)
        s = rng.choice([
            f"{d:02d}-{mo:02d}-{y:04d} {h}.{mi:02d}", f"{d:02d}-{mo:02d}-{y:04d} {h:02d}.{mi:02d}",
            f"{d}-{mo}-{y} {h}.{mi:02d}", f"{d:02d}-{mo:02d}-{y:04d} {h}:{mi:02d}", f" {d:02d}-{mo:02d}-{y:04d} {h}.{mi:02d}",
            "", f"{mo}/{d}/{y}", f"{mo:02d}/{d:02d}/{y}", f"{mo}/{d:02d}/{y} ", f"{mo}/{d}/{y % 100}",
        ])
        out.append(s)
    return out + [None]


def test_date_parsers_match_python(spark):
    values = _noisy_dates(random.Random(SEED), 3000)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        dates.parse_invoice_timestamp(F.col("s")), dates.parse_invoice_day(F.col("s")), dates.parse_slash_date(F.col("s"))
    ).collect()
    for v, (ts, day, slash) in zip(values, got):
        want = _py_invoice_time(v)
        assert ts == want, v
        assert day == (want.date() if want else None), v
        assert slash == _py_slash_date(v), v


def test_integer_parts_match_python(spark):
    rng = random.Random(SEED + 1)
    pool = ["7", "07", "+3", "-12", " 1984", "1984 ", "\t5\n", "19x6", "N/A", "", "1.0", "٣", "2147483648", "-0"]
    values = [rng.choice(pool) for _ in range(500)] + [None]

    def py(v):
        if v is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v, re.ASCII):
            return None
        n = int(v.strip())
        return n if -2**31 <= n < 2**31 else None

    got = spark.createDataFrame([(v,) for v in values], "s string").select(dates.integer_part(F.col("s"))).collect()
    assert [r[0] for r in got] == [py(v) for v in values]


def test_term_and_word_functions_match_python(spark):
    rng = random.Random(SEED + 2)
    alphabet = ["version", "ver", "sion", " ", "  ", "\t", "\n", "a", "é", "(", "3.9", "Version", "x"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(800)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        text.term_count(F.col("s"), "version"), text.first_position(F.col("s"), "version"),
        text.reverse_words(F.col("s")), text.value_after(F.col("s"), "version"), text.distinct_chars(F.col("s")),
    ).collect()
    for v, (count, pos, rev, after, chars) in zip(values, got):
        if v is None:
            assert (count, pos, rev, after, chars) == (None, None, None, None, None)
            continue
        words = re.findall(r"[^ \t\n\r\f\x0b]+", v)
        assert count == v.count("version") and pos == v.find("version"), v
        assert rev == " ".join(reversed(words)), v
        nxt = words[words.index("version") + 1].split("(")[0] if "version" in words[:-1] else None
        assert after == nxt, v
        assert chars == len(set(v)), v


def test_wildcards_match_python(spark):
    rng = random.Random(SEED + 3)
    letters = ["a", "b", "%", "_", "\\", "*"]
    rules = [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 3)))
             for _ in range(12)]
    words = ["".join(rng.choice(letters[:-1]) for _ in range(rng.randint(0, 5))) for _ in range(400)] + [None]
    pats = [re.compile("".join(".*" if ch == "*" else re.escape(ch) for ch in p), re.DOTALL) for r in rules for p in r.split()]
    rules_df = spark.createDataFrame([(r,) for r in rules], "rule_text string")
    df = spark.createDataFrame(list(enumerate(words)), "k int, w string")
    got = {r["k"]: r["matched"] for r in match_wildcards(df, "w", rules_df).collect()}
    for k, w in enumerate(words):
        assert got[k] == (w is not None and any(p.fullmatch(w) for p in pats)), (w, rules)


def test_title_case_matches_python(spark):
    import unicodedata

    rng = random.Random(SEED + 4)
    pieces = ["a", "B", "é", "Ö", "ß", "1", " ", "-", "'", "Ⅻ", "ǆ", "σ", "Σ", "ς", "İ", ".", "\u0301", "😀", "日", "\n", "x2y"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 10))) for _ in range(600)] + [None]

    def py(s):
        # Letters after letters are those of the whole text's lower case, where a final sigma has its own form.
        if s is None:
            return None
        low, out, after_letter = s.replace("\u0130", "I").lower(), [], False
        for ch, small in zip(s, low, strict=True):
            letter = unicodedata.category(ch).startswith("L")
            out.append(ch if not letter else ch.title() if not after_letter else ch.lower() if ch == "\u0130" else small)
            after_letter = letter
        return "".join(out)

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.title_case(F.col("s"))).collect()]
    assert got == [py(v) for v in values]
