"""Reports with no SQL statement, checked against plain-Python computations over the same tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shopflow.plans import clusters, comments, invoices, products, sessions, survey

from .helpers import assert_same_rows


def rows_of(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


# ---------------------------------------------------------------- clusters

def union_find_components(cluster_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in cluster_rows:
        find(("c", r["cluster"]))
        for s in r["servers"] or []:
            if s is None:
                continue
            if s in owner:
                union(("c", r["cluster"]), ("c", owner[s]))
            else:
                owner[s] = r["cluster"]
    members = defaultdict(list)
    for r in cluster_rows:
        members[find(("c", r["cluster"]))].append(r["cluster"])
    return {c: (min(ms), len(ms), ms) for ms in members.values() for c in ms}


def test_components_match_union_find(spark, folder):
    cl = rows_of(folder, "server_clusters")
    failed = {r["server"] for r in rows_of(folder, "server_states") if r["state"] == 0}
    comps = union_find_components(cl)
    lists = {r["cluster"]: set(s for s in (r["servers"] or []) if s is not None) for r in cl}
    expected = []
    for c, (label, size, ms) in comps.items():
        hit = any(lists[m] & failed for m in ms)
        expected.append((c, label, size, hit))
    assert_same_rows(clusters.cluster_failure_components(spark, folder).collect(), expected)


def test_components_on_a_long_chain(spark, tables):
    # Made-up clusters chained through shared servers: c00-c01 share 1, c01-c02 share 2, ...
    rows = [(f"c{i:02d}", [i, i + 1]) for i in range(40)] + [("lonely", []), ("nothing", None), ("z", [500, 500])]
    tables("server_clusters", rows, "cluster string, servers array<bigint>")
    folder = tables("server_states", [(7, 0), (500, 1)], "server bigint, state int")
    got = {r["cluster"]: (r["component"], r["component_size"], r["component_failed"])
           for r in clusters.cluster_failure_components(spark, folder).collect()}
    assert got["c00"] == ("c00", 40, True) and got["c39"] == ("c00", 40, True)
    assert got["lonely"] == ("lonely", 1, False) and got["nothing"] == ("nothing", 1, False)
    assert got["z"] == ("z", 1, False)


def test_failure_summary_example(spark, tables):
    # Made-up clusters and server states.
    tables("server_clusters", [("A", [1, 2, 3]), ("B", [3, 4, 5]), ("C", [2, 4, 6]), ("D", None), ("E", [])],
           "cluster string, servers array<bigint>")
    folder = tables("server_states", [(4, 0), (5, 0), (1, 1), (9, 0), (2, None)], "server bigint, state int")
    assert tuple(clusters.failed_cluster_summary(spark, folder).first()) == (2, 2)


# ---------------------------------------------------------------- view sessions

def test_quantiles_rank_error(spark, folder):
    times = sorted(r["stop_time"] - r["start_time"] for r in rows_of(folder, "view_sessions") if r["stop_time"] is not None)
    n = len(times)
    got = sessions.view_time_quantiles(spark, folder).first()
    for q, value in zip((0.5, 0.9), (got["p50"], got["p90"])):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(times) if v == value]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_attribute_rows(spark, folder):
    expected = []
    for r in rows_of(folder, "view_sessions"):
        last = {}
        for e in r["attributes"] or []:
            if e["key"] is not None:
                last.pop(e["key"], None)
                last[e["key"]] = e["value"]
        expected += [(r["session_id"], r["start_time"], k, v) for k, v in last.items()]
    assert_same_rows(sessions.session_attribute_rows(spark, folder).collect(), expected)


def test_view_time_example(spark, tables):
    # Made-up view events; the last one is still open.
    folder = tables("view_sessions", [(1, 0, 1200), (1, 10, 310), (2, 0, 3000), (3, 5, 905), (4, 9, None)],
                    "session_id bigint, start_time bigint, stop_time bigint")
    assert tuple(sessions.view_time_stats(spark, folder).first()) == (5400, 4, 1350.0)


# ---------------------------------------------------------------- approximate counts


def test_weekly_approx_within_ten_percent(spark, folder):
    exact = {(r["country"], r["week_number"]): r for r in invoices.weekly_invoice_summary(spark, folder).collect()}
    approx = {(r["country"], r["week_number"]): r for r in invoices.weekly_invoices_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a["total_quantity"] == e["total_quantity"] and a["invoice_value"] == e["invoice_value"]
        assert abs(a["num_invoices"] - e["num_invoices"]) <= 0.1 * e["num_invoices"]


# ---------------------------------------------------------------- people


# ---------------------------------------------------------------- wildcard rules

def wildcard_regex(pattern: str) -> re.Pattern:
    return re.compile("".join(".*" if ch == "*" else re.escape(ch) for ch in pattern), re.DOTALL)


def test_wildcards_match_bruteforce(spark, folder):
    pats = [wildcard_regex(p) for r in rows_of(folder, "wildcard_rules") for p in r["rule_text"].split()]
    expected = [(r["stock_code"], r["description"],
                 r["description"] is not None and any(p.fullmatch(r["description"]) for p in pats))
                for r in rows_of(folder, "products")]
    assert_same_rows(products.wildcard_rule_match(spark, folder).collect(), expected)


def test_wildcard_example(spark, tables):
    # Made-up catalog descriptions and rules with literal % and _.
    tables("products", [("1", "hello"), ("2", "foreground"), ("3", "help"), ("4", None), ("5", "50% off_x"),
                        ("6", "50 off")], "stock_code string, description string")
    folder = tables("wildcard_rules", [(1, "  he*o   fo*  "), (2, "*%*_x")], "rule_id bigint, rule_text string")
    got = {r["stock_code"]: r["matched"] for r in products.wildcard_rule_match(spark, folder).collect()}
    assert got == {"1": True, "2": True, "3": False, "4": False, "5": True, "6": False}


# ---------------------------------------------------------------- survey

def test_completeness_bruteforce(spark, folder):
    rows = rows_of(folder, "survey_responses")
    cols = [c for c in rows[0] if c != "country"]
    acc = defaultdict(lambda: Counter())
    for r in rows:
        for c in cols:
            v = r[c]
            if v is not None and not (isinstance(v, str) and v in ("NA", "")):
                acc[r["country"]][c] += 1
        acc[r["country"]]["_seen"] += 0
    expected = [(country, *[cnt[c] for c in cols]) for country, cnt in acc.items()]
    got = survey.survey_group_completeness(spark, folder)
    assert got.columns == ["country"] + [f"{c}_count" for c in cols]
    assert_same_rows(got.collect(), expected)


def test_under40_golden(spark, tables):
    # Made-up respondents: ages around the limit, a missing and a negative age, a country with a space.
    rows = [(1, 39, "Norway"), (2, 40, "Norway"), (3, 41, "Norway"), (4, 18, "Norway"), (5, 0, "Peru"), (6, None, "Peru"),
            (7, 77, "Peru"), (8, -3, "Peru "), (9, 52, "Ghana")]
    folder = tables("survey_responses", rows, "response_id bigint, age bigint, country string")
    got = {r["country"]: r["count"] for r in survey.survey_under40_by_country(spark, folder).collect()}
    assert got == {"Norway": 2, "Peru": 1, "Peru ": 1}


# ---------------------------------------------------------------- comments

def _comment_rows(folder):
    return [(r["response_id"], r["comments"]) for r in rows_of(folder, "survey_responses")]


WS = " \t\n\r\f\v"


def _words(s):
    return re.findall(r"[^ \t\n\r\f\x0b]+", s)


@pytest.mark.parametrize("job,fn", [
    (comments.comment_strip_numerics,
     lambda s: None if s is None else "".join(ch for ch in s if not unicodedata.category(ch).startswith("N"))),
    (comments.comment_distinct_chars, lambda s: None if s is None else len(set(s))),
    (comments.comment_reverse_words, lambda s: None if s is None else " ".join(reversed(_words(s)))),
    (comments.comment_version_token, lambda s: None if s is None else (
        lambda w: w[w.index("version") + 1].split("(")[0] if "version" in w[:-1] else None)(_words(s))),
], ids=["strip_numerics", "distinct_chars", "reverse_words", "version_token"])
def test_comment_jobs_bruteforce(spark, folder, job, fn):
    expected = [(rid, fn(c)) for rid, c in _comment_rows(folder)]
    assert_same_rows(job(spark, folder).collect(), expected)


def test_term_occurrences_bruteforce(spark, folder):
    expected = [(rid, None, None) if c is None else (rid, c.count("version"), c.find("version"))
                for rid, c in _comment_rows(folder)]
    assert_same_rows(comments.comment_term_occurrences(spark, folder).collect(), expected)


def test_pattern_extract_bruteforce(spark, folder):
    from shopflow.functions.text import TEXT_PATTERNS
    expected = []
    for rid, c in _comment_rows(folder):
        if c is None:
            continue
        for name, pat in TEXT_PATTERNS.items():
            for i, m in enumerate(re.findall(pat, c), start=1):
                expected.append((rid, name, i, m))
    assert_same_rows(comments.comment_pattern_extract(spark, folder).collect(), expected)


def _title(s):
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append((ch.title() if not prev_letter else ch.lower()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def test_text_normalize_bruteforce(spark, folder):
    expected = [(rid, None, None, None, None) if c is None else
                (rid, c.upper(), c.lower(), _title(c), c.strip(" .,!?-")) for rid, c in _comment_rows(folder)]
    assert_same_rows(comments.comment_text_normalize(spark, folder).collect(), expected)


def test_components_without_shared_members(spark, tables):
    # Made-up clusters that share nothing.
    tables("server_clusters", [("b", [1, 1]), ("a", [2]), ("c", []), ("d", None)], "cluster string, servers array<bigint>")
    folder = tables("server_states", [(2, 0)], "server bigint, state int")
    got = sorted(tuple(r) for r in clusters.cluster_failure_components(spark, folder).collect())
    assert got == [("a", "a", 1, True), ("b", "b", 1, False), ("c", "c", 1, False), ("d", "d", 1, False)]


def test_companions_of_small_baskets(spark, tables):
    lines = [("1", "A", 1), ("1", "A", 2), ("1", "B", 1), ("2", "A", 1), ("2", "B", 3), ("2", "C", 1), ("3", "A", 1), ("3", "C", -1), ("3", "FEE", 1)]
    tables("invoice_lines", lines, "invoice_no string, stock_code string, quantity bigint")
    folder = tables("products", [("A",), ("B",), ("C",), ("D",)], "stock_code string")
    got = sorted(tuple(r) for r in products.product_companions(spark, folder).collect())
    assert got == [("A", 1, "B", 2, 2 / 3), ("A", 2, "C", 1, 1 / 3), ("B", 1, "A", 2, 1.0), ("B", 2, "C", 1, 0.5), ("C", 1, "A", 1, 1.0), ("C", 2, "B", 1, 1.0)]


def test_clean_forms_name_each_country_once(spark):
    columns = ["gender", "country", "state", "self_employed", "family_history", "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "name", "comments"]
    # Invented forms: response id, age, country, company size and name vary.
    forms = [(1, 30, "Canada ", "25-Jun", "NA"), (1, 30, "Canada ", "25-Jun", "NA"), (2, -1, "canada", "5-Jan", " NA"), (3, 121, "Canada", "6-25", ""), (4, 120, "NA", "NA", "Jo")]
    rows = [(i, None, age, None, *["m" if c == "gender" else country if c == "country" else size if c == "no_employees" else name for c in columns]) for i, age, country, size, name in forms]
    df = spark.createDataFrame(rows, "response_id bigint, submitted_at timestamp_ntz, age bigint, min_income double, " + ", ".join(f"{c} string" for c in columns))
    got = sorted((r.response_id, r.age, r.gender_label, r.country, r.no_employees, r.name) for r in survey.clean_forms(df).collect())
    assert got == [(1, 30, "Male", "Canada", "6-25", None), (2, None, "Male", "Canada", "1-5", " NA"), (3, None, "Male", "Canada", "6-25", None), (4, 120, "Male", None, None, "Jo")]
