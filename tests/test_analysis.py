"""Rank counts, similar names, routes, concurrency, stored summaries and refreshes against plain Python, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from shopflow.operators.windows import with_lower_count
from shopflow.plans import products, routes, sales, sessions
from shopflow.streaming import jobs as streams
from shopflow.streaming import versions


def test_lower_counts_over_many_stretches(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 2**60 + rng.randrange(5), rng.randrange(50), -rng.randrange(10**6)]) for _ in range(3000)]
    got = with_lower_count(spark.createDataFrame([(v,) for v in values], "v long"), "v", "lower").collect()
    assert Counter(got) == Counter((v, None if v is None else sum(x is not None and x < v for x in values)) for v in values)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(row[j] + 1, left + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_routes_through_a_long_chain_and_a_ring(spark):
    links = [("X", f"{i:02}", f"{i + 1:02}") for i in range(9)] * 2 + [("Y", a, b) for a, b in ("AB", "BC", "CA", "AA")]
    got = {tuple(r) for r in routes.fewest_legs(spark.createDataFrame(links, "line string, origin string, dest string"), ["line"]).collect()}
    chain = {("X", f"{i:02}", f"{j:02}", j - i) for i in range(10) for j in range(i + 1, 10)}
    assert got == chain | {("Y", *pair, 1) for pair in ("AB", "BC", "CA")} | {("Y", *pair, 2) for pair in ("AC", "BA", "CB")}


def test_views_over_quiet_hours(spark):
    views = [(0, 3 * 3600), (100, 200), (150, 250), (7200, 7201), (20_000, 21_600), (40_000, 39_000 + 4600)]
    got = {r.hour: (r.peak_views, r.peak_at) for r in sessions.peak_by_hour(spark.createDataFrame(views, "start_time long, stop_time long")).collect()}
    assert got == {0: (3, 150), 1: (1, 3600), 2: (2, 7200), 5: (1, 20_000), 11: (1, 40_000), 12: (1, 43_200)}


def test_trips_keep_to_the_waiting_times(spark):
    flights = [
        (1, "1/1/2019", "A", "B", 2300, 100), (2, "01/02/2019", "B", "C", 145, 300), (3, "1/2/2019", "B", "C", 144, 200), (4, "1/2/2019", "B", "D", 500, 600),
        (5, "1/2/2019", "B", "D", 501, 530), (6, "1/2/2019", "B", "A", 200, 300), (7, "2/30/2019", "B", "E", 200, 300), (8, "1/2/2019", "B", "E", 260, 300),
    ]
    table = spark.createDataFrame(flights, "id long, fl_date string, origin string, dest string, crs_dep_time int, crs_arr_time int")
    got = {(r.origin, r.dest, r.first_id, r.second_id, r.wait_minutes) for r in routes.one_stop_trips(table).collect()}
    assert got == {("A", "C", 1, 2, 45), ("A", "D", 1, 4, 240)}


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(products, "BASKET_STRETCH", 3)
    lines = [(invoice, f"p{i}", 1) for invoice, n in (("a", 10), ("b", 4), ("c", 2)) for i in range(n)]
    catalog = spark.createDataFrame([(f"p{i}",) for i in range(10)], "stock_code string")
    got = {(r.stock_code, r.companion): r.shared_invoices for r in products.companions(spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity int"), catalog, k=9).collect()}
    assert got == {(f"p{i}", f"p{j}"): 1 + (max(i, j) < 4) + (max(i, j) < 2) for i in range(10) for j in range(10) if i != j}


def test_versions_survive_snapshots_and_repeated_batches(spark, tmp_path):
    merge = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    batches = [[(1, 1), (2, 1)], [(2, 5)], [(3, 2)], [(1, 9), (4, 1)], [(2, 7)]]
    for i, batch in enumerate(batches):
        for _ in range(2):
            versions.save_batch(spark.createDataFrame(batch, "k int, v int"), i, str(tmp_path / "t"), merge, every=2)
    schema = spark.createDataFrame([], "k int, v int").schema
    rows = versions.read_versions(spark, str(tmp_path / "t"), schema)
    assert rows.count() == 5  # the snapshot after the fourth batch, and the fifth
    assert {r.k: r.v for r in merge(rows).collect()} == {1: 9, 2: 7, 3: 2, 4: 1}


def test_late_lines_join_and_lengthen_visits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions.save_batch, "__defaults__", (2,))
    line = lambda ip, hour, minute, path: (f'{ip} - - [01/Jan/2010:{hour:02}:{minute:02}:00 +0000] "GET {path} HTTP/1.1" 200 5 "-" "x"',)
    batches = [[line("a", 10, 0, "/"), line("a", 10, 50, "/x"), line("b", 9, 0, "/")], [line("a", 10, 25, "/"), ("broken",)], [line("b", 11, 10, "/")], [line("b", 9, 5, "/y")]]
    for i, batch in enumerate(batches):
        streams.update_visits(spark.createDataFrame(batch, "value string"), i, str(tmp_path / "w"))
    got = {(r.ip, r.visit_start.hour, r.visit_end.hour * 60 + r.visit_end.minute, r.hits, r.paths, r.is_open) for r in streams.current_visits(spark, str(tmp_path / "w")).collect()}
    assert got == {("a", 10, 650, 3, 2, True), ("b", 9, 545, 2, 2, False), ("b", 11, 670, 1, 1, True)}


def test_a_snapshot_renews_only_changed_parts(spark, tmp_path):
    merge = lambda rows: rows.groupBy("k", "month").agg(F.max("v").alias("v"))
    folder, schema = str(tmp_path / "t"), "k int, v int, month long"
    for i, batch in enumerate([[(1, 1, 1), (2, 1, 2)], [(2, 5, 2)], [(2, 6, 2)], [(3, 1, 2)], [], [], [(1, 3, 1)]]):
        versions.save_batch(spark.createDataFrame(batch, schema), i, folder, merge, 2, part="month")
    assert {p.parent.name + "/" + p.name for p in (tmp_path / "t" / "snapshots").glob("*/month=*")} == {"batch=1/month=1", "batch=1/month=2", "batch=3/month=2"}
    read = lambda **parts: {tuple(r) for r in merge(versions.read_versions(spark, folder, spark.createDataFrame([], schema).schema, part="month", **parts)).collect()}
    assert read() == {(1, 1, 3), (2, 2, 6), (3, 2, 1)}
    assert read(only=[2]) == {(2, 2, 6), (3, 2, 1)}


def test_refresh_leaves_other_weeks_untouched(spark):
    schema = "invoice_no string, quantity long, unit_price double, country string, invoice_date string"
    known = spark.createDataFrame([("1", 2, 1.5, "X", "04-01-2010 8.00"), ("2", 1, 1.0, "X", "11-01-2010 8.00")], schema)
    arriving = spark.createDataFrame([("2", 3, 1.0, "X", "12-01-2010 9.30"), ("3", 1, 2.0, "Y", "11-01-2010 9.00"), ("4", 1, 1.0, "X", "none")], schema)
    table = sales.store_weekly_sales(known)
    files = lambda week: set(spark.table(table).where(F.col("week_number") == week).inputFiles())
    before = files(1)
    got = {tuple(r) for r in sales.refresh_weekly_sales(table, known, arriving).collect()}
    assert got == {("X", 2010, 1, 1, 2, 3.0, False), ("X", 2010, 2, 1, 4, 4.0, True), ("Y", 2010, 2, 1, 1, 2.0, True)}
    assert before and before == files(1)
