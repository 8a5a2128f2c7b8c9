"""Readers, writers, catalog tables, joins' physical plans and streaming restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from shopflow.plans.flights import load_flights_csv, read_flights_inferred
from shopflow.sources.writers import partition_profile
from pyspark.sql import functions as F

from shopflow.plans import flights, invoices, sessions, survey
from shopflow.sources import readers, writers
from shopflow.streaming import jobs as streams
from shopflow.workspace import fresh_name

from .helpers import assert_same_rows


def plain(path: str) -> str:
    return path.removeprefix("file:")


def source_rows(folder: str, table: str) -> list[tuple]:
    return [tuple(r.values()) for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()]


# ---------------------------------------------------------------- readers

def test_csv_failfast_rejects_a_bad_record(spark, tmp_path):
    # Made-up flight rows.
    good = tmp_path / "a.csv"
    good.write_text("id,fl_date,op_carrier,op_carrier_fl_num,origin,origin_city_name,dest,dest_city_name,"
                    "crs_dep_time,crs_arr_time,distance\n"
                    "1,4/5/2020,AA,12,BOS,Boston ,JFK,New York,900,1000,\n"
                    "2,04/05/2020,AA,13,BOS,Boston,JFK,New York,930,1030,187\n")
    df = flights.load_flights_csv(spark, str(tmp_path / "*.csv"))
    rows = df.collect()
    assert rows[0]["fl_date"] == dt.date(2020, 4, 5) == rows[1]["fl_date"]
    assert rows[0]["origin_city_name"] == "Boston " and rows[0]["distance"] is None
    (tmp_path / "b.csv").write_text("id,fl_date,op_carrier,op_carrier_fl_num,origin,origin_city_name,dest,"
                                    "dest_city_name,crs_dep_time,crs_arr_time,distance\n"
                                    "3,4/5/2020,AA,not-a-number,BOS,Boston,JFK,New York,900,1000,10\n")
    with pytest.raises(Exception):
        flights.load_flights_csv(spark, str(tmp_path / "*.csv")).collect()


def test_json_ddl_and_inferred(spark, tmp_path):
    # Made-up flight records, with keys left out.
    path = tmp_path / "f.json"
    path.write_text(json.dumps({"id": 1, "fl_date": "1/5/2018", "op_carrier": "AA", "origin": "X"}) + "\n"
                    + json.dumps({"id": 2, "fl_date": "01/05/2018", "distance": 7}) + "\n")
    typed = flights.load_flights_json(spark, str(tmp_path / "*.json")).collect()
    assert [r["fl_date"] for r in typed] == [dt.date(2018, 1, 5)] * 2
    assert typed[0]["distance"] is None and typed[1]["op_carrier"] is None
    inferred = flights.read_flights_inferred(spark, str(path))
    assert inferred.columns[:3] == ["id", "fl_date", "op_carrier"]
    assert dict(inferred.dtypes)["distance"] == "bigint" and dict(inferred.dtypes)["fl_date"] == "string"


def test_positional_records_honour_quotes(spark, tmp_path):
    # Made-up headerless survey lines; the second has a quoted comma and a line break in a later field.
    (tmp_path / "s.csv").write_text('1,x,38,M,"Canada",a\n2,x,25,F,"Korea, South","multi\nline"\n3,x,,F,Canada,b\n'
                                    '4,x,abc,F,Canada,b\n5,x,45,F,Canada,b\n')
    records = readers.read_positional(spark, str(tmp_path), {"age": (3, "bigint"), "country": (5, "string")})
    got = {r["country"]: r["count"] for r in survey.under40_by_country(records).collect()}
    assert got == {"Canada": 1, "Korea, South": 1}


def test_null_tokens(spark, tmp_path):
    # Made-up export with NA tokens in several spellings.
    (tmp_path / "n.csv").write_text('a,b,c\nNA,1,x\n"",2, NA\nna,,NA\n')
    got = readers.read_csv_null_tokens(spark, str(tmp_path), "a string, b int, c string").collect()
    assert [tuple(r) for r in got] == [(None, 1, "x"), (None, 2, " NA"), ("na", None, None)]


# ---------------------------------------------------------------- writers

def test_avro_export_five_files_round_trip(spark, small):
    df = flights.flights_avro_export(spark, small)
    assert_same_rows(df.collect(), source_rows(small, "flights"))
    folder = plain(df.inputFiles()[0].rsplit("/", 1)[0])
    assert len(glob.glob(os.path.join(folder, "*.avro"))) == 5


def test_partitioned_json_layout(spark, small):
    df = flights.flights_json_partitioned_export(spark, small)
    src = pq.read_table(os.path.join(small, "flights.parquet")).to_pylist()
    expected = [(r["id"], r["fl_date"], r["op_carrier_fl_num"], r["origin_city_name"], r["dest"], r["dest_city_name"],
                 r["crs_dep_time"], r["crs_arr_time"], r["distance"], r["op_carrier"], r["origin"]) for r in src]
    assert_same_rows(df.collect(), expected)
    root = plain(df.inputFiles()[0]).split("/op_carrier=")[0]
    for path in glob.glob(os.path.join(root, "op_carrier=*", "origin=*", "*.json")):
        carrier = path.split("op_carrier=")[1].split("/")[0]
        with open(path) as fh:
            lines = fh.readlines()
        assert len(lines) <= 10_000
        assert all("op_carrier" not in json.loads(line) for line in lines)
        assert carrier


def test_max_records_per_file(spark, tmp_path):
    df = spark.range(25).withColumn("k", F.lit("a"))
    writers.write_partitioned(df, str(tmp_path / "out"), "json", ["k"], max_records=10)
    sizes = sorted(len(open(p).readlines()) for p in glob.glob(str(tmp_path / "out" / "k=a" / "*.json")))
    assert sum(sizes) == 25 and max(sizes) <= 10


def test_partition_profile_is_even(spark, small):
    rows = flights.flights_partition_profile(spark, small).collect()
    total = pq.ParquetFile(os.path.join(small, "flights.parquet")).metadata.num_rows
    before = [r for r in rows if r["stage"] == "before"]
    after = sorted(r["partition_id"] for r in rows if r["stage"] == "after")
    assert sum(r["row_count"] for r in before) == total
    assert after == [0, 1, 2, 3, 4]
    counts = [r["row_count"] for r in rows if r["stage"] == "after"]
    assert sum(counts) == total and max(counts) - min(counts) <= len(before)


def test_report_dir_name(spark, tmp_path):
    target = writers.write_report(spark.range(3), str(tmp_path), "rep", now=dt.datetime(2022, 5, 4, 13, 38, 53))
    assert target.endswith("/rep_20220504_133853") and os.path.isdir(target)


# ---------------------------------------------------------------- catalog tables

def test_managed_table_twice_gives_same_table(spark, small):
    first = flights.flights_managed_table(spark, small).count()
    again = flights.flights_managed_table(spark, small)
    assert again.count() == first == pq.ParquetFile(os.path.join(small, "flights.parquet")).metadata.num_rows
    assert_same_rows(again.collect(), source_rows(small, "flights"))


def test_catalog_inventory_skips_views(spark, small):
    spark.range(1).createOrReplaceTempView("some_view")
    rows = flights.flights_catalog_inventory(spark, small).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["ordinal"], r["column_name"], r["data_type"]))
    assert len(by_table["flight_data_tbl"]) == 11 and len(by_table["flight_ops_tbl"]) == 7
    assert sorted(by_table["flight_ops_tbl"])[-1] == (7, "reported_at", "timestamp_ntz")
    assert "some_view" not in by_table


def test_bucketed_tables_and_join_plan(spark, small):
    summary = {r["table_name"]: r for r in flights.flights_bucketed_tables(spark, small).collect()}
    assert summary["flight_data1"]["bucket_count"] == 3 and summary["flight_data2"]["bucket_column"] == "id"
    joined = flights.flights_bucket_join(spark, small)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Broadcast" not in plan
    assert joined.columns[0] == "id" and joined.columns[-1] == "reported_at"


def test_insert_by_position_and_append(spark, small):
    db = fresh_name("t")
    spark.sql(f"CREATE DATABASE {db}")
    first = survey.income_by_country_insert(spark, small, database=db).count()
    assert survey.income_by_country_insert(spark, small, database=db).count() == 2 * first
    once = survey.income_query_append(spark, small, database=db).count()
    assert survey.income_query_append(spark, small, database=db).count() == 2 * once


def test_overwrite_table_is_idempotent(spark, small):
    a = sorted(tuple(r) for r in survey.senior_country_overwrite(spark, small).collect())
    b = sorted(tuple(r) for r in survey.senior_country_overwrite(spark, small).collect())
    assert a == b


@pytest.mark.parametrize("broken", ["a\rb", "a\r\nb", "a\nb", "\r"])
def test_line_breaks_inside_the_first_record_keep_all_records(spark, tmp_path, broken):
    rows = [("1", broken, "30"), ("2", "x\r\ny", "41"), ("3", "plain", "52")]
    spark.createDataFrame(rows, "id string, note string, age string").coalesce(1).write.options(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "f"))
    got = readers.read_positional(spark, str(tmp_path / "f"), {"id": (1, "string"), "note": (2, "string"), "age": (3, "bigint")}).collect()
    assert sorted(tuple(r) for r in got) == [(i, note, int(age)) for i, note, age in rows]


def test_positional_records_of_another_line_end(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(b'1,"a\nb",30\r\n2,c,41\r\n')
    got = readers.read_positional(spark, str(tmp_path / "f.csv"), {"note": (2, "string"), "age": (3, "bigint")}, line_end="\r\n").collect()
    assert sorted(tuple(r) for r in got) == [("a\nb", 30), ("c", 41)]


def test_cleanse_quarantines_unreadable_dates(spark, tables, tmp_path):
    # Made-up invoice lines: a repeat, an impossible date and a missing date.
    rows = [("1", "A", "x", 2, "01-12-2010 8.26", 1.25, 5, "UK"), ("1", "A", "x", 2, "01-12-2010 8.26", 1.25, 5, "UK"),
            ("2", "B", None, -1, "31-02-2010 9.15", 2.0, None, "UK"), ("3", "C", "y", 1, None, 0.5, 6, "FR"),
            ("3", "C", "y", 1, None, 0.5, 6, "FR")]
    folder = tables("invoice_lines", rows, "invoice_no string, stock_code string, description string, quantity bigint, "
                    "invoice_date string, unit_price double, customer_id bigint, country string")
    db = fresh_name("t")
    spark.sql(f"CREATE DATABASE {db}")
    invoices.cleanse_invoice_lines(spark.read.parquet(f"{folder}/invoice_lines.parquet"), f"{db}.clean", f"{db}.bad",
                                   str(tmp_path / "cleansed"))
    clean = [tuple(r) for r in spark.table(f"{db}.clean").collect()]
    assert clean == [("1", "A", "x", 2, 1.25, 5, "UK", dt.datetime(2010, 12, 1, 8, 26), 2.5)]
    bad = sorted(tuple(r) for r in spark.table(f"{db}.bad").collect())
    assert bad == [("2", "B", None, -1, "31-02-2010 9.15", 2.0, None, "UK"), ("3", "C", "y", 1, None, 0.5, 6, "FR")]


# ---------------------------------------------------------------- streaming restarts

def test_stream_resumes_without_loss_or_recount(spark, tmp_path, small):
    lines = spark.read.parquet(os.path.join(small, "invoice_lines.parquet"))
    parts = lines.randomSplit([0.5, 0.3, 0.2], seed=7)
    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    os.makedirs(landing)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(str(tmp_path), f"stage{i}"))
        for f in glob.glob(os.path.join(str(tmp_path), f"stage{i}", "*.parquet")):
            os.link(f, os.path.join(landing, f"chunk{i}.parquet"))
        result = streams.weekly_invoice_stream(spark, small, source=landing, work=work, runs=1)
        assert result.count() >= 0
        loaded = streams.invoice_lines_stream_load(spark, small, source=landing, work=work + "_load", runs=1)
        assert loaded.count() == sum(p.count() for p in parts[: i + 1])
    expected = {(r["country"], r["week_number"]): tuple(r) for r in invoices.weekly_invoice_summary(spark, small).collect()}
    got = {(r["country"], r["week_number"]): tuple(r) for r in result.collect()}
    assert got == expected
    assert_same_rows(loaded.collect(), lines.collect())


def test_view_time_stream_equals_batch(spark, small):
    assert tuple(streams.view_time_stream(spark, small).first()) == tuple(sessions.view_time_stats(spark, small).first())


def test_shuffle_join_uses_requested_parallelism(spark, tmp_path, small):
    from shopflow.operators.joins import shuffle_join

    flights_df = spark.read.parquet(os.path.join(small, "flights.parquet"))
    ops_df = spark.read.parquet(os.path.join(small, "flight_ops.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    joined = shuffle_join(flights_df, ops_df, "id", 3, str(tmp_path / "joined"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len(glob.glob(str(tmp_path / "joined" / "part-*.parquet"))) == 3
    expected = flights_df.join(ops_df, "id").collect()
    assert_same_rows(joined.collect(), expected)


def test_broadcast_only_when_proven_small(spark):
    from shopflow.operators.joins import small_enough

    df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS pad")
    assert small_enough(df, max_rows=100, max_bytes=200_000)
    assert not small_enough(df, max_rows=99)
    assert not small_enough(df, max_rows=1000, max_bytes=50_000)


def test_command_line_needs_a_location():
    with pytest.raises(SystemExit) as stop:
        survey.main([])
    assert stop.value.code == 2


def test_stream_paths():
    assert streams.stream_path("/data/shop/invoice_lines.parquet") == "/data/shop/{invoice_lines.parquet}"
    assert streams.stream_path("/landing/") == "/{landing}"
    assert streams.stream_path("/landing/*.parquet") == "/landing/*.parquet"


def test_session_settings_are_restored(spark):
    from shopflow.workspace import default_parallelism, session_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.shopflow.unset.example": "x"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.shopflow.unset.example", None) is None
    assert default_parallelism(spark) >= 1


def test_strict_csv_keeps_quotes_and_checks_every_field(spark, tmp_path):
    # Made-up flights: a city name with quotes and a comma, then a record with a bad flight number.
    head = "id,fl_date,op_carrier,op_carrier_fl_num,origin,origin_city_name,dest,dest_city_name,crs_dep_time,crs_arr_time,distance\n"
    good = '1,3/4/2019,QX,12,AAA,"The ""Hub"", MA",BBB,Town,900,1000,50\n'
    (tmp_path / "good.csv").write_text(head + good)
    (tmp_path / "bad.csv").write_text(head + good + "2,3/4/2019,QX,twelve,AAA,Town,BBB,Town,900,1000,50\n")
    assert load_flights_csv(spark, str(tmp_path / "good.csv")).first()["origin_city_name"] == 'The "Hub", MA'
    bad = load_flights_csv(spark, str(tmp_path / "bad.csv"))
    for read in (bad.count, bad.select("id").collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            read()


def test_json_column_that_no_record_fills_is_null(spark, tmp_path):
    (tmp_path / "f.json").write_text('{"id": 1, "origin": "AAA"}\n')
    flights = read_flights_inferred(spark, str(tmp_path / "f.json"))
    assert flights.schema["distance"].dataType.simpleString() == "bigint" and flights.first()["distance"] is None


def test_profile_lists_empty_partitions(spark):
    after = partition_profile(spark.range(2).toDF("id"), 5).where("stage = 'after'").collect()
    assert sorted(r["partition_id"] for r in after) == [0, 1, 2, 3, 4] and sum(r["row_count"] for r in after) == 2


@pytest.mark.parametrize("ratio", [0.0, 0.5, 1.0])
def test_sampled_types_do_not_depend_on_the_sample(spark, tmp_path, ratio):
    # Invented records with values that only some samples would show.
    text = 'n,big,part,at,code,words,none\n1,5,2,2015-01-02T03:04:05,007,"a ""b"",\n c ",\n2,99999999999,2.5,2016-01-02T03:04:05.5,8,"",\n'
    (tmp_path / "export.csv").write_text(text)
    df = readers.read_csv_sampled(spark, str(tmp_path / "export.csv"), sampling_ratio=ratio)
    assert [kind for _, kind in df.dtypes] == ["bigint", "bigint", "double", "timestamp_ntz", "string", "string", "string"]
    assert sorted(tuple(r)[:3] + tuple(r)[4:] for r in df.collect()) == [(1, 5, 2.0, "007", 'a "b",\n c ', None), (2, 99999999999, 2.5, "8", "", None)]


def test_flight_status_does_not_depend_on_batches(spark, tmp_path, small):
    reports = spark.read.parquet(os.path.join(small, "flight_ops.parquet"))
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    for i, part in enumerate(reports.orderBy(F.desc("reported_at")).randomSplit([0.4, 0.3, 0.3], seed=3)):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in glob.glob(str(tmp_path / f"part{i}" / "*.parquet")):
            os.link(f, landing / f"chunk{i}.parquet")
        result = streams.flight_status_stream(spark, small, source=str(landing), work=work, runs=1)
    assert_same_rows(result.collect(), streams.flight_status_stream(spark, small).collect())
