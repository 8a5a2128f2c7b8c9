"""Flight schedule jobs over ``flights`` and ``flight_ops``: loads, exports, tables and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.dates import parse_slash_date
from shopflow.operators.joins import join_bucketed, shuffle_join
from shopflow.sources.catalog import bucket_spec, describe_tables, ensure_database, save_bucketed, save_table
from shopflow.sources.readers import read_avro, read_csv, read_json, read_table
from shopflow.sources.writers import partition_profile, write_avro, write_partitioned
from shopflow.workspace import database_location, default_parallelism, fresh_dir, load

# Declared flight schedule schema; dates are read with pattern M/d/y.
FLIGHTS_DDL = (
    "id BIGINT, fl_date DATE, op_carrier STRING, op_carrier_fl_num INT, origin STRING, origin_city_name STRING, "
    "dest STRING, dest_city_name STRING, crs_dep_time INT, crs_arr_time INT, distance INT"
)
FLIGHT_OPS_DDL = (
    "id BIGINT, dep_time INT, wheels_on INT, taxi_in INT, arr_time INT, cancelled INT, reported_at TIMESTAMP_NTZ"
)
FLIGHT_DATE_FORMAT = "M/d/y"

AIRLINE_DB = "airline_db"
BUCKET_DB = "my_db"
BUCKETS = 3
EXPORT_PARTITIONS = 5
MAX_ROWS_PER_FILE = 10_000
SHUFFLE_PARTITIONS = 3


# ---------------------------------------------------------------- loads

def load_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed flight CSV files (glob allowed) with the declared schema; the first bad record fails the run.

    Every field is read whatever columns the caller selects, so a bad one never goes unnoticed.
    """
    flights = read_csv(spark, path, schema=FLIGHTS_DDL, header=True, mode="FAILFAST", date_format=FLIGHT_DATE_FORMAT)
    every_field = F.array(*[F.col(c).cast("string") for c in flights.columns])
    return flights.where(F.size(every_field) > 0)


def load_flights_json(spark: SparkSession, path: str) -> DataFrame:
    """Flight JSON lines (glob allowed) with the DDL schema and M/d/y dates; missing keys become null."""
    return read_json(spark, path, schema=FLIGHTS_DDL, date_format=FLIGHT_DATE_FORMAT)


#: Schedule columns and the types that inference gives them.
FLIGHT_COLUMNS = {
    "id": "bigint", "fl_date": "string", "op_carrier": "string", "op_carrier_fl_num": "bigint", "origin": "string",
    "origin_city_name": "string", "dest": "string", "dest_city_name": "string", "crs_dep_time": "bigint",
    "crs_arr_time": "bigint", "distance": "bigint",
}


def read_flights_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Flight JSON lines with inferred types (whole numbers as bigint, dates left as text), in schedule column order.

    Inference lists keys alphabetically; known flight columns are put back in schedule
    order and any other keys follow.  A known column that no record fills is null throughout.
    """
    df = read_json(spark, path)
    known = [F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in FLIGHT_COLUMNS.items()]
    return df.select(*known, *[c for c in df.columns if c not in FLIGHT_COLUMNS])


def join_flight_reports(spark: SparkSession, flights_path: str, ops_path: str,
                        partitions: int = SHUFFLE_PARTITIONS) -> DataFrame:
    """Flights joined to their operation reports on id from two JSON-lines datasets, shuffled into ``partitions``."""
    flights = read_json(spark, flights_path, schema=FLIGHTS_DDL.replace("fl_date DATE", "fl_date STRING"))
    ops = read_json(spark, ops_path, schema=FLIGHT_OPS_DDL)
    return shuffle_join(flights, ops, "id", partitions, fresh_dir(spark, "flights_joined"))


# ---------------------------------------------------------------- parsing

FLIGHT_DATES_PARSE_SQL = """
SELECT id, CASE WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_CAST(try_strptime(fl_date, '%m/%d/%Y') AS DATE) END AS fl_date,
       op_carrier, op_carrier_fl_num, origin, origin_city_name, dest, dest_city_name,
       crs_dep_time, crs_arr_time, distance
FROM flights"""


def flight_dates_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights with ``fl_date`` as a real date (M/d/yyyy, leading zeros optional; null when not a date)."""
    flights = load(spark, sf_dir, "flights")
    return flights.withColumn("fl_date", parse_slash_date(F.col("fl_date")))


# ---------------------------------------------------------------- exports

FLIGHTS_AS_STORED_SQL = "SELECT * FROM flights"


def flights_avro_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights spread evenly over five partitions, written as Avro (replacing earlier output) and read back."""
    target = fresh_dir(spark, "flights_avro")
    write_avro(load(spark, sf_dir, "flights"), target, partitions=EXPORT_PARTITIONS, mode="overwrite")
    return read_avro(spark, target)


# Read-back schema of the partitioned JSON export: data columns as JSON infers them, then the
# directory columns as text.
PARTITIONED_EXPORT_SCHEMA = (
    "id BIGINT, fl_date STRING, op_carrier_fl_num BIGINT, origin_city_name STRING, dest STRING, "
    "dest_city_name STRING, crs_dep_time BIGINT, crs_arr_time BIGINT, distance BIGINT, "
    "op_carrier STRING, origin STRING"
)


FLIGHTS_JSON_PARTITIONED_EXPORT_SQL = """
SELECT id, fl_date, CAST(op_carrier_fl_num AS BIGINT) AS op_carrier_fl_num, origin_city_name, dest, dest_city_name,
       CAST(crs_dep_time AS BIGINT) AS crs_dep_time, CAST(crs_arr_time AS BIGINT) AS crs_arr_time,
       CAST(distance AS BIGINT) AS distance, op_carrier, origin
FROM flights"""


def flights_json_partitioned_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights as JSON lines under op_carrier=/origin= directories, at most 10,000 rows per file; read back."""
    target = fresh_dir(spark, "flights_json")
    write_partitioned(load(spark, sf_dir, "flights"), target, "json", ["op_carrier", "origin"],
                      max_records=MAX_ROWS_PER_FILE)
    # Directory names cannot tell empty text from null; carriers and origins are never null.
    return read_json(spark, target, schema=PARTITIONED_EXPORT_SCHEMA).fillna("", ["op_carrier", "origin"])


def flights_partition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per partition of flights as read and after an even spread over five partitions."""
    return partition_profile(load(spark, sf_dir, "flights"), EXPORT_PARTITIONS)


# ---------------------------------------------------------------- catalog tables

def flights_managed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights saved as managed table airline_db.flight_data_tbl (database created when missing); read back."""
    ensure_database(spark, AIRLINE_DB, database_location(spark, AIRLINE_DB))
    save_table(load(spark, sf_dir, "flights"), f"{AIRLINE_DB}.flight_data_tbl", mode="overwrite")
    listed = {t.name for t in spark.catalog.listTables(AIRLINE_DB)}
    if "flight_data_tbl" not in listed:
        raise RuntimeError("flight_data_tbl is missing from the airline database listing")
    return read_table(spark, f"{AIRLINE_DB}.flight_data_tbl")


def flights_catalog_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column names, simple types and positions of every table in the airline database."""
    ensure_database(spark, AIRLINE_DB, database_location(spark, AIRLINE_DB))
    save_table(load(spark, sf_dir, "flights"), f"{AIRLINE_DB}.flight_data_tbl", mode="overwrite")
    save_table(load(spark, sf_dir, "flight_ops"), f"{AIRLINE_DB}.flight_ops_tbl", mode="overwrite")
    return describe_tables(spark, AIRLINE_DB)


def save_flight_buckets(spark: SparkSession, sf_dir: str, buckets: int = BUCKETS) -> None:
    """Saves flights as my_db.flight_data1 and flight_ops as my_db.flight_data2, bucketed on id."""
    ensure_database(spark, BUCKET_DB, database_location(spark, BUCKET_DB))
    spread = -(-default_parallelism(spark) // buckets)  # every task slot takes part in the write
    save_bucketed(load(spark, sf_dir, "flights"), f"{BUCKET_DB}.flight_data1", "id", buckets, files_per_bucket=spread)
    save_bucketed(load(spark, sf_dir, "flight_ops"), f"{BUCKET_DB}.flight_data2", "id", buckets, files_per_bucket=spread)


FLIGHTS_BUCKETED_TABLES_SQL = """
SELECT 'flight_data1' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 3 AS bucket_count, 'id' AS bucket_column
FROM flights
UNION ALL
SELECT 'flight_data2', CAST(count(*) AS BIGINT), 3, 'id' FROM flight_ops"""


def flights_bucketed_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights and operation reports saved as tables in three hash buckets on id; one summary row per table.

    The summary (row count and bucket spec per table) is read right after the save, so it does
    not depend on the table files staying as they are.
    """
    save_flight_buckets(spark, sf_dir)
    rows = []
    for table in ("flight_data1", "flight_data2"):
        count, cols = bucket_spec(spark, f"{BUCKET_DB}.{table}")
        rows.append((table, read_table(spark, f"{BUCKET_DB}.{table}").count(), count, ",".join(cols)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, bucket_count int, bucket_column string")


FLIGHTS_BUCKET_JOIN_SQL = """
SELECT f.id, f.fl_date, f.op_carrier, f.op_carrier_fl_num, f.origin, f.origin_city_name, f.dest, f.dest_city_name,
       f.crs_dep_time, f.crs_arr_time, f.distance, o.dep_time, o.wheels_on, o.taxi_in, o.arr_time, o.cancelled,
       o.reported_at
FROM flights f JOIN flight_ops o ON f.id = o.id"""


def flights_bucket_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join of the two bucketed flight tables on id: sort-merge, no broadcast, no exchange."""
    save_flight_buckets(spark, sf_dir)
    left = read_table(spark, f"{BUCKET_DB}.flight_data1")
    right = read_table(spark, f"{BUCKET_DB}.flight_data2")
    return join_bucketed(left, right, "id")


# ---------------------------------------------------------------- punctuality

FLIGHT_PUNCTUALITY_REPORT_SQL = """
WITH f AS (
  SELECT id, any_value(op_carrier) AS op_carrier, any_value(crs_dep_time) AS d, any_value(crs_arr_time) AS a,
         any_value(CASE WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN TRY_CAST(try_strptime(fl_date, '%m/%d/%Y') AS DATE) END) AS day
  FROM flights GROUP BY id
), o AS (
  SELECT * FROM flight_ops QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, cancelled DESC,
    dep_time DESC NULLS LAST, wheels_on DESC NULLS LAST, taxi_in DESC NULLS LAST, arr_time DESC NULLS LAST) = 1
), m AS (
  SELECT f.*, o.id AS report, o.cancelled, dep_time // 100 * 60 + dep_time % 100 - d // 100 * 60 - d % 100 AS late_d,
         arr_time // 100 * 60 + arr_time % 100 - a // 100 * 60 - a % 100 AS late_a
  FROM f LEFT JOIN o ON f.id = o.id WHERE day IS NOT NULL)
SELECT op_carrier, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS flights, count(report) AS reported,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled, avg((late_d + 2160) % 1440 - 720) AS avg_dep_delay,
       avg((late_a + 2160) % 1440 - 720) AS avg_arr_delay
FROM m GROUP BY ALL"""


def _minutes_late(planned: str, actual: str) -> Column:
    """Minutes from one ``hhmm`` time to the other, taking the shorter way across midnight."""
    minutes = lambda time: F.floor(F.col(time) / 100) * 60 + F.col(time) % 100
    return F.pmod(minutes(actual) - minutes(planned) + 720, F.lit(1440)) - 720


def flight_punctuality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per carrier and month: flights, those reported and cancelled, and mean departure and arrival delay.

    Each flight counts once, with its latest report.
    """
    flights = load(spark, sf_dir, "flights").select("id", "fl_date", "op_carrier", "crs_dep_time", "crs_arr_time")
    dated = flights.dropDuplicates(["id"]).withColumn("month", F.trunc(parse_slash_date(F.col("fl_date")), "month"))
    latest = F.max(F.struct("reported_at", "cancelled", "dep_time", "wheels_on", "taxi_in", "arr_time")).alias("report")
    reports = load(spark, sf_dir, "flight_ops").groupBy("id").agg(latest).select("id", "report.*")
    joined = dated.where(F.col("month").isNotNull()).join(reports, "id", "left")
    return joined.groupBy("op_carrier", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("reported_at").alias("reported"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.avg(_minutes_late("crs_dep_time", "dep_time")).alias("avg_dep_delay"),
        F.avg(_minutes_late("crs_arr_time", "arr_time")).alias("avg_arr_delay"),
    )
