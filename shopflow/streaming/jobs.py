"""Incremental reports on Structured Streaming.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its running state in
the checkpoint folder and writes its current result to a sink folder.  Runs use the
``availableNow`` trigger: they process everything that has arrived, then stop; the next
run resumes from the checkpoint and only reads files it has not seen, so no input is lost
or counted twice across stops, restarts or lost executors.

* Aggregates run in complete mode; every micro-batch overwrites the sink with the whole
  current result, which makes a retried batch harmless.
* The flight status and visits tables have a row for every flight or visit, so their batches save
  changed rows only (see ``versions``).
* The table load appends through the file sink, whose commit log makes each batch's files
  visible exactly once.
* No watermark is set, because late events must count like any other; the state is keyed
  (per referrer, per country and week, per invoice) and spread over the state-store
  partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions.dates import iso_week, parse_invoice_day
from shopflow.functions.money import cents_to_amount, line_cents
from shopflow.functions.weblog import seconds_to_time
from shopflow.operators.joins import with_own_shuffle
from shopflow.plans.weblogs import ACCESS_LOG_VISITS_SQL, VISIT_GAP_SECONDS, referrer_hits, visit_slots, visits_of, with_visit_start
from shopflow.sources.readers import read_parquet
from shopflow.streaming.versions import Merge, read_versions, save_batch
from shopflow.workspace import default_parallelism, fresh_dir, session_settings, table_path


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path a file stream can watch, whether it names a folder or a single file.

    A file stream needs its base path to be a folder, so a plain path is turned into a glob
    that matches exactly it (``parent/{name}``); the stream then lists the files of whatever
    the glob matches.  Paths that already contain glob characters are kept.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, tail = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{{{tail}}}"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int = 1000) -> DataFrame:
    """A Parquet file stream with a declared schema, taking at most ``max_files`` new files per batch."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files).parquet(stream_path(path))


def _state_settings(spark: SparkSession, state_partitions: int | None) -> dict[str, str]:
    # A stateful query fixes its number of state partitions when it first starts (later
    # restarts take it from the checkpoint); it follows the shuffle-partition setting, so
    # that setting is applied while the query runs.  By default the state gets one
    # partition per task slot of the cluster.
    n = state_partitions or default_parallelism(spark)
    # State lives in RocksDB, on disk beside the executors, so it may outgrow their memory.
    return {"spark.sql.shuffle.partitions": str(n), "spark.sql.streaming.stateStore.providerClass": ROCKSDB}


def run_complete(result: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Runs a streaming aggregate over everything available, overwriting ``sink`` with each new result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    spark = result.sparkSession
    with session_settings(spark, _state_settings(spark, state_partitions)):
        query = (
            result.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def run_append(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Appends every arriving row to the Parquet dataset ``sink`` exactly once (no state, no shuffle)."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_update(result: DataFrame, table: str, checkpoint: str, merge: Merge, state_partitions: int | None = None) -> None:
    """Runs a streaming aggregate over everything available, saving only the rows that changed to a versioned ``table``."""
    spark = result.sparkSession
    with session_settings(spark, _state_settings(spark, state_partitions)):
        query = (
            result.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: save_batch(batch, batch_id, table, merge))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


# ---------------------------------------------------------------- view time

def view_time_totals(events: DataFrame) -> DataFrame:
    """Running total and count of view times (stop - start; null stop skipped)."""
    d = F.col("stop_time") - F.col("start_time")
    return events.agg(F.sum(d).alias("total_view_time"), F.count(d).alias("view_count"))


def view_time_result(spark: SparkSession, sink: str) -> DataFrame:
    """The published totals with their mean."""
    totals = read_parquet(spark, sink)
    return totals.select(
        "total_view_time", "view_count",
        F.when(F.col("view_count") > 0, F.col("total_view_time") / F.col("view_count")).alias("avg_view_time"),
    )


def view_time_stream(spark: SparkSession, sf_dir: str, source: str | None = None,
                     work: str | None = None, runs: int = 2) -> DataFrame:
    """Keeps total, count and mean view time current as view events arrive; each run resumes from the checkpoint."""
    source = source or table_path(sf_dir, "view_sessions")
    work = work or fresh_dir(spark, "view_time_stream")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        run_complete(view_time_totals(read_stream(spark, source, schema)), f"{work}/result", f"{work}/checkpoint")
    return view_time_result(spark, f"{work}/result")


# ---------------------------------------------------------------- referrer counts

def access_log_referrer_stream(spark: SparkSession, sf_dir: str, source: str | None = None,
                               work: str | None = None, runs: int = 2) -> DataFrame:
    """Keeps hits per referring site current as log lines arrive; state is one count per referrer."""
    source = source or table_path(sf_dir, "access_log")
    work = work or fresh_dir(spark, "referrer_stream")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        counts = referrer_hits(read_stream(spark, source, schema)).groupBy("referrer").agg(
            F.count(F.lit(1)).alias("count")
        )
        run_complete(counts, f"{work}/result", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/result")


# ---------------------------------------------------------------- weekly invoices

def weekly_invoice_state(lines: DataFrame, year: int = 2010) -> DataFrame:
    """Streaming weekly summary: per (country, week) quantity and cents, plus first sightings of invoices.

    Two branches of the same stream are combined: every line adds its quantity and value,
    and a de-duplicated branch adds one per new invoice of the week.  The de-duplication
    keeps one state entry per (country, week, invoice) in the state store, so invoice
    counts stay exact however late a line arrives.
    """
    day = parse_invoice_day(F.col("invoice_date"))
    lines = lines.where(F.substring("invoice_date", 7, 4) == F.lit(f"{year:04d}"))
    dated = lines.withColumn("_d", day).where(F.col("_d").isNotNull() & (F.year("_d") == year))
    dated = dated.withColumn("week_number", iso_week(F.col("_d")))
    every = dated.select(
        "country", "week_number",
        F.col("quantity").cast("bigint").alias("q"),
        line_cents(F.col("quantity"), F.col("unit_price")).alias("c"),
        F.lit(0).cast("bigint").alias("n"),
    )
    first = dated.dropDuplicates(["country", "week_number", "invoice_no"]).select(
        "country", "week_number", F.lit(0).cast("bigint").alias("q"), F.lit(0).cast("bigint").alias("c"),
        F.lit(1).cast("bigint").alias("n"),
    )
    return every.unionByName(first).groupBy("country", "week_number").agg(
        F.sum("n").alias("num_invoices"), F.sum("q").alias("total_quantity"), F.sum("c").alias("value_cents")
    )


def weekly_invoice_stream(spark: SparkSession, sf_dir: str, source: str | None = None,
                          work: str | None = None, runs: int = 2) -> DataFrame:
    """Keeps the 2010 weekly sales summary current as invoice lines arrive, resuming after stops."""
    source = source or table_path(sf_dir, "invoice_lines")
    work = work or fresh_dir(spark, "weekly_invoice_stream")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        run_complete(weekly_invoice_state(read_stream(spark, source, schema)), f"{work}/result", f"{work}/checkpoint")
    out = read_parquet(spark, f"{work}/result")
    return out.select("country", "week_number", "num_invoices", "total_quantity",
                      cents_to_amount(F.col("value_cents")).alias("invoice_value"))


# ---------------------------------------------------------------- flight status

FLIGHT_STATUS_STREAM_SQL = """
SELECT id, dep_time, wheels_on, taxi_in, arr_time, cancelled, reported_at, CAST(n AS BIGINT) AS report_count
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n,
             row_number() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST, cancelled DESC NULLS LAST, dep_time DESC NULLS LAST,
                                wheels_on DESC NULLS LAST, taxi_in DESC NULLS LAST, arr_time DESC NULLS LAST) AS place
      FROM flight_ops)
WHERE place = 1"""


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per flight: ``report_count`` and its latest report; of reports of one time the greatest, null lowest."""
    report = F.struct("reported_at", "cancelled", "dep_time", "wheels_on", "taxi_in", "arr_time")
    return reports.groupBy("id").agg(F.count(F.lit(1)).alias("report_count"), F.max(report).alias("report"))


def newest_status(versions: DataFrame) -> DataFrame:
    """One row per flight: a flight's report count only grows, so its greatest row is the newest."""
    return versions.groupBy("id").agg(F.max(F.struct("report_count", "report")).alias("s")).select("id", "s.report_count", "s.report")


def flight_status_stream(spark: SparkSession, sf_dir: str, source: str | None = None,
                         work: str | None = None, runs: int = 2) -> DataFrame:
    """Keeps each flight's current operation status while reports and corrections arrive in any order."""
    source = source or table_path(sf_dir, "flight_ops")
    work = work or fresh_dir(spark, "flight_status_stream")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        latest = latest_reports(read_stream(spark, source, schema))
        run_update(latest, f"{work}/status", f"{work}/checkpoint", newest_status)
    newest = newest_status(read_versions(spark, f"{work}/status", latest.schema))
    return newest.select("id", *[f"report.{c}" for c in ("dep_time", "wheels_on", "taxi_in", "arr_time", "cancelled", "reported_at")], "report_count")


# ---------------------------------------------------------------- live visits

ACCESS_LOG_LIVE_VISITS_SQL = f"""
WITH v AS ({ACCESS_LOG_VISITS_SQL})
SELECT *, visit_end >= (SELECT max(visit_end) FROM v) - INTERVAL 30 MINUTE AS is_open FROM v"""


# Half hours in one period, four weeks; the tables of live visits are kept apart by period.
PERIOD_SLOTS = 4 * 7 * 48


def merged_slots(slots: DataFrame) -> DataFrame:
    """Summaries of the same client, half hour and path made one."""
    return slots.groupBy("ip", "slot", "request", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))


def newest_visits(versions: DataFrame) -> DataFrame:
    """For each client and period, the visits written last."""
    newest = versions.groupBy("ip", "period").agg(F.max("version").alias("version"))
    return versions.join(with_own_shuffle(newest), ["ip", "period", "version"]).select(*versions.columns)


def update_visits(batch: DataFrame, batch_id: int, work: str) -> None:
    """Works one batch of log lines into the visits table under ``work``.

    A late line may change any visit of its client in the same period, so these are written anew, from
    the half-hour summaries of their lines so far.  Visits are cut where a period ends, which leaves all
    other periods as they are: a batch of new lines costs the same however old the log is.
    """
    slots = visit_slots(batch).withColumn("period", F.floor(F.col("slot") / PERIOD_SLOTS))
    save_batch(slots, batch_id, f"{work}/slots", merged_slots, part="period")
    spark = batch.sparkSession
    changed = spark.read.schema(slots.schema).parquet(f"{work}/slots/changes/batch={batch_id}").select("ip", "period").distinct()
    periods = [row[0] for row in changed.select("period").distinct().collect()]
    kept = read_versions(spark, f"{work}/slots", slots.schema, batch_id, part="period", only=periods).join(changed, ["ip", "period"], "left_semi")
    visits = visits_of(kept, ["ip", "period"]).withColumn("version", F.lit(batch_id).cast("bigint"))
    save_batch(visits, batch_id, f"{work}/visits", newest_visits, part="period")


def joined_visits(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Whole visits from those cut at the ends of periods.

    Only visits of several pieces need the half-hour summaries, to count a path once that occurs in more than one.
    """
    named = with_visit_start(pieces.withColumnRenamed("visit_start", "first"), ["ip"])
    whole = named.groupBy("ip", "visit_start").agg(
        F.max("last").alias("last"), F.sum("hits").alias("hits"), F.max("paths").alias("most_paths"), F.count(F.lit(1)).alias("pieces")
    )
    cut = named.join(whole.where("pieces > 1").select("ip", "visit_start"), ["ip", "visit_start"])
    slot = lambda seconds: F.floor(F.col(seconds) / VISIT_GAP_SECONDS)
    cut = cut.select("ip", "period", "visit_start", slot("first").alias("from"), slot("last").alias("to"))
    paths = slots.join(cut, ["ip", "period"]).where(F.col("slot").between(F.col("from"), F.col("to"))).select("ip", "visit_start", "request").distinct()
    paths = paths.groupBy("ip", "visit_start").agg(F.count(F.lit(1)).alias("all_paths"))
    return whole.join(paths, ["ip", "visit_start"], "left").select("ip", "visit_start", "last", "hits", F.coalesce("all_paths", "most_paths").alias("paths"))


def current_visits(spark: SparkSession, work: str) -> DataFrame:
    """The visits table: ``is_open`` where the latest request of all came at most thirty minutes after the visit's last."""
    visits = StructType.fromDDL("ip string, period bigint, visit_start bigint, last bigint, hits bigint, paths bigint, version bigint")
    slots = StructType.fromDDL("ip string, slot bigint, request string, period bigint")
    versions = read_versions(spark, f"{work}/visits", visits, part="period")
    latest = versions.agg(F.max("last")).first()[0]
    at = lambda seconds: seconds_to_time(F.col(seconds))
    return joined_visits(newest_visits(versions), read_versions(spark, f"{work}/slots", slots, part="period")).select(
        "ip", at("visit_start").alias("visit_start"), at("last").alias("visit_end"), "hits", "paths", (F.col("last") >= F.lit(latest) - VISIT_GAP_SECONDS).alias("is_open")
    )


def access_log_live_visits(spark: SparkSession, sf_dir: str, source: str | None = None, work: str | None = None, runs: int = 2) -> DataFrame:
    """Keeps the web site's visits current while log lines arrive in any order, and tells which are still open."""
    source = source or table_path(sf_dir, "access_log")
    work = work or fresh_dir(spark, "live_visits")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        query = (
            read_stream(spark, source, schema).writeStream.foreachBatch(lambda batch, batch_id: update_visits(batch, batch_id, work))
            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return current_visits(spark, work)


# ---------------------------------------------------------------- table load

INVOICE_LINES_STREAM_LOAD_SQL = "SELECT * FROM invoice_lines"


def invoice_lines_stream_load(spark: SparkSession, sf_dir: str, source: str | None = None,
                              work: str | None = None, runs: int = 2) -> DataFrame:
    """Appends arriving invoice lines, unchanged, to a Parquet table exactly once across restarts."""
    source = source or table_path(sf_dir, "invoice_lines")
    work = work or fresh_dir(spark, "invoice_lines_load")
    schema = spark.read.parquet(source).schema
    for _ in range(runs):
        run_append(read_stream(spark, source, schema), f"{work}/table", f"{work}/checkpoint")
    return read_parquet(spark, f"{work}/table")
