"""Page-view timing reports over ``view_sessions``.

View time is ``stop_time - start_time`` in seconds, null while a view is still open and
kept as is when negative.  Every event counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.nested import distinct_keys, entry_value, last_entry_per_key, upsert_entries
from shopflow.functions.weblog import seconds_to_time
from shopflow.operators.aggregates import duration_stats
from shopflow.workspace import load

VIEW_TIME_STATS_SQL = """
SELECT CAST(sum(stop_time - start_time) AS BIGINT) AS total_view_time,
       CAST(count(stop_time - start_time) AS BIGINT) AS view_count,
       avg(stop_time - start_time) AS avg_view_time
FROM view_sessions"""


def view_time_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total, count and mean view time over all events."""
    views = load(spark, sf_dir, "view_sessions")
    return duration_stats(views, "start_time", "stop_time")


VIEW_TIME_BY_SESSION_SQL = """
SELECT session_id, CAST(sum(stop_time - start_time) AS BIGINT) AS total_view_time,
       CAST(count(stop_time - start_time) AS BIGINT) AS view_count,
       avg(stop_time - start_time) AS avg_view_time
FROM view_sessions GROUP BY session_id"""


def view_time_by_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total, count and mean view time per session; the crawler session is combined map-side like any other."""
    views = load(spark, sf_dir, "view_sessions")
    return duration_stats(views, "start_time", "stop_time", keys=["session_id"])


# Accuracy of the quantile sketch: rank error at most about 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def view_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of view time (Greenwald-Khanna sketch, mergeable per task)."""
    views = load(spark, sf_dir, "view_sessions")
    d = (F.col("stop_time") - F.col("start_time"))
    q = F.percentile_approx(d, [0.5, 0.9], QUANTILE_ACCURACY)
    return views.agg(q.alias("q")).select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


SESSION_ATTRIBUTE_LOOKUP_SQL = """
WITH e AS (
  SELECT session_id, start_time,
         list_filter(coalesce(attributes, []), lambda x: x.key IS NOT NULL) AS a FROM view_sessions
)
SELECT session_id, start_time,
       (list_filter(a, lambda x: x.key = 'device'))[-1].value AS device,
       CAST(len(list_distinct(list_transform(a, lambda x: x.key))) AS INTEGER) AS n_keys,
       array_to_string(list_sort(list_distinct(list_transform(a, lambda x: x.key))), ',') AS keys
FROM e"""


def session_attribute_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per event: the 'device' attribute (last entry wins), the number of distinct keys and the sorted keys."""
    views = load(spark, sf_dir, "view_sessions").select("session_id", "start_time", "attributes")
    entries = F.col("attributes")
    keys = distinct_keys(entries)
    return views.select(
        "session_id", "start_time",
        entry_value(entries, "device").alias("device"),
        F.when(keys.isNull(), F.lit(0)).otherwise(F.size(keys)).cast("int").alias("n_keys"),
        F.coalesce(F.array_join(keys, ","), F.lit("")).alias("keys"),
    )


SESSION_ATTRIBUTE_ROWS_SQL = """
WITH e AS (
  SELECT session_id, start_time, list_filter(attributes, lambda x: x.key IS NOT NULL) AS a FROM view_sessions
), k AS (
  SELECT session_id, start_time,
         list_filter(a, lambda x, i: NOT list_contains(list_transform(a[i + 1:], lambda y: y.key), x.key)) AS kept
  FROM e
)
SELECT session_id, start_time, x.key AS key, x.value AS value
FROM (SELECT session_id, start_time, unnest(kept) AS x FROM k)"""


def session_attribute_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per event and distinct attribute key with the key's last value."""
    views = load(spark, sf_dir, "view_sessions").select("session_id", "start_time", "attributes")
    kept = last_entry_per_key(F.col("attributes"))
    return views.select("session_id", "start_time", F.inline(kept)).select("session_id", "start_time", "key", "value")


SESSION_ATTRIBUTE_UPSERT_SQL = f"""
SELECT * FROM ({SESSION_ATTRIBUTE_ROWS_SQL}) WHERE key NOT IN ('channel', 'device')
UNION ALL SELECT session_id, start_time, 'device', 'desktop' FROM view_sessions
UNION ALL SELECT session_id, start_time, 'channel', 'app' FROM view_sessions"""


def session_attribute_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per event and attribute after setting channel to web, device to desktop and channel to app."""
    views = load(spark, sf_dir, "view_sessions").select("session_id", "start_time", "attributes")
    entries = F.coalesce("attributes", F.array().cast(views.schema["attributes"].dataType))
    first = upsert_entries(entries, {"channel": F.lit("web"), "device": F.lit("desktop")})
    updated = upsert_entries(first, {"channel": F.lit("app")})
    return views.select("session_id", "start_time", F.inline(updated)).select("session_id", "start_time", "key", "value")


# ---------------------------------------------------------------- views open at once

VIEW_PEAK_CONCURRENCY_SQL = """
WITH v AS (SELECT DISTINCT session_id, start_time, stop_time FROM view_sessions WHERE stop_time > start_time),
hours AS (SELECT DISTINCT unnest(generate_series(start_time // 3600, (stop_time - 1) // 3600)) AS h FROM v),
moments AS (SELECT start_time AS moment FROM v UNION SELECT h * 3600 FROM hours),
levels AS (SELECT moment, count(*) AS views FROM moments JOIN v ON start_time <= moment AND moment < stop_time GROUP BY 1)
SELECT make_timestamp(moment // 3600 * 3600000000) AS hour, max(views) AS peak_views, make_timestamp(min_by(moment, (-views, moment)) * 1000000) AS peak_at
FROM levels GROUP BY moment // 3600"""


def peak_by_hour(views: DataFrame, start: str = "start_time", stop: str = "stop_time") -> DataFrame:
    """Per hour since 1970 in which any view is open: the most open at once, and the first second with so many.

    Views only matter by how many begin and end in each second.  What is open when an hour begins comes
    from the sums of the hours before it, so every hour is then swept on its own.
    """
    ends = views.select(F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(stop).alias("at"), F.lit(-1).alias("change")))).alias("e"))
    seconds = ends.groupBy("e.at").agg(F.sum("e.change").alias("change")).withColumn("hour", F.floor(F.col("at") / 3600))
    # One row per clock hour, however many views there are.
    in_order = Window.orderBy("hour")
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("change"))
    hours = hours.select("hour", F.sum("change").over(in_order).alias("open"), F.lead("hour").over(in_order).alias("next")).where("open > 0")
    carried = hours.select(F.explode(F.sequence(F.col("hour") + 1, F.col("next"))).alias("hour"), F.col("open").alias("change"))
    moments = seconds.unionByName(carried.withColumn("at", F.col("hour") * 3600)).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moments.withColumn("open", level).groupBy("hour").agg(F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak"))
    return peaks.where("peak.open > 0").select("hour", F.col("peak.open").alias("peak_views"), (-F.col("peak.earliest")).alias("peak_at"))


def view_peak_concurrency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each hour, the greatest number of page views open at the same moment, and when that was."""
    views = load(spark, sf_dir, "view_sessions").select("session_id", "start_time", "stop_time").where("stop_time > start_time").distinct()
    peaks = peak_by_hour(views)
    return peaks.select(seconds_to_time(F.col("hour") * 3600).alias("hour"), "peak_views", seconds_to_time(F.col("peak_at")).alias("peak_at"))
