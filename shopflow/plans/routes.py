"""Travel over flight schedules: trips with one change of planes, and an airline's shortest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopflow.functions.dates import parse_slash_date
from shopflow.functions.weblog import seconds_to_time
from shopflow.workspace import fresh_dir, load

# Minutes between two flights of a trip.
LEAST_WAIT, MOST_WAIT = 45, 240

FLIGHT_ONE_STOP_TRIPS_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (id) id, origin, dest, crs_dep_time AS d, crs_arr_time AS a,
         CASE WHEN regexp_full_match(fl_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime(fl_date, '%m/%d/%Y') AS DATE) END AS day
  FROM flights
), t AS (
  SELECT id, origin, dest, day, CAST(day AS TIMESTAMP) + to_minutes(d // 100 * 60 + d % 100) AS dep,
         CAST(day AS TIMESTAMP) + to_minutes(a // 100 * 60 + a % 100 + CASE WHEN a < d THEN 1440 ELSE 0 END) AS arr
  FROM f WHERE day IS NOT NULL AND d BETWEEN 0 AND 2359 AND d % 100 < 60 AND a BETWEEN 0 AND 2359 AND a % 100 < 60
)
SELECT x.origin, y.dest, x.day AS travel_date, x.dest AS via, x.id AS first_id, y.id AS second_id, x.dep AS departs_at, y.arr AS arrives_at,
       CAST(date_diff('minute', x.arr, y.dep) AS INTEGER) AS wait_minutes
FROM t x JOIN t y ON y.origin = x.dest AND y.dest <> x.origin AND y.dep BETWEEN x.arr + INTERVAL {LEAST_WAIT} MINUTE AND x.arr + INTERVAL {MOST_WAIT} MINUTE
QUALIFY row_number() OVER (PARTITION BY x.origin, y.dest, x.day ORDER BY y.arr - x.dep, x.id, y.id) = 1"""


def timed_flights(flights: DataFrame) -> DataFrame:
    """Each flight once, with ``leaves`` and ``lands`` in minutes since 1970; those without a real date and times are dropped."""
    minutes = lambda time: F.floor(time / 100) * 60 + time % 100
    real = lambda time: time.between(0, 2359) & (time % 100 < 60)
    leave, land = F.col("crs_dep_time"), F.col("crs_arr_time")
    timed = flights.dropDuplicates(["id"]).where(real(leave) & real(land)).withColumn("day", parse_slash_date(F.col("fl_date")))
    midnight = F.unix_date("day").cast("bigint") * 1440
    lands = midnight + minutes(land) + F.when(land < leave, 1440).otherwise(0)
    return timed.where(F.col("day").isNotNull()).select("id", "origin", "dest", "day", (midnight + minutes(leave)).alias("leaves"), lands.alias("lands"))


def one_stop_trips(flights: DataFrame, least_wait: int = LEAST_WAIT, most_wait: int = MOST_WAIT) -> DataFrame:
    """Per origin, final destination and day: the quickest trip of two flights.

    Of flights that land together only the last to leave can be a best first flight, and of flights that
    leave together only the first to land a best second one.  That bounds the flights of an airport
    and day by its minutes, whatever the schedule's size.  The two then meet by airport and stretch
    of time, as long as the longest wait.
    """
    timed = timed_flights(flights)
    first = timed.groupBy("origin", F.col("dest").alias("via"), "day", "lands").agg(F.min(F.struct((-F.col("leaves")).alias("latest"), "id")).alias("best"))
    first = first.select("origin", "via", F.col("day").alias("travel_date"), "lands", (-F.col("best.latest")).alias("leaves"), F.col("best.id").alias("first_id"))
    second = timed.groupBy(F.col("origin").alias("via"), "dest", F.col("leaves").alias("goes_on")).agg(F.min(F.struct("lands", "id")).alias("best"))
    second = second.select("via", "dest", "goes_on", F.col("best.lands").alias("arrives"), F.col("best.id").alias("second_id"))

    stretch = lambda minute: F.floor(minute / most_wait)
    reachable = F.explode(F.sequence(stretch(F.col("lands") + least_wait), stretch(F.col("lands") + most_wait)))
    wait = F.col("goes_on") - F.col("lands")
    trips = first.withColumn("stretch", reachable).join(second.withColumn("stretch", stretch(F.col("goes_on"))), ["via", "stretch"])
    trips = trips.where(wait.between(least_wait, most_wait) & (F.col("dest") != F.col("origin")))
    trip = F.struct((F.col("arrives") - F.col("leaves")).alias("takes"), "first_id", "second_id", "via", "leaves", "arrives", wait.cast("int").alias("wait_minutes"))
    return trips.groupBy("origin", "dest", "travel_date").agg(F.min(trip).alias("trip")).select("origin", "dest", "travel_date", "trip.*")


def flight_one_stop_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every two airports and day, the quickest trip with one change of planes."""
    flights = load(spark, sf_dir, "flights").select("id", "fl_date", "origin", "dest", "crs_dep_time", "crs_arr_time")
    at = lambda minute: seconds_to_time(F.col(minute) * 60)
    return one_stop_trips(flights).select(
        "origin", "dest", "travel_date", "via", "first_id", "second_id", at("leaves").alias("departs_at"), at("arrives").alias("arrives_at"), "wait_minutes"
    )


# ---------------------------------------------------------------- fewest legs

AIRLINE_FEWEST_LEGS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT op_carrier, origin, dest FROM flights WHERE origin <> dest),
routes AS (
  SELECT op_carrier, origin, dest, 1 AS legs FROM links
  UNION
  SELECT r.op_carrier, r.origin, l.dest, legs + 1 FROM routes r JOIN links l ON r.op_carrier = l.op_carrier AND r.dest = l.origin
  WHERE legs < 20 AND r.origin <> l.dest
)
SELECT op_carrier, origin, dest, CAST(min(legs) AS INTEGER) AS legs FROM routes GROUP BY 1, 2, 3"""


def fewest_legs(links: DataFrame, keys: list[str], origin: str = "origin", dest: str = "dest") -> DataFrame:
    """``legs`` of the shortest chain of one-way ``links`` between any two places, apart for every value of ``keys``.

    Each round adds one link to the routes found last and keeps those to places not reached before.
    Its result is written under the shared output folder, so a lost executor costs one round at most.
    """
    spark, work = links.sparkSession, fresh_dir(links.sparkSession, "routes")

    def written(routes: DataFrame, legs: int) -> DataFrame:
        routes.write.parquet(f"{work}/legs={legs}")
        return spark.read.schema(routes.schema).parquet(f"{work}/legs={legs}")

    places = [*keys, origin, dest]
    direct = newest = written(links.select(*places).where(F.col(origin) != F.col(dest)).distinct(), 1)
    onward = direct.select(*keys, F.col(origin).alias(dest), F.col(dest).alias("_on"))
    legs, reached = 1, direct
    while not newest.isEmpty():
        legs += 1
        further = newest.join(onward, [*keys, dest]).select(*keys, origin, F.col("_on").alias(dest)).where(F.col(origin) != F.col(dest)).distinct()
        newest = written(further.join(reached, places, "left_anti"), legs)
        reached = spark.read.schema(direct.schema).parquet(*[f"{work}/legs={n}" for n in range(1, legs + 1)])
    return spark.read.schema(StructType([*direct.schema.fields, StructField("legs", IntegerType())])).parquet(work)


def airline_fewest_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fewest flights between any two airports with a single airline."""
    links = load(spark, sf_dir, "flights").select("op_carrier", "origin", "dest")
    return fewest_legs(links, ["op_carrier"]).select("op_carrier", "origin", "dest", "legs")
