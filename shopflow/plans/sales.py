"""Sales analysis over cleansed invoice lines: price history, subtotals, customer scores and weekly refreshes.

The lines are those of ``invoices.clean_lines``: exact repeats count once, unreadable times are
dropped.  Each ``*_SQL`` constant states a report's result in SQL; the tests run it on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import iso_week, parse_invoice_day
from shopflow.functions.money import cents_to_amount
from shopflow.operators.aggregates import weekly_sales
from shopflow.operators.joins import with_own_shuffle
from shopflow.operators.windows import with_lower_count
from shopflow.plans.invoices import INVOICE_LINES_CLEANSE_SQL, clean_lines
from shopflow.sources.catalog import ensure_database, insert_into
from shopflow.sources.readers import read_table
from shopflow.workspace import fresh_dir, fresh_name, load, session_settings

_LINES = f"WITH l AS ({INVOICE_LINES_CLEANSE_SQL})"


# ---------------------------------------------------------------- previous prices

INVOICE_PREVIOUS_PRICE_SQL = f"""{_LINES},
t AS (SELECT stock_code, invoiced_at, max(unit_price) AS price FROM l GROUP BY 1, 2),
p AS (SELECT stock_code, invoiced_at, lag(invoiced_at) OVER w AS previous_at, lag(price) OVER w AS previous_price
      FROM t WINDOW w AS (PARTITION BY stock_code ORDER BY invoiced_at))
SELECT invoice_no, l.stock_code, l.invoiced_at, unit_price, previous_at, previous_price
FROM l JOIN p ON l.stock_code = p.stock_code AND l.invoiced_at = p.invoiced_at"""


def previous_prices(lines: DataFrame) -> DataFrame:
    """Per product and time of sale: when it was sold before, and for how much (the highest price of that time).

    A product that is sold all day long has a row for nearly every minute.  Its history is therefore
    cut into months: a month's first sale looks back to the end of the months before it, which
    are few.
    """
    times = lines.groupBy("stock_code", "invoiced_at").agg(F.max("unit_price").alias("price"))
    times = times.withColumns({"month": F.trunc("invoiced_at", "month"), "sale": F.struct(F.col("invoiced_at").alias("at"), "price")})
    ends = times.groupBy("stock_code", "month").agg(F.max("sale").alias("sale"))
    before = F.lag("sale").over(Window.partitionBy("stock_code").orderBy("month"))
    ends = ends.select("stock_code", "month", before.alias("carried"))
    within = F.lag("sale").over(Window.partitionBy("stock_code", "month").orderBy("invoiced_at"))
    found = times.withColumn("previous", within).join(ends, ["stock_code", "month"])
    previous = F.coalesce("previous", "carried")
    return found.select("stock_code", "invoiced_at", previous["at"].alias("previous_at"), previous["price"].alias("previous_price"))


def invoice_previous_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each invoice line beside the product's price the time before, whoever bought it then."""
    lines = clean_lines(load(spark, sf_dir, "invoice_lines")).select("invoice_no", "stock_code", "invoiced_at", "unit_price")
    return lines.join(with_own_shuffle(previous_prices(lines)), ["stock_code", "invoiced_at"]).select(
        "invoice_no", "stock_code", "invoiced_at", "unit_price", "previous_at", "previous_price"
    )


# ---------------------------------------------------------------- subtotals

SALES_SUBTOTALS_REPORT_SQL = f"""{_LINES}
SELECT country, stock_code, CAST(date_trunc('month', invoiced_at) AS DATE) AS month, count(DISTINCT invoice_no) AS num_invoices,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(CAST(round(amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS sales_value
FROM l GROUP BY CUBE (country, stock_code, month)"""


def subtotals(sales: DataFrame, *fixed: str) -> DataFrame:
    """Invoices, quantity and cents per ``fixed`` columns, for single countries and months and for all together.

    ``sales`` has them per invoice.  An invoice stays apart in the first step, so it is counted once
    however many rows it has.  Exploding, unlike grouping sets, lets Spark know that rows still lie
    together by a fixed column, so they are not shuffled again.
    """
    country, month, every = F.col("country"), F.col("month"), F.lit(None)
    kinds = [(country, month), (every, month), (country, every), (every, every)]
    total = F.array(*[
        F.struct(F.lit(kind).alias("kind"), c.cast("string").alias("country"), m.cast("date").alias("month")) for kind, (c, m) in enumerate(kinds)
    ])
    per_invoice = sales.select(*fixed, "invoice_no", "quantity", "cents", F.explode(total).alias("total")).groupBy(*fixed, "total", "invoice_no")
    per_invoice = per_invoice.agg(F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents"))
    totals = per_invoice.groupBy(*fixed, "total").agg(
        F.count(F.lit(1)).alias("num_invoices"), F.sum("quantity").alias("total_quantity"), F.sum("cents").alias("cents")
    )
    return totals.select("total.country", *fixed, "total.month", "num_invoices", "total_quantity", "cents")


def sales_subtotals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales by country, product and month with all subtotals; a null stands for all values of its column.

    Lines are shuffled once, by product: repeats are dropped and products totalled where they then lie.
    Subtotals over all products start from whole invoices, which are far fewer than lines.
    """
    lines = clean_lines(load(spark, sf_dir, "invoice_lines").repartition("stock_code")).withColumn("month", F.trunc("invoiced_at", "month"))
    whole = lines.groupBy("country", "month", "invoice_no").agg(F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents"))
    every_product = subtotals(whole).withColumn("stock_code", F.lit(None).cast("string"))
    both = subtotals(lines, "stock_code").unionByName(every_product)
    return both.select("country", "stock_code", "month", "num_invoices", "total_quantity", cents_to_amount(F.col("cents")).alias("sales_value"))


# ---------------------------------------------------------------- customer scores

CUSTOMER_VALUE_SEGMENTS_SQL = f"""{_LINES},
c AS (
  SELECT customer_id, CAST(max(invoiced_at) FILTER (quantity > 0) AS DATE) AS last_purchase,
         count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoices, sum(CAST(round(amount * 100) AS HUGEINT)) AS cents
  FROM l WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (quantity > 0) > 0
)
SELECT customer_id, last_purchase, invoices, CAST(cents AS DOUBLE) / 100 AS total_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM c"""

SCORES = {"recency_score": "last_purchase", "frequency_score": "invoices", "value_score": "cents"}


def customer_value_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they buy."""
    lines = clean_lines(load(spark, sf_dir, "invoice_lines")).where("customer_id IS NOT NULL")
    bought = F.col("quantity") > 0
    per_invoice = lines.groupBy("customer_id", "invoice_no").agg(
        F.max(F.when(bought, F.col("invoiced_at"))).cast("date").alias("last_purchase"), F.sum("cents").alias("cents")
    )
    customers = per_invoice.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"), F.count("last_purchase").alias("invoices"), F.sum("cents").alias("cents")
    ).where("invoices > 0")
    # Written once: every score looks at all customers.
    folder = fresh_dir(spark, "customer_measures")
    customers.write.parquet(folder)
    customers = scored = spark.read.schema(customers.schema).parquet(folder)
    n = customers.count()
    for score, measure in SCORES.items():
        scored = with_lower_count(scored, measure, "lower").withColumn(score, F.expr(f"cast(1 + 5 * lower div {max(n, 1)} as int)")).drop("lower")
    return scored.select("customer_id", "last_purchase", "invoices", cents_to_amount(F.col("cents")).alias("total_value"), *SCORES)


# ---------------------------------------------------------------- weekly refresh

WEEKLY_TABLE_DDL = "country string, num_invoices bigint, total_quantity bigint, value_cents bigint, year int, week_number int"


def _weekly_rows(lines: DataFrame) -> DataFrame:
    named = weekly_sales(lines, year=None, keep_cents=True).withColumnRenamed("invoice_value_cents", "value_cents")
    columns = [column.split()[0] for column in WEEKLY_TABLE_DDL.split(", ")]
    # One task writes each week, so a week stays one file.
    return named.select(*columns).repartition("year", "week_number")


def store_weekly_sales(lines: DataFrame) -> str:
    """Saves the weekly sales of ``lines`` as a new table with one partition per week; returns its name."""
    spark, database = lines.sparkSession, fresh_name("weekly_sales")
    ensure_database(spark, database, fresh_dir(spark, database))
    table = f"{database}.weekly_sales"
    spark.sql(f"CREATE TABLE {table} ({WEEKLY_TABLE_DDL}) USING parquet PARTITIONED BY (year, week_number)")
    refresh_weeks(_weekly_rows(lines), table)
    return table


def refresh_weeks(weeks: DataFrame, table: str) -> None:
    """Replaces the stored weeks that occur in ``weeks``; the files of all others stay as they are."""
    with session_settings(weeks.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        insert_into(weeks, table, overwrite=True)


def refresh_weekly_sales(table: str, known: DataFrame, arriving: DataFrame) -> DataFrame:
    """Works ``arriving`` lines into a table of ``store_weekly_sales`` that covers the ``known`` lines.

    Only weeks with an arriving line are computed again, from all their lines, since an invoice with
    lines in both deliveries counts once.  Returns the table with ``refreshed`` for those weeks.
    """
    spark = arriving.sparkSession
    week = lambda day: [F.year(day).alias("year"), iso_week(day).alias("week_number")]
    days = arriving.select("invoice_date").distinct().select(parse_invoice_day(F.col("invoice_date")).alias("day")).where("day IS NOT NULL")
    # One row per calendar week, whatever the number of lines.
    touched = F.broadcast(days.select(*week(F.col("day"))).distinct())
    both = known.unionByName(arriving)
    again = both.withColumn("_day", parse_invoice_day(F.col("invoice_date")))
    again = again.select("*", *week(F.col("_day"))).join(touched, ["year", "week_number"], "left_semi").select(*both.columns)
    refresh_weeks(_weekly_rows(again), table)
    stored = read_table(spark, table).join(touched.withColumn("touched", F.lit(True)), ["year", "week_number"], "left")
    return stored.select(
        "country", "year", "week_number", "num_invoices", "total_quantity", cents_to_amount(F.col("value_cents")).alias("invoice_value"),
        F.coalesce("touched", F.lit(False)).alias("refreshed"),
    )
