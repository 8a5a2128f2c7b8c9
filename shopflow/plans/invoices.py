"""Invoice reports over ``invoice_lines`` (and the ``products`` catalog).

Money is summed as exact integer cents (see ``shopflow.functions.money``).  Weekly
reports parse ``dd-MM-yyyy H.mm`` dates strictly, group by country and ISO week, and count
distinct invoices with a two-level aggregation.  Every report reads the whole table.

Each ``*_SQL`` constant states the same result in SQL over tables registered under their
own names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import iso_week, parse_invoice_day, parse_invoice_timestamp
from shopflow.functions.money import cents_to_amount, line_amount, line_cents
from shopflow.operators.aggregates import invoice_totals, value_by_group, weekly_sales, with_invoice_calendar
from shopflow.operators.joins import enrich
from shopflow.operators.windows import dense_rank_desc, moving_sum, numbered, top_ranked
from shopflow.sources.catalog import create_table_at, ensure_database
from shopflow.sources.readers import read_parquet, read_table
from shopflow.sources.writers import write_compact
from shopflow.workspace import fresh_dir, fresh_name, load

# ---------------------------------------------------------------- shared SQL pieces

_SQL_DAY = (
    "CASE WHEN regexp_full_match(invoice_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}\\.[0-9]{2}') "
    "THEN CAST(try_strptime(invoice_date, '%d-%m-%Y %H.%M') AS DATE) END"
)
_SQL_CENTS = "CAST(quantity * CAST(unit_price AS DECIMAL(18,2)) * 100 AS HUGEINT)"


def _weekly_2010_sql() -> str:
    return f"""
    WITH dated AS (
      SELECT invoice_no, quantity, unit_price, country, {_SQL_DAY} AS d FROM invoice_lines
    ), kept AS (SELECT * FROM dated WHERE d IS NOT NULL AND year(d) = 2010)
    SELECT country, CAST(weekofyear(d) AS INTEGER) AS week_number,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS num_invoices,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum({_SQL_CENTS}) AS DOUBLE) / 100 AS invoice_value
    FROM kept GROUP BY 1, 2"""


# ---------------------------------------------------------------- weekly summaries

WEEKLY_INVOICE_SUMMARY_SQL = _weekly_2010_sql()


def weekly_invoice_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly 2010 sales per country, overwritten as one compact Parquet file and read back."""
    summary = weekly_sales(load(spark, sf_dir, "invoice_lines"), year=2010)
    target = fresh_dir(spark, "weekly_invoice_summary")
    write_compact(summary, target, files=1)
    return read_parquet(spark, target)


WEEKLY_MOVING_TOTAL_SQL = f"""
WITH s AS ({_weekly_2010_sql()})
SELECT *, sum(invoice_value) OVER (PARTITION BY country ORDER BY week_number
          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS running_total
FROM s"""


def weekly_moving_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2010 weekly summary with a three-row moving total of invoice value per country."""
    summary = weekly_sales(load(spark, sf_dir, "invoice_lines"), year=2010, keep_cents=True)
    moved = moving_sum(summary, ["country"], ["week_number"], "invoice_value_cents", "running_cents")
    return moved.select(
        "country", "week_number", "num_invoices", "total_quantity",
        cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value"),
        cents_to_amount(F.col("running_cents")).alias("running_total"),
    )


WEEKLY_TOP_WEEK_SQL = f"""
WITH s AS ({_weekly_2010_sql()})
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY invoice_value DESC) AS INTEGER) AS rank
               FROM s) WHERE rank = 1"""


def weekly_top_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each country's best 2010 week(s) by invoice value, ties kept, with rank 1."""
    summary = weekly_sales(load(spark, sf_dir, "invoice_lines"), year=2010, keep_cents=True)
    best = top_ranked(summary, ["country"], "invoice_value_cents", k=1, out="rank")
    return best.select(
        "country", "week_number", "num_invoices", "total_quantity",
        cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value"),
        F.col("rank").cast("int").alias("rank"),
    )


WEEKLY_SALES_TREND_SQL = f"""
WITH dated AS (
  SELECT invoice_no, quantity, unit_price, country, {_SQL_DAY} AS d FROM invoice_lines
), s AS (
  SELECT country, CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week_number,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS num_invoices,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum({_SQL_CENTS}) AS DOUBLE) / 100 AS invoice_value
  FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, sum(invoice_value) OVER (PARTITION BY country ORDER BY year, week_number
          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS running_total,
       CAST(dense_rank() OVER (PARTITION BY country, year ORDER BY invoice_value DESC) AS INTEGER) AS value_rank
FROM s"""


def weekly_sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-year weekly sales per country with a three-row moving total and the week's value rank in its year."""
    summary = weekly_sales(load(spark, sf_dir, "invoice_lines"), year=None, keep_cents=True)
    moved = moving_sum(summary, ["country"], ["year", "week_number"], "invoice_value_cents", "running_cents")
    ranked = dense_rank_desc(moved, ["country", "year"], "invoice_value_cents", "value_rank")
    return ranked.select(
        "country", F.col("year").cast("int"), F.col("week_number").cast("int"), "num_invoices", "total_quantity",
        cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value"),
        cents_to_amount(F.col("running_cents")).alias("running_total"),
        F.col("value_rank").cast("int"),
    )


# log2 of the HyperLogLog sketch's bucket count: 2^12 buckets, about 1.6% relative standard error
# for large counts; small counts are kept as exact hash lists inside the sketch.
SKETCH_LG_K = 12


def distinct_sketch(col: str, lg_k: int = SKETCH_LG_K):
    """A sketch of the distinct non-null text values (Apache DataSketches HLL), mergeable across tasks and with others.

    Values are prefixed with one fixed character before hashing, which keeps them distinct and
    makes the empty string count as a value (the sketch would skip it).
    """
    return F.hll_sketch_agg(F.concat(F.lit("#"), F.col(col).cast("string")), lg_k)


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-null text values."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k))


def weekly_invoices_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2010 weekly summary with sketch-estimated distinct invoice counts.

    One aggregation pass over the lines with fixed-size partial sketches; quantity and value
    stay exact.
    """
    lines = load(spark, sf_dir, "invoice_lines").select("invoice_no", "quantity", "unit_price", "country", "invoice_date")
    lines = lines.where(F.substring("invoice_date", 7, 4) == F.lit("2010"))
    # Unreadable dates form a group of their own, dropped by its count: a filter on the date would parse it again.
    dated = lines.withColumn("week_number", iso_week(parse_invoice_day(F.col("invoice_date"))))
    out = dated.groupBy("country", "week_number").agg(
        approx_distinct("invoice_no").alias("num_invoices"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("c"),
        F.count("week_number").alias("readable"),
    ).where("readable > 0")
    return out.select("country", "week_number", "num_invoices", "total_quantity",
                      cents_to_amount(F.col("c")).alias("invoice_value"))


# ---------------------------------------------------------------- whole-table summaries

INVOICE_GLOBAL_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS record_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(unit_price) AS avg_price, CAST(count(DISTINCT invoice_no) AS BIGINT) AS distinct_invoices
FROM invoice_lines"""


def invoice_global_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line count, total quantity, mean unit price and exact distinct invoices over all lines."""
    lines = load(spark, sf_dir, "invoice_lines").select("invoice_no", "quantity", "unit_price")
    per_invoice = lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
        F.sum("unit_price").alias("p"),
    )
    return per_invoice.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("record_count"),
        F.sum("q").alias("total_quantity"),
        (F.sum("p") / F.sum("n")).alias("avg_price"),
        F.count(F.lit(1)).alias("distinct_invoices"),
    )


INVOICE_NULL_AWARE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(customer_id) AS BIGINT) AS customer_id_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(unit_price) AS avg_price
FROM invoice_lines"""


def invoice_null_aware_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``count(1)`` beside ``count(customer_id)``, with total quantity and mean price."""
    lines = load(spark, sf_dir, "invoice_lines")
    return lines.selectExpr(
        "count(1) AS row_count",
        "count(customer_id) AS customer_id_count",
        "sum(quantity) AS total_quantity",
        "avg(unit_price) AS avg_price",
    )


INVOICE_TOTALS_BY_COUNTRY_SQL = f"""
SELECT country, invoice_no, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum({_SQL_CENTS}) AS DOUBLE) / 100 AS invoice_value
FROM invoice_lines GROUP BY 1, 2"""


def invoice_totals_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country and invoice: total quantity and value rounded to cents."""
    return invoice_totals(load(spark, sf_dir, "invoice_lines"))


INVOICE_DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM invoice_lines"


def invoice_distinct_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct customer countries on invoice lines."""
    return load(spark, sf_dir, "invoice_lines").select("country").distinct()


INVOICE_CALENDAR_PARTS_SQL = f"""
SELECT invoice_no, stock_code, d AS invoice_day, CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week_number
FROM (SELECT invoice_no, stock_code, {_SQL_DAY} AS d FROM invoice_lines)"""


def invoice_calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per line: the parsed invoice day, its calendar year and ISO week (null when unreadable)."""
    lines = load(spark, sf_dir, "invoice_lines").select("invoice_no", "stock_code", "invoice_date")
    return with_invoice_calendar(lines).select("invoice_no", "stock_code", "invoice_day", "year", "week_number")


INVOICE_LINE_AMOUNTS_SQL = f"""
SELECT invoice_no, stock_code, quantity, unit_price, CAST({_SQL_CENTS} AS DOUBLE) / 100 AS amount
FROM invoice_lines"""


def invoice_line_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per line: quantity times the two-decimal price, rounded to cents."""
    lines = load(spark, sf_dir, "invoice_lines")
    return lines.select(
        "invoice_no", "stock_code", "quantity", "unit_price",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
    )


# ---------------------------------------------------------------- rankings

TOP_INVOICES_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY invoice_value DESC, invoice_no) AS INTEGER) AS position,
       invoice_no, invoice_value
FROM (SELECT invoice_no, CAST(sum({_SQL_CENTS}) AS DOUBLE) / 100 AS invoice_value
      FROM invoice_lines GROUP BY 1)
ORDER BY invoice_value DESC, invoice_no LIMIT 20"""


def top_invoices_by_value(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most valuable invoices, ties broken by invoice number, with their 1-based position.

    The ordering is a per-partition top-k followed by a merge of ``k`` rows per partition,
    never a full sort.
    """
    per_invoice = value_by_group(load(spark, sf_dir, "invoice_lines"), ["invoice_no"])
    top = per_invoice.orderBy(F.col("invoice_value_cents").desc(), F.col("invoice_no").asc()).limit(k)
    ranked = numbered(top, [F.col("invoice_value_cents").desc(), F.col("invoice_no").asc()], "position")
    return ranked.select(
        F.col("position").cast("int"), "invoice_no", cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value")
    )


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT country, stock_code, sum({_SQL_CENTS}) AS c FROM invoice_lines GROUP BY 1, 2)
SELECT country, stock_code, CAST(c AS DOUBLE) / 100 AS sales_value FROM s
WHERE c = (SELECT max(c) FROM s s2 WHERE s2.country = s.country)"""


def top_products_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each country's best-selling stock code(s) by sales value, ties kept.

    Sales are combined per (country, code) first; the rank filter then lets Spark keep only
    each partition's leading codes per country before the window's shuffle.
    """
    per_code = value_by_group(load(spark, sf_dir, "invoice_lines"), ["country", "stock_code"])
    best = top_ranked(per_code, ["country"], "invoice_value_cents", k=1, out="_rank")
    return best.select("country", "stock_code", cents_to_amount(F.col("invoice_value_cents")).alias("sales_value"))


# ---------------------------------------------------------------- catalog joins

INVOICE_PRODUCT_JOIN_SQL = """
SELECT l.invoice_no, l.stock_code, p.description, l.unit_price, p.list_price, l.quantity
FROM invoice_lines l JOIN products p ON l.stock_code = p.stock_code"""


def invoice_product_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice lines whose stock code is in the catalog, with catalog name and list price.

    The catalog is broadcast only when its row count is proven small; a broadcast join also
    keeps the hot stock code (a tenth of all lines) from landing in one task.
    """
    lines = load(spark, sf_dir, "invoice_lines").select("invoice_no", "stock_code", "unit_price", "quantity")
    products = load(spark, sf_dir, "products").select("stock_code", "description", "list_price")
    joined = enrich(lines, products, on=["stock_code"], how="inner")
    return joined.select("invoice_no", "stock_code", "description", "unit_price", "list_price", "quantity")


INVOICE_PRODUCT_LEFT_JOIN_SQL = """
SELECT l.invoice_no, l.stock_code, coalesce(p.description, l.stock_code) AS description, l.unit_price,
       coalesce(p.list_price, l.unit_price) AS list_price, l.quantity
FROM invoice_lines l LEFT JOIN products p ON l.stock_code = p.stock_code"""


def invoice_product_left_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every invoice line with catalog data; name falls back to the stock code, list price to the line price.

    Sorted by invoice number (a range-partitioned sort, parallel across tasks).
    """
    lines = load(spark, sf_dir, "invoice_lines").select("invoice_no", "stock_code", "unit_price", "quantity")
    products = load(spark, sf_dir, "products").select("stock_code", "description", "list_price")
    joined = enrich(
        lines, products, on=["stock_code"], how="left",
        fallbacks={"description": F.col("stock_code"), "list_price": F.col("unit_price")},
    )
    return joined.select("invoice_no", "stock_code", "description", "unit_price", "list_price", "quantity").orderBy(
        "invoice_no"
    )


# ---------------------------------------------------------------- cleansing load

INVOICE_LINES_CLEANSE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM invoice_lines)
SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, country,
       CASE WHEN regexp_full_match(invoice_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{1,2}}\\.[0-9]{{2}}')
            THEN try_strptime(invoice_date, '%d-%m-%Y %H.%M') END AS invoiced_at,
       CAST({_SQL_CENTS} AS DOUBLE) / 100 AS amount
FROM d WHERE invoiced_at IS NOT NULL"""


CLEAN_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "unit_price", "customer_id", "country", "invoiced_at",
    "amount",
]


def clean_lines(lines: DataFrame) -> DataFrame:
    """The lines that a cleansing load keeps: exact repeats once, those without a readable time dropped.

    ``invoiced_at`` is their time, ``cents`` their amount.
    """
    timed = lines.distinct().withColumn("invoiced_at", parse_invoice_timestamp(F.col("invoice_date")))
    return timed.where(F.col("invoiced_at").isNotNull()).withColumn("cents", line_cents(F.col("quantity"), F.col("unit_price")))


def cleanse_invoice_lines(lines: DataFrame, clean_table: str, quarantine_table: str, location: str) -> None:
    """Drop exact repeats, type the invoice time, add amounts; unreadable dates go to quarantine.

    One pass: the distinct lines are written once under ``location``, split into
    ``readable=true`` and ``readable=false`` folders, and the two tables are defined over
    those folders -- the clean table with the typed columns, the quarantine table with the
    lines' own columns, unchanged.
    """
    spark = lines.sparkSession
    original = lines.schema
    when_read = parse_invoice_timestamp(F.col("invoice_date"))
    typed = lines.distinct().withColumn("invoiced_at", when_read).withColumns({
        "amount": F.when(F.col("invoiced_at").isNotNull(), line_amount(F.col("quantity"), F.col("unit_price"))),
        "readable": F.col("invoiced_at").isNotNull(),
    })
    typed.write.mode("errorifexists").partitionBy("readable").parquet(location)
    clean_schema = typed.select(*CLEAN_COLUMNS).schema
    create_table_at(spark, quarantine_table, original, f"{location}/readable=false")
    create_table_at(spark, clean_table, clean_schema, f"{location}/readable=true")


def invoice_lines_cleanse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleansed invoice lines, saved with a quarantine table in a new database; returns the clean table."""
    database = fresh_name("invoice_load")
    ensure_database(spark, database, fresh_dir(spark, database))
    clean, quarantine = f"{database}.invoice_lines_clean", f"{database}.invoice_lines_quarantine"
    cleanse_invoice_lines(load(spark, sf_dir, "invoice_lines"), clean, quarantine,
                          f"{fresh_dir(spark, 'invoice_lines_load')}/lines")
    return read_table(spark, clean)


# ---------------------------------------------------------------- customers

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT customer_id, date_trunc('month', {_SQL_DAY}) AS m FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL AND {_SQL_DAY} IS NOT NULL
), c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM p),
a AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_offset, count(*) AS n FROM c GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, month_offset, n AS active_customers,
       n / max(n) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort) AS retention
FROM a"""


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month of first purchase and months since then: the customers who bought again, and their share.

    Lines shrink to distinct customers and date texts before any date is parsed.
    """
    lines = load(spark, sf_dir, "invoice_lines").where("quantity > 0 AND customer_id IS NOT NULL")
    month = F.trunc(parse_invoice_day(F.col("invoice_date")), "month")
    bought = lines.select("customer_id", "invoice_date").distinct().select("customer_id", month.alias("m"))
    months = bought.where(F.col("m").isNotNull()).distinct()
    cohorts = months.withColumn("cohort_month", F.min("m").over(Window.partitionBy("customer_id")))
    offset = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    active = cohorts.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("retention", F.col("active_customers") / size)
