"""Catalog jobs over ``products``: wildcard rules and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.dates import parse_invoice_day
from shopflow.operators.joins import match_wildcards, with_own_shuffle
from shopflow.plans.invoices import INVOICE_LINES_CLEANSE_SQL
from shopflow.workspace import load

WILDCARD_RULE_MATCH_SQL = r"""
WITH p AS (
  SELECT DISTINCT replace(replace(replace(replace(t, '\', '\\'), '%', '\%'), '_', '\_'), '*', '%') AS pat
  FROM (SELECT unnest(string_split_regex(regexp_replace(rule_text, '^\s+|\s+$', '', 'g'), '\s+')) AS t
        FROM wildcard_rules)
  WHERE t <> ''
)
SELECT stock_code, description,
       coalesce(description IS NOT NULL AND EXISTS (SELECT 1 FROM p WHERE description LIKE p.pat ESCAPE '\'), false)
         AS matched
FROM products"""


def wildcard_rule_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every catalog product with ``matched``: its description matches a pattern of some rule."""
    products = load(spark, sf_dir, "products").select("stock_code", "description")
    rules = load(spark, sf_dir, "wildcard_rules").select("rule_text")
    return match_wildcards(products, "description", rules, out="matched")


PRODUCT_COMPANIONS_SQL = """
WITH b AS (
  SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
  WHERE quantity > 0 AND stock_code IN (SELECT stock_code FROM products)
), pairs AS (
  SELECT x.stock_code, y.stock_code AS companion, count(*) AS shared
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY shared DESC, companion) AS place FROM pairs
)
SELECT r.stock_code, CAST(place AS INTEGER) AS place, companion, CAST(shared AS BIGINT) AS shared_invoices, shared / n AS share
FROM ranked r JOIN (SELECT stock_code, count(*) AS n FROM b GROUP BY 1) t ON r.stock_code = t.stock_code
WHERE place <= 5"""


# Products of one invoice whose pairs are made together.
BASKET_STRETCH = 500


def companions(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each catalog product, the ``k`` others most often bought on the same invoices.

    An invoice's distinct products are at most the catalog, which bounds its list whatever its
    number of lines.  Pairs are counted where they arise, so only counts per pair are shuffled.
    """
    bought = lines.where("quantity > 0").select("invoice_no", "stock_code").join(products.select("stock_code"), "stock_code", "left_semi")
    baskets = bought.groupBy("invoice_no").agg(F.sort_array(F.collect_set("stock_code")).alias("codes"))
    # A large invoice's pairs arise in parts, each from a stretch of its products, that different tasks take.
    stretch = F.explode(F.sequence(F.lit(1), F.size("codes"), F.lit(BASKET_STRETCH)))
    large = F.size("codes") > BASKET_STRETCH
    parts = baskets.where(~large).withColumn("from", F.lit(1)).unionByName(with_own_shuffle(baskets.where(large).withColumn("from", stretch)))
    # Each product also meets itself: that count is the number of invoices it is on.
    firsts = parts.select("codes", "from", F.posexplode(F.slice("codes", F.col("from"), BASKET_STRETCH)).alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("from") + F.col("at"), F.size("codes"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_invoices"))
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    )
    both = counted.select("shared_invoices", F.inline(sides).alias("stock_code", "companion"))
    own = F.max(F.when(F.col("stock_code") == F.col("companion"), F.col("shared_invoices"))).over(Window.partitionBy("stock_code"))
    others = both.withColumn("share", F.col("shared_invoices") / own).where("stock_code != companion")
    best_first = Window.partitionBy("stock_code").orderBy(F.desc("shared_invoices"), "companion")
    ranked = others.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k)
    return ranked.select("stock_code", "place", "companion", "shared_invoices", "share")


def product_companions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per catalog product, the five products most often bought on the same invoices."""
    return companions(load(spark, sf_dir, "invoice_lines"), load(spark, sf_dir, "products"))


# ---------------------------------------------------------------- stock cover

STOCK_DAYS = 90

PRODUCT_STOCK_COVER_SQL = f"""
WITH l AS (SELECT *, CAST(invoiced_at AS DATE) AS day FROM ({INVOICE_LINES_CLEANSE_SQL})),
s AS (SELECT stock_code, sum(quantity) AS n FROM l WHERE day > (SELECT max(day) FROM l) - {STOCK_DAYS} GROUP BY 1)
SELECT p.stock_code, p.quantity AS in_stock, CAST(coalesce(n, 0) AS BIGINT) AS units_sold,
       CASE WHEN n > 0 THEN CAST(p.quantity AS DOUBLE) * {STOCK_DAYS} / n END AS days_left
FROM products p LEFT JOIN s ON p.stock_code = s.stock_code"""


def product_stock_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per catalog product: stock, units sold in the last ninety days of sales, and the days the stock lasts at that rate.

    Only the lines of those days are compared to find repeats.
    """
    lines = load(spark, sf_dir, "invoice_lines")
    days = lines.select("invoice_date").distinct().select(parse_invoice_day(F.col("invoice_date")).alias("day"))
    last = days.agg(F.max("day")).first()[0]
    # The same text is the same day, so repeats stay together.
    recent = lines.where(parse_invoice_day(F.col("invoice_date")) > F.date_sub(F.lit(last).cast("date"), STOCK_DAYS)).distinct()
    sold = recent.groupBy("stock_code").agg(F.sum("quantity").alias("units"))
    products = load(spark, sf_dir, "products").select("stock_code", F.col("quantity").alias("in_stock"))
    found = products.join(sold, "stock_code", "left")
    days_left = F.when(F.col("units") > 0, F.col("in_stock").cast("double") * STOCK_DAYS / F.col("units"))
    return found.select("stock_code", "in_stock", F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"), days_left.alias("days_left"))
