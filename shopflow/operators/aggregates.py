"""Grouped summaries.

Every aggregate here is a Spark ``groupBy().agg()`` with partial (map-side) aggregation,
so a hot key -- one country with a third of all rows -- is combined inside each task
before the shuffle and never lands whole in one task.  Distinct counts are written as
two-level aggregations (first by group and distinct value, then by group), which keeps
the intermediate data to one row per distinct value per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.functions.dates import iso_week, parse_invoice_day
from shopflow.functions.money import cents_to_amount, line_cents


def count_by(df: DataFrame, keys: Iterable[str], where: Column | None = None, name: str = "count") -> DataFrame:
    """Rows per group, optionally of the rows meeting ``where``."""
    kept = df if where is None else df.where(where)
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, keys: Iterable[str], measures: Mapping[str, Column]) -> DataFrame:
    """Named aggregate expressions per group (one row overall when ``keys`` is empty)."""
    aggs = [expr.alias(name) for name, expr in measures.items()]
    keys = list(keys)
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def with_invoice_calendar(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Adds ``invoice_day`` (date), calendar ``year`` and ISO ``week_number`` from invoice date text."""
    day = parse_invoice_day(F.col(date_col))
    return df.withColumn("invoice_day", day).withColumns(
        {"year": F.year("invoice_day"), "week_number": iso_week(F.col("invoice_day"))}
    )


def value_by_group(df: DataFrame, keys: list[str], out: str = "invoice_value") -> DataFrame:
    """Per group: ``total_quantity`` and the exact line value in cents (column ``<out>_cents``)."""
    return df.groupBy(*keys).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias(f"{out}_cents"),
    )


def weekly_sales(lines: DataFrame, year: int | None = 2010, keep_cents: bool = False) -> DataFrame:
    """Weekly sales per country: distinct invoices, quantity and value per ISO week.

    With a ``year``, only lines dated in that calendar year count and the output is keyed
    by ``(country, week_number)``; without one, by ``(country, year, week_number)``.
    Calendar year and ISO week are mixed on purpose: 1-3 January 2010 fall in week 53.
    Lines whose date text cannot be read are dropped.

    Lines are first combined per (country, invoice, date text) -- a map-side combine that
    shrinks the data to one row per invoice -- so the date is parsed once per invoice rather
    than once per line, in parallel after the first shuffle.  Invoices are then combined per
    week and counted.
    """
    lines = lines.select("invoice_no", "quantity", "unit_price", "country", "invoice_date")
    if year is not None:
        # Cheap pre-filter on the text: a readable date carries its year in characters 7-10.
        lines = lines.where(F.substring("invoice_date", 7, 4) == F.lit(f"{year:04d}"))
    per_text = value_by_group(lines, ["country", "invoice_no", "invoice_date"], out="value")
    dated = per_text.withColumn("invoice_day", parse_invoice_day(F.col("invoice_date")))
    dated = dated.where(F.col("invoice_day").isNotNull())
    if year is not None:
        dated = dated.where(F.year("invoice_day") == year)
        keys = ["country", "week_number"]
    else:
        dated = dated.withColumn("year", F.year("invoice_day"))
        keys = ["country", "year", "week_number"]
    dated = dated.withColumn("week_number", iso_week(F.col("invoice_day")))
    per_invoice = dated.groupBy(*keys, "invoice_no").agg(
        F.sum("total_quantity").alias("q"), F.sum("value_cents").alias("c")
    )
    out = per_invoice.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_invoices"),
        F.sum("q").alias("total_quantity"),
        F.sum("c").alias("invoice_value_cents"),
    )
    if keep_cents:
        return out
    return out.select(
        *keys,
        "num_invoices",
        "total_quantity",
        cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per country and invoice: total quantity and invoice value rounded to cents."""
    per = value_by_group(lines, ["country", "invoice_no"])
    return per.select(
        "country", "invoice_no", "total_quantity", cents_to_amount(F.col("invoice_value_cents")).alias("invoice_value")
    )


def is_missing(col: Column, is_string: bool, tokens: Iterable[str] = ("NA", "")) -> Column:
    """True when a value is null or, for text, exactly one of the missing-value tokens."""
    if not is_string:
        return col.isNull()
    return col.isNull() | col.isin(*tokens)


def completeness(df: DataFrame, keys: list[str], tokens: Iterable[str] = ("NA", "")) -> DataFrame:
    """Per group, the number of present (not missing) values of every other column as ``<col>_count``."""
    tokens = list(tokens)
    measures = {}
    for field in df.schema.fields:
        if field.name in keys:
            continue
        missing = is_missing(F.col(field.name), isinstance(field.dataType, StringType), tokens)
        measures[f"{field.name}_count"] = F.count(F.when(~missing, F.lit(1)))
    return summarize(df, keys, measures)


def duration_stats(df: DataFrame, start: str, stop: str, keys: Iterable[str] = ()) -> DataFrame:
    """Sum, count and mean of ``stop - start`` (null when ``stop`` is null; negatives kept)."""
    duration = (F.col(stop) - F.col(start)).alias("_d")
    keys = list(keys)
    base = df.select(*keys, duration)
    measures = {
        "total_view_time": F.sum("_d"),
        "view_count": F.count("_d"),
    }
    out = summarize(base, keys, measures)
    return out.withColumn(
        "avg_view_time",
        F.when(F.col("view_count") > 0, F.col("total_view_time").cast("double") / F.col("view_count")),
    )
