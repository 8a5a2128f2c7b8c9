"""Window operators over already-aggregated tables.

The windows are partitioned by a group key (a country) and run on summaries whose size is
bounded by the number of periods per group, so a hot group never means a huge window
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_sum(df: DataFrame, keys: list[str], order: list[str], col: str, out: str,
               preceding: int = 2) -> DataFrame:
    """Sum of ``col`` over this row and up to ``preceding`` earlier rows of the same group.

    The frame counts rows, not periods: a missing week does not break it.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def dense_rank_desc(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Dense rank of ``col``, highest first, within each group."""
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc())
    return df.withColumn(out, F.dense_rank().over(w))


def top_ranked(df: DataFrame, keys: list[str], col: str, k: int = 1, out: str = "rank") -> DataFrame:
    """Rows whose dense rank of ``col`` (highest first) within their group is at most ``k``; ties kept.

    Filtering directly on the rank lets Spark insert a per-partition group limit before the
    shuffle.
    """
    ranked = dense_rank_desc(df, keys, col, out)
    return ranked.where(F.col(out) <= k)


def numbered(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Adds a 1-based position in ``order``; for small, already limited results only."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)))


# Stretches into which all rows are cut to rank them.
RANK_STRETCHES = 200


def with_lower_count(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds the number of rows whose ``col`` is strictly lower; null where ``col`` is null.

    No task sorts all rows: estimated quantiles cut the values into stretches, whose sizes are summed
    up first, and each stretch is then counted on its own.  The estimate only decides how even
    the stretches are.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    points = [i / RANK_STRETCHES for i in range(1, RANK_STRETCHES)]
    number = F.unix_date(col) if dict(df.dtypes)[col] == "date" else F.col(col).cast("double")
    cuts = counts.agg(F.percentile_approx(number, points, 10 * RANK_STRETCHES)).first()[0] or []
    stretch = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>"), lambda cut: cut < number))
    counts = counts.withColumn("_stretch", stretch)
    # One row per stretch.
    before = counts.groupBy("_stretch").agg(F.sum("_n").alias("_size")).withColumn(
        "_before", F.sum("_size").over(Window.orderBy("_stretch")) - F.col("_size")
    )
    earlier = Window.partitionBy("_stretch").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.join(F.broadcast(before.select("_stretch", "_before")), "_stretch")
    lower = lower.select(F.col(col), (F.col("_before") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias(out))
    return df.join(lower, col, "left")
