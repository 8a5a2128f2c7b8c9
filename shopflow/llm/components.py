"""Connected components by alternating large-star and small-star rounds on integer node ids.

The method is that of Kiveris et al., "Connecting the Dots" (2014): every round links the
neighbours of each node to the smallest node among them, first the larger neighbours, then the
smaller ones, until every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import keyed_side, stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(keyed_side(lowest), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every edge of the input points from a larger to a smaller node; so does every edge of the output."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(keyed_side(lowest), "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, root)`` of each node with an edge to another: ``root`` is the smallest node it is connected to.

    ``edges`` has two integer columns, in either direction, repeats and self-loops allowed;
    edges with a null end are ignored.
    """
    a, b = edges.columns[:2]
    # Of an edge with a null end both functions return the other end, which makes it a self-loop.
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
    before = None
    for _ in range(max_rounds):
        now = stored(_small_star(_large_star(now)), "star-round")
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.count_distinct("a")).first()
        if state == before or state[0] == 0:
            named = now.unionByName(now.select(F.col("b").alias("a"), "b").distinct())
            return named.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError("connected components did not settle")
