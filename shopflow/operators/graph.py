"""Connected components of groups that share members, as iterative DataFrame joins.

Groups (clusters) and members (servers) form a bipartite graph.  Components are found with
the alternating *large-star* / *small-star* rounds of Kiveris et al., "Connecting the Dots:
Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds regardless of the graph's diameter.  Each round is two grouped
aggregations and two joins; the edge list is written to the shared output folder every
round so that lineage stays short and a lost executor only costs one round.

Members are folded away before the rounds (see ``component_of``), so node ids are the
group names themselves and no assumption is made about member id ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.joins import with_own_shuffle
from shopflow.workspace import fresh_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("m"))
    low = low.withColumn("m", F.least("m", "src"))
    out = both.where(F.col("dst") > F.col("src")).join(with_own_shuffle(low), on="src")
    # Repeated edges are harmless here; the small star that follows removes them.
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    joined = oriented.join(with_own_shuffle(low), on="src")
    leaves = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centers = joined.select(F.col("src"), F.col("m").alias("dst"))
    out = leaves.unionByName(centers).where(F.col("src") != F.col("dst"))
    return out.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to its component's smallest node.

    That holds when no edge ends at a node that itself has an edge and no node has two
    edges; both are checked in one job that stops at the first counter-example.
    """
    sources = edges.select(F.col("src").alias("dst"))
    pointing_on = edges.join(sources, on="dst", how="left_semi").select(F.lit(1).alias("bad"))
    forked = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.lit(1).alias("bad"))
    return pointing_on.unionByName(forked).limit(1).count() == 0


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` to ``folder`` and reads it back: one job, and the lineage ends here."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def star_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, root)`` for every node that has an edge; ``root`` is the smallest node of its component.

    Each round's edge list is written as Parquet under the shared output root, so a later
    failure recomputes at most one round.
    """
    spark = edges.sparkSession
    work = fresh_dir(spark, "components")
    # The first round reads the input edges directly; every round's result is written out.
    current = edges.select(F.col("src").cast("string"), F.col("dst").cast("string")).where(
        F.col("src") != F.col("dst")
    )
    for i in range(1, max_rounds + 1):
        current = _materialize(_small_star(_large_star(current)), f"{work}/round-{i}")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))


def component_of(groups: DataFrame, group_col: str, members_col: str) -> DataFrame:
    """Per group: ``component``, the smallest group name linked to it through shared members.

    The bipartite graph is first folded onto the groups: every group holding a member is
    linked to the smallest group holding the same member.  That keeps the components, drops
    the member nodes, and leaves the star rounds a graph whose smallest node per component
    is already the component's name.  Groups with a null or empty member list, or sharing no
    member, form components alone.
    """
    pairs = groups.select(F.col(group_col).alias("g"), F.explode(members_col).alias("m"))
    pairs = pairs.where(F.col("m").isNotNull())
    lowest = pairs.groupBy("m").agg(F.min("g").alias("low"))
    # Repeated pairs only repeat edges, which the first round's small star removes.
    edges = pairs.join(with_own_shuffle(lowest), on="m").where(F.col("g") != F.col("low"))
    edges = edges.select(F.col("g").alias("src"), F.col("low").alias("dst"))
    roots = star_components(edges).withColumnRenamed("node", group_col)
    tagged = groups.select(F.col(group_col)).join(roots, on=group_col, how="left")
    return tagged.select(group_col, F.coalesce(F.col("root"), F.col(group_col)).alias("component"))
