"""Mixes sources to target weights under a token budget, over a tree such as domain, language, source.

The budget flows from the root down.  Siblings share their parent's budget by weight; a node that
cannot fill its share passes the rest to its siblings, and only what the whole family cannot
fill has already gone to the parent's own siblings.  Each leaf then takes the prefix of a seeded
order of its documents that its budget pays for, in as many passes (epochs) as are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import keyed_side

#: Slices of a leaf's seeded order; only the slice where the budget ends is looked at row by row.
SLICES = 4096


def leaf_budgets(leaves: DataFrame, weights: Sequence[str], share: float) -> DataFrame:
    """``path`` and ``budget`` per leaf.

    ``leaves`` has ``path`` (an array of the values from the root down) and ``supply``, the tokens
    it can give.  ``weights`` has for every level a positive SQL expression over ``path``.  The
    root's budget is ``share`` of the total supply.
    """
    parents = leaves.agg((F.sum("supply") * share).alias("given")).withColumn("above", F.expr("cast(array() as array<string>)"))
    for level, weight in enumerate(weights, 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(F.sum("supply").alias("supply"))
        nodes = nodes.withColumns({"above": F.slice("path", 1, level - 1), "weight": F.expr(weight).cast("double")}).join(parents, "above")
        # Going from the scarcest node up, the rate at which tokens are given per weight grows while nodes
        # run short and falls afterwards: its peak is the rate that uses the family's budget up.
        family = Window.partitionBy("above")
        earlier = family.orderBy(F.col("supply") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("supply").over(earlier), F.lit(0))
        rest = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("rate", left / F.greatest(rest, F.col("weight")))
        given = F.least("supply", F.col("weight") * F.max("rate").over(family))
        parents = nodes.select(F.col("path").alias("above"), given.alias("given"))
    return parents.select(F.col("above").alias("path"), F.col("given").alias("budget"))


def mix_documents(
    docs: DataFrame, levels: Sequence[str], weights: Sequence[str], share: float, epochs: int = 1, seed: int = 0,
    tokens: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents chosen for a mix: ``id_col``, ``path``, ``n_tokens`` and ``epoch`` (from 0), one row per use.

    ``levels`` are SQL expressions of a document's place in the tree; null is a value like any other.  ``tokens`` is
    a document's size, by default a quarter of its UTF-8 bytes, rounded up; a null text has none.
    ``share`` is the part of ``epochs`` times all tokens to choose; a document is used once per epoch at most.
    Repeated rows are chosen one by one; rows that share an id are next to each other in the order.
    """
    size = F.ceil(F.octet_length(text_col) / 4) if tokens is None else tokens
    rows = docs.select(
        F.col(id_col).alias("id"), F.array(*[F.expr(level).cast("string") for level in levels]).alias("path"), F.coalesce(size, F.lit(0)).cast("long").alias("n_tokens")
    )
    once = rows.groupBy("path").agg(F.sum("n_tokens").alias("once"))
    budgets = leaf_budgets(once.select("path", (F.col("once") * epochs).alias("supply")), weights, share)
    # A budget that equals the supply but for rounding pays for every document.
    passes = F.floor(F.col("budget") / F.greatest("once", F.lit(1)) + 1e-9).cast("int")
    leaves = once.join(budgets, "path").withColumn("full", F.least(passes, F.lit(epochs)))
    leaves = leaves.select("path", "full", (F.col("budget") - F.col("full") * F.col("once")).alias("rest"))

    # The last, partial epoch: the seeded order is cut into slices whose sizes are summed first.
    order = F.xxhash64("id", F.col("full"), F.lit(seed))
    placed = rows.join(keyed_side(leaves), "path").withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    slices = placed.groupBy("path", "slice").agg(F.sum("n_tokens").alias("_size"), F.first("rest").alias("_rest"))
    upto = F.sum("_size").over(Window.partitionBy("path").orderBy("slice"))
    slices = slices.select("path", "slice", (upto - F.col("_size")).alias("before"), (upto <= F.col("_rest")).alias("whole")).where(F.col("before") <= F.col("_rest"))
    reached = placed.join(keyed_side(slices), ["path", "slice"])
    so_far = F.sum("n_tokens").over(Window.partitionBy("path", "slice").orderBy("order", "id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0))
    cut = reached.where(~F.col("whole")).withColumn("_so_far", F.col("before") + so_far)
    # The document on which the budget ends is taken when more than half of it is paid for.
    cut = cut.where(F.col("_so_far") - F.col("n_tokens") / 2 <= F.col("rest")).drop("_so_far")
    partial = reached.where("whole").unionByName(cut).where(F.col("full") < epochs).withColumn("epoch", F.col("full"))
    repeated = placed.where("full > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full") - 1)))
    chosen = repeated.unionByName(partial, allowMissingColumns=True)
    return chosen.select(F.col("id").alias(id_col), "path", "n_tokens", "epoch")
