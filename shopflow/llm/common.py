"""Small helpers shared by the corpus operators: stored intermediate results and bounded groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.workspace import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder all executors share, and read back.

    Lineage ends there: losing an executor later never recomputes what came before.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes not to be a column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed_side(df: DataFrame) -> DataFrame:
    """An aggregate made ready to meet a skewed table in a join.

    Adaptive execution splits a hot key only when both join inputs come straight from a
    shuffle; spreading the (small) aggregate first gives the join a shuffle of its own.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def block_pairs(members: DataFrame, group: str, member: str, weight: Column, rows: int, weight_limit: int) -> DataFrame:
    """Splits groups of any size into bounded sub-groups in which every two members of a group still meet.

    A group is cut into blocks of about ``rows`` members and ``weight_limit`` total weight, by a
    hash of the member.  Each output row places a member in one sub-group ``(group, low, high)``:
    members of the same ``block`` meet where ``low`` equals ``high``, others where they differ.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
    sizes = sizes.where(F.col("_n") > 1).select(
        group,
        F.greatest(F.ceil(F.col("_n") / rows), F.ceil(F.col("_w") / weight_limit), F.lit(1)).cast("int").alias("_blocks"),
    )
    placed = members.join(keyed_side(sizes), group).withColumn("block", F.pmod(F.xxhash64(member, F.lit(17)), "_blocks").cast("int"))
    met = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_blocks", "_other")


def meeting(blocks: np.ndarray) -> np.ndarray:
    """Which members of one sub-group of ``block_pairs`` are to be compared there, as a symmetric matrix."""
    across = blocks[:, None] != blocks[None, :]
    return across if across.any() else ~np.eye(len(blocks), dtype=bool)
