"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as high.

Scores are integer inner products with the anchor, found by Fagin's threshold algorithm.  A block of
rows keeps one sorted list per dimension.  An anchor reads all lists at once, each from the end that
its own sign favours, and scores every row it meets in full.  The values last read bound the score
of all rows not met yet, so it stops once that bound falls below what each window already holds.

Rows and anchors meet in blocks of bounded size: every block of anchors against every block of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import stored

#: Vector components of the rows in one block, and anchors in one block.
BLOCK_CELLS, BLOCK_ANCHORS = 1_500_000, 1000
#: How far every list is read at first; each further reading goes twice as far.
FIRST_READ = 32


class SortedLists:
    """Rows of integer vectors with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Doubles are exact, and much faster, as long as no sum can pass their 53 bits.
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * max(1, vectors.shape[1]) < 2**53
        self.vectors = vectors.astype(np.float64) if exact else vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.falling = self.rising[:, ::-1]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores among which are the ``k`` highest of every window, with all that equal the last of them.

        ``allowed`` says which rows count; ``windows`` has the lowest and highest score of each.
        """
        anchor = anchor.astype(self.vectors.dtype)
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        up = (anchor[used] > 0)[:, None]
        met = np.zeros(len(self.vectors), bool)
        rows, scores, at, read = np.empty(0, np.int64), np.empty(0, self.vectors.dtype), 0, FIRST_READ
        while at < len(met) and not met.all():
            reached = np.where(up, self.falling[used, at : at + read], self.rising[used, at : at + read])
            new = np.zeros(len(met), bool)
            new[reached.ravel()] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            new = new[allowed[new]]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            most = self.vectors[reached[:, -1], used] @ anchor[used]
            if all(most < low or _held(scores, low, high, k) > most for low, high in windows):
                break
            at, read = at + read, 2 * read
        return rows, scores.astype(np.int64)


def _held(scores: np.ndarray, low: float, high: float, k: int) -> float:
    """The ``k``-th highest score within a window, or less than any where it holds fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return float(np.partition(inside, len(inside) - k)[len(inside) - k]) if len(inside) >= k else -np.inf


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _positives(k: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        lists, found = SortedLists(_matrix(rows.column("vector"))), []
        ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        every = np.array([[-np.inf, np.inf]])
        for anchor, label, vector in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), _matrix(anchors.column("vector"))):
            at, scores = lists.best(vector, (labels == label) & (ids != anchor), every, k)
            found += [(anchor, ids[at[i]], scores[i]) for i in np.lexsort((ids[at], -scores))[:k]]
        return _table(found, ["anchor", "positive", "positive_score"])

    return find


def _negatives(k: int, least: int, most: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        lists, found = SortedLists(_matrix(rows.column("vector"))), []
        ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        columns = [anchors.column(name).to_pylist() for name in ("id", "label", "positives")]
        for anchor, label, positives, vector in zip(*columns, _matrix(anchors.column("vector"))):
            # Whole numbers within the window are the same whether its ends are rounded inwards or not.
            windows = np.array([[-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100] for p in positives])
            at, scores = lists.best(vector, labels != label, windows, k)
            order = np.lexsort((ids[at], -scores))
            at, scores = ids[at[order]], scores[order]
            for positive, (low, high) in zip(positives, windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                found += [(anchor, positive["positive"], at[i], positive["positive_score"], scores[i]) for i in inside]
        return _table(found, ["anchor", "positive", "negative", "positive_score", "negative_score"])

    return find


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array(np.array(column, np.int64)) for name, column in zip(names, columns)})


def _meet(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``find`` to every block of rows with every block of anchors whose vectors are as long."""
    n_rows = F.ceil(F.col("n") * F.col("size") / BLOCK_CELLS)
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).select("size", n_rows.cast("int").alias("row_blocks"))
    asked = anchors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).cast("int").alias("anchor_blocks"))
    # One row per length of vectors.
    sizes = F.broadcast(sizes.join(asked, "size"))
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    keys = ["size", "row_block", "anchor_block"]
    left = rows.join(sizes, "size").withColumn("row_block", block("row_blocks")).withColumn("anchor_block", each("anchor_blocks"))
    right = anchors.join(sizes, "size").withColumn("anchor_block", block("anchor_blocks")).withColumn("row_block", each("row_blocks"))
    # Anchors are rows too: columns of their own tell the two sides apart.
    right = right.select(*[F.col(name).alias(name) for name in right.columns])

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        return find(left, right) if len(left) and len(right) else _table([], [field.split()[0] for field in schema.split(", ")])

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(both, schema)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best ``positives``, up to ``negatives`` rows of other labels.

    ``anchors`` is a condition over ``id_col``.  A vector's components are taken as ``floor(scale * x)``,
    a score is the inner product with the anchor, and higher scores come first, equal ones by id.
    An anchor's positives are other rows of its label.  A negative scores at least ``least_percent``
    and at most ``most_percent`` hundredths of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id or label, or a vector that is null, empty or holds null or
    non-finite components take no part; vectors of different lengths never meet.  Of rows that share an
    id one counts, that with the smallest label and vector.  Scores are 64-bit integers.  Other
    columns are ignored; an empty table gives an empty result.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    whole = valid.select("id", "label", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = stored(whole.withColumn("size", F.size("vector")), "whole-vectors")
    chosen = whole.withColumnRenamed("id", id_col).where(anchors).withColumnRenamed(id_col, "id")

    found = _meet(whole, chosen, _positives(positives), "anchor long, positive long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive"))
    best = found.withColumn("place", place).where(F.col("place") <= positives)
    best = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    asked = stored(chosen.join(best, "id"), "anchors")

    schema = "anchor long, positive long, negative long, positive_score long, negative_score long"
    found = _meet(whole, asked, _negatives(negatives, least_percent, most_percent), schema)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score"
    )
