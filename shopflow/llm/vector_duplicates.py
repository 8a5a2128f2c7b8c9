"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again by a random direction at the median; vectors close to
a split go down both sides.  Vectors are compared exactly where they share a leaf.  A few trees
with other directions make it very unlikely that a close pair is split in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopflow.llm.common import block_pairs, keyed_side, meeting, stored
from shopflow.llm.components import components
from shopflow.llm.near_duplicates import roots

TREES, LEAF_ROWS = 4, 300
#: Splits are placed by the medians of a sample of this many vectors; every vector is then routed.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 600
#: Leaves with more rows are split again.
FULL_LEAF = 1500


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and split points of a full tree's nodes, level by level, from unit vectors."""
    random = np.random.default_rng(seed)
    planes = random.standard_normal((2**depth - 1, sample.shape[1]))
    planes /= np.linalg.norm(planes, axis=1, keepdims=True)
    splits, members = np.zeros(len(planes)), [np.arange(len(sample))]
    for node in range(len(planes)):
        mine = members[node]
        place = sample[mine] @ planes[node]
        splits[node] = np.median(place) if len(mine) else 0.0
        members += [mine[place <= splits[node]], mine[place > splits[node]]]
    return planes, splits


def leaves_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray], spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves they reach; a vector within ``spill`` of a split reaches leaves on both sides."""
    planes, splits = tree
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(len(planes) + 1))):
        place = np.einsum("ij,ij->i", vectors[row], planes[node]) - splits[node]
        low, high = place <= spill, place > -spill
        row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
    return row, node


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _router(forest: list[tuple[np.ndarray, np.ndarray]], spill: float):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, found = _unit(_matrix(batch.column("vector"))), [[] for _ in range(batch.num_rows)]
                for number, tree in enumerate(forest):
                    for row, leaf in zip(*leaves_of(vectors, tree, spill)):
                        found[row].append((number << 32) + int(leaf))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    return route


def _projector(seed: int):
    """Each vector's place along a random direction that belongs to its leaf."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, places = _unit(_matrix(batch.column("vector"))), np.empty(batch.num_rows)
                leaves, at = np.unique(batch.column("leaf").to_numpy(), return_inverse=True)
                for i, leaf in enumerate(leaves.tolist()):
                    direction = np.random.default_rng([seed, leaf % 2**63]).standard_normal(vectors.shape[1])
                    places[at == i] = vectors[at == i] @ direction / np.linalg.norm(direction)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    return project


def split_large_leaves(placed: DataFrame, spill: float) -> DataFrame:
    """Splits leaves of more than ``FULL_LEAF`` rows again and again, each at the median of its own rows.

    ``placed`` has a row per vector and leaf (``id``, ``copies``, ``vector``, ``label``, ``leaf``).  Leaves whose rows lie too close
    together for a split to part them stay as they are.
    """
    settled, number = None, 0
    while True:
        full = placed.groupBy("label", "leaf").count().where(F.col("count") > FULL_LEAF)
        if full.isEmpty():
            return placed if settled is None else placed.unionByName(settled)
        keys = ["label", "leaf"]
        small, large = placed.join(keyed_side(full), keys, "left_anti"), placed.join(keyed_side(full.select(*keys)), keys)
        large = stored(large.mapInArrow(_projector(number), StructType([*large.schema.fields, StructField("place", DoubleType())])), "large-leaves")
        spread = large.groupBy(*keys).agg(F.percentile_approx("place", [0.3, 0.5, 0.7], 1000).alias("at"))
        large = large.join(keyed_side(spread), keys)
        apart = F.col("at")[2] - F.col("at")[0] > 2 * spill
        side = lambda which: F.xxhash64("leaf", F.lit(number), F.lit(which))
        sides = F.array_compact(F.array(F.when(F.col("place") <= F.col("at")[1] + spill, side(0)), F.when(F.col("place") > F.col("at")[1] - spill, side(1))))
        done = small.unionByName(large.where(~apart).select(*placed.columns))
        settled = stored(done if settled is None else done.unionByName(settled), "settled-leaves")
        placed = stored(large.where(apart).withColumn("leaf", F.explode(sides)).select(*placed.columns), "split-leaves")
        number += 1


def _comparer(least: float):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        """Links found in one leaf: per vector, how many others it links with and the first it is connected to.

        A pair that shares several leaves is counted in the first of them only.
        """
        group = group.sort_by("id")
        ids, copies, leaf = group.column("id").to_numpy(), group.column("copies").to_numpy(), key[1].as_py()
        unit = _unit(_matrix(group.column("vector")))
        linked = (unit @ unit.T >= least) & meeting(group.column("block").to_numpy())
        a, b = np.nonzero(linked)
        earlier = [{x for x in found if x < leaf} for found in group.column("leaves").to_pylist()]
        new = np.fromiter((earlier[i].isdisjoint(earlier[j]) for i, j in zip(a, b)), bool, len(a))
        links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
        touched = linked.any(axis=1)
        return pa.table({"id": ids[touched], "links": links[touched], "root": ids[roots(linked)][touched]})

    return compare


def vector_duplicates(
    rows: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links vectors of the same label whose cosine is at least ``least_cosine``.

    Returns per row: ``id_col``, ``n_links`` (other vectors linked with it), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (the row carries that id).
    Vectors that are null, empty or zero, hold null or non-finite components, or have a null label
    or id link with nothing; those without an id are kept.  Vectors of different lengths are never
    compared.  Each repeated row counts as a vector.  Other columns are ignored.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label"))
    valid = F.coalesce(finite, F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    digest = F.when(valid, F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label", F.lit(1))))
    named = named.withColumn("digest", digest)
    # Equal vectors of a label are one class; its copies are counted, never compared.
    classes = named.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    classes = stored(classes.withColumn("label", F.concat_ws(":", F.size("vector"), "label")), "vector-classes")
    found = [_links_of_size(classes.where(F.size("vector") == size), size, least_cosine) for (size,) in classes.select(F.size("vector")).distinct().collect()]
    none = "id long, links long, root long"
    links = rows.sparkSession.createDataFrame([], none)
    for more in found:
        links = links.unionByName(more)
    links = stored(links, "vector-links")
    summed = links.groupBy("id").agg(F.sum("links").alias("links"))
    described = classes.select("digest", "id", "copies").join(summed, "id", "left").join(components(links.select("id", "root")).withColumnRenamed("node", "id"), "id", "left")
    described = described.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component"))
    component = F.coalesce("component", "id")
    return named.select("id", "digest").join(keyed_side(described), "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links_of_size(classes: DataFrame, size: int, least: float) -> DataFrame:
    """Links among classes whose vectors have ``size`` components."""
    largest = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    sample = classes.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()
    depth = int(np.ceil(np.log2(max(1.0, min(largest / LEAF_ROWS, len(sample) / 8)))))
    forest = [grow_tree(_unit(_matrix(sample.column("vector"))), depth, seed) for seed in range(TREES)]
    # Along a random direction, a pair at the least cosine lies about this far apart.
    spill = float(np.sqrt(2 * (1 - least)) / np.sqrt(size))
    kind = "id long, copies long, vector array<double>, label string"
    routed = classes.select("id", "copies", "vector", "label").mapInArrow(_router(forest, spill), f"{kind}, leaves array<long>")
    if largest > FULL_LEAF * 2**depth / 4:  # otherwise hardly any leaf can be too full
        placed = split_large_leaves(stored(routed.withColumn("leaf", F.explode("leaves")).drop("leaves"), "leaves"), spill)
        reached = placed.groupBy("id").agg(F.collect_list("leaf").alias("leaves"))
        placed = placed.join(reached, "id")
    else:
        placed = routed.withColumn("leaf", F.explode("leaves"))
    placed = placed.withColumn("group", F.struct("label", "leaf"))
    met = block_pairs(placed, "group", "id", F.lit(1), BLOCK_ROWS, BLOCK_ROWS * 1000)
    return met.groupBy("label", "leaf", "low", "high").applyInArrow(_comparer(least), "id long, links long, root long")
