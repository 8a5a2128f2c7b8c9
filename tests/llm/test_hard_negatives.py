"""Hard negatives compared with all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, size int, anchor string"


def made_up() -> list[tuple]:
    """Clusters whose rows carry several labels, many equal vectors, and rows that cannot be compared."""
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((12, 8))[rng.integers(0, 12, 400)] + rng.standard_normal((400, 8)) * 0.1
    vectors[50:120] = vectors[10]
    vectors[130] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (910, [None] * 8, 1), (920, [math.nan] * 8, 1), (930, vectors[0].tolist(), None), (940, [], 1), (None, vectors[0].tolist(), 1), (950, [1.0, 2.0], 1), (960, [1.0, 2.0], 2), (970, [1.0, 2.0], 1)]
    return [(*row, 1, "x") for row in [*rows, rows[20], *odd]]


def brute_force(k: int) -> list[tuple]:
    rows = {}
    for i, vector, label, *_ in made_up():
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            rows[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in rows.items() if len(other) == len(vector))
        for positive_score, positive in [(-s, i) for s, i in scores if rows[i][0] == label and i != anchor][:k]:
            near = [(-s, i) for s, i in scores if rows[i][0] != label and 80 * positive_score <= -100 * s <= 100 * positive_score]
            found += [(anchor, positive, rank, i, positive_score, s) for rank, (s, i) in enumerate(near[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CELLS": 700, "BLOCK_ANCHORS": 9, "FIRST_READ": 2}])
def test_hard_negatives_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"shopflow.llm.hard_negatives.{name}", value)
    got = hard_negatives(spark.createDataFrame(made_up(), SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, positives=4, negatives=4)
    assert sorted(map(tuple, got.collect())) == brute_force(4)


def test_reading_stops_before_all_rows_are_met():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (50_000, 3))
    anchor = np.array([5, -3, 0])
    rows, scores = SortedLists(vectors).best(anchor, np.ones(len(vectors), bool), np.array([[-np.inf, np.inf]]), 5)
    assert len(rows) < len(vectors) / 2
    assert sorted(scores)[-5:] == sorted(vectors @ anchor)[-5:]


def test_very_large_components_are_added_as_whole_numbers():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 0]])
    rows, scores = SortedLists(vectors).best(np.array([2**30, 1]), np.ones(3, bool), np.array([[-np.inf, np.inf]]), 3)
    assert dict(zip(rows.tolist(), scores.tolist())) == {0: 2**60 + 1, 1: 2**60 + 2, 2: 2**60}


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
