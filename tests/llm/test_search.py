"""Ranked search compared with scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm.search import ranked_search
from shopflow.llm.treap import ImpactTreap

WORDS = "river stone lamp orchard winter paper signal Marble violin harbor copper meadow é2 straße 42".split()


def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)]
    docs += [(400, None), (401, ""), (402, " .,; "), (None, "river river"), (403, "lamp " * 50_000), (7, docs[7][1]), (-5, docs[7][1].upper())]
    items = [(1, docs[7][1]), (2, "RIVER, stone! river"), (3, None), (4, "unknown words"), (5, "Straße É2 é2"), (6, "lamp"), (6, "winter"), (None, "copper"), (2, "RIVER, stone! river")]
    return docs, items


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    found = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(found(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding, asked, best = Counter(term for _, c in counts for term in c), {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(found(text))
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        best += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(best, key=repr)


@pytest.mark.parametrize("limits", [{}, {"GRID_DOCS": 50}, {"GRID_CELLS": 70}, {"BLOCK_BYTES": 40}])
def test_search_matches_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"shopflow.llm.search.{name}", value)
    docs, items = made_up()
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, n int, terms string").repartition(3)
    got = ranked_search(table, spark.createDataFrame([(*item, 9) for item in items], "item_id long, text string, doc_id long"), k=7)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, items, 7)


def test_treap_finds_the_greatest_sums():
    rng = np.random.default_rng(1)
    grid = rng.integers(0, 5, (37, 90)) * (rng.random((37, 90)) < 0.2)
    names = rng.permutation(1000)[:90]
    row, column = np.nonzero(grid)
    treap = ImpactTreap(row, column, grid[row, column], names)
    for _ in range(50):
        rows = rng.choice(37, rng.integers(1, 12), replace=False)
        sums = grid[rows].sum(axis=0)
        order = [i for i in np.lexsort((names, -sums)) if sums[i] > 0][:8]
        found, values = treap.best(rows, 8)
        assert (found.tolist(), values.tolist()) == (names[order].tolist(), sums[order].tolist())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs, items).count() == 0
    assert ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
