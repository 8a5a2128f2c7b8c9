"""Ranked lexical search: the best documents for each of a set of items, by integer term impacts.

Documents are read once for the items' terms only.  Each task then turns its stretch of documents
into grids of terms and documents (see ``treap``), and looks up every item's best documents in
each; the best of all tasks are ranked at the end.  Items are taken in blocks of bounded size, so
any number of them can be searched for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import stored
from shopflow.llm.treap import ImpactTreap

#: Letters and digits, and all characters beyond ASCII, make up terms; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 4_000_000
#: Documents and filled cells of one grid.
GRID_DOCS, GRID_CELLS = 16_384, 2_000_000
#: How much a document's length counts, in hundredths.
LENGTH_PERCENT = 90

FOUND = "item long, doc long, score long"


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _postings(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(list(counts.keys()))
                times.append(list(counts.values()))
            columns = [batch.column("doc"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "times"])

    return count


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to the score of a document that holds it so many times; ``length`` is the document's relative length."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * length))


class _Best:
    """The best documents seen so far for one item."""

    def __init__(self, k: int) -> None:
        self.k, self.docs, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs]), np.concatenate([self.scores, scores])
        top = np.lexsort((docs, -scores))[: self.k]
        self.docs, self.scores = docs[top], scores[top]


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Successive documents in groups whose grids fit into memory."""
    held, docs, cells = [], 0, 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = min(start + GRID_DOCS - docs, int(np.searchsorted(ends, before + GRID_CELLS - cells, "right")))
            if stop <= start and held:
                yield pa.Table.from_batches(held)
                held, docs, cells = [], 0, 0
                continue
            stop = max(stop, start + 1)
            held.append(batch.slice(start, stop - start))
            docs, cells, start = docs + stop - start, cells + int(ends[stop - 1]) - before, stop
    if held:
        yield pa.Table.from_batches(held)


def _searcher(items: dict[int | None, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(k) for item in items}
        for table in _grids(batches):
            # Python's integers have no limit, unlike the product of a long text and a large corpus.
            length = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms for n in table.column("n").to_pylist()], np.int64)
            held = table.column("terms").combine_chunks()
            owner = np.repeat(np.arange(len(table)), held.value_lengths().to_numpy(zero_copy_only=False))
            term, times = held.flatten().to_numpy(), table.column("times").combine_chunks().flatten().to_numpy()
            value = impacts(weights[term], times, length[owner])
            # Documents with the same commonest term are often alike; side by side they are ruled out together.
            commonest, order = np.zeros(len(table), np.int64), np.argsort(times, kind="stable")
            commonest[owner[order]] = term[order]
            docs = table.column("doc").to_numpy()
            order = np.lexsort((docs, length, commonest))
            place = np.empty(len(table), np.int64)
            place[order] = np.arange(len(table))
            filled = value > 0
            treap = ImpactTreap(term[filled], place[owner[filled]], value[filled], docs[order])
            for item, rows in items.items():
                best[item].add(*treap.best(rows, k, best[item].least()))
        for item, top in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(top.docs), pa.int64()), pa.array(top.docs), pa.array(top.scores)], ["item", "doc", "score"])

    return search


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every item: ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.

    A document's score sums, over the item's distinct terms, the term's weight times its saturated count
    in the document; rare terms weigh more, and long documents count less.  Only scores above 0 are
    returned, equal ones by id, so an item can have fewer documents or none.  Null and empty texts
    hold no terms.  Items that share an id are one item with the terms of all.  Each repeated row is a
    document; documents without an id count for the weights but are not returned.  Ids are integers;
    other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = [_search_block(rows, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k) for block in range(blocks)]
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOUND))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    best = every.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _search_block(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Candidates for the items of one block: every task's ``k`` best documents for each."""
    wanted: dict[int | None, set[bytes]] = {}
    for item, text in asked.toLocalIterator():
        wanted.setdefault(item, set()).update(terms(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    postings = stored(rows.mapInArrow(_postings(vocabulary), "doc long, n long, terms array<int>, times array<long>"), "postings")
    n_docs, n_terms = postings.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    asked_rows = {item: np.array([vocabulary[term] for term in sorted(found)], np.int64) for item, found in wanted.items()}
    return postings.where("doc IS NOT NULL AND size(terms) > 0").mapInArrow(_searcher(asked_rows, weights, n_docs, n_terms, k), FOUND)
