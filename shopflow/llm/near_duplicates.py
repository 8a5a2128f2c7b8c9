"""Near-duplicate documents by MinHash: hash minima, banding, verification and connected components.

1. Each text becomes the set of its distinct word shingles and a signature of the set's minima
   under many universal hash functions.  Equal sets collapse into one representative at once.
2. The signature is cut into bands; documents that agree on a whole band form loose clusters.
3. Inside a loose cluster every two documents are compared, first by signature, then exactly on
   their full sets.  Clusters of any size are cut into bounded blocks that meet pairwise, and a
   block pair returns only a spanning forest of its links, never all of them.
4. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import block_pairs, keyed_side, meeting, stored
from shopflow.llm.components import components

SHINGLE_WORDS = 5
#: A signature has 25 bands of 6 minima, or more bands of fewer minima for similarities below 0.85.
BANDS, BAND_ROWS = 25, 6
#: A pair just similar enough shares no band in at most this part of the cases.
MISSED = 1e-5
#: Signatures estimate similarity with a standard deviation of 0.03 near 0.85; pairs this far below are settled.
SIGNATURE_MARGIN = 0.18
#: Documents and shingles in one block of a cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 500, 500_000

_random = np.random.default_rng(20_24)
_POSITION = _random.integers(0, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = (_random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_BAND_FACTOR = _random.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSET = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)[:, None]


class _WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen so far up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of characters other than space and \\t..\\r, with A-Z in lower case; fewer words
    than a shingle needs form one shingle together; no words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(h) < SHINGLE_WORDS:
        whole = np.append(h, np.uint64(len(h)))
        return (whole * np.append(_POSITION[: len(h)], _POSITION[-1])).sum(keepdims=True)
    n = len(h) - SHINGLE_WORDS + 1
    total = h[:n] * _POSITION[0]
    for i in range(1, SHINGLE_WORDS):
        total += h[i : i + n] * _POSITION[i]
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """Minima of the set under each universal hash function ``factor * x + offset`` of 32-bit words."""
    x = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for i in range(0, len(x), 1024):
        values = _FACTOR * x[None, i : i + 1024]
        values += _OFFSET
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_rows(percent: int) -> int:
    """The most minima a band can have so that pairs of this similarity are missed no more often than allowed."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (BANDS * BAND_ROWS // rows)
    return next((rows for rows in range(BAND_ROWS, 1, -1) if missed(rows) <= MISSED), 1)


def band_keys(minima: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One integer per band of ``rows`` minima, equal for signatures that agree on the whole band."""
    count = len(minima) // rows
    bands = minima[: count * rows].reshape(count, rows).astype(np.uint64)
    mixed = (bands * _BAND_FACTOR[:rows]).sum(axis=1, dtype=np.uint64) * _POSITION[0]
    return (mixed + np.arange(count, dtype=np.uint64) * _POSITION[1]).view(np.int64)


def _sketches(rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for doc, text in zip(batch.column(0), batch.column(1)):
                found = shingles(text.as_py(), hashes)
                sizes.append(len(found))
                compared = len(found) > 0 and doc.is_valid
                digests.append(xxhash.xxh3_128_digest(found) if compared else None)
                bands.append(band_keys(signature(found), rows) if compared else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"],
            )

    return sketch


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets, as a matrix.

    Sets become rows of a 0/1 matrix over the values that at least two of them hold, multiplied
    by its transpose some columns at a time.
    """
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts, width = np.zeros((len(sets), len(sets)), np.int64), min(4096, max(1, int(shared.sum())))
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        rows = np.zeros((len(sets), width), np.float32)
        rows[owner[part], column[part] - start] = 1
        counts += (rows @ rows.T).astype(np.int64)
    return counts


def roots(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the first row that it is connected to."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _forest(percent: int):
    """Compares the documents of one bounded sub-group; returns each one's link to the first it is connected to."""

    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        hashes = _WordHashes()
        sets = [shingles(t, hashes) for t in group.column("text").to_pylist()]
        minima = np.stack([signature(s) for s in sets])
        likely = np.stack([(minima == row).mean(axis=1) for row in minima]) >= percent / 100 - SIGNATURE_MARGIN
        likely &= meeting(group.column("block").to_numpy())
        near = np.flatnonzero(likely.any(axis=1))
        if not len(near):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common, size = common_counts([sets[i] for i in near]), np.array([len(sets[i]) for i in near])
        union = size[:, None] + size[None, :] - common
        root = roots((100 * common >= percent * union) & likely[np.ix_(near, near)])
        ids = group.column("id").to_numpy()[near]
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Groups documents whose shingle sets have a similarity of at least ``percent`` hundredths.

    Returns one row per input row: ``id_col``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (the row carries that id).
    Documents without words, or with a null text or id, link with nothing (a null id gives a null
    ``component_id`` and is kept).  Rows that repeat an id count as the same document.  Ids are
    integers.  An empty input gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, digest binary, bands array<long>"
    sketches = stored(rows.mapInArrow(_sketches(band_rows(percent)), schema), "sketches")
    # Equal sets need no comparison: one representative stands for them from here on.
    sets = sketches.where("digest IS NOT NULL").groupBy("digest")
    classes = stored(sets.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "classes")

    bands = classes.select("id", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    loose = components(bands.join(keyed_side(lowest.select("band", "low")), "band").select("id", "low"))

    members = loose.join(classes.select(F.col("id").alias("node"), "n"), "node").select(F.col("root").alias("cluster"), F.col("node").alias("id"), "n")
    met = block_pairs(members, "cluster", "id", F.col("n"), BLOCK_DOCS, BLOCK_SHINGLES).select("id", "cluster", "low", "high", "block")
    groups = met.join(rows, "id").groupBy("cluster", "low", "high")
    roots_of = components(stored(groups.applyInArrow(_forest(percent), "a long, b long"), "links"))

    named = classes.select("digest", "id").join(roots_of, F.col("id") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("root", "id").alias("component"))
    result = sketches.select("id", "n_shingles", "digest").join(keyed_side(named), "digest", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
