"""Packs documents into fixed-length training sequences along a space-filling curve.

Each document gets a hashed vector of its byte trigrams, projected to a few dimensions; its place
on a Hilbert curve through that space is the sort key.  Documents that follow each other along
the curve resemble each other and are packed end to end, cut wherever a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.encoders import load_encoder

DIMENSIONS, BITS, BUCKETS = 4, 12, 4096
_PLANES = np.random.default_rng(5).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def document_point(text: str) -> np.ndarray:
    """A text's hashed trigram vector, scaled to length 1 and projected to a grid point."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    if len(b) < 3:
        return np.zeros(DIMENSIONS, np.uint64)
    hashed = (b[:-2] * np.uint16(40_503) + b[1:-1] * np.uint16(9_973) + b[2:] * np.uint16(251)) >> np.uint16(4)
    vector = np.sqrt(np.bincount(hashed, minlength=BUCKETS).astype(np.float32))
    # Projections of unit vectors are spread about as a standard normal; four deviations span the grid.
    place = (vector @ _PLANES / np.linalg.norm(vector) + 4) / 8
    return (np.clip(place, 0, 1 - 2.0**-BITS) * 2**BITS).astype(np.uint64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Positions along the Hilbert curve of grid points, one per row, with ``BITS`` bits a coordinate.

    Works from the coarsest grid to the finest: each level says which corner of the current cell
    a point lies in, and reflects or swaps the remaining coordinates into that corner's own frame.
    """
    x = points.astype(np.uint64).T.copy()
    level = np.uint64(1 << (BITS - 1))
    while level > 1:
        lower = level - np.uint64(1)
        for i in range(len(x)):
            upper_half = (x[i] & level) != 0
            swapped = np.where(upper_half, np.uint64(0), (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(upper_half, lower, swapped)
            x[i] ^= swapped
        level >>= np.uint64(1)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips, level = np.zeros_like(x[0]), np.uint64(1 << (BITS - 1))
    while level > 1:
        flips ^= np.where((x[-1] & level) != 0, level - np.uint64(1), np.uint64(0))
        level >>= np.uint64(1)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for i in range(len(x)):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = [document_point(text.as_py()) for text in batch.column("text")]
        keys = hilbert_keys(np.stack(points)) if points else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), pa.array(keys)], ["id", "text", "key"])


def _packer(tokenizer_file: str, end_id: int, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        sequence, offset = TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            pieces = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids, start = np.append(encode(text.as_py()), end_id).astype("<u4"), 0
                while start < len(ids):
                    part = ids[start : start + length - offset]
                    pieces.append((doc, start, len(part), zlib.crc32(part), len(ids), sequence, offset))
                    start, offset = start + len(part), offset + len(part)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            names = [field.split()[0] for field in PIECES.split(", ")]
            columns = zip(*pieces) if pieces else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Packs every row's token ids, followed by ``end_id``, into sequences of at most ``length`` ids.

    Returns one row per piece: ``id_col``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens`` (with ``end_id``),
    ``sequence_id`` and ``offset`` (the ids before it in the sequence).  Only the last sequence of
    each stretch of the curve is not full.  A null text counts as empty and gives its end id; null
    and repeated ids are carried along, and each repeated row is packed.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The id takes part in the order, so copies of one text, which share a key, still spread over tasks.
    order = ["key", "id"]
    curve = rows.mapInArrow(_with_keys, "id long, text string, key long").repartitionByRange(*order).sortWithinPartitions(*order)
    return curve.mapInArrow(_packer(tokenizer_file, end_id, length), PIECES).withColumnRenamed("id", id_col)
