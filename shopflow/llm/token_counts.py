"""Token counts through a digest cache: a text is encoded once per tokenizer version, ever.

The cache is a Parquet folder of content digests and counts.  Documents meet it by digest; only
distinct texts it lacks are encoded, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import keyed_side, stored
from shopflow.llm.encoders import load_encoder, tokenizer_version
from shopflow.operators.joins import small_enough

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"

#: Digests that are sent to every task at most, about 40 MB; with more unknown texts than that, all texts meet by digest.
MOST_BROADCAST = 300_000


def _counter(path: str, tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        for batch in batches:
            counts = pa.array([len(encode(text.as_py())) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([tokenizer] * len(counts), pa.string()), batch.column("digest"), counts], ["tokenizer", "digest", "n_tokens"]
            )

    return count


def token_counts(
    docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty, with 0 tokens; null and repeated ids are carried along.  ``cache``
    names a folder all executors share; it is created when missing and may serve many runs at
    once, because runs only append and equal entries agree.  Other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    narrow = stored(rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    # What the cache lacks is found from the digests alone; only then are texts moved, those that it lacks.
    missing = stored(narrow.select("digest").distinct().join(known(), "digest", "left_anti"), "missing-digests")
    if small_enough(missing, MOST_BROADCAST):
        rows, missing = rows.join(F.broadcast(missing), "digest"), None
    # Copies of a text meet in a combining aggregation, so a text on a third of all rows travels once per task.
    distinct = rows.groupBy("digest").agg(F.first("text").alias("text"))
    if missing is not None:
        distinct = distinct.join(missing, "digest", "left_semi")
    distinct.mapInArrow(_counter(tokenizer_file, version), CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = keyed_side(known().dropDuplicates(["digest"]))
    return narrow.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
