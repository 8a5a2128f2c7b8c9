"""A table that a stream keeps current: changed rows per batch, merged into a snapshot every few batches.

Every batch writes the rows that it changed to a folder of its own, so a batch that is repeated after a
failure replaces what it wrote before.  Readers take the newest snapshot and the batches after it;
how much they read follows the table's size, not the number of batches so far.  Older files stay in
place for readers that still use them.

A table may be kept in parts, by the values of a column such as a month.  A snapshot then renews only
the parts that changed since the last one, and a reader that asks for some parts opens no others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Batches between two snapshots.
MERGE_EVERY = 20

Merge = Callable[[DataFrame], DataFrame]

# One row per snapshot and part.
NAMED = "batch long, part long"


def save_batch(rows: DataFrame, batch_id: int, folder: str, merge: Merge, every: int = MERGE_EVERY, *, part: str | None = None) -> None:
    """Saves the rows that a batch changed; after every ``every`` batches also a snapshot of what changed since the last.

    ``merge`` takes all versions of the rows and keeps what counts, in the same columns.  ``part`` names
    a column of integers, few and never null, by which the table is kept in parts.
    """
    by = [part] if part else []
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{folder}/changes/batch={batch_id}")
    if (batch_id + 1) % every == 0:
        spark, schema = rows.sparkSession, rows.schema
        parts = [None]
        if part:
            changes = _changes(spark, folder, schema, max(_snapshots(spark, folder, batch_id).values(), default=-1), batch_id)
            parts = [row[0] for row in changes.select(part).distinct().collect()]
        merged = merge(read_versions(spark, folder, schema, batch_id, part=part, only=parts if part else None))
        merged.write.mode("overwrite").partitionBy(*by).parquet(f"{folder}/snapshots/batch={batch_id}")
        # Only a snapshot that is named here is complete.
        spark.createDataFrame([(batch_id, value) for value in parts], NAMED).coalesce(1).write.mode("append").parquet(f"{folder}/complete")


def _snapshots(spark: SparkSession, folder: str, before: int | None) -> dict[int | None, int]:
    """The batch of each part's newest snapshot; a repeated batch must not find its own, which it is about to replace."""
    spark.createDataFrame([], NAMED).write.mode("append").parquet(f"{folder}/complete")
    named = spark.read.schema(NAMED).parquet(f"{folder}/complete").where(F.lit(True) if before is None else F.col("batch") < before)
    return {row["part"]: row["batch"] for row in named.groupBy("part").agg(F.max("batch").alias("batch")).collect()}


def _changes(spark: SparkSession, folder: str, schema: StructType, after: int, up_to: int | None) -> DataFrame:
    changes = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{folder}/changes")
    changes = changes.where(F.col("batch") > after)
    return (changes if up_to is None else changes.where(F.col("batch") <= up_to)).select(*schema.names)


def read_versions(
    spark: SparkSession, folder: str, schema: StructType, up_to: int | None = None, *, part: str | None = None, only: list[int] | None = None
) -> DataFrame:
    """All versions of the rows that still matter, after batch ``up_to`` or the last one; of a table in parts, ``only`` those named."""
    newest = _snapshots(spark, folder, up_to)
    rows = _changes(spark, folder, schema, max(newest.values(), default=-1), up_to)
    if only is not None:
        rows = rows.where(F.col(part).isin(only))
        newest = {value: batch for value, batch in newest.items() if value in only}
    folders = [f"{folder}/snapshots/batch={batch}" + (f"/{part}={value}" if part else "") for value, batch in newest.items()]
    if not folders:
        return rows
    return rows.unionByName(spark.read.schema(schema).option("basePath", f"{folder}/snapshots").parquet(*folders).select(*schema.names))
