"""Writers for datasets and reports, and a partition-layout profile.

Output layout is chosen by the caller: an even spread over ``n`` files
(``repartition(n)``), directory partitions by column values with a cap on rows per file,
or one compact file for a small result.  Compacting uses ``repartition(1)`` after the
work is done, never ``coalesce(1)``, which would pull the upstream aggregation into a
single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.readers import AVRO_FORMAT


def write_avro(df: DataFrame, path: str, partitions: int = 5, mode: str = "overwrite") -> None:
    """Spread rows evenly over ``partitions`` tasks and write one Avro file from each."""
    df.repartition(partitions).write.mode(mode).format(AVRO_FORMAT).save(path)


def write_partitioned(df: DataFrame, path: str, fmt: str, by: list[str], max_records: int | None = None,
                      mode: str = "overwrite") -> None:
    """Write under ``col=value`` directories for ``by``, with at most ``max_records`` rows per file.

    Rows are first rebalanced by the partition columns (the ``rebalance`` hint): each task
    writes few directories, small directories do not scatter into many tiny files, and
    adaptive execution splits a hot directory (one carrier with a fifth of all rows) over
    several tasks instead of sending it whole to one.
    """
    writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.format(fmt).save(path)


def write_compact(df: DataFrame, path: str, files: int = 1, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a small result as ``files`` data files (one by default)."""
    df.repartition(files).write.mode(mode).format(fmt).save(path)


def report_dir(directory: str, prefix: str, now: _dt.datetime | None = None) -> str:
    """``<directory>/<prefix>_YYYYMMDD_HHMMSS`` from the given (or current local) time."""
    now = now or _dt.datetime.now()
    return f"{directory.rstrip('/')}/{prefix}_{now.strftime('%Y%m%d_%H%M%S')}"


def write_report(df: DataFrame, directory: str, prefix: str, now: _dt.datetime | None = None,
                 files: int = 1) -> str:
    """Write a headed CSV report into a new time-stamped directory; returns the directory."""
    target = report_dir(directory, prefix, now)
    (
        df.repartition(files).write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition as read (``before``) and after an even round-robin spread (``after``, empty ones included)."""
    before = df.select(F.spark_partition_id().alias("partition_id")).groupBy("partition_id").count()
    after = (
        df.repartition(partitions)
        .select(F.spark_partition_id().alias("partition_id"), F.lit(1).alias("n"))
        .unionByName(df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"), F.lit(0).alias("n")))
        .groupBy("partition_id")
        .agg(F.sum("n").alias("count"))
    )
    return before.select(F.lit("before").alias("stage"), "partition_id", F.col("count").alias("row_count")).unionByName(
        after.select(F.lit("after").alias("stage"), "partition_id", F.col("count").alias("row_count"))
    )
