"""Python functions on columns: the slow path, kept for logic that a team writes in plain Python.

Both helpers use Arrow-batched Python UDFs, which move rows to the Python workers in
columnar batches instead of one pickled row at a time.  Built-in expressions stay the
first choice (see ``shopflow.functions.gender`` for the same rule as an expression).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_udf(df: DataFrame, col: str, fn: Callable, return_type: DataType, out: str) -> DataFrame:
    """Adds ``out`` = ``fn(col)`` per row, through a Python function with no catalog entry."""
    rule = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, rule(F.col(col)))


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType) -> bool:
    """Registers ``fn`` under ``name`` in the session function catalog; returns whether the catalog lists it."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
    return spark.catalog.functionExists(name)
