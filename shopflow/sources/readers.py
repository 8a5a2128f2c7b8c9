"""Readers for files, catalog tables and external databases.

Declared schemas are preferred everywhere: inference costs an extra pass over the data
(or a sample of it) and can change types between runs.  Paths may be files, folders,
globs or object-store URIs; Spark lists and splits them across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.workspace import fresh_dir


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             mode: str = "PERMISSIVE", date_format: str | None = None, null_value: str | None = None,
             sampling_ratio: float | None = None, multiline: bool = False, keep_spaces: bool = True,
             line_end: str | None = "\n", extra: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV with a declared schema, or with types inferred from all or a sample of the rows.

    ``mode="FAILFAST"`` makes the first record that does not fit the schema fail the job.
    ``null_value`` is the text read as null (empty fields are null by default).
    ``multiline`` allows quoted line breaks; such files are read whole by one task each.  Their
    records end with ``line_end``.  With None, each file's first line break is taken for it, which
    goes wrong when that break is part of a quoted field.
    """
    reader = spark.read.option("header", header).option("mode", mode)
    if keep_spaces:
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
        if sampling_ratio is not None:
            reader = reader.option("samplingRatio", sampling_ratio)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.option("escape", '"')  # a quote inside quoted text is doubled
    if multiline:
        reader = reader.option("multiLine", True)
        if line_end is not None:
            reader = reader.option("lineSep", line_end)
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


# What text must look like to become each type without losing anything, narrowest type first.
TYPED_TEXT = {
    "bigint": r"^(?:0|-?[1-9][0-9]*)\z",
    "double": r"^(?:-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,17})?(?:E-?[0-9]{1,3})?|NaN|-?Infinity)\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z",
}


def fitting_types(texts: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The narrowest type that every value of each text column fits; None for a column without values."""
    if not columns:
        return {}

    def fits(column: str, kind: str) -> Column:
        value = F.col(column)
        return F.bool_and(F.when(value.isNotNull(), value.rlike(TYPED_TEXT[kind]) & value.try_cast(kind).isNotNull()))

    found = texts.agg(*[F.array(*[fits(c, kind) for kind in TYPED_TEXT]).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    kinds = [*TYPED_TEXT, "string"]
    return {c: None if held[0] is None else kinds[[*held, True].index(True)] for c, held in zip(columns, found)}


def read_csv_sampled(spark: SparkSession, path: str, sampling_ratio: float = 0.0001, multiline: bool = True) -> DataFrame:
    """Headed CSV whose column types (bigint, double, timestamp_ntz or string) are inferred from the data.

    The files are parsed once, into a columnar copy of their texts under the shared output folder.  A
    sample of its rows shows which columns hold free text; only the others are then read to check
    their types on all rows.  So the types, like the rows, never depend on the sample, and every value
    fits its type.
    """
    # An empty field is null but a quoted empty one is text; a null token that no text holds keeps them apart.
    parsed = read_csv(spark, path, header=True, multiline=multiline, null_value="\uffff", extra={"inferSchema": "false"})
    copy = fresh_dir(spark, "csv_texts")
    parsed.write.parquet(copy)
    texts = spark.read.schema(parsed.schema).parquet(copy)
    types = fitting_types(texts.sample(sampling_ratio, seed=1), texts.columns)
    types |= fitting_types(texts, [c for c, kind in types.items() if kind != "string"])
    return texts.select(*[F.col(c).cast(types[c] or "string").alias(c) for c in texts.columns])


def read_csv_null_tokens(spark: SparkSession, path: str, schema: StructType | str,
                         tokens: tuple[str, ...] = ("NA", ""), multiline: bool = True) -> DataFrame:
    """Headed CSV with declared types where text exactly equal to one of ``tokens`` (and empty fields) is null."""
    df = read_csv(spark, path, schema=schema, header=True, multiline=multiline)
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[
        (F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c)).alias(c) if c in text_cols else F.col(c))
        for c in df.columns
    ])


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              date_format: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON lines with a declared (or DDL) schema, or infer types; missing keys become null."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob; filters and column selections reach the scan."""
    return spark.read.parquet(path)


AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro dataset."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def read_positional(spark: SparkSession, path: str, fields: Mapping[str, tuple[int, str]],
                    sep: str = ",", multiline: bool = True, line_end: str | None = "\n") -> DataFrame:
    """Headerless delimited records turned into typed columns by 1-based field position.

    ``fields`` maps an output name to ``(position, type)``.  Quoted fields keep their
    delimiters and line breaks; a value that does not fit its type becomes null.
    """
    raw = read_csv(spark, path, schema=None, header=False, multiline=multiline, line_end=line_end,
                   extra={"inferSchema": "false", "sep": sep})
    return raw.select(*[F.col(f"_c{pos - 1}").try_cast(t).alias(name) for name, (pos, t) in fields.items()])


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (qualified) name."""
    return spark.read.table(name)


def read_jdbc(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Rows of a query on an external database, read in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()
