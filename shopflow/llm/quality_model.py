"""A text quality classifier made of readable rules.

Shallow trees over text statistics propose conjunctive rules (each path from a root is one);
logistic regression with a lasso penalty keeps the few that matter and weighs them.  The result
is one column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shopflow.llm.common import stored
from shopflow.llm.trees import Step, condition, paths, root_nodes

STATISTICS = [
    "log_words", "word_bytes", "capitals", "digits", "symbols", "marks", "beyond_ascii", "lines_per_word", "distinct_words", "word_runs", "distinct_lines", "loud_words",
]
_KINDS = np.zeros((256, 5))
for _i, _bytes in enumerate([range(65, 91), range(48, 58), b"#*$%&|<>=@^~_{}[]\\/", b"!?;:.,", range(128, 256)]):
    _KINDS[list(_bytes), _i] = 1


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; all zero without words.

    Capitals, digits, symbols, marks and bytes beyond ASCII are shares of all bytes in words;
    distinct words and lines are shares of all, word runs the share of words equal to the one before.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = sum(map(len, words)), len(words)
    shares = counts @ _KINDS / size
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)), size / n, *shares.tolist(), len(lines) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), len(re.findall(rb"[!?*#$%&]{2}(?=\s|$)", raw)) / n,
    ]


def _appender(text_col: str, out: str):
    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text.as_py() or "") for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], [*batch.schema.names, out])

    return append


def with_statistics(rows: DataFrame, text_col: str = "text", out: str = "_statistics") -> DataFrame:
    """``rows`` with the array column ``out`` of each text's statistics; a null text counts as empty."""
    return rows.mapInArrow(_appender(text_col, out), StructType([*rows.schema.fields, StructField(out, ArrayType(DoubleType()))]))


@dataclass
class QualityModel:
    """Weighted rules over statistics and an intercept."""

    rules: list[tuple[tuple[Step, ...], float]]
    intercept: float

    def score(self, statistics: str = "_statistics") -> Column:
        """The probability that a text is good, from the column of its statistics."""
        features = [F.col(statistics)[i] for i in range(len(STATISTICS))]
        total = F.lit(self.intercept)
        for steps, weight in self.rules:
            total = total + F.when(condition(steps, features), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 30, depth: int = 3, penalty: float = 0.001,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Learns from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; others are ignored).  Where only one
    label occurs every text gets its (smoothed) share, and 0.5 where there are none.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    # The sample's size is bounded by a parameter, so it can be sent to every task.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = stored(with_statistics(texts).select("label", "_statistics"), "quality-sample")
    good, n = sample.agg(F.count_if(F.col("label") == 1), F.count(F.lit(1))).first()
    if good in (0, n):
        return QualityModel([], float(np.log((good + 1) / (n - good + 1))))
    data = sample.coalesce(4).select("label", "_statistics", array_to_vector("_statistics").alias("features")).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=7).fit(data)
    rules = sorted({path for root in root_nodes(forest) for path in paths(root)})
    features = [F.col("_statistics")[i] for i in range(len(STATISTICS))]
    held = F.array(*[condition(rule, features).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    by_rule = data.select("label", array_to_vector(held).alias("features")).cache()
    fitted = lasso.fit(by_rule)
    by_rule.unpersist()
    data.unpersist()
    weighted = [(rule, float(weight)) for rule, weight in zip(rules, fitted.coefficients.toArray()) if weight]
    return QualityModel(weighted, float(fitted.intercept))
