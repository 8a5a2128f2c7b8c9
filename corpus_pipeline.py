"""Turns raw documents into packed training sequences.

Good documents are kept, near-duplicates reduced to one, personal data redacted, sources mixed to
target weights, and what remains is packed.  Every stage takes ``(spark, docs, sf_dir)``, works on
all documents it is given and returns a DataFrame; ``run`` writes each result as Parquet to the
shared folder and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import free_name, stored
from shopflow.llm.encoders import tokenizer_path
from shopflow.llm.mixing import mix_documents
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.private_data import redact_private_data
from shopflow.llm.quality_model import fit_quality, with_statistics
from shopflow.llm.queries import HELD_OUT, LEAST_QUALITY, MIX_LEVELS, MIX_WEIGHTS, TOKENIZER
from shopflow.workspace import load

#: The part of the remaining tokens that the mix keeps.
MIX_SHARE = 0.8
#: Documents are near-duplicates from this similarity of their word shingles, in hundredths.
NEAR_PERCENT = 80


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among the chosen; a null id equals a null id."""
    name = free_name(docs, "_chosen")
    return docs.join(chosen.select(F.col("doc_id").alias(name)), F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    An empty or null text is judged like any other; null ids and repeated rows are judged one by one.
    """
    model, statistics = fit_quality(docs, load(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})")), free_name(docs, "_statistics")
    return with_statistics(docs, out=statistics).where(model.score(statistics) >= LEAST_QUALITY).drop(statistics)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates, and one row per id; rows without an id or words all stay."""
    groups = near_duplicates(docs, percent=NEAR_PERCENT)
    named = _only(docs, groups.where("kept AND doc_id IS NOT NULL")).dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and updates their lengths.

    A null text stays null, and so does its length; null ids and repeated rows are kept as they are.
    """
    return redact_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses documents so that languages and sources come close to their target weights, each document once at most.

    A null text takes nothing from the budget; rows that share an id, or have none, stay or go together.
    """
    return _only(docs, mix_documents(docs, MIX_LEVELS, MIX_WEIGHTS, share=MIX_SHARE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences; returns one row per piece.

    A null text counts as empty; null ids and repeated rows are packed like all others.
    """
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
