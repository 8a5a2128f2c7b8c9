"""The corpus operators applied to the tables of a data folder, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.chats import format_chats, formatted_text, learned_text, read_turns
from shopflow.llm.encoders import tokenizer_path
from shopflow.llm.hard_negatives import hard_negatives
from shopflow.llm.mixing import mix_documents
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.private_data import find_private_data
from shopflow.llm.quality_cascade import quality_verdicts
from shopflow.llm.quality_model import fit_quality, with_statistics
from shopflow.llm.search import ranked_search
from shopflow.llm.token_counts import token_counts
from shopflow.llm.vector_duplicates import vector_duplicates
from shopflow.llm.web_archive import read_archives, write_archives
from shopflow.llm.web_text import extract_main_text
from shopflow.workspace import fresh_dir, load

#: Every fifth document, by the checksum of its id, never takes part in learning.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: Documents that score at least this are good.
LEAST_QUALITY = 0.3

TOKENIZER = "byte_bpe_50k.json"

#: A document's place in the mix: the family of its source (its name without the number), language and source.
MIX_LEVELS = ["regexp_extract(source, '^[^0-9]*', 0)", "lang", "source"]
#: Families and sources share alike; English takes half of the mix where all four languages have enough.
MIX_WEIGHTS = ["1", "if(path[1] = 'en', 3, 1)", "1"]


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its shingle count, its group of near-duplicates and whether it is the one kept."""
    return near_duplicates(load(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, similar documents together."""
    return pack_documents(load(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, through a cache that starts empty."""
    return token_counts(load(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER), fresh_dir(spark, "token-counts"))


def document_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(load(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of two passes over all tokens, mixed by source family, language and source."""
    return mix_documents(load(spark, sf_dir, "documents"), MIX_LEVELS, MIX_WEIGHTS, share=0.5, epochs=2)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back, one row per record."""
    return read_archives(write_archives(load(spark, sf_dir, "pages"), fresh_dir(spark, "archives")))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(load(spark, sf_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per embedding: its links to others of its label and its group of near-duplicates."""
    return vector_duplicates(load(spark, sf_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score per document, learned from the labelled documents that are not held out."""
    docs, labels = load(spark, sf_dir, "documents").select("doc_id", "text"), load(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.where(f"NOT ({HELD_OUT})"))
    scored = with_statistics(docs).select("doc_id", F.expr(HELD_OUT).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_private_data(load(spark, sf_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what can be read back from its formatted text, and what a model learns from it.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break; ``loss_chars``
    and ``loss_sha256`` cover the learned text.
    """
    chats = format_chats(turns)
    text, learned = formatted_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned")
    read = chats.select("conv_id", "in_order", text, learned).withColumn("turns", read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"), "in_order",
    )


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))


def vector_hard_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, by id, and its five best positives."""
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
