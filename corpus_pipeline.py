"""From raw documents to packed training sequences, one stage after the other.

Every stage works on what the one before it kept, written as Parquet in between. All but
the last return the columns they got, whatever these are called. A null text counts as
empty. Repeated rows are near-duplicates of each other. An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.anchor_simhash import keep_one_per_group
from fleetscope.llm.compression_rules import apply_quality_rules
from fleetscope.llm.jobs import tokenizer_file
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.packing import packed_sequences, place_pieces, tokenized_pieces
from fleetscope.llm.secret_tests import mask_secrets
from fleetscope.llm.text import word_count
from fleetscope.session import materialize
from fleetscope.sources.tables import read_table


def beside_row(docs: DataFrame, *used: str) -> DataFrame:
    """Only the columns that a stage uses, and the whole row in one column, ``row``, where
    no name can clash."""
    return docs.select(F.struct("*").alias("row"), *used)


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null, empty and very short texts
    fail; equal texts share their fate."""
    return apply_quality_rules(beside_row(docs, "text")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id. Texts
    without words are one group; of rows that share the id, one is kept."""
    return keep_one_per_group(beside_row(docs, "doc_id", "text")).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; every document stays, and texts without finds stay as they are."""
    masked = mask_secrets(beside_row(docs, "text"))
    return masked.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, one row each time. A null
    source is a source of its own. Texts without words add nothing and are left out or kept
    as the mix falls."""
    mixed = mix_sources(beside_row(docs, "doc_id", "source", "text"), word_count(F.col("text")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens. An empty text takes one token, its end."""
    return packed_sequences(place_pieces(tokenized_pieces(docs, tokenizer_file())))


STAGES = [
    ("quality rules", drop_poor_text),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus_stage")
    return docs
