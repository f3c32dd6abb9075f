"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.anchor_simhash import group_near_duplicates
from fleetscope.llm.compression_rules import apply_quality_rules
from fleetscope.llm.host_runs import extract_main_text
from fleetscope.llm.license_match import match_licenses
from fleetscope.llm.masked_lm import fit_network, score_documents, with_word_ids
from fleetscope.llm.max_sketches import rank_documents
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.packing import place_pieces, tokenized_pieces
from fleetscope.llm.pair_ranking import fit_quality, score_quality
from fleetscope.llm.prefix_forest import nearest_neighbours
from fleetscope.llm.secret_tests import KINDS, find_secrets
from fleetscope.llm.text import word_count
from fleetscope.llm.warc_index import merge_runs, read_runs, write_archives
from fleetscope.session import materialize, run_dir
from fleetscope.sources.tables import read_table


def judge_compressibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix_sources(sized, F.col("n_words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of at most 1024 tokens."""
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def locate_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, with a digest of the known formats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, keep_text=False)
    names = F.array(*[F.lit(k) for k in KINDS])
    known = F.filter("secrets", lambda s: s["rank"] < 3)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")

    def number_of(rank):
        # Of a second parameter, ``filter`` would make the place in the array.
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    counts = [number_of(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return match_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = materialize(with_word_ids(docs).drop("text"), "word_ids")
    return score_documents(encoded, fit_network(encoded))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the captures that these hold, in the
    order of the merged index."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, F.lit("2026-01-01T00:00:00Z"))
    return merge_runs(materialize(read_runs(spark, path), "capture_runs")).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "captured_at",
    )


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
