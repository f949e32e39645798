"""One function of (spark, tables_dir) for each corpus job, over the folder's whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    byte_bpe,
    chunk_recipes,
    compression_quality,
    lattice_lm,
    license_notices,
    mixture,
    repeated_passages,
    secret_scan,
    simhash,
    surrogates,
    vector_topk,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def personal_data_surrogates(spark: SparkSession, tables_dir: str, key: str = "tallyspark") -> DataFrame:
    """The documents with personal data replaced by surrogates; give a secret ``key`` of your own."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 35 words that occur again anywhere are cut."""
    cut = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good text, by how well good and bad dictionaries compress it."""
    return compression_quality.score(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each stays."""
    return chunk_recipes.duplicates(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back: number of tokens, and digests of ids and decoded bytes."""
    return byte_bpe.round_trip(_table(spark, tables_dir, "documents"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document, with their places."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against its source's target."""
    return mixture.mixture_by_source(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_topk.search_sample(_table(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by word counts and by a word-piece lattice."""
    return lattice_lm.score(_table(spark, tables_dir, "documents"))


def licenses_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names, by exact phrases and by notices with typing errors."""
    return license_notices.license_report(_table(spark, tables_dir, "documents"))
