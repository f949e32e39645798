"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  Stages are
written as Parquet under the session's checkpoint folder and read again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import byte_bpe, chunk_recipes, compression_quality, mixture, simhash
from tallyspark.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    return compression_quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_identical(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return chunk_recipes.drop_duplicates(docs)


def drop_near_identical(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents up to each source's target; one that is taken twice stands twice."""
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, little-endian unsigned 32-bit integers, and the bytes they decode to."""
    return byte_bpe.encode(docs, decoded=True)


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_identical),
    ("near_dedup", drop_near_identical),
    ("mixture", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
