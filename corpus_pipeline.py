"""Raw documents to training tokens, in five stages.

Each stage takes all documents that the one before it kept, and its result is stored as
Parquet in the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, quality_rules, simhash, site_lines
from tessera.session import run_dir
from tessera.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that are no prose; documents that fail the quality rules go."""
    return _recount(quality_rules.clean_documents(docs))


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a source repeats in many of its documents."""
    return _recount(site_lines.drop_boilerplate(docs, F.col("source")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take benchmark passages out of contaminated documents."""
    return _recount(decontamination.remove_passages(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_site_lines),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", remove_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(base, str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
