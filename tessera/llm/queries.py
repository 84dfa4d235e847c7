"""The corpus jobs over a folder of raw tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, byte_cnn, decontamination, kd_shards, license_scan, quality_rules, repeated_text, simhash, site_lines,
                         token_alignment, token_counts)
from tessera.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first quality figures and verdicts for every document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return kd_shards.shard_documents(read_table(spark, folder, "documents"), shards=40)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 400 bytes that stand elsewhere too; the rest as a digest."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return byte_bpe.token_digest(read_table(spark, folder, "documents"), byte_bpe.read_vocabulary())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), token_counts.read_model())


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return site_lines.clean_pages(read_table(spark, folder, "pages"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing bits."""
    return simhash.copy_groups(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return byte_cnn.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of every document under two tokenizers, and how common their links are."""
    return token_alignment.alignment_report(read_table(spark, folder, "documents"), token_alignment.read_tokenizers())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.license_report(read_table(spark, folder, "documents"))
