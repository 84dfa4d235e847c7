"""Call-record CSV ingest with a declared schema (no inference pass over the data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.calls import CALL_SCHEMA, with_typed_dates


def read_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, read with the declared 28-field schema; values keep their white space."""
    return (spark.read.schema(CALL_SCHEMA).option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def ingest_calls(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Read the CSV files, add typed dates, keep the result cached for reports,
    write it as a Parquet folder and return the cached frame.

    The count materializes the cache once so the reports that follow read
    memory instead of re-parsing text.
    """
    typed = with_typed_dates(read_calls_csv(spark, csv_path)).cache()
    typed.count()
    typed.write.mode("errorifexists").parquet(parquet_path)
    return typed
