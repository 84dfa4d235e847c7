"""Plain files and catalog tables: CSV with inferred types, text, and table lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_inferred(spark: SparkSession, path: str, date_columns=(), date_format: str = "M/d/yy") -> DataFrame:
    """CSV with a header and inferred types (one extra pass); listed columns parsed as dates.

    Two-digit years 69-99 are read as 19xx, as most date libraries do, not 20xx.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    for c in date_columns:
        d = F.try_to_date(F.col(c).cast("string"), date_format)
        df = df.withColumn(c, F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d))
    return df


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Text files, one row per line, or one row per file with ``whole``."""
    return spark.read.text(path, wholetext=whole)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string table as lines; ``mode='append'`` adds files to the folder."""
    df.write.mode(mode).text(path)


def create_table(spark: SparkSession, name: str, ddl: str, schema: str | None = None) -> None:
    """Create a schema if needed and a Parquet table; an existing table is dropped first."""
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    full = f"{schema}.{name}" if schema else name
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet")


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Load a query's rows into an existing table by column position."""
    df.write.insertInto(table, overwrite=overwrite)
