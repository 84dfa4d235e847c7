"""One spelling for category values that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.tables import read_table

CALL_CATEGORIES = ("CallType", "CallTypeGroup", "CallFinalDisposition", "City", "UnitType", "Neighborhood")


def spellings(df: DataFrame, columns) -> DataFrame:
    """column_name, value, standard, rows: every spelling and the most frequent one of its category.

    On a tie the smallest by code point is the standard.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    counts = (df.select(cells.alias("c")).select("c.*").where("value is not null")
              .groupBy("column_name", "value").agg(F.count("*").alias("rows")))
    category = F.lower(F.regexp_replace(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    counts = counts.withColumn("category", category)
    best = counts.groupBy("column_name", "category").agg(F.min_by("value", F.struct(-F.col("rows"), "value")).alias("standard"))
    return counts.join(best, ["column_name", "category"]).select("column_name", "value", "standard", "rows")


def with_standard_spelling(df: DataFrame, found: DataFrame, columns) -> DataFrame:
    """All rows with each value replaced by its standard; nulls stay."""
    for c in columns:
        other = found.where((F.col("column_name") == c) & (F.col("value") != F.col("standard"))).select(
            F.col("value").alias("__value"), F.col("standard").alias("__standard"))
        df = (df.join(other, F.col(c) == F.col("__value"), "left")
              .withColumn(c, F.coalesce("__standard", c)).drop("__value", "__standard"))
    return df


def calls_unify_spelling(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """List every spelling of the call categories with its replacement, and write the calls with standard spellings.

    The call table goes to ``target``, by default a new folder in the shared folder.
    """
    calls = read_table(spark, folder, "fire_calls")
    listed = run_dir(spark, "spellings")
    spellings(calls, CALL_CATEGORIES).write.parquet(listed)
    found = spark.read.parquet(listed)
    with_standard_spelling(calls, found, CALL_CATEGORIES).write.parquet(target or run_dir(spark, "calls-unified"))
    return found


CALLS_UNIFY_SPELLING_SQL = """
WITH v AS (UNPIVOT (SELECT CallType, CallTypeGroup, CallFinalDisposition, City, UnitType, Neighborhood FROM fire_calls)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
     n AS (SELECT column_name, value, count(*) AS rows, lower(regexp_replace(trim(value), '\\s+', ' ', 'g')) AS k FROM v GROUP BY 1, 2)
SELECT column_name, value, first_value(value) OVER (PARTITION BY column_name, k ORDER BY rows DESC, value) AS standard, rows FROM n
"""
