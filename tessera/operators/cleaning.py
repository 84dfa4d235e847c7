"""Row-level cleaning operators: duplicates, recoding, blanks, missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import blank_missing, recode
from tessera.session import shared_dir


def repeated_copies(df: DataFrame) -> DataFrame:
    """For each distinct row occurring c times, c - 1 copies of it (nulls equal).

    Every row gets a tag, stored with a reliable checkpoint so tags never
    change; the smallest tag of each distinct row (a partially aggregated
    group-by) marks the copy that is kept back, and an anti-join on the tag
    returns all the others. Even a row repeated across a third of the table
    is spread over many tasks, never materialized as one list.
    """
    shared_dir(df.sparkSession)
    tagged = df.withColumn("__tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    firsts = tagged.groupBy(*df.columns).agg(F.min("__tag").alias("__tag")).select("__tag")
    return tagged.join(firsts, "__tag", "left_anti").drop("__tag")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (nulls equal)."""
    return df.dropDuplicates()


def recode_columns(df: DataFrame, mapping: dict, cols) -> DataFrame:
    """Whole-value mapping on the given columns; other values pass through."""
    return df.withColumns({c: recode(c, mapping) for c in cols})


def text_columns(df: DataFrame):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_missing_text(df: DataFrame, markers=("N/a",)) -> DataFrame:
    """In every text column, null and whole-value markers become ''."""
    return df.withColumns({c: blank_missing(c, markers) for c in text_columns(df)})


def drop_rows_with_nulls(df: DataFrame, cols) -> DataFrame:
    """Rows with no null in any of the listed columns."""
    return df.dropna(how="any", subset=list(cols))
