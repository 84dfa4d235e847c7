"""Text files whose records have several lines.

A record ends with a separator of its own, so files can be split anywhere and read in parallel. Inside
a record every field is one line; line breaks, separators and backslashes in a field are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "\x1e"
ESCAPES = {"\\": "\\\\", "\n": "\\n", SEPARATOR: "\\e"}


def _escaped(field: Column) -> Column:
    for sign, escape in ESCAPES.items():
        field = F.replace(field, F.lit(sign), F.lit(escape))
    return field


def _unescaped(field: Column) -> Column:
    # Between escaped backslashes, any other backslash starts an escape.
    def plain(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\e"), F.lit(SEPARATOR))

    return F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\")


def write_records(frame: DataFrame, fields: Column, path: str) -> None:
    """Write an array of text fields as one record per row into a new folder."""
    lines = F.array_join(F.transform(fields, _escaped), "\n")
    frame.select(lines.alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with its fields in ``fields``."""
    lines = spark.read.option("lineSep", SEPARATOR).text(path)
    return lines.select(F.transform(F.split("value", "\n"), _unescaped).alias("fields"))
