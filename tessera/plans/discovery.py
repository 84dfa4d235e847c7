"""Finding out what a delivery holds: column types of an undeclared CSV export, and how regions fill the columns."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tessera.tables import read_table

#: The types that a column may have, most specific first, with the values that they take. A number
#: with a needless leading zero is text, as postal codes are.
TYPE_PATTERNS = {"bigint": r"^-?(0|[1-9][0-9]*)\z", "double": r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}
EXACT = "decimal(38,18)"


def discover_types(texts: DataFrame) -> list[tuple[str, str, int, int]]:
    """Name, type, missing values and rows of every text column; one scan over all values."""
    names = texts.columns
    checks = [F.count("*").alias("rows")]
    for i, name in enumerate(names):
        value = F.col(f"`{name}`")
        checks.append(F.count_if(value.isNull() | (value == "")).alias(f"missing{i}"))
        for kind, pattern in TYPE_PATTERNS.items():
            fits = value.rlike(pattern)
            if kind == "bigint":
                fits = fits & value.try_cast(kind).isNotNull()
            elif kind == "double":
                # A number with more digits than a double holds would be changed, so it stays text.
                fits = fits & (value.try_cast(kind).try_cast(EXACT) == value.try_cast(EXACT))
            else:
                fits = fits & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
            checks.append(F.count_if((value != "") & ~F.coalesce(fits, F.lit(False))).alias(f"{kind}{i}"))
    row = texts.agg(*checks).first()
    return [(name, next((kind for kind in TYPE_PATTERNS if row[f"missing{i}"] < row["rows"] and not row[f"{kind}{i}"]), "string"),
             row[f"missing{i}"], row["rows"]) for i, name in enumerate(names)]


def load_undeclared_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store a CSV export with a header row as a typed table at ``target``, and report its schema.

    Columns: position, column_name, data_type, missing, rows. Every value is looked
    at, so a late exception can't be missed as it can with a sample.
    """
    texts = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(source))
    found = discover_types(texts)
    texts.select(*(F.col(f"`{name}`").cast(kind).alias(name) for name, kind, _, _ in found)).write.parquet(target)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(found, start=1)],
                                 "position int, column_name string, data_type string, missing long, rows long")


def feed_profile(df: DataFrame, group: str) -> DataFrame:
    """How each group fills every other column: one row per group and column.

    Text and dates give min_text and max_text, numbers min_number, max_number, total and mean.
    Values are counted per group first, so a very common one is one row in what follows. Columns are
    counted one by one, so that a task holds the different values of only one.
    """
    return functools.reduce(DataFrame.unionByName, (_column_profile(df, group, field) for field in df.schema.fields if field.name != group))


def _column_profile(df: DataFrame, group: str, field: StructField) -> DataFrame:
    number = isinstance(field.dataType, NumericType)
    value = F.col(field.name).cast("decimal(38,6)" if number else "string").alias("value")
    counted = df.select(group, value).groupBy(group, "value").agg(F.count("*").alias("n"))
    non_null = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    low, high, total = F.min("value"), F.max("value"), F.sum(F.col("value").cast("double") * F.col("n"))
    text, none = F.lit(None).cast("string"), F.lit(None).cast("double")
    found = ((text, text, low.cast("double"), high.cast("double"), total, F.try_divide(total, non_null)) if number
             else (low, high, none, none, none, none))
    names = "min_text", "max_text", "min_number", "max_number", "total", "mean"
    return counted.groupBy(group).agg(
        F.sum("n").alias("rows"), non_null.alias("non_null"), F.count("value").alias("distinct_values"),
        *(column.alias(name) for name, column in zip(names, found))).select(
        group, F.lit(field.name).alias("column_name"), "rows", "non_null", "distinct_values", *names)


def region_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the regions fill every column of the order lines, to spot a faulty regional feed."""
    return feed_profile(read_table(spark, folder, "order_lines"), "region")

