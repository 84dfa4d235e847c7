"""Values that dominate the columns of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: Values that a summary tracks; its counts are then off by less than a two-thousandth of all rows.
TRACKED = 8192


def plain_text(frame: DataFrame, name: str) -> Column:
    """A column's values as text; floating point numbers with no more decimals than they need."""
    text = F.col(f"`{name}`").cast("string")
    if isinstance(frame.schema[name].dataType, (FloatType, DoubleType)):
        text = F.regexp_replace(text, r"\.0\z", "")
    return text


def frequent_values(frame: DataFrame, share: float = 0.01) -> DataFrame:
    """column_name, value, rows: every non-null value that at least ``share`` of all rows hold, with its exact count.

    A first pass keeps one bounded summary per column, which merges in any order and misses no such
    value. A second pass counts only the few values that the summaries name, so neither
    a column of distinct values nor a very common one is shuffled. ``share`` is at least a thousandth.
    """
    if share < 0.001:
        raise ValueError("the summaries are too coarse for shares under a thousandth")
    names = frame.columns
    texts = frame.select(*(plain_text(frame, name).alias(f"c{i}") for i, name in enumerate(names)))
    # This many values hold the share or nearly so at most.
    most = min(int(2 / share), TRACKED)
    summaries = texts.agg(F.count("*").alias("n"), *(F.expr(f"approx_top_k(c{i}, {most}, {TRACKED})").alias(f"c{i}") for i in range(len(names)))).first()
    least = summaries["n"] * share
    # The summaries may count too little or too much by less than half of the share.
    found = [[top["item"] for top in summaries[f"c{i}"] or [] if top["item"] is not None and top["count"] >= least / 2] for i in range(len(names))]
    cells = [F.when(F.col(f"c{i}").isin(values), F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").alias("value")))
             for i, (name, values) in enumerate(zip(names, found)) if values]
    if not cells:
        return frame.sparkSession.createDataFrame([], "column_name string, value string, rows long")
    held = texts.select(F.inline(F.array_compact(F.array(*cells))))
    return held.groupBy("column_name", "value").agg(F.count("*").alias("rows")).where(F.col("rows") >= F.lit(least))
