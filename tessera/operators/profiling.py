"""Table profiles: schema and fill, nulls, missing share, cardinality, lengths.

Per-column counts are one aggregate over the table (one pass, one small
result row), turned into one row per column with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import half_even_ratio


def _long_form(one_row: DataFrame, names, fields) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(*[e.alias(n) for n, e in zip(names, exprs)]) for exprs in fields]))
    return one_row.select(cells.alias("c")).select("c.*")


def info(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null, rows: one row per column."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    fields = [(F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"__nn{i}"), F.col("__rows"))
              for i, f in enumerate(df.schema.fields)]
    return _long_form(one, ["position", "column_name", "data_type", "non_null", "rows"], fields)


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, nulls: one row per column."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    return _long_form(one, ["column_name", "nulls"], [(F.lit(c), F.col(f"__n{i}")) for i, c in enumerate(df.columns)])


def missing_percent(df: DataFrame) -> DataFrame:
    """cells, missing and missing_percent (half-even, 2 places) of the whole table."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    one = df.agg((F.count(F.lit(1)) * len(df.columns)).cast("long").alias("cells"), missing.cast("long").alias("missing"))
    pct = half_even_ratio(F.col("missing") * 100, "cells", 2)
    return one.select("cells", "missing", pct.cast("double").alias("missing_percent"))


def cardinality(df: DataFrame) -> DataFrame:
    """column_name, distinct_values (non-null) for every column.

    Each column is deduplicated on its own branch, so each scan reads one
    column and no step multiplies the rows by the column count.
    """
    parts = [df.select(F.col(c).alias("__v")).filter(F.col("__v").isNotNull()).distinct()
             .agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_values")) for c in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), col)


def length_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per character length of the column's non-null values, largest count first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.char_length(col).alias("length"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "length"))


def odd_length_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value length differs from the most frequent length."""
    top = length_counts(df, col).first()
    if top is None:
        return df.limit(0)
    return df.filter(F.col(col).isNotNull() & (F.char_length(col) != F.lit(top["length"])))


def null_free_columns(df: DataFrame) -> DataFrame:
    """column_name, position, kept: kept when the column holds no null."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    return _long_form(one, ["column_name", "position", "kept"],
                      [(F.lit(c), F.lit(i + 1), F.col(f"__n{i}") == 0) for i, c in enumerate(df.columns)])


def drop_null_columns(df: DataFrame) -> DataFrame:
    """The table with only its null-free columns, all rows unchanged."""
    kept = [r["column_name"] for r in null_free_columns(df).collect() if r["kept"]]
    return df.select(*kept)
