"""Run a caller's own Python functions on values, rows and groups, Arrow-batched.

These are the slow path by nature (Python runs inside the tasks), so data
moves in Arrow batches and Spark still partitions and shuffles the work.
Group functions can run in two phases, so one hot group is split over many
tasks instead of landing whole in one.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.shipping import ship_by_value


def map_values(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str, out_col: str) -> DataFrame:
    """Apply ``fn`` to batches of one column's values (a scalar pandas UDF)."""
    ship_by_value(fn)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out_col, udf(F.col(col)))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to batches of whole rows; it returns rows of ``schema`` (any number per input row)."""
    ship_by_value(fn)

    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def apply_groups(df: DataFrame, keys, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                 combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Apply ``fn`` to each group of rows and stack what it returns.

    With ``combine``, ``fn`` runs on the part of a group that an Arrow batch
    holds, before any shuffle, and ``combine`` merges the parts' results per
    group, so a hot group is never gathered in one task. ``fn`` must then return
    partial results that ``combine`` can merge (sums, counts, minima, maxima),
    and both return ``schema``.
    """
    keys = list(keys)
    ship_by_value(fn, *([combine] if combine else []))
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)

    def partial(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.concat([fn(part) for _, part in pdf.groupby(keys, dropna=False, sort=False)])
    return df.mapInPandas(partial, schema).groupBy(*keys).applyInPandas(combine, schema)
