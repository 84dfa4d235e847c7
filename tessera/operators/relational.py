"""Table operations with the missing-value rules callers coming from frame
libraries expect, written as Spark plans.

Frame-library semantics differ from SQL in three places, and each operator
here says which one it follows: a negated comparison keeps rows whose value is
missing, grouping drops missing keys, and joins match missing keys to each
other. Row positions are never implicit: positional operators take an
``order`` and number rows with the distributed numbering of
``tessera.operators.numbering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType, StringType, ByteType

from tessera.operators.numbering import ordered_ids

_KINDS = {
    "number": (NumericType,), "float": (FloatType, DoubleType, DecimalType),
    "integer": (IntegerType, LongType, ShortType, ByteType), "string": (StringType,),
}


# ---------------------------------------------------------------- projection and filters

def select_like(df: DataFrame, fragment: str) -> DataFrame:
    """Columns whose name contains ``fragment``."""
    return df.select(*[c for c in df.columns if fragment in c])


def select_by_type(df: DataFrame, *kinds: str) -> DataFrame:
    """Columns of the given kinds: 'number', 'float', 'integer', 'string'."""
    types = tuple(t for k in kinds for t in _KINDS[k])
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, types)])


def exclude_values(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose value is not in ``values``; rows with a missing value are kept."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(*values))


def delete_where(df: DataFrame, col: str, value) -> DataFrame:
    """Remove rows equal to ``value``; rows with a missing value survive."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def update_where(df: DataFrame, cond: Column, col: str, value) -> DataFrame:
    """Overwrite ``col`` with ``value`` on rows matching ``cond``."""
    return df.withColumn(col, F.when(cond, F.lit(value) if not isinstance(value, Column) else value).otherwise(F.col(col)))


# ---------------------------------------------------------------- joins

def join_keys_match_missing(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a missing key matches a missing key; one merged column per key."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    merged = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if how in ("right", "full", "outer", "right_outer", "full_outer")
              else F.col(k) for k in keys]
    rest = [c for c in out.columns if c not in keys and not c.startswith("__r_")]
    return out.select(*merged, *rest)


def join_suffixed(left: DataFrame, right: DataFrame, on, how: str = "left", lsuffix: str = "_left", rsuffix: str = "_right") -> DataFrame:
    """Join on ``on``; other columns present on both sides get a suffix on each side."""
    on = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lq = left.withColumnsRenamed({c: c + lsuffix for c in clash})
    rq = right.withColumnsRenamed({c: c + rsuffix for c in clash})
    return lq.join(rq, on, how)


# ---------------------------------------------------------------- aggregation

def agg_every_column(df: DataFrame, keys, fn: str = "mean") -> DataFrame:
    """One function over every eligible column per group; groups with a missing key are dropped.

    mean and sum take numeric columns (an all-missing sum is 0); min and max
    also take text.
    """
    keys = list(keys)
    rows = df.dropna(subset=keys)
    num = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, NumericType)]
    txt = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, StringType)]
    if fn == "mean":
        exprs = [F.avg(c).alias(c) for c in num]
    elif fn == "sum":
        exprs = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in num]
    elif fn in ("min", "max"):
        agg = F.min if fn == "min" else F.max
        exprs = [agg(c).alias(c) for c in num + txt]
    else:
        raise ValueError(fn)
    return rows.groupBy(*keys).agg(*exprs)


_FUNCS = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count, "std": F.stddev_samp,
          "nunique": F.count_distinct, "median": F.median, "first": F.first}


def agg_multi(df: DataFrame, keys, spec: dict) -> DataFrame:
    """Several functions on several columns per group, named ``<column>_<function>``."""
    exprs = [_FUNCS[fn](F.col(c)).alias(f"{c}_{fn}") for c, fns in spec.items() for fn in fns]
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*exprs)


def size_and_count(df: DataFrame, keys, col: str) -> DataFrame:
    """Rows per group (size) next to non-missing values of ``col`` (count)."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.count(col).alias("count"))


def first_by(df: DataFrame, keys, value: str, order) -> DataFrame:
    """The value of the first row of each group in ``order``."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*order)).alias(value))


def argmax_rows(df: DataFrame, col: str, order_col: str, keys=()) -> DataFrame:
    """The row holding the maximum of ``col`` (per group); the first in ``order_col`` wins a tie."""
    cols = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*cols), F.struct(F.col(col), -F.col(order_col)))
    rows = df.filter(F.col(col).isNotNull())
    out = rows.groupBy(*keys).agg(pick.alias("__r")) if keys else rows.agg(pick.alias("__r"))
    return out.select(*keys, "__r.*")


def transpose_small(df: DataFrame, key: str) -> DataFrame:
    """Swap rows and columns of a small aggregate: one row per former column, one column per key value."""
    values = [c for c in df.columns if c != key]
    long = df.select(F.col(key).cast("string").alias(key), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in values])).alias("m")).select(key, "m.*")
    return long.groupBy("column").pivot(key).agg(F.first("v"))


# ---------------------------------------------------------------- positions

def renumber(df: DataFrame, order, start: int = 0, descending: bool = False, col: str = "position") -> DataFrame:
    """Gap-free positions in ``order``: start, start + 1, ... (or counting down to start)."""
    numbered = ordered_ids(df, order, col, start=1)
    if descending:
        n = numbered.count()
        return numbered.withColumn(col, F.lit(n) - F.col(col) + start)
    return numbered.withColumn(col, F.col(col) + (start - 1))


def tail(df: DataFrame, n: int, order) -> DataFrame:
    """The last n rows in ``order``, returned in that order."""
    rev = [F.col(c).desc_nulls_first() for c in order]
    return df.orderBy(*rev).limit(n).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def slice_rows(df: DataFrame, order, start: int, stop: int) -> DataFrame:
    """Rows at positions [start, stop) in ``order`` (0-based)."""
    return df.orderBy(*order).offset(start).limit(max(stop - start, 0))


def rows_at(df: DataFrame, order, positions) -> DataFrame:
    """Rows at the listed 0-based positions in ``order``."""
    return renumber(df, order).filter(F.col("position").isin(*positions)).drop("position")


# ---------------------------------------------------------------- set operations

def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; missing columns are null and repeats are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)
