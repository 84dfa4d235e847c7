"""Order-dependent operators that still spread work over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first k rows in ``order`` (a per-partition top-k, then one small merge)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols, k: int, order) -> DataFrame:
    """At most k rows per group in ``order``; Spark limits each window partition early."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") <= k).drop("__rk")


def backfill_next(df: DataFrame, value_col: str, order_cols, out_col: str, default=0, buckets: int | None = None) -> DataFrame:
    """Fill a null with the next non-null value in ``order_cols`` order, else ``default``.

    Rows are range-partitioned on the order into buckets (stored with a
    reliable checkpoint so the split is fixed). Inside a bucket a window finds
    the next value; for a bucket's trailing gap the value is carried in from
    the first non-null of a later bucket, found on a table with one row per
    bucket. No step puts the whole table in one task.
    """
    shared_dir(df.sparkSession)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(n, *order).withColumn("__b", F.spark_partition_id()).checkpoint(eager=True)
    # A running frame over the reversed order (linear) instead of an
    # unbounded-following frame (quadratic in the bucket size).
    reverse = [F.col(c).desc_nulls_last() for c in order_cols]
    ahead = Window.partitionBy("__b").orderBy(*reverse).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.withColumn("__next", F.last(value_col, ignorenulls=True).over(ahead))
    firsts = ranged.groupBy("__b").agg(F.min_by(value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))).alias("__first"))
    later = Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select("__b", F.last("__first", ignorenulls=True).over(later).alias("__carry"))
    filled = F.coalesce(F.col(value_col), F.col("__next"), F.col("__carry"), F.lit(default).cast(df.schema[value_col].dataType))
    return within.join(F.broadcast(carry), "__b", "left").withColumn(out_col, filled).drop("__b", "__next", "__carry")
