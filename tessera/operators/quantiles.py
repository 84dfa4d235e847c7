"""Exact, linearly interpolated percentiles without gathering a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
hash map on one task; for a large group of continuous values that does not
scale. Here rows are counted per value first, so a value that a third of the
rows share is one row from then on. The distinct values are range-sorted across the
cluster, running counts give the ranks that each value takes up, and each percentile
reads the two neighbouring ranks it needs: position ``p * (n - 1)`` from 0,
interpolated as ``lo + (hi - lo) * frac``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def ranked_values(df: DataFrame, value_col: str, group_cols=()) -> DataFrame:
    """One row per group and distinct value: __v and the ranks [__start, __stop) that it takes up over all groups."""
    groups = list(group_cols)
    counted = (df.filter(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).cast("double").alias("__v"))
               .groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__n")))
    shared_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in groups + ["__v"]]
    # Stored, because sampling the range bounds again could move values between partitions.
    ranged = counted.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("__p").agg(F.sum("__n").alias("__s"))
               .select("__p", F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__offset")))
    running = F.sum("__n").over(Window.partitionBy("__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    stop = F.col("__offset") + running
    return (ranged.join(F.broadcast(offsets), "__p")  # one row per partition
            .select(*groups, "__v", "__n", (stop - F.col("__n")).alias("__start"), stop.alias("__stop")))


def exact_percentiles(df: DataFrame, value_col: str, group_cols=(), probs=(0.25, 0.5, 0.75),
                      decimal_scale: int | None = None) -> DataFrame:
    """Rows (group..., prob, value): linearly interpolated percentiles of non-null values.

    With ``decimal_scale`` the values are taken as exact decimals with that
    many places and the interpolation is done in decimal arithmetic, so a
    result that is exactly a half at some place stays exact for rounding.
    """
    groups = list(group_cols)
    ranked = ranked_values(df, value_col, groups)
    sizes = ranked.groupBy(*groups).agg(F.min("__start").alias("__first"), F.sum("__n").alias("__size"))
    if groups:
        sizes = sizes.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], "__first", "__size")
        same = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
        ranked = ranked.join(sizes, same).drop(*[f"__g{i}" for i in range(len(groups))])
    else:
        one = sizes.first()
        ranked = ranked.withColumn("__first", F.lit(one["__first"])).withColumn("__size", F.lit(one["__size"]))

    def place(prob: float):
        last = F.col("__size") - 1
        at = (F.lit(prob) * last if decimal_scale is None
              else F.lit(prob).cast("decimal(10,6)") * last.cast("decimal(20,0)"))
        return F.struct(F.lit(prob).alias("prob"), at.alias("at"))

    start, stop = F.col("__start") - F.col("__first"), F.col("__stop") - F.col("__first")

    def taken(rank):
        return (rank >= start) & (rank < stop)

    places = F.filter(F.array(*[place(float(p)) for p in probs]), lambda x: taken(F.floor(x["at"])) | taken(F.ceil(x["at"])))
    found = ranked.select("*", F.explode(places).alias("__x")).select("*", "__x.*")
    ends = found.groupBy(*groups, "prob", "at").agg(
        F.max(F.when(taken(F.floor("at")), F.col("__v"))).alias("__lo"), F.max(F.when(taken(F.ceil("at")), F.col("__v"))).alias("__hi"))
    lo, hi = F.col("__lo"), F.col("__hi")
    if decimal_scale is not None:
        lo, hi = lo.cast(f"decimal(30,{decimal_scale})"), hi.cast(f"decimal(30,{decimal_scale})")
    return ends.select(*groups, "prob", (lo + (hi - lo) * (F.col("at") - F.floor("at"))).alias("value"))


def percentile_columns(df: DataFrame, value_col: str, group_cols=(), probs=(0.25, 0.5, 0.75), names=None) -> DataFrame:
    """One row per group with a column per probability (named ``names`` or ``p<prob>``)."""
    groups = list(group_cols)
    names = list(names or [f"p{int(round(x * 100))}" for x in probs])
    long = exact_percentiles(df, value_col, groups, probs)
    pick = [F.max(F.when(F.col("prob") == F.lit(float(x)), F.col("value"))).alias(n) for x, n in zip(probs, names)]
    if groups:
        return long.groupBy(*groups).agg(*pick)
    return long.agg(*pick)
