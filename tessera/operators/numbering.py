"""Dense row numbering that scales: no single-partition window over row data.

Rows are spread over buckets; one small aggregate counts the rows per bucket,
a running sum over those counts (one row per bucket, so tiny) gives each
bucket its first number, and ``row_number`` inside the bucket finishes the
job. Only the per-bucket offsets are broadcast; their size is the bucket
count, which the caller bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

_BUCKET = "__bucket"
_OFFSET = "__offset"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _number_within_buckets(df: DataFrame, id_col: str, start: int, order_cols) -> DataFrame:
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_BUCKET).orderBy(*order_cols)
    numbered = (df.join(F.broadcast(offsets), _BUCKET)
                .withColumn(id_col, (F.col(_OFFSET) + F.row_number().over(within) + (start - 1)).cast("long")))
    return numbered.drop(_BUCKET, _OFFSET)


def dense_ids(df: DataFrame, id_col: str = "id", start: int = 1, key_cols=None,
              buckets: int | None = None) -> DataFrame:
    """Give every row a distinct id in ``start .. start + n - 1``; which row gets which id is open.

    Buckets are a hash of ``key_cols`` (default: all columns), so the result
    does not depend on how the input is split. Identical rows get distinct ids.
    The rows are stored once, since they are read both to be counted and to be numbered.
    """
    cols = list(key_cols or df.columns)
    n = _bucket_count(df, buckets)
    path = run_dir(df.sparkSession, "bucketed")
    df.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(n))).write.parquet(path)
    bucketed = df.sparkSession.read.parquet(path)
    return _number_within_buckets(bucketed, id_col, start, [F.col(c).asc_nulls_first() for c in cols])


def ordered_ids(df: DataFrame, order_cols, id_col: str = "seq", start: int = 1,
                buckets: int | None = None) -> DataFrame:
    """Number rows gap-free from ``start`` in ascending ``order_cols`` order.

    Rows are range-partitioned on the order, sorted inside each partition and
    stored with their partition and position (sampling the range bounds again
    could move rows between partitions). Partition ranges ascend with the
    partition number, so a row's number is its partition's offset plus its
    position: one range shuffle and a local sort, like a global ``orderBy``,
    and no window.
    """
    n = _bucket_count(df, buckets)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return number_stored(df.repartitionByRange(n, *order).sortWithinPartitions(*order), id_col, start)


def number_stored(df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Dense ids in the order of partitions and of rows inside them, for a frame that is worked out once.

    The frame is stored as Parquet, which packs columns, in a folder of its own; a
    checkpoint would take several times the disk.
    """
    path = run_dir(df.sparkSession, "numbered")
    df.withColumn("__m", F.monotonically_increasing_id()).write.parquet(path)
    return _number(df.sparkSession.read.parquet(path), id_col, start)


def number_checkpointed(df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Dense ids for a frame whose partitions are fixed by a reliable checkpoint.

    The id is the partition's offset (from per-partition row counts, one
    small row per partition) plus the row's position inside its partition,
    read from ``monotonically_increasing_id`` (partition number in the upper
    bits, position in the lower 33). A checkpointed frame always reads back
    with the same partitions in the same order, so both passes agree; no
    window and no extra shuffle of the rows is needed.
    """
    return _number(df.withColumn("__m", F.monotonically_increasing_id()), id_col, start)


def _number(placed: DataFrame, id_col: str, start: int) -> DataFrame:
    """Ids from ``__m``, which has the partition in its upper bits and the position in the lower 33."""
    tagged = placed.withColumn("__p", F.shiftright("__m", 33))
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET))
    position = F.col("__m") - F.shiftleft("__p", 33)
    return (tagged.join(F.broadcast(offsets), "__p")
            .withColumn(id_col, (F.col(_OFFSET) + position + start).cast("long"))
            .drop("__p", "__m", _OFFSET))
