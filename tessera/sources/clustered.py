"""Parquet tables laid out so that a filter on any of several columns reads few files.

Rows are placed along a curve that takes turns between the columns: every column's values are cut
into equally full ranges, and the bits of the range numbers are interleaved. A file holds one piece of
the curve and thus a narrow range of each column. A small table beside the data keeps those
ranges, so that a lookup opens only files that can hold its rows.
"""

from __future__ import annotations

import functools
import operator
import os
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ranges per column, as a power of two.
BITS = 5
ROWS_PER_FILE = 1_000_000
#: Small tables are cut into this many pieces too.
LEAST_FILES = 64


def _range_number(frame: DataFrame, key: str) -> Column:
    """Number of the range that holds a value; the ranges hold about the same number of rows."""
    spread = frame.select(key).repartitionByRange(1 << BITS, key)
    lowest = spread.groupBy(F.spark_partition_id()).agg(F.min(key).alias("low")).where("low is not null").collect()
    bounds = sorted(row["low"] for row in lowest)  # at most one per range
    return functools.reduce(operator.add, ((F.col(key) >= F.lit(low)).cast("int") for low in bounds[1:]), F.lit(0))


def write_clustered(frame: DataFrame, path: str, keys: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a new table under ``path``, laid out by ``keys``."""
    numbers = [F.coalesce(_range_number(frame, key), F.lit(0)) for key in keys]
    bits = [F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(keys) + i)
            for bit in range(BITS) for i, number in enumerate(numbers)]
    place = functools.reduce(operator.add, bits)
    pieces = max(LEAST_FILES, -(-frame.count() // rows_per_file))
    depth = min((pieces - 1).bit_length(), BITS * len(keys))
    # A file that ended inside a piece would span the ranges of two.
    (frame.withColumn("_place", place).repartitionById(1 << depth, F.shiftright("_place", BITS * len(keys) - depth))
     .sortWithinPartitions("_place", *keys).drop("_place")
     .write.option("maxRecordsPerFile", 2 * rows_per_file).parquet(os.path.join(path, "data")))
    stored = frame.sparkSession.read.parquet(os.path.join(path, "data"))
    ranges = [f(key).alias(f"{name}_{key}") for key in keys for name, f in (("min", F.min), ("max", F.max))]
    (stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *ranges)
     .coalesce(1).write.parquet(os.path.join(path, "ranges")))


class Found(NamedTuple):
    """Rows that a lookup found, and how many of the table's files it opens for them."""

    rows: DataFrame
    files_read: int
    files: int


class ClusteredTable:
    """A table written by ``write_clustered``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.ranges = spark.read.parquet(os.path.join(path, "ranges"))  # one row per file
        self.files, self.count = self.ranges.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()

    def find(self, **wanted: tuple[Any, Any]) -> Found:
        """Rows whose keys lie in the given ranges, both ends included. Text goes by code points."""
        may_hold, holds = F.lit(True), F.lit(True)
        for key, (low, high) in wanted.items():
            may_hold &= (F.col(f"max_{key}") >= F.lit(low)) & (F.col(f"min_{key}") <= F.lit(high))
            holds &= F.col(key).between(F.lit(low), F.lit(high))
        data = os.path.join(self.path, "data")
        names = [os.path.join(data, row["file"]) for row in self.ranges.where(may_hold).select("file").collect()]
        if not names:
            return Found(self.spark.read.parquet(data).limit(0), 0, self.files)
        return Found(self.spark.read.parquet(*names).where(holds), len(names), self.files)
