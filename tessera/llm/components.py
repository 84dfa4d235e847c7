"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Two star steps: higher neighbours move to a node's lowest neighbour, then lower ones do."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root, the lowest node that it is connected with; roots themselves have no row.

    ``edges`` has two columns of one type. Every node moves towards the lowest one it can see
    until nothing changes, which takes a number of rounds on the order of the logarithm of the
    longest path. Each round's edges are stored in the shared folder.
    """
    spark = edges.sparkSession
    edges = edges.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before = None
    while True:
        path = run_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "root")
        before, edges = state, _hang_lower(edges)
