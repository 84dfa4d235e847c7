"""Shards of near-equal bytes that keep documents with similar metadata together.

The documents are points in a space of metadata. A k-d tree splits them again and
again, each node along the dimension in which it is widest, at the weighted median of
that dimension, until every leaf has its share of the bytes. A median is found by
histograms of bytes that Spark sums over all documents; only the histograms, whose
size depends on the number of shards alone, reach the driver.

A position is a 62-bit number: 20 bits for the value, then 42 bits of a hash. So rows
with equal values, such as those of one very large source, can be split anywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

VALUE_STEPS, TIE_STEPS = 1 << 20, 1 << 42
#: Bars of all histograms of one pass together; each node gets at least MIN_BARS.
BARS, MIN_BARS = 1 << 16, 8
#: A median may miss its place by this share of a shard's bytes.
TOLERANCE = 0.001


def _by_node(values: dict[int, int], rest: int) -> Column:
    """The value of each row's node, ``rest`` where it has none. One constant, however many nodes there are."""
    numbers = ",".join(str(values.get(i, rest)) for i in range(max(values, default=0) + 1))
    return F.coalesce(F.get(F.split(F.lit(numbers), ",").cast("array<bigint>"), F.col("node")), F.lit(rest))


class Tree:
    """A k-d tree over long columns. The root is node 1; node n has the children 2n and 2n + 1."""

    def __init__(self, axes: Sequence[str], shards: int):
        self.axes, self.depth = list(axes), 0
        self.shards = {1: (0, shards)}  # by node of the lowest level: its first shard, and the one after its last
        self.axis: dict[int, int] = {}
        self.cut: dict[int, int] = {}

    def open_nodes(self) -> list[int]:
        """Nodes of the lowest level with more than one shard."""
        return [node for node, (first, last) in self.shards.items() if last - first > 1]

    def split(self, axis: dict[int, int], cut: dict[int, int]) -> None:
        """Add a level: rows below the cut go left. A node with one shard passes all its rows to the left."""
        self.axis |= axis
        self.cut |= cut
        lower = {}
        for node, (first, last) in self.shards.items():
            if node in cut:
                middle = first + (last - first) // 2
                lower |= {2 * node: (first, middle), 2 * node + 1: (middle, last)}
            else:
                lower[2 * node] = first, last
        self.shards, self.depth = lower, self.depth + 1

    def place(self, points: DataFrame) -> DataFrame:
        """Add ``node``, the node of the lowest level that each row falls into."""
        if not self.depth:
            return points.withColumn("node", F.lit(1).cast("long"))
        numbers = {name: ",".join(str(known.get(i, rest)) for i in range(1 << self.depth))
                   for name, known, rest in (("axis", self.axis, 0), ("cut", self.cut, (1 << 63) - 1))}
        lists = {name: f"cast(split('{text}', ',') as array<bigint>)" for name, text in numbers.items()}
        at = f"array({', '.join(self.axes)})[int({lists['axis']}[int(node)])]"
        return points.withColumn("node", F.expr(
            f"aggregate(sequence(1, {self.depth}), 1L, (node, _) -> "
            f"2 * node + if({at} < {lists['cut']}[int(node)], 0L, 1L))"))


def text_place(value: Column) -> Column:
    """A place from 0 to 1 for a text value, such as a source or a language."""
    return F.crc32(F.coalesce(value.cast("string"), F.lit(""))) / (1 << 32)


def size_place(size: Column) -> Column:
    """A place from 0 to 1 for a number of bytes, by its logarithm."""
    return F.log2(size + 1) / 64


def _cuts(points: DataFrame, tree: Tree, axis: dict[int, int], goal: float) -> dict[int, int]:
    """By node: the position in its axis below which its left shards have their share of the node's bytes."""
    at = F.get(F.array(*tree.axes), _by_node(axis, 0).cast("int"))
    points = points.select("node", "size", at.alias("at"))
    ends = points.groupBy("node").agg(F.min("at"), F.max("at"), F.sum("size")).collect()
    # By node: the positions between which the cut lies, and the bytes that are wanted from there on.
    search = {}
    for node, low, high, size in ends:
        if node in axis:
            first, last = tree.shards[node]
            search[node] = low, high, size * ((last - first) // 2) / (last - first)
    cuts = dict.fromkeys(axis, 0)
    while search:
        bars = max(MIN_BARS, BARS // len(search))
        low = _by_node({node: s[0] for node, s in search.items()}, 1)
        high = _by_node({node: s[1] for node, s in search.items()}, 0)
        found = defaultdict(list)
        for row in (points.select("*", low.alias("low"), high.alias("high")).where("at between low and high")
                    .groupBy("node", F.expr(f"(at - low) div ((high - low) div {bars} + 1)").alias("bar"))
                    .agg(F.sum("size").alias("size"), F.min("at").alias("low"), F.max("at").alias("high"))
                    .collect()):
            found[row["node"]].append(row)
        wanted, search = search, {}
        for node, (_, top, want) in wanted.items():
            cuts[node] = top + 1
            for bar in sorted(found[node], key=lambda row: row["bar"]):
                if want >= bar["size"]:
                    want -= bar["size"]
                    continue
                if bar["size"] <= TOLERANCE * goal or bar["low"] == bar["high"]:
                    cuts[node] = bar["low"] if 2 * want < bar["size"] else bar["high"] + 1
                else:
                    search[node] = bar["low"], bar["high"], want
                break
    return cuts


def grow(points: DataFrame, axes: Sequence[str], shards: int) -> Tree:
    """The tree with the given number of shards over points with long ``axes`` and a ``size``."""
    tree = Tree(axes, shards)
    goal = (points.agg(F.sum("size")).first()[0] or 0) / shards
    while nodes := tree.open_nodes():
        placed = tree.place(points)
        widths = {row[0]: row[1:] for row in placed.groupBy("node").agg(*(F.max(a) - F.min(a) for a in axes)).collect()}
        widest = {node: max(range(len(axes)), key=lambda i: widths[node][i]) if node in widths else 0 for node in nodes}
        tree.split(widest, _cuts(placed, tree, widest, goal))
    return tree


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Assign every document to a shard of near-equal bytes.

    Columns: doc_id, size (UTF-8 bytes of the text, none if null, plus 16),
    text_crc32, law ("bytes"), shard (from 0), slot (gapless from 0 within the
    shard), grown_shard (null: the tree is built for one number of shards).
    Without ``shards``, there are as many as it takes for ``target_bytes``
    each. Dimensions are source, language and size; missing values count as
    empty. Repeated rows are rows of their own and may part.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")))
    base = docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), "source", "lang",
                       F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("row"))
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32", "row"), F.lit(TIE_STEPS))
    axes = {"by_source": text_place(F.col("source")), "by_lang": text_place(F.col("lang")),
            "by_size": size_place(F.col("size"))}
    path = run_dir(spark, "shards")
    (base.select("doc_id", "size", "text_crc32", "piece",
                 *((F.floor(place * VALUE_STEPS) * TIE_STEPS + tie).alias(name) for name, place in axes.items()))
     .write.parquet(path))
    points = spark.read.parquet(path)
    if shards is None:
        shards = max(1, -(-(points.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    tree = grow(points, list(axes), shards)
    first = _by_node({node: shard for node, (shard, _) in tree.shards.items()}, 0)
    placed = tree.place(points).select("doc_id", "size", "text_crc32", "piece", first.cast("int").alias("shard"))
    # Rows are numbered within each piece of the input, after those of the pieces before it.
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
              .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("nth", within).join(starts, ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("nth") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
