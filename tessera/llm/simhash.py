"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and documents are linked if at most four of them
differ. Two such fingerprints agree on at least one of five blocks of bits. So the
distinct fingerprints are spread by block value, and those that share a block
form a binary trie below it. The trie is joined with itself: pairs of nodes go
down together, their differing bits add up, and a pair is dropped as soon as it
has too many. Links become chains, chains become components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.rows import map_batches, measure_texts
from tessera.session import run_dir

SHINGLE = 4
SEED = 42
MAX_BITS = 4
#: Node pairs that go down a trie together; more wait their turn.
FRONT = 1 << 18
#: Hashes whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of the text's word shingles as an unsigned number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = [n - 1 for n in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    counts = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), COUNTED))
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and bits, the fingerprint as a signed long. A null or empty text has 0."""
    def measure(texts: list[str]) -> Iterable[tuple[int]]:
        return ((value - (1 << 64) if value >> 63 else value,) for value in (fingerprint(t, shingle) for t in texts))

    return measure_texts(docs, measure, "bits long")


def _roots(parent: np.ndarray) -> np.ndarray:
    """Every place's root, by jumping over parents."""
    while not np.array_equal(above := parent[parent], parent):
        parent = above
    return parent


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i] for every i."""
    while True:
        parent = _roots(parent)
        x, y = parent[a], parent[b]
        if np.array_equal(x, y):
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def trie_links(values: np.ndarray, shared: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """By place in ``values``: the first place of its set, where close values are in one set.

    ``values`` are sorted, distinct and unsigned; only values with the same first ``shared``
    bits are compared. A node of the trie is a range of places.
    """
    parent = np.arange(len(values))
    starts = np.flatnonzero(np.r_[True, values[1:] >> np.uint64(64 - shared) != values[:-1] >> np.uint64(64 - shared)])
    stops = np.r_[starts[1:], len(values)]
    many = stops - starts > 1
    #: Blocks of node pairs: the depth, then a row each for first range, second range and differing bits.
    waiting = [(shared, np.stack([starts, stops, starts, stops, 0 * starts])[:, many])]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > FRONT:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, bits = pairs
        # A pair of single values is settled at once; equal nodes with one value have no pair.
        single = (a_end - a == 1) & (b_end - b == 1)
        one, two = a[single], b[single]
        near = np.bitwise_count(values[one] ^ values[two]) <= max_bits
        parent = _unite(parent, one[near], two[near])
        a, a_end, b, b_end, bits = pairs[:, ~single]
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        floor = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
        a_mid, b_mid = (np.searchsorted(values, values[x] & floor | bit) for x in (a, b))
        same = a == b
        down = [np.stack(p) for p in ((a, a_mid, b, b_mid, bits), (a_mid, a_end, b_mid, b_end, bits),
                                      (a, a_mid, b_mid, b_end, bits + 1))]
        down.append(np.stack((a_mid, a_end, b, b_mid, bits + 1))[:, ~same])
        lower = np.concatenate(down, axis=1)
        lower = lower[:, (lower[0] < lower[1]) & (lower[2] < lower[3]) & (lower[4] <= max_bits)]
        lower = lower[:, (lower[0] != lower[2]) | (lower[1] - lower[0] > 1)]
        if lower.shape[1]:
            waiting.append((depth + 1, lower))
    return _roots(parent)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a, b of fingerprints that connect all those within ``max_bits`` of each other.

    ``prints`` has one column of distinct signed longs. The pairs are chains
    through each set that a task finds, so that no fingerprint has more than
    two for each block, however many copies there are.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    name = prints.columns[0]
    # Turned so that the shared block comes first.
    turned = [F.struct(F.lit(i).alias("block"),
                       (F.shiftleft(name, at) if not at else
                        F.shiftleft(name, at).bitwiseOR(F.shiftrightunsigned(name, 64 - at))).alias("value"))
              for i, at in enumerate(edges[:-1])]
    shared = [b - a for a, b in zip(edges, edges[1:])]
    top = F.shiftrightunsigned("value", 64 - min(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["block"].to_numpy(), batch["value"].to_numpy().view(np.uint64)) for batch in batches]
        if not parts:
            return
        block, value = (np.concatenate(x) for x in zip(*parts))
        for i, at in enumerate(edges[:-1]):
            values = np.sort(value[block == i])
            if len(values) < 2:
                continue
            first = trie_links(values, shared[i], max_bits)
            order = np.argsort(first, kind="stable")
            next_ = first[order][1:] == first[order][:-1]
            back = (values >> np.uint64(at) | values << np.uint64(64 - at) if at else values).view(np.int64)[order]
            yield pa.RecordBatch.from_arrays([pa.array(back[:-1][next_]), pa.array(back[1:][next_])], ["a", "b"])

    spread = prints.select(F.explode(F.array(*turned)).alias("x")).select("x.*").repartition("block", top)
    return map_batches(spread, run, "a long, b long")


def copy_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id that is reachable over links, itself included). Texts
    without words have fingerprint zero and are linked like any others. Repeated rows are in
    one group. A null doc_id is never the smallest.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    # Stored before it is joined, so that the join may split a group with very many fingerprints.
    path = run_dir(spark, "groups")
    rooted.groupBy("root").agg(F.min("first").alias("component_id")).write.parquet(path)
    groups = spark.read.parquet(path)
    ids = rooted.select("bits", "root").join(groups, "root").select("bits", "component_id")
    return prints.join(ids, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                           "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id, with all columns.

    Rows without a doc_id stay only if their group has no other. Groups go by text alone: different
    texts all stay, also without a doc_id or with the same one.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "rows")
    # Stored, so that every row keeps its key.
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")).write.parquet(path)
    rows, doc_id = spark.read.parquet(path), F.col("row.doc_id")
    # Ids that are unique and sort like doc_id, nulls last.
    ranked = rows.select(F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "key").alias("doc_id"),
                         F.col("row.text").alias("text"))
    path = run_dir(spark, "kept")
    (copy_groups(ranked, shingle, max_bits).where("doc_id.key = component_id.key").select("doc_id.key")
     .write.parquet(path))
    # The keys grow with the rows, so they are never broadcast.
    return rows.join(spark.read.parquet(path).hint("shuffle_hash"), "key", "left_semi").select("row.*")
