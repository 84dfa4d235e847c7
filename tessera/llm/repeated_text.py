"""Removing text that stands anywhere else too, byte by byte.

A byte goes if a string of 400 bytes covers it that also starts at another place, in
the same document or in any other. A suffix array over the whole corpus would
need a sort of every byte, so the strings are first brought together:

1. Every string of 400 bytes has an anchor, its 128-byte piece with the lowest hash.
   Equal strings have equal anchors at equal places, so only anchors that occur
   twice matter. A run of strings that share an anchor is handled as one stretch.
2. Stretches that are equal as a whole are repeats as a whole.
3. Different stretches around the same anchor, at the edges of copies, meet in one
   task. Their enhanced suffix array gives the maximal repeats with all occurrences.
4. Where too many stretches differ around one anchor for one task, their strings are
   counted one by one over the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_batches, slices
from tessera.llm.suffix_repeats import maximal_repeats
from tessera.session import run_dir

LEAST = 400
ANCHOR = 128
#: Starts of strings that are worked on at a time within a document.
BLOCK = 1 << 19
#: From this many bytes on, the next anchor gets a suffix array of its own: small ones are sorted in the
#: processor's cache. The stretches of one anchor always share an array, up to so many different ones.
ARRAY_BYTES = 1 << 15
CROWD = 1500

#: A random number for each byte value, and an odd base, for hashes of pieces.
CODES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.r_[1, np.full(BLOCK + LEAST, BASE, np.uint64)].astype(np.uint64))
INVERSE = np.cumprod(np.r_[1, np.full(BLOCK + LEAST, pow(BASE, -1, 1 << 64), np.uint64)].astype(np.uint64))


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every piece of ``size`` bytes."""
    sums = np.r_[np.uint64(0), np.cumsum(CODES[data] * POWERS[:len(data)])]
    hashes = (sums[size:] - sums[:-size]) * INVERSE[:len(data) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def stretches(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 400-byte strings with the same anchor: first start, last start and hash of the anchor."""
    data, width = np.frombuffer(raw, np.uint8), LEAST - ANCHOR + 1
    for at in range(0, len(data) - LEAST + 1, BLOCK):
        part = data[at:at + BLOCK + LEAST - 1]
        hashes = piece_hashes(part, ANCHOR)
        # The hash in the high bits, the place in the low ones: the leftmost of the lowest wins.
        keys = (hashes >> np.uint64(20) << np.uint64(20)) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.r_[keys, np.full(-len(keys) % width, ~np.uint64(0))].reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - LEAST + 1
        place = (np.minimum(back[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], starts] - 1
        yield first + at, last + at, hashes[place[first]]


def _find_stretches(docs: DataFrame) -> DataFrame:
    """id_a, id_b (128 bits that stand for doc_id and text), first, last, anchor and whole, a hash of the stretch."""
    names = ["id_a", "id_b", "first", "last", "anchor", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = []
            for a, b, text in zip(*(part[c].to_pylist() for c in ("id_a", "id_b", "text"))):
                raw = text.encode("utf-8", "replace")
                for first, last, anchor in stretches(raw):
                    whole = np.array([xxhash.xxh3_64_intdigest(raw[i:j + LEAST])
                                      for i, j in zip(first.tolist(), last.tolist())], np.uint64)
                    found.append((np.full(len(first), a), np.full(len(first), b), first, last,
                                  anchor.view(np.int64), whole.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return map_batches(docs.where(F.octet_length("text") >= LEAST).select("id_a", "id_b", "text"), run,
                       ", ".join(f"{name} long" for name in names))


def _array_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among stretches, which come sorted by anchor; those of one anchor stay together."""
    names = ["id_a", "id_b", "start", "stop"]

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(row[4]) for row in rows])
        starts = np.r_[0, np.cumsum(sizes + 1)]
        # Every stretch ends in a code of its own, so that no repeat crosses it.
        codes = np.zeros(starts[-1], np.int64)
        for i, (row, at) in enumerate(zip(rows, starts.tolist())):
            codes[at:at + len(row[4])] = np.frombuffer(row[4], np.uint8)
            codes[at + len(row[4])] = 256 + i
        reach = np.zeros(len(codes), np.int64)
        for length, places in maximal_repeats(codes, LEAST):
            reach[places] = np.maximum(reach[places], length)
        found = np.flatnonzero(reach)
        row = np.searchsorted(starts, found, side="right") - 1
        start = found - starts[row] + np.array([r[3] for r in rows])[row]
        ids = (np.array([r[i] for r in rows], np.int64)[row] for i in (1, 2))
        return pa.RecordBatch.from_arrays([*map(pa.array, (*ids, start, start + reach[found]))], names)

    rows, size, anchor = [], 0, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "id_a", "id_b", "first", "bytes"))):
            if size >= ARRAY_BYTES and row[0] != anchor:
                yield repeats(rows)
                rows, size = [], 0
            anchor = row[0]
            rows.append(row)
            size += len(row[4])
    if rows:
        yield repeats(rows)


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 400-byte string of every stretch, by hash."""
    for part in slices(batches, "bytes"):
        for a, b, first, raw in zip(*(part[c].to_pylist() for c in ("id_a", "id_b", "first", "bytes"))):
            hashes = [xxhash.xxh3_128_digest(raw[i:i + LEAST]) for i in range(len(raw) - LEAST + 1)]
            n = len(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, a)), pa.array(np.full(n, b)), pa.array(np.arange(n) + first),
                 pa.array(hashes, pa.binary())], ["id_a", "id_b", "start", "string"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """id_a, id_b, start, stop: byte ranges of the texts that consist of repeated strings; they may overlap.

    ``docs`` has id_a, id_b and text. All of a text's repeated bytes are in some range.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    runs = stored(_find_stretches(docs), "stretches")
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
               .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    # Stored before they are joined, so that the join may split an anchor with very many places.
    repeated = stored(runs.join(stored(anchors, "anchors"), "anchor"), "repeated")
    # Around mixed anchors, each different stretch is looked at once; any of its places stands for it.
    kinds = stored(repeated.where("mixed").groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id_a", "id_b", "first", "last")).alias("one")), "kinds")
    crowds = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
                    .select("anchor", F.lit(True).alias("crowded")), "crowds")
    copies = kinds.where("n > 1").select("anchor", "whole")
    alike = repeated.where("not mixed").unionByName(
        repeated.where("mixed").join(copies, ["anchor", "whole"], "left_semi").select(repeated.columns))
    edges = (kinds.join(crowds, "anchor", "left").select("anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"), "one.*")
             .join(docs.select("id_a", "id_b", "text"), ["id_a", "id_b"])
             .select("anchor", "crowded", "id_a", "id_b", "first",
                     F.substring(F.col("text").cast("binary"), F.col("first") + 1,
                                 F.col("last") - F.col("first") + LEAST).alias("bytes")))
    edges = stored(edges, "edges")
    arrays = map_batches(edges.where("not crowded").repartition("anchor").sortWithinPartitions("anchor"),
                         _array_repeats, "id_a long, id_b long, start long, stop long")
    strings = map_batches(edges.where("crowded"), _string_hashes, "id_a long, id_b long, start long, string binary")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(twice, "string", "left_semi")
    return (alike.select("id_a", "id_b", F.col("first").alias("start"), (F.col("last") + LEAST).alias("stop"))
            .unionByName(arrays)
            .unionByName(counted.select("id_a", "id_b", "start", (F.col("start") + LEAST).alias("stop"))))


def cut_bytes(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left without the spans, the number of bytes gone and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not gaps:
            kept.append(raw[at:start])
            gaps += 1
        at = max(at, stop)
    left = b"".join([*kept, raw[at:]])
    return left, len(raw) - len(left), gaps


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated text.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept
    (the remaining bytes, which may end inside a character). A null text has no
    bytes. Rows that repeat a long text remove each other's text entirely.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("id_a"), F.xxhash64("text").alias("id_b"),
                       F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(rows).groupBy("id_a", "id_b").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            made = []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                raw = text.encode("utf-8", "replace")
                made.append((len(raw), *cut_bytes(raw, [(s["start"], s["stop"]) for s in spans or ()])))
            size, kept, gone, gaps = zip(*made) if made else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, pa.int64()) for c in (size, gone, gaps)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows.join(spans, ["id_a", "id_b"], "left").select("doc_id", "text", "spans"), run,
                       f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
