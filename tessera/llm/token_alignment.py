"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Bytes at which tokens of both
end cut it into the smallest groups that either one encodes without the other's help.
Every token points to the farthest token to its right that overlaps it, or to itself if it
is that token. Following pointers leads to the last token of a group; all pointers are
followed at once, each step doubling their reach.

Words recur, so each distinct word of a block is encoded and aligned once.

Tokens that overlap are linked, and how often two ids are linked in the whole corpus tells
which pieces of the two vocabularies stand for each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tessera.llm.rows import map_batches, slices
from tessera.session import run_dir

#: Distinct words that are encoded as one text.
RUN = 1000
#: Distinct words that are aligned at once. What is worked out on the way takes one or two kilobytes a word.
PART = 20_000
#: A text is cut at spaces, but not inside or behind other white space, which a tokenizer may take as one.
CUT = re.compile(r" (?<=\S )(?! *\Z)")


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it is visible, else one from 256 on."""
    visible = [b for b in range(256) if 32 < b < 127 or b > 160 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level tokenizer; texts are encoded behind a space."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        letters, vocabulary = byte_letters(), self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(map(letters.__getitem__, token))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class Pieces:
    """A tokenizer of word pieces, which puts a space before a text by itself."""

    def __init__(self, content: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
        self.bytes = [bytes([int(name[3:5], 16)]) if self.tokenizer.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For tokens of a, then of b, given by their end bytes: the place in b of the last token of their group."""
    size_a = len(ends_a)
    # The farthest overlapping token holds this one's last byte. Of two that end together, b's is the farther.
    right_a, right_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    itself = ends_a[right_b] == ends_b
    pointer = np.concatenate([size_a + right_a, np.where(itself, size_a + np.arange(len(ends_b)), right_b)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer - size_a
        pointer = farther


def linked(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of all tokens that share a byte."""
    starts = np.r_[0, ends_a[:-1]]
    first, last = np.searchsorted(ends_b, starts, "right"), np.searchsorted(ends_b, ends_a)
    many = last - first + 1
    in_a = np.repeat(np.arange(len(ends_a)), many)
    return in_a, np.arange(len(in_a)) + np.repeat(first - np.cumsum(many) + many, many)


class Words(NamedTuple):
    """Aligned words. Of each: tokens of a and b, groups, their text (None if a tokenizer does not give the word back), links.

    The links of all words stand one behind the other, as places in ``pairs`` of ids.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    texts: list[str | None]
    n_links: np.ndarray
    links: np.ndarray
    pairs: np.ndarray


class Aligner:
    """Aligns the distinct words of a block of texts.

    Neither tokenizer has a token that goes on past the space before a word. Groups don't either, so a
    text's groups are those of its words.
    """

    def __init__(self, a, b):
        self.a, self.b = a, b
        self.sizes = [np.array([len(raw) for raw in side.bytes]) for side in (a, b)]
        self.kinds = max(len(a.bytes), len(b.bytes))
        #: Every id as text, followed by each of the three signs that can come after it.
        self.names = [f"{i}{sign}" for sign in ",|;" for i in range(self.kinds)]

    def encode(self, words: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
        """Runs of words with their ids on both sides. A word that is not given back byte by byte has no ids.

        One run after the other, since what a tokenizer returns takes far more memory than the ids.
        """
        found = []
        for start in range(0, len(words), RUN):
            run = words[start:start + RUN]
            text = " ".join(run)
            raw = b" " + text.encode("utf-8", "replace")
            ids = [side.encode([text])[0] for side in (self.a, self.b)]
            if all(b"".join(map(side.bytes.__getitem__, i)) == raw for side, i in zip((self.a, self.b), ids)):
                found.append((run, *(np.array(i, np.int64) for i in ids)))
            elif len(run) == 1:
                found.append((run, np.empty(0, np.int64), np.empty(0, np.int64)))
            else:
                half = len(run) // 2
                found += self.encode(run[:half]) + self.encode(run[half:])
        return found

    def align(self, words: list[str]) -> Words:
        """Align distinct words, in their order."""
        parts = [self.align_part(words[start:start + PART]) for start in range(0, len(words) or 1, PART)]
        n_a, n_b, n_groups, n_links, codes = (np.concatenate(column) for column in list(zip(*parts))[1:])
        pairs, links = np.unique(codes, return_inverse=True)
        texts = [text for part in parts for text in part[0]]
        return Words(n_a, n_b, n_groups, texts, n_links, links.astype(np.int32), np.stack(np.divmod(pairs, self.kinds), 1))

    def align_part(self, words: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts of some of the words, their tokens of a and b, groups and links, then all links, each pair of ids as one number."""
        # White space at the end of a text would join the space of the next word.
        last = [word for word in words if word[-1:].isspace()]
        runs = self.encode([word for word in words if not word[-1:].isspace()])
        for word in last:
            runs += self.encode([word])
        order = {word: i for i, word in enumerate(word for run, *_ in runs for word in run)}
        ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *(run[side] for run in runs)]) for side in (1, 2))
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        sizes = [1 + len(word.encode("utf-8", "replace")) if len(ids) else 0 for run, ids, _ in runs for word in run]
        stops = np.cumsum(sizes, dtype=np.int64)
        cut_a, cut_b = (np.searchsorted(ends, stops, "right") for ends in (ends_a, ends_b))
        if any((np.r_[0, ends][cut] != stops).any() for ends, cut in ((ends_a, cut_a), (ends_b, cut_b))):
            raise ValueError("a token of these vocabularies goes past the end of a word")
        group = last_of_group(ends_a, ends_b)
        group_a, group_b = group[:len(ids_a)], group[len(ids_a):]
        sign_a = np.append(group_a[1:] != group_a[:-1], True)[:len(ids_a)] * 1
        sign_b = (group_b == np.arange(len(ids_b))) * 2
        names = np.concatenate([ids_a + self.kinds * sign_a, ids_b + self.kinds * sign_b])
        names = names[np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")].tolist()
        in_a, in_b = linked(ends_a, ends_b)
        codes = ids_a[in_a] * self.kinds + ids_b[in_b]

        place = [order[word] for word in words]
        cuts = np.r_[0, cut_a + cut_b].tolist()
        texts = ["".join(map(self.names.__getitem__, names[start:stop]))[:-1] or None for start, stop in zip(cuts, cuts[1:])]
        link_cuts = np.r_[0, np.searchsorted(in_a, cut_a)]
        counts = [np.diff(cut)[place] for cut in (np.r_[0, cut_a], np.r_[0, cut_b], np.cumsum(np.r_[0, sign_b == 2])[np.r_[0, cut_b]], link_cuts)]
        starts = link_cuts[place]
        at = np.arange(counts[3].sum()) + np.repeat(starts - np.cumsum(counts[3]) + counts[3], counts[3])
        return [texts[i] for i in place], *counts, codes[at]


@lru_cache(maxsize=1)
def aligner_of(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner per worker process for the contents of two tokenizer files."""
    return Aligner(ByteLevel(byte_level), Pieces(pieces))


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """The contents of both tokenizer files; ``folder`` is TOKENIZER_DIR by default."""
    found = []
    for name in (byte_level, pieces):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found[0], found[1]


def align_block(aligner: Aligner, part: pa.RecordBatch, block: int, kinds: pa.Schema) -> pa.RecordBatch:
    """The rows of ``align_documents`` for one block of documents. Nothing but them stays in memory."""
    places: dict[str, int] = {}
    texts = [[places.setdefault(word, len(places)) for word in CUT.split(text)] if text else []
             for text in part["text"].to_pylist()]
    found = aligner.align(list(places))
    lost = {i for i, text in enumerate(found.texts) if text is None}
    if lost:
        texts = [[] if lost.intersection(text) else text for text in texts]
    flat, cuts = np.fromiter((i for text in texts for i in text), np.int32), np.cumsum([0, *map(len, texts)])
    sums = [pa.array(sums_between(column[flat], cuts)) for column in (found.n_a, found.n_b, found.n_groups, found.n_links)]
    groups = pa.array([";".join(map(found.texts.__getitem__, text)) for text in texts], pa.string())
    times = np.repeat(np.bincount(flat, minlength=len(places)), found.n_links)
    counts = np.bincount(found.links, times, len(found.pairs)).astype(np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(c) for c in (*found.pairs.T, counts)], ["a", "b", "n"])
    word_links = in_first_row([pairs, pa.array(found.n_links), pa.array(found.links)], len(texts), kinds.types[-1])
    words = pa.ListArray.from_arrays(cuts.astype(np.int32), flat).cast(kinds.field("words").type)
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], *sums, groups, words, pa.array([block] * len(texts), pa.int64()), word_links], schema=kinds)


def align_documents(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """The token groups of every document, with what it takes to count its links.

    Columns: doc_id; n_a, n_b, n_groups, n_links; ``groups``, such as ``a1,a2|b1;a3|b2,b3``; ``block``, the
    texts that were aligned together; ``words``, places in the block's list of words. The first row of a
    block has its linked pairs of ids (a, b, n: how often), and n_links and links (places in ``pairs``)
    of its words. A text that is null or empty, or that a tokenizer does not give back byte by
    byte, has no tokens. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two files of 2 MB, whatever the corpus
    table = "struct<pairs:array<struct<a:int,b:int,n:long>>,n_links:array<int>,links:array<int>>"
    out = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                             f"n_links long, groups string, words array<int>, block long, word_links {table}")
    kinds = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text"):
            if part.num_rows:
                yield align_block(aligner, part, block, kinds)
                block += 1

    return map_batches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), run, out)


def in_first_row(lists: list[pa.Array], rows: int, kind: pa.StructType) -> pa.StructArray:
    """A column whose first row holds the lists as its fields; all others are null."""
    fields = list(kind)
    columns = [pa.ListArray.from_arrays(np.r_[0, np.full(rows, len(values))].astype(np.int32), values).cast(field.type)
               for values, field in zip(lists, fields)]
    return pa.StructArray.from_arrays(columns, fields=fields, mask=pa.array(np.arange(rows) > 0))


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the values from each cut to the next."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][cuts])


def _count_links(key: tuple, docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """n_best and count_sum of the documents of one block."""
    table = docs["word_links"].combine_chunks().drop_null()
    links, n_links = (table.field(name).flatten().to_numpy() for name in ("links", "n_links"))
    link_cuts = np.r_[0, np.cumsum(n_links, dtype=np.int64)]
    words = docs["words"].combine_chunks()
    flat, cuts = words.flatten().to_numpy(), np.r_[0, np.cumsum(words.value_lengths().to_numpy())]
    at, sums = pairs["at"].to_numpy(), []
    for name in ("best", "count"):
        known = np.zeros(len(table.field("pairs").flatten()), np.int64)
        known[at] = pairs[name].to_numpy()
        sums.append(sums_between(sums_between(known[links], link_cuts)[flat], cuts))
    return (docs.drop_columns(["words", "block", "word_links"]).append_column("n_best", pa.array(sums[0]))
            .append_column("count_sum", pa.array(sums[1])))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How common the links of every document are in the whole corpus.

    Takes the stored result of ``align_documents`` and keeps its counts and digests. Adds n_best, the links whose
    pair of ids is the most common one of its id on the b side (ties included), and count_sum, the
    pairs' counts summed over the links. Blocks are small, and a pair stands once in each.
    """
    pairs = (aligned.where(F.col("word_links").isNotNull()).select("block", F.posexplode("word_links.pairs").alias("at", "pair"))
             .select(F.col("block").alias("of"), "at", "pair.*"))
    totals = pairs.where("n > 0").groupBy("a", "b").agg(F.sum("n").alias("count"))
    # At most one row per id of the other vocabulary meets in a window.
    totals = totals.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("long"))
    known = pairs.join(totals, ["a", "b"]).select("of", "at", "count", "best")
    out = StructType([field for field in aligned.schema if field.name not in ("words", "block", "word_links")])
    return (aligned.groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(_count_links, out.add("n_best", "long").add("count_sum", "long")))


def alignment_report(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, groups_sha256 ('' without tokens), n_links, n_best, count_sum."""
    spark = docs.sparkSession
    path = run_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    # Stored, since pairs are counted over the corpus before any document can be scored.
    aligned = align_documents(docs, tokenizers)
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "words", "block", "word_links").write.parquet(path)
    return link_counts(spark.read.parquet(path))
