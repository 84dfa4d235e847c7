"""Byte-level BPE encoding and decoding of whole texts.

The merges of one piece of text run over a segment tree. Its leaves are the
byte positions; a leaf holds the rank of the pair that starts there, and every
inner node the smallest one below it, the leftmost first. The root therefore
names the next merge, and a merge changes the leaves of its live neighbours
only, so that a piece of n bytes takes on the order of n log n steps. The trees
of many pieces are worked on side by side as one array.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_batches, measure_texts, slices

#: Split pattern that belongs to the public vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Short words whose ids a worker remembers between batches.
REMEMBERED = 150_000
#: A space with white space on both sides; elsewhere the pattern always parts words before a space.
INNER_SPACE = re.compile(r"\s \s")
NONE = 1 << 62
#: Longer words, and texts that can't be parted into words, are not remembered.
LONG_WORD = 100
#: Bytes of text whose segment trees are worked on together.
BLOCK_BYTES = 1 << 16


class Codec:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}  # packed 32-bit ids by word, kept between batches
        self.nothing = max(ranks.values()) + 1  # id of the place after the last part
        token_of = {i: b for b, i in ranks.items()}
        self.tokens = pa.array([token_of.get(i) for i in range(self.nothing)], pa.binary())
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = {ranks[token[:i]] * self.nothing + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        keys = np.array([*pairs, NONE])
        order = keys.argsort()
        self.pair_keys, self.pair_ranks = keys[order], np.array([*pairs.values(), 0])[order]

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values of the pairs (left, right) that start at the positions ``at``.

        A value is rank * width + position: the minimum is the leftmost pair of lowest rank.
        """
        keys = left * self.nothing + right
        found = np.searchsorted(self.pair_keys, keys)
        fits = (self.pair_keys[found] == keys) & (left < self.nothing) & (right < self.nothing)
        return np.where(fits, self.pair_ranks[found] * width + at, NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The packed ids of pieces of at most ``width`` bytes, a power of two; one segment tree for each."""
        rows, slots = len(pieces), width + 1
        sizes = np.fromiter(map(len, pieces), np.int64, rows)
        raw = np.frombuffer(b"".join(piece.ljust(slots, b"\0") for piece in pieces), np.uint8)
        at = np.tile(np.arange(slots), rows)
        starts = at < np.repeat(sizes, slots)
        ids = np.where(starts, self.single[raw], self.nothing)
        end, before = at + 1, at - 1
        tree = np.full((rows, 2 * width), NONE)
        grid = ids.reshape(rows, slots)
        tree[:, width:] = self._leaves(grid[:, :-1], grid[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        tree = tree.ravel()
        live = np.arange(rows)
        while len(live := live[(root := tree[live * 2 * width + 1]) != NONE]):
            row, top = live * slots, live * 2 * width
            rank, here = np.divmod(root[root != NONE], width)
            gone = end[row + here]
            after = end[row + gone]
            left = before[row + here]
            first = left < 0
            ids[row + here], end[row + here], starts[row + gone], before[row + after] = rank, after, False, here
            # Point updates at the merged part, the part it took in and the part before it (node 0 is unused).
            nodes = np.concatenate([width + here, width + gone, np.where(first, 0, width + left)])
            low = np.concatenate([self._leaves(rank, ids[row + after], here, width), np.full(len(live), NONE),
                                  self._leaves(np.where(first, self.nothing, ids[row + left]), rank, left, width)])
            top = np.tile(top, 3)
            tree[top + nodes] = low
            for _ in range(width.bit_length() - 1):
                low = np.minimum(tree[top + nodes], tree[top + (nodes ^ 1)])
                nodes >>= 1
                tree[top + nodes] = low
        flat, stops = ids[starts].astype("<i4").tobytes(), 4 * starts.reshape(rows, slots).sum(axis=1).cumsum()
        return [flat[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def _learn(self, new: list[str]) -> None:
        """Add words to the remembered ones: a piece that the vocabulary has whole is one id, others are merged."""
        parted = list(map(self.split, new))
        found, todo = {}, defaultdict(list)
        for piece in set(chain.from_iterable(parted)):
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                found[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                todo[1 << (len(raw) - 1).bit_length()].append(piece)
        for width, group in todo.items():
            step = max(1, BLOCK_BYTES // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                found.update(zip(part, self._merge([x.encode("utf-8", "replace") for x in part], width)))
        self.words.update(zip(new, (b"".join(map(found.__getitem__, pieces)) for pieces in parted)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text; no special tokens."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        whole = [INNER_SPACE.search(text) is not None for text in texts]
        parted = pc.split_pattern(pa.array(["" if odd else text for odd, text in zip(whole, texts)], pa.string()), " ")
        coded = parted.values.dictionary_encode()
        # Every word but a text's first one takes the space before it along.
        first = np.zeros(len(coded), np.int64)
        first[parted.offsets.to_numpy()[:-1]] = 1
        codes = 2 * coded.indices.to_numpy() + first
        names = coded.dictionary.to_pylist()
        place = np.zeros(2 * len(names) + len(texts), np.int64)
        used = np.flatnonzero(np.bincount(codes, minlength=1))
        needed = [names[i >> 1] if i & 1 else " " + names[i >> 1] for i in used.tolist()]
        place[used] = np.arange(len(used))
        codes = place[codes]
        for i in np.flatnonzero(whole).tolist():
            codes[parted.offsets[i].as_py()] = len(needed)
            needed.append(texts[i])
        self._learn([*{word for word in needed if word not in self.words}])
        packed = list(map(self.words.__getitem__, needed))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table = np.frombuffer(b"".join(packed), "<i4")
        counts = sizes[codes]
        stops = counts.cumsum()
        shift = (sizes.cumsum() - sizes)[codes] - (stops - counts)
        ids = table[np.repeat(shift, counts) + np.arange(counts.sum())]
        for word in needed:
            if len(word) > LONG_WORD:
                self.words.pop(word, None)
        return pa.ListArray.from_arrays(np.r_[0, stops][parted.offsets.to_numpy()].astype(np.int32), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        tokens = self.tokens.take(ids.values)
        _, offsets, data = tokens.buffers()
        at = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Byte strings and ranks from a file with one base64 string and one number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def codec_of(data: bytes) -> Codec:
    """One codec per worker process for the vocabulary file's content."""
    return Codec(parse_ranks(data))


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The content of a vocabulary file; ``path`` is its folder, TOKENIZER_DIR by default."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text, as an array.

    A null or empty text has no ids. Repeated rows are encoded one by one. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of about 1 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids = codec_of(shared.value).encode(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def token_digest(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode every text, decode the ids again, and return both digests per document.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by
    commas), decoded_sha256 (of the decoded bytes). A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(texts: list[str]) -> Iterator[tuple]:
        codec = codec_of(shared.value)
        ids = codec.encode(texts)
        decimals = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
        for n, line, raw in zip(ids.value_lengths().to_pylist(), decimals, codec.decode(ids)):
            yield n, hashlib.sha256(line.as_buffer()).hexdigest(), hashlib.sha256(raw).hexdigest()

    return measure_texts(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
