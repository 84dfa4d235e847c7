"""Token counts of whole texts from a transducer compiled out of a tokenizer's vocabulary.

The transducer reads characters, and its transitions are annotated with the change in the number
of tokens. No piece of the vocabulary goes on past the end of a word, so after every word
the transducer is back in its start state, and the changes along a word sum up to one number. Words
that recur are remembered with it.

Texts are read in chunks that may be cut anywhere. What a chunk does to the
machine is a small map: the open text at its head, the tokens emitted by its
closed words, and the open text at its tail. These maps compose, and the order of
composing is free, so that the chunks of a long text are joined in a scan.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe_machine import Machine
from tessera.llm.rows import measure_texts

CHUNK_CHARS = 1 << 16
#: Words that a worker keeps; after that it starts anew.
REMEMBERED = 600_000
#: The tokenizer's sign for a space.
SPACE = "▁"
#: A word with the spaces before it, or spaces at the end.
WORD = re.compile(" *[^ ]+| +")


def compile_model(model: bytes) -> Machine:
    """The machine of a byte-pair model whose pieces stay within words. Characters without a piece are tokens for each byte."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(tokenizer.get_piece_size())
    scores = {tokenizer.id_to_piece(i): tokenizer.get_score(i) for i in ids
              if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError("a piece of this model goes past the end of a word")
    if not any(map(tokenizer.is_byte, ids)) or any(score % 1 for score in scores.values()):
        raise ValueError("only byte-pair models with a token for every byte can be compiled")
    return Machine(scores, lambda char: len(char.encode("utf-8", "replace")))


class Transitions(dict):
    """Word without the space before it -> tokens emitted; summed up when a word is first met."""

    def __init__(self, model: bytes):
        super().__init__()
        self.machine = compile_model(model)

    def __missing__(self, word: str) -> int:
        count = self.machine.count((" " + word).replace(" ", SPACE))
        if len(word) < 100:
            self[word] = count
        return count


class ChunkMap(NamedTuple):
    """What a chunk does: open text first, tokens of closed words, open text last (None: no word ends inside)."""

    head: str
    count: int
    tail: str | None


class CountTransducer:
    """Counts tokens by transitions, never by tokenizing a whole text."""

    def __init__(self, model: bytes):
        self.emitted = Transitions(model)

    def words(self, text: str) -> int:
        """Tokens of text that starts with a space or is empty, up to the end of its last word."""
        if "  " not in text and text[-1:] != " ":
            return sum(map(self.emitted.__getitem__, text.split(" ")[1:]))
        return sum(self.emitted[word[1:]] for word in WORD.findall(text))

    def map_of(self, chunk: str) -> ChunkMap:
        """Cut off the open ends at the first and last space that follows a word."""
        first = re.search("[^ ] ", chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        start = first.end() - 1
        last = len(chunk.rstrip(" ")) if chunk[-1] == " " else len(chunk[:chunk.rindex(" ")].rstrip(" "))
        return ChunkMap(chunk[:start], self.words(chunk[start:last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other; an associative operation."""
        if a.tail is None:
            # The cut itself may part two words; the open text then simply holds both.
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.words(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text, without added ones."""
        if not text:
            return 0
        if len(self.emitted) > REMEMBERED:
            self.emitted.clear()
        text = text.replace(SPACE, " ")
        maps = [self.map_of(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2:]
        head, count, tail = maps[0]
        return self.words(" " + head) + count + self.words(tail or "")


@lru_cache(maxsize=1)
def transducer_of(model: bytes) -> CountTransducer:
    """One transducer per worker process for the content of a model file."""
    return CountTransducer(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; ``folder`` is TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every document.

    A null or empty text has no bytes and no tokens. Repeated rows are counted
    one by one. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a file of under 1 MB, whatever the corpus

    def measure(texts: list[str]):
        count = transducer_of(shared.value).count
        return ((len(text.encode("utf-8", "replace")), count(text)) for text in texts)

    return (measure_texts(docs, measure, "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
