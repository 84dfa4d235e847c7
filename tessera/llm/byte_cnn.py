"""A quality score for documents from a convolutional network over bytes.

A document is read in overlapping chunks that cover all of it. Each byte becomes a small
vector, learned filters slide over every chunk, and each filter keeps its
strongest answer per chunk. The mean and the maximum of these answers over all chunks
give one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import measure_texts

CHUNK, STEP = 512, 480
#: Bytes that a filter sees, numbers per byte, and filters.
WIDTH, DEPTH, FILTERS = 8, 6, 32
#: Chunks worked on at a time.
BLOCK = 64
#: Stands for places after the end of a short text.
PADDING = 256

#: Most labelled documents of each class that a model is fitted on.
SAMPLE = 600
#: Updates from BATCH documents each, and their size. Every time a document takes part, up to DRAWN of its chunks are drawn anew.
UPDATES, BATCH, RATE, DRAWN = 300, 48, 0.01, 6


def chunks_of(raw: bytes, draw: Callable[[int], np.ndarray] | None = None) -> np.ndarray:
    """Overlapping chunks that cover the whole text; the last one ends where the text does.

    ``draw`` may choose some of them by their number.
    """
    data = np.frombuffer(raw, np.uint8).astype(np.int16)
    if len(data) <= CHUNK:
        return np.r_[data, np.full(CHUNK - len(data), PADDING, np.int16)][None]
    starts = np.r_[np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK]
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts if draw is None else starts[draw(len(starts))]]


class ByteNetwork:
    """Byte vectors, filters and the weights that combine their answers."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        scale = (WIDTH * DEPTH) ** -0.5
        self.weights = {"bytes": rng.normal(size=(PADDING + 1, DEPTH)), "filters": rng.normal(size=(WIDTH * DEPTH, FILTERS)) * scale,
                        "floor": np.zeros(FILTERS), "out": np.zeros(2 * FILTERS), "bias": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """For every place of every chunk, the vectors of the bytes that a filter sees there."""
        vectors = self.weights["bytes"][chunks].reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DEPTH, axis=1)[:, ::DEPTH]

    def answers(self, chunks: np.ndarray, places: bool = False) -> np.ndarray:
        """Each filter's strongest answer per chunk, or the place where it is."""
        found = []
        for i in range(0, len(chunks), BLOCK):
            windows = self._windows(chunks[i:i + BLOCK])
            all_ = (np.ascontiguousarray(windows).reshape(-1, WIDTH * DEPTH) @ self.weights["filters"]).reshape(*windows.shape[:2], -1)
            found.append(all_.argmax(axis=1) if places else all_.max(axis=1))
        return np.concatenate(found)

    def _combine(self, answers: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        positive = np.maximum(answers + self.weights["floor"], 0)
        return np.concatenate([np.add.reduceat(positive, starts) / counts[:, None], np.maximum.reduceat(positive, starts)], axis=1)

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """The probability of a good text for each."""
        chunks = [chunks_of(text.encode("utf-8", "replace")) for text in texts]
        if not chunks:
            return np.zeros(0)
        counts = np.array([len(c) for c in chunks])
        features = self._combine(self.answers(np.concatenate(chunks)), np.r_[0, counts.cumsum()[:-1]], counts)
        return 1 / (1 + np.exp(-(features @ self.weights["out"] + self.weights["bias"]).astype(float)))

    def _gradients(self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
        w, starts = self.weights, np.r_[0, counts.cumsum()[:-1]]
        at = self.answers(chunks, places=True)
        # Only the bytes under each strongest answer take part, and so only they are looked at again.
        seen = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        windows = w["bytes"][seen].reshape(len(chunks), FILTERS, -1)
        raw = np.einsum("cfx,xf->cf", windows, w["filters"]) + w["floor"]
        positive = np.maximum(raw, 0)
        top = np.maximum.reduceat(positive, starts)
        features = np.concatenate([np.add.reduceat(positive, starts) / counts[:, None], top], axis=1)
        miss = (1 / (1 + np.exp(-(features @ w["out"] + w["bias"]))) - labels) * importance / len(labels)
        back, doc = miss[:, None] * w["out"], np.repeat(np.arange(len(counts)), counts)
        down = (back[doc, :FILTERS] / counts[doc, None] + back[doc, FILTERS:] * (positive == top[doc])) * (raw > 0)
        parts = (down[:, :, None] * w["filters"].T).reshape(-1, DEPTH)
        vectors = np.stack([np.bincount(seen.ravel(), part, PADDING + 1) for part in parts.T], axis=1)
        return {"bytes": vectors, "filters": np.einsum("cfx,cf->xf", windows, down), "floor": down.sum(axis=0),
                "out": features.T @ miss, "bias": miss.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: list[int], share: float, seed: int = 1) -> "ByteNetwork":
        """Learn from labelled texts, each of them whole in the course of the updates.

        Both classes weigh the same; then ``share`` of good texts sets the level.
        """
        rng, labels = np.random.default_rng(seed), np.array(labels, np.float32)
        if len(set(labels.tolist())) < 2:
            return self
        raws = [text.encode("utf-8", "replace") for text in texts]
        importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        mean, spread = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for step in range(1, UPDATES + 1):
            batch = rng.choice(len(labels), min(BATCH, len(labels)), replace=False)
            chunks = [chunks_of(raws[i], lambda n: rng.permutation(n)[:DRAWN]) for i in batch]
            found = self._gradients(np.concatenate(chunks), np.array([len(c) for c in chunks]), labels[batch], importance[batch])
            for name, g in found.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g * g
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[name] = (self.weights[name] * (1 - 1e-4) - RATE * change).astype(np.float32)
        self.weights["bias"] += np.float32(np.log(share / (1 - share)))
        return self


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, is never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit a network on documents that are labelled and not held out.

    Of each class at most SAMPLE documents are read, those with the lowest hash
    of their id; the share of good ones comes from all such labels.
    Without labels of both classes the score is the same for every text.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"]))
    counts = dict(map(tuple, known.groupBy("quality").count().collect()))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    sample = (known.where("quality = 0").orderBy(*order).limit(SAMPLE)
              .unionByName(known.where("quality = 1").orderBy(*order).limit(SAMPLE)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")), "quality").collect())
    rows.sort(key=lambda row: tuple(map(str, row)))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return ByteNetwork().fit([row[1] for row in rows], [row[2] for row in rows], share)


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (probability of a good text) and predicted (1 from ``keep_from`` on) per document.

    Only the text decides a score. A null text is scored as the empty one, and
    repeated rows get equal scores. One pass after training, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels))  # some ten kilobytes
    scored = measure_texts(docs, lambda texts: zip(shared.value.scores(texts).tolist()), "score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))
