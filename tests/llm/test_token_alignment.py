"""Token alignment against a plain walk over all pairs of tokens."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import token_alignment

PARTS = [" ", "  ", "\n", "a", "é", "'s", "1", "中", "!", "the", "ing", "😀", "▁", "<s>", "</s>", "<|endoftext|>", "tokens", " of ", "\u2003", "\x1c", " x", "  y"]


def plain(aligner, text):
    """(ids of a, ids of b) per group, and all links."""
    a, b = aligner.a.encode([text])[0], aligner.b.encode([text])[0]
    if not text or any(b"".join(side.bytes[i] for i in ids) != (" " + text).encode() for side, ids in ((aligner.a, a), (aligner.b, b))):
        a = b = []
    spans = []
    for ids, side in ((a, aligner.a), (b, aligner.b)):
        at = 0
        spans.append([])
        for i in ids:
            spans[-1].append((at, at + len(side.bytes[i]), i))
            at = spans[-1][-1][1]
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [[[i for _, e, i in side if low < e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
    return a, b, ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), len(groups), links


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.aligner_of(*token_alignment.read_tokenizers())


def test_groups_of_made_up_tokens():
    rng = np.random.default_rng(1)
    for _ in range(2000):
        size = rng.integers(1, 30)
        ends = [np.unique(np.r_[rng.integers(1, size + 1, rng.integers(0, 12)), size]) for _ in range(2)]
        cuts = np.intersect1d(*ends)
        want = [np.searchsorted(ends[1], cuts[np.searchsorted(cuts, end)]) for end in ends]
        assert token_alignment.last_of_group(*ends).tolist() == np.concatenate(want).tolist()


def test_report_matches_a_plain_walk(spark, documents, aligner):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 20)))) for i in range(600)]
    rows += [(-1, None), (-2, ""), (None, "the the the"), (5, "the the the")]
    walked = [(i, plain(aligner, text or "")) for i, text in rows]
    report = token_alignment.alignment_report(documents(rows, links=F.lit(1), block=F.lit(2), pairs=F.lit(3)), token_alignment.read_tokenizers())
    counts = Counter(link for _, found in walked for link in found[4])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = [(i, len(a), len(b), n, len(links), sum(counts[link] == best[link[1]] for link in links), sum(map(counts.get, links)),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (a, b, groups, n, links) in walked]
    names = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    assert sorted((tuple(r[n] for n in names) for r in report.collect()), key=repr) == sorted(want, key=repr)
    assert any(not groups and text for (_, text), (_, (_, _, groups, *_)) in zip(rows, walked))  # the sign for a space is lost


def test_long_text_and_no_texts(documents):
    tokenizers = token_alignment.read_tokenizers()
    long = token_alignment.alignment_report(documents([(1, "tokens of the " * 90_000)]), tokenizers).first()
    assert long["n_groups"] >= 270_000 and long["n_links"] == long["n_a"] + long["n_b"] - long["n_groups"]
    assert token_alignment.alignment_report(documents([]), tokenizers).collect() == []


def test_many_words_are_aligned_in_parts(aligner, monkeypatch):
    words = ["one", "twofold", "\n", "Über", "a\t", "x1y2", "中文", "last"]  # made up
    whole = aligner.align(words)
    monkeypatch.setattr(token_alignment, "PART", 3)
    parts = aligner.align(words)
    assert parts.texts == whole.texts
    assert all(np.array_equal(a, b) for a, b in zip(parts, whole) if isinstance(a, np.ndarray))


def test_memory_does_not_grow_with_all_that_is_worked_out_for_a_word(aligner):
    words = [f"w{i * 7919}" for i in range(60_000)]  # made up
    tracemalloc.start()
    try:
        aligner.align(words)
        assert tracemalloc.get_traced_memory()[1] < 70e6
    finally:
        tracemalloc.stop()
