"""Suffix arrays, tries and the network, against brute force and held-out texts."""

import random

import numpy as np
import pyarrow as pa

from tessera.llm import byte_cnn, repeated_text, simhash, suffix_repeats


def test_maximal_repeats_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        text = [rng.choice([1, 2, 3]) for _ in range(rng.randint(1, 24))]
        n, least, want = len(text), rng.randint(1, 4), set()
        for size in range(least, n + 1):
            for i in range(n - size + 1):
                at = [p for p in range(n - size + 1) if text[p:p + size] == text[i:i + size]]
                before = {text[p - 1] if p else -1 for p in at}
                after = {text[p + size] if p + size < n else -1 for p in at}
                if len(at) > 1 and len(before) > 1 and len(after) > 1:
                    want.add((size, tuple(at)))
        found = [(size, tuple(sorted(at.tolist()))) for size, at in suffix_repeats.maximal_repeats(np.array(text), least)]
        assert len(found) == len(set(found)) and set(found) == want


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(8)
    for n in (0, 1, 2, 50, 700):
        text = [rng.choice([0, 5, 300]) for _ in range(n // 2)] * 2
        order, shared = suffix_repeats.suffix_array(np.array(text, np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for a, b, length in zip(order.tolist(), order[1:].tolist(), shared.tolist()):
            assert text[a:a + length] == text[b:b + length] and text[a:a + length + 1] != text[b:b + length + 1]


def test_anchors_share_only_small_suffix_arrays(monkeypatch):
    sizes, whole = [], repeated_text.maximal_repeats
    monkeypatch.setattr(repeated_text, "maximal_repeats", lambda codes, least: sizes.append(len(codes)) or whole(codes, least))
    rng = random.Random(9)
    rows = []
    for anchor in range(300):
        same = rng.randbytes(500)
        rows += [{"anchor": anchor, "id_a": anchor, "id_b": i, "first": 0, "bytes": same + bytes([i]) + rng.randbytes(99)} for i in range(2)]
    found = [row for batch in repeated_text._array_repeats(iter([pa.RecordBatch.from_pylist(rows)])) for row in batch.to_pylist()]
    assert sorted((r["id_a"], r["id_b"], r["start"], r["stop"]) for r in found) == [(a, i, 0, 500) for a in range(300) for i in range(2)]
    assert max(sizes) < 40_000 < sum(sizes)


def test_trie_join_links_what_all_pairs_link():
    rng = random.Random(6)
    for _ in range(150):
        centres = [rng.getrandbits(64) for _ in range(4)]
        values = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(50)}
        values = np.array(sorted(values), np.uint64)
        root = list(range(len(values)))
        for i in range(len(values)):
            for j in range(i):
                x, y = int(values[i]), int(values[j])
                if x >> 52 == y >> 52 and (x ^ y).bit_count() <= 4 and root[i] != root[j]:
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
        assert simhash.trie_links(values, 12).tolist() == root


def test_network_learns_on_made_up_texts():
    rng = random.Random(7)
    words = "the of and river stone under light when they came home again".split()
    # Made up: good texts are plain words, bad ones are shouted.
    good = [" ".join(rng.choices(words, k=rng.randint(30, 200))) + "." for _ in range(160)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randint(30, 200))) for _ in range(60)]
    model = byte_cnn.ByteNetwork().fit(good[:120] + bad[:40], [1] * 120 + [0] * 40, 0.75)
    scores = model.scores(good[120:] + bad[40:])
    assert scores[:40].min() > 0.7 > scores[40:].max()


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 511, 512, 513, 992, 993, 5000):
        raw = bytes(i % 251 for i in range(size))
        chunks = byte_cnn.chunks_of(raw)
        seen = b"".join(bytes(c[c < 256].astype(np.uint8)) for c in chunks[:1])
        assert raw.startswith(seen) and bytes(chunks[-1][chunks[-1] < 256].astype(np.uint8)) == raw[-512:]
        assert len(chunks) == 1 or byte_cnn.STEP * (len(chunks) - 1) + 512 >= size


def test_training_sees_all_chunks_of_a_long_text():
    seen, gradients = set(), byte_cnn.ByteNetwork._gradients

    class Watching(byte_cnn.ByteNetwork):
        def _gradients(self, chunks, *more):
            seen.update(bytes(chunk.astype(np.uint8)) for chunk in chunks)
            return gradients(self, chunks, *more)

    text = " ".join(map(str, range(4000)))
    Watching().fit([text, "bad"], [1, 0], 0.5)
    assert {bytes(chunk.astype(np.uint8)) for chunk in byte_cnn.chunks_of(text.encode())} <= seen
