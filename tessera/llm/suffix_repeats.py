"""Maximal repeats of a text from its enhanced suffix array.

The suffix array with the lengths of the prefixes that neighbours share is a tree
of intervals: all suffixes in an interval start with the same string. One scan with a
stack visits every interval. A repeat is maximal if the suffixes of its interval
are preceded by different characters; otherwise a longer repeat holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start places of all suffixes in order, and the length of the prefix each shares with the next one.

    Ranks of prefixes are joined to those of prefixes several times as long until all
    differ; as many are joined at a time as fit into one number. The ranks of each length
    then give the shared prefixes. ``codes`` are whole numbers from 0 on.
    """
    n, size = len(codes), 1
    rank = (np.cumsum(np.bincount(codes) > 0) - 1)[codes]
    levels = []
    while (top := int(rank.max(initial=0)) + 2) <= n:
        joined = max(2, 63 // top.bit_length())
        levels.append((size, joined, rank.astype(np.int32)))
        longer = rank.copy()
        for i in range(1, joined):
            longer *= top
            longer[:max(0, n - i * size)] += rank[i * size:] + 1
        order = np.argsort(longer)
        ahead = longer[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[False, ahead[1:] != ahead[:-1]])
        size *= joined
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for size, joined, level in reversed(levels):
        left = np.arange(len(shared))
        for _ in range(joined - 1):
            left = left[(a[left] < n) & (b[left] < n)]
            left = left[level[a[left]] == level[b[left]]]
            for x in (a, b, shared):
                x[left] += size
    return order, shared


def maximal_repeats(codes: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and start places, all of them, of every maximal repeat of at least ``least`` characters."""
    order, shared = suffix_array(codes)
    before = np.where(order > 0, codes[order - 1], -1)
    #: How often the character before the suffix changes up to here.
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])].tolist()
    stack: list[tuple[int, int]] = []  # open intervals: shared length, first suffix
    last = -1
    for i in [*np.flatnonzero(shared >= least).tolist(), len(order)]:
        length = int(shared[i]) if i < len(shared) else 0
        first = i
        while stack and (i > last + 1 or stack[-1][0] >= length):
            top, start = stack.pop()
            if changes[last + 1] > changes[start] and (i > last + 1 or top > length):
                yield top, order[start:last + 2]
            first = start if i == last + 1 else i
        stack.append((length, first))
        last = i
