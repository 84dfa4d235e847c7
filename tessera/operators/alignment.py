"""Aligning two lists by the items that both hold in the same order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def common_places(standard: Sequence[str], path: Sequence[str]) -> list[tuple[int, int]]:
    """Places in both lists of as many shared items as possible; of several ways the one whose places come first.

    Places in ``standard`` decide before those in ``path``.
    """
    n, m = len(standard), len(path)
    # best[i][j]: items that can be shared from places i and j on.
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in reversed(range(n)):
        for j in reversed(range(m)):
            best[i][j] = 1 + best[i + 1][j + 1] if standard[i] == path[j] else max(best[i + 1][j], best[i][j + 1])
    found, i, j = [], 0, 0
    while best[i][j]:
        # The first place where the next shared item can stand leaves the most to come.
        at = next((k for k in range(j, m) if path[k] == standard[i]), None)
        if at is not None and 1 + best[i + 1][at + 1] == best[i][j]:
            found.append((i, at))
            j = at + 1
        i += 1
    return found


@lru_cache(maxsize=100_000)
def _differences(standard: tuple, path: tuple) -> tuple[list, list]:
    shared = common_places(standard, path)
    left, right = {i for i, _ in shared}, {j for _, j in shared}
    return [s for i, s in enumerate(standard) if i not in left], [p for j, p in enumerate(path) if j not in right]


def list_differences(standard: Sequence[str], path: Column) -> Column:
    """A struct of ``skipped``, the items of ``standard`` that ``path`` lacks, and ``added``, those that it has beyond it."""
    fixed = tuple(standard)

    @F.pandas_udf("skipped array<string>, added array<string>")
    def compare(paths: pd.Series) -> pd.DataFrame:
        # Few ways differ, so most are looked up.
        return pd.DataFrame([_differences(fixed, tuple(path)) for path in paths], columns=["skipped", "added"])

    return compare(path)
