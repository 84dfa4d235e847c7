"""Frequent values against exact counts."""

import random
from collections import Counter

import pytest

from tessera.operators import frequent
from tessera.plans import calls
from tests.sqlcheck import duck, same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_call_columns_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert same_rows(calls.calls_frequent_values(spark, folder), duck(folder, calls.CALLS_FREQUENT_VALUES_SQL))


def test_no_frequent_value_is_missed_among_many_rare_ones(spark, monkeypatch):
    monkeypatch.setattr(frequent, "TRACKED", 1024)
    rng = random.Random(1)
    # Values just above and just below a hundredth, hidden among rare ones that come first.
    values = [f"rare{i}" for i in range(60_000)] + ["a"] * 1010 + ["b"] * 990 + [None] * 8000 + ["A "] * 20_000 + [f"c{i % 10}" for i in range(10_000)]
    for order in (values, values[::-1], rng.sample(values, len(values))):
        frame = spark.createDataFrame([(v, i, 1.5 if i % 3 else 2.0) for i, v in enumerate(order)], "v string, `i d` int, d double")
        want = {("v", v, n) for v, n in Counter(order).items() if v is not None and n >= 1000}
        d = Counter(1.5 if i % 3 else 2.0 for i in range(len(order)))
        assert {tuple(r) for r in frequent.frequent_values(frame).collect()} == want | {("d", "1.5", d[1.5]), ("d", "2", d[2.0])}
    assert frequent.frequent_values(frame.limit(0)).collect() == []
