import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.numbering import dense_ids, ordered_ids
from tessera.operators.ordering import backfill_next
from tessera.operators.quantiles import percentile_columns


def test_dense_ids_are_dense_and_split_independent(spark):
    df = spark.createDataFrame([(i % 37, f"k{i % 11}") for i in range(500)], "a int, b string")
    a = dense_ids(df.repartition(3), start=101).select("id", "a", "b")
    b = dense_ids(df.repartition(7), start=101).select("id", "a", "b")
    ids = sorted(r.id for r in a.collect())
    assert ids == list(range(101, 601))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_ordered_ids_follow_order(spark):
    vals = [f"c{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "v string").repartition(5)
    got = [(r.seq, r.v) for r in ordered_ids(df, ["v"], buckets=6).orderBy("seq").collect()]
    assert got == list(enumerate(sorted(vals), start=1))


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(3.0, 301).round(3)
    groups = ["a" if i % 3 else None for i in range(301)]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)], "g string, v double")
    got = {r.g: r for r in percentile_columns(df, "v", ["g"], (0.25, 0.5, 0.9)).collect()}
    for g in ("a", None):
        sel = np.array([v for gg, v in zip(groups, vals) if gg == g])
        for name, p in (("p25", 25), ("p50", 50), ("p90", 90)):
            assert math.isclose(got[g][name], np.percentile(sel, p), rel_tol=1e-12)


def test_backfill_crosses_buckets(spark):
    vals = [None, 1.0, None, None, 2.0] + [None] * 20 + [3.0] + [None] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    got = [r.f for r in backfill_next(df, "v", ["i"], "f", 0, buckets=6).orderBy("i").collect()]
    want, nxt = [], 0.0
    for v in reversed(vals):
        nxt = v if v is not None else nxt
        want.append(v if v is not None else nxt)
    assert got == list(reversed(want))


def test_approx_quantile_rank_rule(spark, small):
    from tessera.plans.calls import calls_delay_quantiles_approx
    from tessera.tables import read_table
    calls = read_table(spark, small, "fire_calls").filter(F.col("Delay").isNotNull()).select("CallType", "Delay").toPandas()
    for r in calls_delay_quantiles_approx(spark, small).collect():
        vals = np.sort(calls[calls.CallType.isna() if r.CallType is None else calls.CallType == r.CallType].Delay.to_numpy())
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == np.float32(got)]
            slack = 0 if len(vals) < 100 else 0.01 * len(vals)
            assert any(abs(k - target) <= slack for k in ranks), (r.CallType, q)


def test_number_checkpointed_is_dense(spark):
    from tessera.operators.numbering import number_checkpointed
    df = spark.createDataFrame([(i % 13, i) for i in range(300)], "k int, v int").repartitionByRange(5, "k", "v").checkpoint(eager=True)
    ids = sorted(r.id for r in number_checkpointed(df, "id", 101).collect())
    assert ids == list(range(101, 401))
    again = {(r.k, r.v): r.id for r in number_checkpointed(df, "id", 101).collect()}
    first = {(r.k, r.v): r.id for r in number_checkpointed(df, "id", 101).collect()}
    assert again == first


def test_two_phase_group_function_equals_native(spark, small):
    from pyspark.sql import functions as F
    from tessera.plans.custom import custom_group_function
    from tessera.tables import read_table
    got = {r.CallType: (r.n, r.total_delay, r.max_delay) for r in custom_group_function(spark, small).collect()}
    calls = read_table(spark, small, "fire_calls")
    want = {r.CallType: (r.n, r.t, r.m) for r in calls.groupBy("CallType").agg(
        F.count("Delay").alias("n"), F.sum(F.col("Delay").cast("double")).alias("t"), F.max(F.col("Delay").cast("double")).alias("m")).collect()}
    assert set(got) == set(want)
    for k, (n, t, m) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], t or 0.0, rel_tol=1e-9, abs_tol=1e-9)
        assert (got[k][2] is None and m is None) or math.isclose(got[k][2], m, rel_tol=1e-9)


def test_hot_group_is_split(spark):
    import pandas as pd
    from tessera.operators.apply import apply_groups
    # One key holds almost every row; pieces are summed in the second phase.
    df = spark.createDataFrame([("hot", i) for i in range(3000)] + [("cold", 1)], "k string, v long")

    def part(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [int(pdf["v"].sum())]})

    def merge(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [int(pdf["n"].sum())], "s": [int(pdf["s"].sum())]})

    out = {r.k: (r.n, r.s) for r in apply_groups(df, ["k"], part, "k string, n long, s long", combine=merge).collect()}
    assert out == {"hot": (3000, sum(range(3000))), "cold": (1, 1)}
