"""Property tests: generated inputs against NumPy and plain Python."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tessera.functions.dates import add_workdays, workdays_between
from tessera.operators.ordering import backfill_next
from tessera.operators.quantiles import percentile_columns

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=60))
def test_workdays_property(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, e date")
    got = [r[0] for r in df.select(workdays_between("b", "e")).collect()]
    want = [int(np.busday_count(b, e)) if b <= e else -int(np.busday_count(e + dt.timedelta(days=1), b + dt.timedelta(days=1)))
            for b, e in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(dates, st.integers(min_value=-3, max_value=400)), min_size=1, max_size=60))
def test_add_workdays_property(spark, cases):
    df = spark.createDataFrame(cases, "s date, k int")
    got = [r[0] for r in df.select(add_workdays("s", "k")).collect()]
    want = [s if k <= 0 else np.busday_offset(np.datetime64(s + dt.timedelta(days=1)), k - 1, roll="forward").astype(dt.date)
            for s, k in cases]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=1, max_size=80))
def test_percentiles_property(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p10, r.p50, r.p99) for r in percentile_columns(df, "v", ["g"], (0.1, 0.5, 0.99)).collect()}
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for x, p in zip(got[g], (10, 50, 99)):
            assert np.isclose(x, np.percentile(vals, p), rtol=1e-9, atol=1e-6)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(0, 100)), min_size=1, max_size=80), st.integers(min_value=1, max_value=7))
def test_backfill_property(spark, values, buckets):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = [r.f for r in backfill_next(df, "v", ["i"], "f", 0, buckets=buckets).orderBy("i").collect()]
    want, nxt = [], 0.0
    for v in reversed(values):
        nxt = v if v is not None else nxt
        want.append(nxt)
    assert got == list(reversed(want))


def _phone_rule(p):
    if p is None:
        return ""
    d = "".join(ch for ch in p if "0" <= ch <= "9")
    return (d[0:3] + "-" + d[3:6] + "-" + d[6:10]).replace("--", "")


def _split_rule(a):
    if a is None:
        return (None, None, None)
    parts = a.split(",", 2)
    return tuple(parts + [None] * (3 - len(parts)))


text = st.one_of(st.none(), st.text(alphabet="0123456789 ()-./,aZ٣", max_size=20))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=50))
def test_phone_and_split_property(spark, values):
    from tessera.functions.text import phone_dashes, split_part_at_commas
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(phone_dashes("s").alias("p"), *[split_part_at_commas("s", i).alias(f"a{i}") for i in range(3)]).collect()
    assert [r.p for r in rows] == [_phone_rule(v) for v in values]
    assert [(r.a0, r.a1, r.a2) for r in rows] == [_split_rule(v) for v in values]


@SETTINGS
@example([(10**18, 1), (-10**18, 3), (10**18, 128), (999999999999999999, 7)], 3)
@given(st.lists(st.tuples(st.integers(-10**18, 10**18), st.integers(-10**15, 10**15)), min_size=1, max_size=60),
       st.integers(min_value=0, max_value=3))
def test_rounded_ratio_property(spark, pairs, places):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from tessera.functions.numeric import rounded_ratio
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", places)).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        want = [None if b == 0 else float((Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
                for a, b in pairs]
    assert got == want
