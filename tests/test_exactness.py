"""Results that must not depend on the session's zone, on rounding in steps, or on how far values lie apart."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import DISPATCH_TIME_PATTERN, calendar_days, parse_wallclock
from tessera.functions.numeric import half_even_ratio
from tessera.operators import profiling
from tessera.operators.quantiles import exact_percentiles, ranked_values
from tessera.plans import calls, cycle_time
from tessera.plans.orders import rule_checks
from tessera.sources.calls_csv import read_calls_csv


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_days_are_wall_clock_days(spark, zone):
    spans = [("2019-03-09 12:00:00", "2019-03-10 12:00:00", 1.0), ("2019-01-01 00:00:00", "2019-01-01 03:00:00.03", 0.13),
             ("2019-01-01 00:00:00", "2019-01-01 03:00:00", 0.12), ("2019-01-02 00:00:00", "2019-01-01 00:00:00", -1.0)]
    times = spark.createDataFrame(spans, "b string, e string, want double").select(
        F.col("b").cast("timestamp_ntz").alias("b"), F.col("e").cast("timestamp_ntz").alias("e"), "want")
    assert all(float(r.got) == r.want for r in times.select("want", calendar_days("b", "e").alias("got")).collect())


def test_dispatch_times_keep_their_clock(spark, zone):
    texts = spark.createDataFrame([("03/10/2019 02:30:00 AM",), ("05/09/2017 09:45:46 PM",), ("soon",), (None,), ("",)], "t string")
    got = [r[0] for r in texts.select(parse_wallclock("t", DISPATCH_TIME_PATTERN)).collect()]
    assert got == [dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2017, 5, 9, 21, 45, 46), None, None, None]


def test_ratios_are_rounded_once(spark):
    cases = [(2825283, 1000100, 2.83), (300000, 2399992, 0.13), (1, 8, 0.12), (3, 8, 0.38), (-1, 8, -0.12), (5, 0, None), (None, 2, None)]
    got = spark.createDataFrame([c[:2] for c in cases], "n long, d long").select(half_even_ratio("n", "d", 2).cast("double")).collect()
    assert [r[0] for r in got] == [c[2] for c in cases]
    half = spark.range(8).select(F.when(F.col("id") > 0, F.col("id")).alias("a"))
    assert profiling.missing_percent(half).first()["missing_percent"] == 12.5


def test_postal_code_with_a_line_end_is_bad(spark):
    lines = spark.createDataFrame([("12345",), ("12345\n",), ("1234",)], "postal_code string").selectExpr(
        "postal_code", "date'2019-01-01' ship_date", "date'2019-01-01' order_date", "0.1 discount", "1 quantity", "1.0 sales", "0.5 profit")
    assert {r.rule: r.violations for r in rule_checks(lines).collect()}["bad_postal_code"] == 2


def test_doubled_quotes_in_csv(spark, tmp_path):
    names = [c.split()[0] for c in calls.CALL_SCHEMA.split(", ")]
    row = ['"12 ""A"" St"' if name == "Address" else "" for name in names]
    (tmp_path / "calls.csv").write_text(",".join(names) + "\n" + ",".join(row) + "\n")
    assert read_calls_csv(spark, str(tmp_path)).first()["Address"] == '12 "A" St'


def test_filters_run_before_copies_are_removed(spark, small):
    plan = cycle_time.issue_select(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter") and "Epic" in plan[plan.index("Filter"):]


def test_a_few_rows_are_shown_without_a_sort(spark, small):
    for query in (calls.calls_excluding_type, calls.calls_delayed):
        found = query(spark, small)
        assert found.count() == 5 and "Sort" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert all(r[0] > 5 for r in calls.calls_delayed(spark, small).collect())
    assert all(r.CallType != "Medical Incident" for r in calls.calls_excluding_type(spark, small).collect())


def test_a_very_common_value_is_one_row_in_the_sort(spark):
    rng = np.random.default_rng(9)
    rows = [(g, float(v)) for g in ("a", None) for v in np.r_[np.full(900, 2.0), rng.normal(2, 5, 1700)]] + [("one", 7.5)]
    values = spark.createDataFrame(rows, "g string, v double")
    assert ranked_values(values, "v", ["g"]).where("__v = 2").count() == 2
    got = {(r.g, r.prob): r.value for r in exact_percentiles(values, "v", ["g"], (0, 0.3, 0.5, 1)).collect()}
    for g in ("a", None, "one"):
        for p in (0, 0.3, 0.5, 1):
            assert math.isclose(got[g, p], np.quantile([v for k, v in rows if k == g], p), rel_tol=1e-12)
    assert exact_percentiles(values, "v", (), (0.5,)).first().value == np.median([v for _, v in rows])
    assert exact_percentiles(values.limit(0), "v").count() == 0
