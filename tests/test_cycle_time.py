"""Worked issues built by hand (all made up for the test)."""

import datetime as dt

import pytest

from tessera.plans import cycle_time as ct
from tessera.sources.issues_json import ISSUE_SCHEMA


def issue(key, histories, sp=2.0, team="Falcon", resolution="Done", resolution_date="2019-11-20T10:00:00.000+0300",
          project="Development", type_="Story"):
    return (key, f"title {key}", sp, project, type_, team, resolution, resolution_date,
            [(created, [(f, a, b) for f, a, b in items]) for created, items in histories])


DEV = "Development: In Progress"


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        issue("DEV-1", [
            ("2019-11-04T10:00:00.000+0300", [("status", "Open", DEV)]),
            ("2019-11-04T12:00:00.000+0300", [("duedate", None, "2019-11-08")]),
            ("2019-11-06T10:00:00.000+0300", [("Flagged", None, "Impediment")]),
            ("2019-11-07T22:00:00.000+0300", [("Flagged", "Impediment", None)]),
            ("2019-11-08T09:00:00.000+0300", [("duedate", "2019-11-08", "2019-11-10")]),
            ("2019-11-11T16:00:00.000+0300", [("status", "development: in progress", "Feedback")]),
        ]),
        # An exit with no entry before it, then a span, then an entry never closed.
        issue("DEV-2", [
            ("2019-11-01T09:00:00.000+0000", [("status", DEV, "Review")]),
            ("2019-11-04T09:00:00.000+0000", [("status", "Review", DEV.upper())]),
            ("2019-11-05T21:00:00.000+0000", [("status", DEV, "Review")]),
            ("2019-11-06T09:00:00.000+0000", [("status", "Review", DEV)]),
        ], sp=0.0),
        issue("DEV-3", []),
    ]
    df = spark.createDataFrame(rows + [rows[0]], ISSUE_SCHEMA)
    return df, ct.change_events(df)


def test_change_events_positions(worked):
    _, ev = worked
    keys = [(r.key, r.history_pos, r.item_pos) for r in ev.orderBy("key", "history_pos").collect()]
    assert keys[:2] == [("DEV-1", 1, 1), ("DEV-1", 2, 1)]
    assert ev.filter("key = 'DEV-3'").count() == 0
    assert ev.filter("key = 'DEV-1'").count() == 6


def test_intervals_pairing(worked):
    _, ev = worked
    spans = {(r.key, r.span_pos): r for r in ct._public_intervals(ct.property_intervals(ev, "status", DEV)).collect()}
    assert set(spans) == {("DEV-1", 1), ("DEV-2", 1)}
    s = spans[("DEV-2", 1)]
    assert s.begin_at == dt.datetime(2019, 11, 4, 9) and s.end_at == dt.datetime(2019, 11, 5, 21)
    assert s.workdays == 1 and s.caldays == 1.5


def test_blocked_example(worked):
    df, ev = worked
    b = {r.key: r for r in ct.blocked_time(df, ev, ct.dev_window(df, ev)).collect()}
    assert b["DEV-1"].block_wrkdays == 1 and float(b["DEV-1"].block_cldays_dec) == 1.5


def test_duedate_error_example(worked):
    df, ev = worked
    e = {r.key: r for r in ct.duedate_error(ev, ct.dev_window(df, ev)).collect()}
    assert e["DEV-1"].first_duedate == dt.datetime(2019, 11, 8)
    assert e["DEV-1"].abs_dd_err == 3 and e["DEV-1"].rel_dd_err == 75


def test_duedate_moves(worked):
    df, ev = worked
    m = {r.key: r for r in ct.duedate_moves(ev, ct.dev_window(df, ev)).collect()}
    assert m["DEV-1"].dd_move_qty == 1 and m["DEV-1"].move_dates == ["2019-11-08T09:00"]
    assert m["DEV-2"].dd_move_qty == 0 and m["DEV-2"].move_dates == []


def test_metrics_example(worked):
    df, _ = worked
    m = {r.key: r for r in ct.issue_metrics_of(df).collect()}
    r = m["DEV-1"]
    assert r.total_wrkdays == 5 and r.total_cldays == 7.25
    assert r.block_wrkdays == 1 and r.block_cldays == 1.5
    assert (r.wdays_wo_block_in_sp, r.cldays_wo_block_in_sp, r.ttl_wdays_in_sp, r.ttl_cldays_in_sp) == (2.0, 2.88, 2.5, 3.62)
    assert r.resolution_date == dt.datetime(2019, 11, 11, 16)
    assert r.dd_move_qty == 1
    assert m["DEV-2"].ttl_cldays_in_sp is None


def test_percentiles_example(spark):
    cohort = spark.createDataFrame([(float(v), float(v), float(v), float(v), True) for v in (1, 2, 4, 10)],
                                   "wdays_wo_block_in_sp double, cldays_wo_block_in_sp double, ttl_wdays_in_sp double, ttl_cldays_in_sp double, kept boolean")
    got = {r.percentile: r.ttl_cldays_in_sp for r in ct.point_percentiles_of(cohort).collect()}
    assert got == {50: 3.0, 75: 5.5, 85: 7.3, 100: 10.0}


def test_forecast_backlog(spark):
    rows = [issue("DEV-9", [], sp=13.0, resolution=None, resolution_date=None)]
    f = ct.forecast_of(spark.createDataFrame(rows, ISSUE_SCHEMA)).first()
    assert (f.days, f.forecast_date) == (37, dt.date(2020, 1, 15))
    g = ct.forecast_of(spark.createDataFrame(rows, ISSUE_SCHEMA), use_workdays=False).first()
    assert g.forecast_date == dt.date(2020, 1, 1)


def test_status_durations_cover_entered(worked):
    df, ev = worked
    d = {(r.key, r.status): r for r in ct.status_durations_of(df, ev).collect()}
    assert d[("DEV-2", DEV.lower())].spans == 1
    assert d[("DEV-1", "feedback")].spans == 0


def test_team_report_on_real_tables(spark, small):
    r = ct.team_cycle_time_report(spark, small).first()
    assert r.issues_total == r.issues_kept + r.issues_excluded


def test_team_report_honours_excluded_keys(spark, small):
    from pyspark.sql import functions as F
    cohort = ct.cohort_of(ct.issue_metrics(spark, small))
    kept = [r.key for r in cohort.filter(F.col("kept")).select("key").collect()]
    if not kept:
        pytest.skip("no kept issue in this table")
    base = ct.team_cycle_time_report(spark, small).first()
    fewer = ct.team_cycle_time_report(spark, small, excluded=(kept[0],)).first()
    assert fewer.issues_kept == base.issues_kept - 1 and fewer.issues_excluded == base.issues_excluded + 1
    assert fewer.issues_total == base.issues_total
