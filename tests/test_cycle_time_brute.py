"""The cycle-time jobs against a plain per-issue Python computation over the real issue tables."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import cycle_time as ct

DEV = "Development: In Progress"


def wall(s):
    if s is None:
        return None
    try:
        return dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def issues_of(folder):
    rows = pq.read_table(os.path.join(folder, "issues.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["key"], r)
    return seen


def events_of(issue):
    out = []
    for hp, h in enumerate(issue["histories"] or [], start=1):
        for ip, it in enumerate(h["items"] or [], start=1):
            out.append((hp, ip, wall(h["created"]), it["field"], it["fromString"], it["toString"], h["created"]))
    return out


def workdays(b, e):
    if b <= e:
        return int(np.busday_count(b, e))
    return -int(np.busday_count(e + dt.timedelta(days=1), b + dt.timedelta(days=1)))


def caldays(b, e):
    secs = Decimal(int((e - b).total_seconds()))
    return (secs / Decimal(86400)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def spans(events, field, value):
    marks = []
    for hp, ip, created, f, a, b, _ in events:
        if f != field:
            continue
        if a is not None and a.lower() == value.lower():
            marks.append(("exit", created))
        if b is not None and b.lower() == value.lower():
            marks.append(("entry", created))
    out = []
    for i in range(1, len(marks)):
        if marks[i][0] == "exit" and marks[i - 1][0] == "entry":
            b, e = marks[i - 1][1], marks[i][1]
            out.append((b, e, workdays(b.date(), e.date()), caldays(b, e)))
    return out


def window(events):
    entries = [c for _, _, c, f, a, b, _ in events if f == "status" and b is not None and b.lower() == DEV.lower()]
    exits = [c for _, _, c, f, a, b, _ in events if f == "status" and a is not None and a.lower() == DEV.lower()]
    return (entries[0] if entries else None), (exits[-1] if exits else None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    issues = issues_of(folder)
    return folder, issues, {k: events_of(v) for k, v in issues.items()}


def test_intervals_and_totals(spark, data):
    folder, issues, events = data
    got = {(r.key, r.span_pos): r for r in ct.issue_property_intervals(spark, folder).collect()}
    want = {}
    for k, ev in events.items():
        for i, s in enumerate(spans(ev, "status", DEV), start=1):
            want[(k, i)] = s
    assert set(got) == set(want)
    for key, (b, e, w, c) in want.items():
        r = got[key]
        assert (r.begin_at, r.end_at, r.workdays) == (b, e, w)
        assert r.caldays == float(c)
    totals = {r.key: r for r in ct.issue_time_in_status(spark, folder).collect()}
    assert set(totals) == set(issues)
    for k, ev in events.items():
        sp = spans(ev, "status", DEV)
        assert totals[k].total_wrkdays == sum(s[2] for s in sp)
        assert totals[k].total_cldays == float(sum((s[3] for s in sp), Decimal(0)))


def test_blocked_moves_and_error(spark, data):
    folder, issues, events = data
    blocked = {r.key: r for r in ct.issue_blocked_time(spark, folder).collect()}
    moves = {r.key: r for r in ct.issue_duedate_moves(spark, folder).collect()}
    errors = {r.key: r for r in ct.issue_duedate_error(spark, folder).collect()}
    for k, ev in events.items():
        start, end = window(ev)
        if start is None:
            assert k not in blocked and k not in moves and k not in errors
            continue
        if end is not None:
            inside = [s for s in spans(ev, "Flagged", "Impediment") if s[0].date() >= start.date() and s[1].date() <= end.date()]
            assert blocked[k].block_wrkdays == sum(s[2] for s in inside)
            assert blocked[k].block_cldays == float(sum((s[3] for s in inside), Decimal(0)))
            mv = [raw[:16] for _, _, c, f, a, b, raw in ev
                  if f == "duedate" and a is not None and start.date() < c.date() < end.date()]
            assert moves[k].dd_move_qty == len(mv) and list(moves[k].move_dates) == mv
        else:
            assert k not in blocked
            assert moves[k].dd_move_qty is None and moves[k].move_dates is None
        due = None
        for _, _, c, f, a, b, _ in ev:
            if f != "duedate" or b is None:
                continue
            try:
                d = dt.datetime.strptime(b, "%Y-%m-%d")
            except ValueError:
                continue
            if d > start:
                due = d
                break
        if due is None:
            assert k not in errors
            continue
        r = errors[k]
        assert r.first_duedate == due
        if end is None:
            assert r.abs_dd_err is None and r.rel_dd_err is None
        else:
            abs_err = (end.date() - due.date()).days
            span = (due.date() - start.date()).days
            assert r.abs_dd_err == abs_err
            if span:
                ratio = (Decimal(abs_err) / Decimal(span)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
                assert r.rel_dd_err == int(float(ratio) * 100)


def test_status_durations(spark, data):
    folder, issues, events = data
    got = {(r.key, r.status): r for r in ct.issue_status_durations(spark, folder).collect()}
    want = {}
    for k, ev in events.items():
        for status in {b.lower() for _, _, _, f, a, b, _ in ev if f == "status" and b is not None}:
            sp = spans(ev, "status", status)
            want[(k, status)] = (len(sp), sum(s[2] for s in sp), float(sum((s[3] for s in sp), Decimal(0))))
    assert set(got) == set(want)
    for key, (n, w, c) in want.items():
        r = got[key]
        assert (r.spans, r.wrkdays) == (n, w)
        assert math.isclose(r.cldays, c, abs_tol=1e-9)


def test_forecast(spark, data):
    folder, issues, _ = data
    got = {r.key: r for r in ct.issue_forecast(spark, folder).collect()}
    want = {}
    for k, i in issues.items():
        if i["project"] == "Development" and i["team"] == "Falcon" and i["type"] != "Epic" and i["resolution"] is None \
                and i["sp"] is not None and i["sp"] > 0:
            days = math.ceil(i["sp"] * 2.82)
            start = dt.date(2019, 11, 25)
            date = start if days <= 0 else np.busday_offset(np.datetime64(start + dt.timedelta(days=1)), days - 1, roll="forward").astype(dt.date)
            want[k] = (days, date)
    assert {k: (r.days, r.forecast_date) for k, r in got.items()} == want


def _bround(x, places=2):
    return float(Decimal(x).quantize(Decimal(10) ** -places, rounding=ROUND_HALF_EVEN))


def test_metrics_cohort_and_summaries(spark, data):
    folder, issues, events = data
    excluded = {"Won't Fix", "Duplicate", "Hold On", "Not a bug"}
    want = {}
    for k, i in issues.items():
        res = wall(i["resolution_date"])
        if not (i["project"] == "Development" and i["type"] not in (None, "Epic") and i["team"] == "Falcon"
                and i["resolution"] is not None and i["resolution"] not in excluded and res is not None
                and dt.date(2019, 7, 1) <= res.date() <= dt.date(2019, 12, 31)):
            continue
        ev = events[k]
        st = spans(ev, "status", DEV)
        tw, tc = sum(s[2] for s in st), sum((s[3] for s in st), Decimal(0))
        start, end = window(ev)
        bw, bc = 0, Decimal(0)
        if start is not None and end is not None:
            inside = [s for s in spans(ev, "Flagged", "Impediment") if s[0].date() >= start.date() and s[1].date() <= end.date()]
            bw, bc = sum(s[2] for s in inside), sum((s[3] for s in inside), Decimal(0))
        feedback = [c for _, _, c, f, a, b, _ in ev if f == "status" and b is not None and b.lower() == "feedback"]
        sp = i["sp"]

        def per(x):
            return _bround(Decimal(x) / Decimal(repr(sp))) if sp is not None and sp > 0 else None
        want[k] = dict(total_wrkdays=tw, total_cldays=float(tc), block_wrkdays=bw, block_cldays=float(bc),
                       wrkdays_wo_block=tw - bw, cldays_wo_block=float(tc - bc), resolution_date=feedback[-1] if feedback else res,
                       wdays_wo_block_in_sp=per(tw - bw), cldays_wo_block_in_sp=per(tc - bc),
                       ttl_wdays_in_sp=per(tw), ttl_cldays_in_sp=per(tc))
    got = {r.key: r.asDict() for r in ct.issue_metrics(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            assert got[k][c] == v, (k, c, got[k][c], v)
    kept = {k for k, w in want.items() if w["ttl_cldays_in_sp"] is not None and w["resolution_date"] >= dt.datetime(2019, 7, 1)}
    assert {r.key for r in ct.issue_cohort(spark, folder).collect() if r.kept} == kept
    dpp = {r.measure: r.days_per_point for r in ct.issue_days_per_point(spark, folder).collect()}
    sp_sum = sum(Decimal(repr(issues[k]["sp"])) for k in kept)
    for m in ("wrkdays_wo_block", "cldays_wo_block", "total_wrkdays", "total_cldays"):
        expect = None if not kept or sp_sum == 0 else _bround(sum(Decimal(repr(want[k][m])) for k in kept) / sp_sum)
        assert dpp[m] == expect, m
    pct = {r.percentile: r for r in ct.issue_point_percentiles(spark, folder).collect()}
    for col in ("wdays_wo_block_in_sp", "cldays_wo_block_in_sp", "ttl_wdays_in_sp", "ttl_cldays_in_sp"):
        vals = sorted(Decimal(repr(want[k][col])) for k in kept if want[k][col] is not None)
        for p in (50, 75, 85, 100):
            if not vals:
                assert pct[p][col] is None
                continue
            pos = Decimal(p) / 100 * (len(vals) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(vals) - 1)
            exact = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert pct[p][col] == _bround(exact), (col, p, pct[p][col], exact)


def test_metrics_due_date_columns(spark, data):
    folder, _, _ = data
    metrics = {r.key: r for r in ct.issue_metrics(spark, folder).collect()}
    errors = {r.key: r for r in ct.issue_duedate_error(spark, folder).collect()}
    moves = {r.key: r for r in ct.issue_duedate_moves(spark, folder).collect()}
    for k, r in metrics.items():
        e = errors.get(k)
        if e is None:
            assert (r.dev_start, r.dev_end, r.first_duedate, r.abs_dd_err, r.rel_dd_err, r.dd_move_qty) == (None,) * 6
        else:
            assert (r.dev_start, r.dev_end, r.first_duedate, r.abs_dd_err, r.rel_dd_err) == \
                (e.dev_start, e.dev_end, e.first_duedate, e.abs_dd_err, e.rel_dd_err)
            assert r.dd_move_qty == moves[k].dd_move_qty
