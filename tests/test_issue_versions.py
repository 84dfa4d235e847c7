"""Issue versions and forecasts against a plain replay in Python."""

import datetime as dt
import math
from fractions import Fraction

import pytest

from tessera.plans import cycle_time, forecasts, issue_versions
from tessera.tables import read_table

ISSUE = ("key string, title string, sp double, project string, type string, team string, resolution string, resolution_date string, "
         "histories array<struct<created:string,items:array<struct<field:string,fromString:string,toString:string>>>>")


def replay(events):
    """(key, version) -> (valid_from, valid_to, fields) from change events in log order."""
    logs = {}
    for e in sorted(events, key=lambda e: (e["key"], e["history_pos"], e["item_pos"])):
        if e["field"] is not None:
            logs.setdefault(e["key"], {}).setdefault(e["history_pos"], []).append(e)
    found = {}
    for key, changes in logs.items():
        fields = {}
        for e in [e for change in changes.values() for e in change]:
            fields.setdefault(e["field"], e["from_value"])
        times = [None, *(change[0]["created"] for change in changes.values()), None]
        for version, change in enumerate([[], *changes.values()]):
            fields = fields | {e["field"]: e["to_value"] for e in change}
            found[key, version] = times[version], times[version + 1], {f: v for f, v in fields.items() if v is not None}
    return found


def same_as_replay(issues):
    want = replay(cycle_time.change_events(issues).collect())
    want |= {(r["key"], 0): (None, None, {}) for r in issues.select("key").distinct().collect() if (r["key"], 0) not in want}
    rows = issue_versions.version_history(issues).collect()
    assert {(r["key"], r["version"]): (r["valid_from"], r["valid_to"], r["fields"]) for r in rows} == want and len(rows) == len(want)


def test_versions_equal_a_replay(spark, odd):
    same_as_replay(read_table(spark, odd, "issues"))


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_long_logs_are_cut_anywhere(spark, monkeypatch, stretch):
    monkeypatch.setattr(issue_versions, "STRETCH", stretch)
    fields = ["status", "Sprint", None, "duedate"]
    log = [(f"2019-01-01T00:{i % 60:02}:00.000+0000" if i % 7 else "?",
            [(fields[(i + j) % 4], str(i), None if (i + j) % 5 == 0 else f"{i}.{j}") for j in range(i % 4)] * (1 + i % 2)) for i in range(200)]
    rows = [(key, "t", 1.0, "Development", "Task", "A", None, None, part) for key, part in
            (("long", log), ("long", log), ("short", log[:3]), ("none", []), ("unnamed", [("2019-01-01", [(None, "a", "b")])]))]
    same_as_replay(spark.createDataFrame(rows, ISSUE))


def test_backtest_counts_exactly(spark):
    def issue(key, team, sp, first, days, resolved):
        begin = dt.date(2019, 1, 7)  # a Monday
        end = begin + dt.timedelta(days // 5 * 7 + days % 5)
        log = [(f"{begin}T09:00:00.000+0000", [("status", "Open", "Development: In Progress")]),
               (f"{end}T09:00:00.000+0000", [("status", "Development: In Progress", "Closed")])]
        return key, "t", sp, "Development", "Task", team, "Done", resolved, log

    rows = [issue("a", "A", 3.0, 0, 10, "2019-02-03T10:00:00.000+0300"), issue("b", "A", 3.0, 0, 7, "2019-03-31T23:59:00.000+0000"),
            issue("c", "A", 0.5, 0, 4, "2019-03-01T00:00:00.000+0000"), issue("d", "A", 1.0, 0, 2, "2019-05-01T00:00:00.000+0000"),
            issue("e", "B", 2.0, 0, 2, "2019-05-01T00:00:00.000+0000"), issue("f", None, 2.0, 0, 2, "2019-05-01T00:00:00.000+0000"),
            issue("g", "A", 2.0, 0, 2, "soon"), issue("h", "A", 0.0, 0, 2, "2019-05-01T00:00:00.000+0000")]
    found = {(r["team"], str(r["month"])): tuple(r)[2:] for r in forecasts.forecast_backtest(spark.createDataFrame(rows + rows, ISSUE)).collect()}
    third = 21 / 6.5
    assert found == {("A", "2019-02-01"): (1, None, None, None), ("B", "2019-05-01"): (1, None, None, None),
                     # 10 days over 3 points forecast 10 days for 3 points and 2 for half a point.
                     ("A", "2019-03-01"): (2, 10 / 3, (3 + 2) / 2, (3 - 2) / 2), ("A", "2019-05-01"): (1, third, 2.0, 2.0)}


def test_backtest_equals_a_loop(spark, small):
    issues = read_table(spark, small, "issues")
    days = {r["key"]: r["total_wrkdays"] for r in cycle_time.time_in_status(issues, cycle_time.change_events(issues)).collect()}
    months = {}
    for r in cycle_time.select_issues(issues, None, None, None).where("sp > 0").collect():
        months.setdefault((r["team"], r["resolution_date"].date().replace(day=1)), []).append((Fraction(r["sp"]), days[r["key"]]))
    want, past = {}, {}
    for (team, month), done in sorted(months.items()):
        before = [issue for (t, m), issues in months.items() if t == team and m < month for issue in issues]
        if before:
            rate = Fraction(sum(d for _, d in before)) / sum(p for p, _ in before)
            errors = [math.ceil(p * rate) - d for p, d in done]
            past = float(rate), sum(map(abs, errors)) / len(done), sum(errors) / len(done)
        want[team, month] = (len(done), *(past if before else (None, None, None)))
    assert {(r["team"], r["month"]): tuple(r)[2:] for r in forecasts.forecast_backtest(issues).collect()} == want
