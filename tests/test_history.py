"""Issue history, statements and spellings on small made-up rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import customers, spelling
from tessera.functions.dates import iso_wallclock
from tessera.plans.cycle_time import change_events
from tessera.plans.issue_history import carryover, cumulative_flow, state_on, workflow_paths
from tessera.tables import read_table

ISSUES = "key string, histories array<struct<created string, items array<struct<field string, fromString string, toString string>>>>"


def log(*changes):
    return [(time, [(field, old, new)]) for time, field, old, new in changes]


ROWS = [
    ("A", log(("2019-12-30T10:00:00.000+0300", "status", "Open", "Development: In Progress"), ("2019-12-31T23:59:00.000+0300", "Flagged", None, "Impediment"),
              ("2020-01-01T00:00:00.000+0300", "status", "Development: In Progress", "Open"), ("2020-01-02T00:00:00.000+0300", "assignee", "Kim", None))),
    ("B", log(("2019-01-01T00:00:00.000+0000", "Flagged", None, "Impediment"), ("2019-01-02T00:00:00.000+0000", "Flagged", "Impediment", None),
              ("bad", "duedate", None, "2019-05-05"))),
    ("C", []),
    ("D", log(("2019-01-01T00:00:00.000+0000", "status", "open", "DEVELOPMENT: in progress"), ("2019-01-02T00:00:00.000+0000", "status", "x", "Open"))),
]


def test_state_on_a_day(spark):
    issues = spark.createDataFrame(ROWS + ROWS[:1], ISSUES)
    got = {r.key: (r.fields, r.status, r.assignee, r.duedate) for r in state_on(issues, dt.date(2019, 12, 31)).collect()}
    assert got == {
        "A": ({"status": "Development: In Progress", "Flagged": "Impediment", "assignee": "Kim"}, "Development: In Progress", "Kim", "not set"),
        "B": ({}, "not set", "not set", "not set"), "C": ({}, "not set", "not set", "not set"),
        "D": ({"status": "Open"}, "Open", "not set", "not set")}


def test_paths_through_the_workflow(spark):
    got = workflow_paths(spark.createDataFrame(ROWS + ROWS[:1], ISSUES)).collect()
    assert [(r.path, r.issues, r.share, r.revisited) for r in got] == [(["open", "development: in progress", "open"], 2, 1.0, ["open"])]


def test_title_case_and_amounts(spark):
    row = spark.createDataFrame([("mary o'neil-SMITH ÉVA",)], "n string").select(
        customers.title_case(F.col("n")), customers.amount(F.lit("2.0050").cast("decimal(18,4)")), customers.amount(F.lit("7").cast("decimal(18,4)"))).first()
    assert tuple(row) == ("Mary O'Neil-Smith Éva", "2.01", "7.00")


def test_statements_add_up(spark, small):
    for r in customers.customer_statements(spark, small).limit(50).collect():
        first, *orders, last = r.statement.split("\n")
        assert first.startswith("Statement for ") and first.endswith(", 2019-11") and len(orders) >= r.orders > 0 and orders == sorted(orders)
        assert abs(sum(float(o.rsplit(" ", 1)[1]) for o in orders) - float(last[7:])) < 0.01 * len(orders)


def test_calls_are_written_with_standard_spellings(spark, small, tmp_path):
    found = spelling.calls_unify_spelling(spark, small, str(tmp_path / "calls"))
    written = spark.read.parquet(str(tmp_path / "calls"))
    assert written.count() == spark.read.parquet(f"{small}/fire_calls.parquet").count()
    again = spelling.spellings(written, spelling.CALL_CATEGORIES)
    assert again.where("value != standard").count() == 0
    assert again.agg(F.sum("rows")).first() == found.agg(F.sum("rows")).first()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cumulative_flow_matches_a_day_by_day_count(spark, request, which):
    issues = read_table(spark, request.getfixturevalue(which), "issues")
    teams = {r.key: r.team for r in issues.select("key", "team").collect()}
    events = [r for r in change_events(issues).orderBy("key", "history_pos", "item_pos").collect()
              if r.field == "status" and r.created and r.to_value is not None]
    first, last = min(r.created.date() for r in events), max(r.created.date() for r in events)
    got = {(r.team, r.day, r.status): r.issues for r in cumulative_flow(issues).collect()}
    assert len(got) == len(set(teams.values())) * len({r.to_value.lower() for r in events}) * ((last - first).days + 1)
    for day in (first, first + dt.timedelta(40), first + dt.timedelta(333), last):
        stand = {r.key: r.to_value.lower() for r in events if r.created.date() <= day}
        assert Counter({k[::2]: n for k, n in got.items() if k[1] == day and n}) == Counter((teams[k], s) for k, s in stand.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_carryover_matches_a_walk_through_the_logs(spark, request, which):
    sprints, logs, issues = (read_table(spark, request.getfixturevalue(which), name) for name in ("sprints", "sprint_logs", "issues"))
    known = {r.key: r for r in issues.select("key", "sp", iso_wallclock("resolution_date").alias("done")).collect()}
    moves = {r.key: [(dt.datetime.fromisoformat(c.created[:23]), c.to_sprint) for c in r.changes if c.created] for r in logs.collect()}

    def members(sprint, moment):
        return {k for k, m in moves.items() if k in known and [s for t, s in m if t < moment][-1:] == [sprint]}

    for r in carryover(sprints, logs, issues).collect():
        start, end = (dt.datetime.combine(d, dt.time()) for d in (r.start_date, r.end_date + dt.timedelta(1)))
        at_end = members(r.sprint, end)
        left = {k for k in at_end if not (known[k].done and known[k].done < end)}
        assert (r.planned, r.at_end, r.done, r.carried) == (len(members(r.sprint, start)), len(at_end), len(at_end - left), len(left))
        assert r.carried_points == sum(known[k].sp or 0 for k in left) and r.carried_share == (len(left) / len(at_end) if at_end else None)


def test_the_last_day_of_a_sprint_counts(spark):
    log = "key string, changes array<struct<created:string,from_sprint:string,to_sprint:string>>"
    logs = spark.createDataFrame([("a", [("2019-01-01T10:00:00.000+0000", None, "S")]), ("b", [("2019-01-14T10:00:00.000+0000", None, "S")]),
                                  ("c", [("2019-01-15T00:00:00.000+0000", None, "S")])], log)
    issues = spark.createDataFrame([("a", 2.0, "2019-01-14T10:00:00.000+0000"), ("b", 3.0, None), ("c", 5.0, None)],
                                   "key string, sp double, resolution_date string")
    sprints = spark.createDataFrame([("S", "T", dt.date(2019, 1, 1), dt.date(2019, 1, 14))], "sprint string, team string, start_date date, end_date date")
    assert tuple(carryover(sprints, logs, issues).first())[4:] == (0, 2, 1, 1, 3.0, 0.5)
