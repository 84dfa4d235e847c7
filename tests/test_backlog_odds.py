"""Backlog odds against all ways in which weeks can follow each other."""

import datetime as dt
import itertools
import random

from tessera.plans import cycle_time, forecasts
from tessera.tables import read_table


def test_weeks_match_all_ways():
    assert forecasts.weeks_needed(1, [1] * 13 + [0] * 13) == [1, 3, 5]
    assert forecasts.weeks_needed(3, [0, 0]) == [None] * 3
    rng = random.Random(1)
    for _ in range(60):
        pace, backlog = [rng.randint(0, 3) for _ in range(3)], rng.randint(1, 5)
        if not all(pace):
            pace[0] = 2
        found = forecasts.weeks_needed(backlog, pace, (50, 85))
        for percent, weeks in zip((50, 85), found):
            for n in (weeks - 1, weeks):
                if n > 9:
                    continue
                done = sum(sum(way) >= backlog for way in itertools.product(pace, repeat=n))
                assert (100 * done >= percent * 3 ** n) == (n == weeks), (pace, backlog, percent, n)


def test_teams(spark, small):
    issues, start = read_table(spark, small, "issues"), dt.date(2019, 11, 25)
    found = {r["team"]: tuple(r)[1:] for r in forecasts.backlog_odds(issues).collect()}
    rows = {r["key"]: r for r in issues.collect()}.values()
    done = [(r["team"], (start - r["resolution_date"].date()).days) for r in cycle_time.select_issues(issues, None, None, None).collect()]
    want = {}
    for team in {r["team"] for r in rows} - {None}:
        backlog = sum(r["team"] == team and r["project"] == "Development" and r["type"] != "Epic" and r["resolution"] is None for r in rows)
        pace = [sum(t == team and 7 * week < days <= 7 * week + 7 for t, days in done) for week in range(26)]
        if backlog:
            want[team] = (backlog, sum(pace), *forecasts.weeks_needed(backlog, pace))
    assert found == want and found
