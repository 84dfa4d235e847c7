"""List alignment and workflow conformance against all ways to align."""

import itertools
import random

from tessera.operators.alignment import common_places
from tessera.plans import issue_history
from tessera.tables import read_table


def best_alignment(standard, path):
    """Try every choice of places in both lists."""
    for size in range(min(len(standard), len(path)), -1, -1):
        ways = [(a, b) for a in itertools.combinations(range(len(standard)), size) for b in itertools.combinations(range(len(path)), size)
                if [standard[i] for i in a] == [path[j] for j in b]]
        if ways:
            return list(zip(*min(ways)))


def test_alignment_is_the_first_of_the_longest():
    rng = random.Random(1)
    for _ in range(3000):
        standard, path = (rng.choices("abcd", k=rng.randint(0, 6)) for _ in range(2))
        assert common_places(standard, path) == best_alignment(standard, path)


def test_conformance(spark, odd):
    issues = read_table(spark, odd, "issues")
    paths = {r["key"]: r["path"] for r in issue_history.issue_paths(issues).collect()}
    resolved = {r["key"] for r in issues.where("resolution is not null").collect()}
    rows = issue_history.workflow_conformance(issues).collect()
    assert {r["key"] for r in rows} == resolved & set(paths) and len(rows) == len({r["key"] for r in rows})
    standard = issue_history.STANDARD_WORKFLOW
    for r in rows:
        shared = best_alignment(standard, paths[r["key"]])
        left, right = ({pair[side] for pair in shared} for side in (0, 1))
        assert r["skipped"] == [s for i, s in enumerate(standard) if i not in left]
        assert r["added"] == [s for j, s in enumerate(paths[r["key"]]) if j not in right]
        assert r["deviations"] == len(r["skipped"]) + len(r["added"])
