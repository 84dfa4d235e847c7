"""Table comparison against a comparison of all rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tessera.operators import compare

SCHEMA = "id long, name string, day date, price decimal(18,4), there int"


def plain(old, new):
    old, new = ({row[0]: row for row in rows} for rows in (old, new))
    text = lambda v: None if v is None else f"{v:f}" if isinstance(v, Decimal) else str(v)
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            yield key, "removed" if key in old else "added", "id", *(str(key) if key in side else None for side in (old, new))
        else:
            yield from ((key, "changed", name, text(a), text(b)) for name, a, b in
                        zip(("name", "day", "price", "there"), old[key][1:], new[key][1:]) if a != b)


@pytest.mark.parametrize("size", [1, 7, 1024])
def test_changes_match_a_comparison_of_all_rows(spark, monkeypatch, size):
    monkeypatch.setattr(compare, "RANGE", size)
    rng = random.Random(size)
    row = lambda i: (i, rng.choice([None, "", "a", "A", "a "]), rng.choice([None, dt.date(2019, 1, 2)]),
                     rng.choice([None, Decimal("0.0000"), Decimal("12.5000")]), rng.choice([None, 1]))
    old = [row(i) for i in range(-60, 300)]
    new = [row(r[0]) if r[0] % 40 == 0 else r for r in old[50:]] + [row(i) for i in range(5000, 5020)]
    frames = [spark.createDataFrame(rows + rows[::3], SCHEMA) for rows in (old, new)]
    found = [tuple(r) for r in compare.table_changes(*frames, "id").collect()]
    assert sorted(found, key=repr) == sorted(plain(old, new), key=repr)
    back = [tuple(r) for r in compare.table_changes(*frames[::-1], "id").collect()]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted(back, key=repr) == sorted(((k, swap[c], n, b, a) for k, c, n, a, b in found), key=repr)
    assert compare.table_changes(frames[0], frames[0], "id").collect() == []
    assert compare.table_changes(frames[0].limit(0), frames[0], "id").count() == len(old)


def test_only_rows_that_differ_are_joined_whole(spark):
    """Rows of a range with one change in it are told apart by their digests."""
    old = spark.range(3000).selectExpr("id", "'same' AS name")
    new = spark.range(1, 3001).selectExpr("id", "if(id % 1000 = 500, 'new', 'same') AS name")
    found = {r["key"]: (r["before"] is None, r["now"] is None) for r in compare._different_keys(old, new, "id").collect()}
    assert found == {0: (False, True), 3000: (True, False)} | {key: (False, False) for key in (500, 1500, 2500)}
