"""Nearby calls against a comparison of every call with every other."""

import datetime as dt
import math
import random

from tessera.plans import repeat_places

SCHEMA = "CallNumber long, RowID string, Location string, CallDate string"


def metres(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2))


def test_calls_match_all_pairs(spark):
    rng, start = random.Random(1), dt.date(2019, 3, 1)
    centres = [(37.5, -122.25), (0.0, 180.0), (0.0003, -179.9999), (89.9999, 10.0), (-33.0, 0.0)]
    calls = {}
    for i in range(500):
        lat, lon = rng.choice(centres)
        spot = lat - rng.choice([0, 0, rng.random() * 0.003]), lon + rng.choice([0, 0, rng.random() * 0.003 * (lon < 180)])
        calls[i] = (round(spot[0], 6), round(spot[1], 6)), start + dt.timedelta(rng.randint(0, 60))
    rows = [(i, f"{i}-A", f"({lat:.6f}, {lon:.6f})", f"{day:%m/%d/%Y}" if i % 9 else f"{day}") for i, ((lat, lon), day) in calls.items()]
    # Later records of a call don't count, nor do calls without a place or day.
    rows += [(i, f"{i}-B", "(1.0, 1.0)", "01/01/2019") for i in range(0, 500, 7)] + rows[::5]
    rows += [(900, "900-A", None, "03/02/2019"), (901, "901-A", "(37.5, -122.25)", "?"), (902, "902-A", "here", "03/02/2019")]
    want = {}
    for i, (spot, day) in calls.items():
        near = [d for j, (other, d) in calls.items() if i != j and 0 <= (day - d).days <= 7 and metres(spot, other) <= 100]
        want[i] = day, len(near), max(near, default=None)
    found = [tuple(r) for r in repeat_places.repeat_places(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert {r[0]: r[1:] for r in found} == want and len(found) == len(want)
    assert len({n for _, n, _ in want.values()}) > 5


def test_many_places_close_together_at_different_times(spark):
    """Made-up calls, one a day and each from another place on one square."""
    start, n = dt.date(1980, 1, 1), 20_000
    rows = [(i, f"{i}-A", f"(37.5, {-122.25 - i * 1e-8:.8f})", f"{start + dt.timedelta(i)}") for i in range(n)]
    found = repeat_places.repeat_places(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: r[1:] for r in found} == {
        i: (start + dt.timedelta(i), min(i, 7), start + dt.timedelta(i - 1) if i else None) for i in range(n)}
