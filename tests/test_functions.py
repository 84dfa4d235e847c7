import datetime as dt

import numpy as np

from tessera.functions.dates import add_workdays, iso_wallclock, parse_date_mixed, workdays_between
from tessera.functions.text import phone_dashes, split_part_at_commas


def test_workdays_match_numpy(spark):
    rng = np.random.default_rng(7)
    base = dt.date(2019, 1, 1)
    pairs = [(base + dt.timedelta(days=int(a)), base + dt.timedelta(days=int(b))) for a, b in rng.integers(0, 500, size=(400, 2))]
    df = spark.createDataFrame(pairs, "b date, e date")
    got = [r[0] for r in df.select(workdays_between("b", "e")).collect()]
    want = []
    for b, e in pairs:
        if b <= e:
            want.append(int(np.busday_count(b, e)))
        else:
            want.append(-int(np.busday_count(e + dt.timedelta(days=1), b + dt.timedelta(days=1))))
    assert got == want


def test_add_workdays_match_numpy(spark):
    base = dt.date(2019, 11, 1)
    cases = [(base + dt.timedelta(days=s), k) for s in range(14) for k in range(0, 40, 3)]
    df = spark.createDataFrame(cases, "s date, k int")
    got = [r[0] for r in df.select(add_workdays("s", "k")).collect()]
    want = []
    for s, k in cases:
        if k <= 0:
            want.append(s)
        else:
            want.append(np.busday_offset(np.datetime64(s + dt.timedelta(days=1)), k - 1, roll="forward").astype(dt.date))
    assert got == want


def test_forecast_example_date(spark):
    df = spark.createDataFrame([(dt.date(2019, 11, 25), 37)], "s date, k int")
    assert df.select(add_workdays("s", "k")).first()[0] == dt.date(2020, 1, 15)


def test_wallclock_keeps_local_time(spark):
    df = spark.createDataFrame([("2019-06-03T23:30:00.000+0300",), ("2019-06-03T23:30:00.000-0500",), ("junk",)], "s string")
    got = [r[0] for r in df.select(iso_wallclock("s")).collect()]
    assert got == [dt.datetime(2019, 6, 3, 23, 30), dt.datetime(2019, 6, 3, 23, 30), None]


def test_mixed_dates(spark):
    df = spark.createDataFrame([("11/05/2018",), ("2018-11-05",), ("02/30/2018",), (" 11/05/2018",), ("5/11/2018",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_date_mixed("d")).collect()]
    assert got == [dt.date(2018, 11, 5), dt.date(2018, 11, 5), None, None, None, None]


def test_phone_examples(spark):
    # Made-up phone numbers for the test.
    cases = {"202/555/0143": "202-555-0143", "(202) 555-0143": "202-555-0143", "202555014399": "202-555-0143",
             "N/a": "", "12": "12", "12345": "123-45-", None: ""}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = [r[0] for r in df.select(phone_dashes("p")).collect()]
    assert got == list(cases.values())


def test_address_split_examples(spark):
    df = spark.createDataFrame([("1 Elm St",), ("1 Elm St, Ohio, 44101, US",), (None,)], "a string")
    got = [tuple(r) for r in df.select(*[split_part_at_commas("a", i) for i in range(3)]).collect()]
    assert got == [("1 Elm St", None, None), ("1 Elm St", " Ohio", " 44101, US"), (None, None, None)]
