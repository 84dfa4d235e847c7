"""Column types of an undeclared CSV file, and profiles per group."""

import math

import pytest

from tessera.plans.discovery import feed_profile, load_undeclared_csv, region_feed_profile

CSV = '''id,zip,price,day,note,none,mixed
1,05401,1.50,2019-01-31,"a, ""b""
c",,1
-20,12345,2,2019-02-28,,,x
3,,0.25,,plain,,2019-01-01
'''


def test_types_come_from_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(CSV)
    got = load_undeclared_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [
        (1, "id", "bigint", 0, 3), (2, "zip", "string", 1, 3), (3, "price", "double", 0, 3), (4, "day", "date", 1, 3),
        (5, "note", "string", 1, 3), (6, "none", "string", 3, 3), (7, "mixed", "string", 0, 3)]
    typed = spark.read.parquet(str(tmp_path / "out"))
    assert dict(typed.dtypes) == {r.column_name: r.data_type for r in got}
    assert {(r.id, r.zip, r.price, r.note) for r in typed.collect()} == {(1, "05401", 1.5, 'a, "b"\nc'), (-20, "12345", 2.0, None), (3, None, 0.25, "plain")}


def test_long_numbers_keep_their_digits(spark, tmp_path):
    (tmp_path / "in.csv").write_text("""long,longer,fine,coarse
1234567890123456789,12345678901234567890,1.25,0.12345678901234567
-9223372036854775808,1,-100000.0001,2.5
""")
    got = load_undeclared_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")).collect()
    assert [r["data_type"] for r in got] == ["bigint", "string", "double", "string"]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {
        (1234567890123456789, "12345678901234567890", 1.25, "0.12345678901234567"), (-2**63, "1", -100000.0001, "2.5")}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profiles_match_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/order_lines.parquet").toPandas()
    got = {(r.region, r.column_name): r for r in region_feed_profile(spark, folder).collect()}
    assert len(got) == (len(lines.columns) - 1) * lines["region"].nunique(dropna=False)
    for region, part in lines.groupby("region", dropna=False):
        for name in ("sales", "discount", "row_id", "city", "ship_date", "postal_code"):
            r, values = got[region, name], part[name].dropna()
            assert (r["rows"], r.non_null, r.distinct_values) == (len(part), len(values), values.nunique())
            if name in ("sales", "discount", "row_id"):
                numbers = values.astype(float)
                assert (r.min_number, r.max_number, r.min_text) == (numbers.min(), numbers.max(), None)
                assert math.isclose(r.total, numbers.sum(), rel_tol=1e-9) and math.isclose(r["mean"], numbers.mean(), rel_tol=1e-9)
            else:
                assert (r.min_text, r.max_text, r.total) == (str(values.min()), str(values.max()), None)


def test_a_profile_counts_one_column_at_a_time(spark):
    rows = [("a", 1, "x"), ("a", 1, None), ("b", None, ""), (None, 3, "y")]
    got = feed_profile(spark.createDataFrame(rows, "region string, n int, t string"), "region")
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == {
        ("a", "n"): (2, 2, 1, None, None, 1.0, 1.0, 2.0, 1.0), ("b", "n"): (1, 0, 0, None, None, None, None, None, None),
        (None, "n"): (1, 1, 1, None, None, 3.0, 3.0, 3.0, 3.0), ("a", "t"): (2, 1, 1, "x", "x", None, None, None, None),
        ("b", "t"): (1, 1, 1, "", "", None, None, None, None), (None, "t"): (1, 1, 1, "y", "y", None, None, None, None)}
    # Rows are not multiplied by their columns, whose values would all meet in one task.
    assert "explode" not in got._jdf.queryExecution().optimizedPlan().toString()
