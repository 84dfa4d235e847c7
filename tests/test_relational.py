import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.sources import files


@pytest.fixture(scope="module")
def people(spark):
    rows = [("a", 1, 10.0, "x"), ("b", None, 20.0, "y"), (None, 3, None, "x"), ("a", 4, 5.0, None), ("c", 4, 7.5, "z")]
    return spark.createDataFrame(rows, "k string, n int, v double, t string")


def test_select_like_and_by_type(people):
    assert R.select_like(people, "k").columns == ["k"]
    assert R.select_by_type(people, "number").columns == ["n", "v"]
    assert R.select_by_type(people, "string").columns == ["k", "t"]


def test_negation_keeps_missing(people):
    got = sorted((r.k or "") for r in R.exclude_values(people, "k", ["a"]).collect())
    pdf = people.toPandas()
    want = sorted((x or "") for x in pdf[~pdf.k.isin(["a"])].k)
    assert got == want == ["", "b", "c"]
    assert R.delete_where(people, "t", "x").count() == 3


def test_update_where(people):
    got = {r.k: r.v for r in R.update_where(people, F.col("k") == "a", "v", 0.0).collect() if r.k}
    assert got["a"] == 0.0 and got["b"] == 20.0


def test_join_missing_keys_match(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "k string, b int")
    inner = R.join_keys_match_missing(a, b, ["k"]).collect()
    assert [(r.k, r.a, r.b) for r in inner] == [(None, 1, 10)]
    full = sorted((r.k or "", r.a, r.b) for r in R.join_keys_match_missing(a, b, ["k"], "full").collect())
    assert full == [("", 1, 10), ("x", 2, None), ("y", None, 20)]


def test_join_suffixed(spark):
    a = spark.createDataFrame([(1, "p")], "id int, name string")
    b = spark.createDataFrame([(1, "q")], "id int, name string")
    assert R.join_suffixed(a, b, "id").columns == ["id", "name_left", "name_right"]


def test_agg_every_column_matches_pandas(people):
    got = {r.k: (r.n, r.v) for r in R.agg_every_column(people, ["k"], "mean").collect()}
    want = people.toPandas().groupby("k")[["n", "v"]].mean()
    def same(a, b):
        return (a is None and pd.isna(b)) or a == pytest.approx(b)
    for k, (n, v) in got.items():
        assert same(n, want.loc[k, "n"]) and same(v, want.loc[k, "v"])
    assert None not in got
    mx = {r.k: r.t for r in R.agg_every_column(people, ["k"], "max").collect()}
    assert mx["a"] == "x"


def test_agg_multi_names(people):
    out = R.agg_multi(people, ["k"], {"v": ["sum", "max"], "n": ["count"]})
    assert out.columns == ["k", "v_sum", "v_max", "n_count"]
    sc = {r.k: (r.size, r["count"]) for r in R.size_and_count(people, ["k"], "n").collect()}
    assert sc["a"] == (2, 2) and sc["b"] == (1, 0)


def test_first_and_argmax(spark):
    df = spark.createDataFrame([("g", 3, 1.0), ("g", 1, 5.0), ("g", 2, 5.0), ("h", 1, None)], "g string, pos int, v double")
    assert {r.g: r.v for r in R.first_by(df, ["g"], "v", ["pos"]).collect()} == {"g": 5.0, "h": None}
    top = R.argmax_rows(df, "v", "pos").collect()
    assert [(r.g, r.pos) for r in top] == [("g", 1)]


def test_transpose(spark):
    df = spark.createDataFrame([("m1", 1.0, 2.0), ("m2", 3.0, 4.0)], "k string, a double, b double")
    got = {r.column: (r.m1, r.m2) for r in R.transpose_small(df, "k").collect()}
    assert got == {"a": (1.0, 3.0), "b": (2.0, 4.0)}


def test_positions(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(20)], "i int, s string").repartition(4)
    assert [r.i for r in R.tail(df, 3, ["i"]).collect()] == [17, 18, 19]
    assert [r.i for r in R.slice_rows(df, ["i"], 5, 8).collect()] == [5, 6, 7]
    assert sorted(r.i for r in R.rows_at(df, ["i"], [0, 4, 19]).collect()) == [0, 4, 19]
    down = {r.i: r.position for r in R.renumber(df, ["i"], start=1, descending=True).collect()}
    assert down[0] == 20 and down[19] == 1


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sorted(r.x for r in R.union_distinct(a, b).collect()) == [1, 2, 3]
    assert [r.x for r in R.intersect_distinct(a, b).collect()] == [2]
    assert [r.x for r in R.except_distinct(a, b).collect()] == [1]
    assert R.union_all(a, b.withColumn("y", F.lit(1))).count() == 5


def test_csv_inferred_two_digit_years(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    pd.DataFrame({"id": [1, 2], "d": ["7/4/75", "1/2/05"]}).to_csv(path, index=False)
    got = {r.id: r.d for r in files.read_csv_inferred(spark, path, ["d"]).collect()}
    assert got == {1: dt.date(1975, 7, 4), 2: dt.date(2005, 1, 2)}


def test_text_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="txt-"), "out")
    df = spark.createDataFrame([("one",), ("two",)], "value string")
    files.write_text(df, folder)
    files.write_text(df, folder, mode="append")
    assert files.read_text(spark, folder).count() == 4
    parts = [f for f in os.listdir(folder) if f.startswith("part-") and os.path.getsize(os.path.join(folder, f)) > 0]
    whole = files.read_text(spark, folder, whole=True)
    assert whole.count() == len(parts)
    assert sum(r.value.count("\n") for r in whole.collect()) == 4


def test_table_lifecycle(spark):
    files.create_table(spark, "managers", "person string, region string", schema="stage_test")
    rows = spark.createDataFrame([("Ann", "West")], "p string, r string")
    files.insert_by_position(rows, "stage_test.managers")
    files.insert_by_position(rows, "stage_test.managers", overwrite=True)
    assert spark.table("stage_test.managers").collect()[0].person == "Ann"
    assert spark.table("stage_test.managers").count() == 1


def test_group_sum_of_all_missing_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0), (None, 5.0)], "k string, v double")
    got = {r.k: r.v for r in R.agg_every_column(df, ["k"], "sum").collect()}
    assert got == {"a": 0.0, "b": 2.0}


def test_select_float_and_integer_columns(spark):
    df = spark.createDataFrame([(1, 2.0, "x", 3)], "i int, f double, s string, l long")
    assert R.select_by_type(df, "float").columns == ["f"]
    assert R.select_by_type(df, "integer").columns == ["i", "l"]
