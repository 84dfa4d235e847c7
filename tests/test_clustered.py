"""Tables laid out along a curve: right rows from few files."""

import pytest

from tessera.plans import order_lookup
from tessera.sources.clustered import ClusteredTable, write_clustered
from tessera.tables import read_table
from tests.sqlcheck import duck, same_rows


def test_lookups_read_few_files_and_find_all_rows(spark, tmp_path):
    rows = [(f"c{i * 7919 % 500:03}" if i % 3 else "hot", None if i % 50 == 0 else f"p{i * 104729 % 300:03}", i) for i in range(20_000)]
    frame = spark.createDataFrame(rows, "customer string, product string, at long")
    write_clustered(frame, str(tmp_path / "t"), ["customer", "product", "at"])
    table = ClusteredTable(spark, str(tmp_path / "t"))
    assert table.count == 20_000 and table.files <= 64
    for wanted in ({"customer": ("hot", "hot")}, {"customer": ("c100", "c109")}, {"product": ("p007", "p007")}, {"at": (500, 549)},
                   {"customer": ("hot", "hot"), "product": ("p007", "p007")}, {"customer": ("x", "y")}):
        found = table.find(**wanted)
        places = {"customer": 0, "product": 1, "at": 2}
        want = [r for r in rows if all(r[places[k]] is not None and low <= r[places[k]] <= high for k, (low, high) in wanted.items())]
        assert sorted(map(tuple, found.rows.collect()), key=str) == sorted(want, key=str)
        # A third of all rows belong to one customer, and they share files with its neighbours.
        assert found.files_read <= (32 if "hot" in wanted.get("customer", ()) else 16), wanted


@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_lookups_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert same_rows(order_lookup.order_lines_lookup(spark, folder), duck(folder, order_lookup.ORDER_LINES_LOOKUP_SQL))


def test_report_and_no_lines(spark, small, tmp_path):
    lines = read_table(spark, small, "order_lines")
    rows, report = order_lookup.answer(order_lookup.store_lines(lines, str(tmp_path / "a")), {"page": {"position": (10, 12)}})
    assert [r["position"] for r in rows.orderBy("position").collect()] == [10, 11, 12]
    assert report.first()["files_read"] < report.first()["files"]
    none, report = order_lookup.answer(order_lookup.store_lines(lines.limit(0), str(tmp_path / "b")), {"page": {"position": (10, 12)}})
    assert none.collect() == [] and report.first()["files_read"] == 0


def test_lines_are_ordered_and_counted_once_in_one_shuffle(spark, small):
    lines = read_table(spark, small, "order_lines")
    once = order_lookup.lines_in_order(lines.union(lines))
    places = [(r["order_date"], r["row_id"]) for r in once.select("order_date", "row_id").collect()]
    assert places == sorted({(r["order_date"], r["row_id"]) for r in lines.select("order_date", "row_id").collect()})
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
