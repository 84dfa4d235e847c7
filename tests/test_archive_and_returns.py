"""Archived statements read back from text, and returns reports from a bucketed table."""

import datetime as dt
from decimal import Decimal

from tessera.plans import returns, statement_archive
from tessera.sources.records import read_records, write_records
from tessera.tables import read_table
from tests.sqlcheck import duck, same_rows


def test_records_keep_any_text_across_file_splits(spark, tmp_path):
    rows = [([f"{i}", "a\nb", "\\n", "\\", "\\\\n\x1e\\e", "", "\r\n\t", "é" * (i % 50)],) for i in range(5000)] + [([""],)]
    frame = spark.createDataFrame(rows, "f array<string>")
    write_records(frame, frame["f"], str(tmp_path / "r"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        found = read_records(spark, str(tmp_path / "r"))
        assert found.rdd.getNumPartitions() > 20
        assert sorted(r["fields"] for r in found.collect()) == sorted(r for r, in rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_untouched_archive_agrees(spark, small):
    found = statement_archive.statements_reconcile(spark, small)
    assert same_rows(found, duck(small, statement_archive.STATEMENTS_RECONCILE_SQL))


def test_changed_amounts_and_names_like_statements(spark, tmp_path):
    # Made-up names and ids that imitate parts of a statement.
    name, day = "Ann\n2019-11-01 X-1: 1 item(s), 5.00\nTotal: 5.00", dt.date(2019, 11, 2)
    lines = [(1, "C\n1", name, day, "O: 1 item(s), 1.00\n2019-11-02 O", Decimal("2.5050")), (2, "C2", "Bob", day, "O2", Decimal("-1.0000"))]
    schema = "row_id long, customer_id string, customer_name string, order_date date, order_id string, sales decimal(18,4)"
    frame = spark.createDataFrame(lines + lines[:1], schema)
    statement_archive.write_archive(frame, str(tmp_path / "a"))
    archived = statement_archive.read_archive(spark, str(tmp_path / "a"))
    good = {r["customer_id"]: tuple(r)[1:] for r in statement_archive.reconcile(archived, frame).collect()}
    assert good == {"C\n1": (name, day, lines[0][4], 1, Decimal("2.51"), Decimal("2.51"), True),
                    "C2": ("Bob", day, "O2", 1, Decimal("-1.00"), Decimal("-1.00"), True)}
    late = spark.createDataFrame([(2, "C2", "Bob", day, "O2", Decimal("-1.1"))], schema)
    assert {r["customer_id"]: (r["booked"], r["agrees"]) for r in statement_archive.reconcile(archived, late).collect()} == {
        "C\n1": (None, False), "C2": (Decimal("-1.10"), False)}


def test_returns_match_sql_and_lines_are_not_shuffled(spark, small):
    for _ in range(2):  # a rerun replaces the stored table
        found = returns.returns_by_attribute(spark, small)
        assert same_rows(found, duck(small, returns.RETURNS_BY_ATTRIBUTE_SQL))
    assert spark.table(returns.TABLE).count() == read_table(spark, small, "order_lines").count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning(order_id" not in plan
