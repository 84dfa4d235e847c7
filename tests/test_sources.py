import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import contacts
from tessera.sources import calls_csv
from tessera.tables import read_table
from tests.sqlcheck import rows_of_spark


def test_contacts_export_round_trip(spark, odd):
    cleaned = contacts.clean_contacts(read_table(spark, odd, "contacts"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    contacts.export_csv(cleaned, path)
    # The cleaned list holds no nulls, so every blank field in the file stands for ''.
    text_cols = [c for c in cleaned.columns if c != "CustomerID"]
    assert cleaned.filter(" OR ".join(f"{c} IS NULL" for c in text_cols)).count() == 0
    back = spark.read.option("header", True).schema(cleaned.schema).csv(path).fillna("", subset=text_cols)
    assert sorted(map(repr, rows_of_spark(back))) == sorted(map(repr, rows_of_spark(cleaned)))


def test_calls_csv_round_trip_keeps_white_space(spark, odd):
    calls = read_table(spark, odd, "fire_calls")
    path = os.path.join(tempfile.mkdtemp(prefix="calls-"), "csv")
    calls.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    out = os.path.join(tempfile.mkdtemp(prefix="calls-"), "parquet")
    typed = calls_csv.ingest_calls(spark, path, out)
    try:
        assert sorted(map(repr, rows_of_spark(typed.select(*calls.columns)))) == sorted(map(repr, rows_of_spark(calls)))
        assert spark.read.parquet(out).count() == calls.count()
        assert typed.filter(F.col("CallType").endswith(" ")).count() == calls.filter(F.col("CallType").endswith(" ")).count()
    finally:
        typed.unpersist()


def test_stamped_export_overwrite_and_append(spark, odd):
    import datetime as dt
    from tessera.plans.warehouse import returns_export_stamped
    target = os.path.join(tempfile.mkdtemp(prefix="returns-"), "target")
    n = read_table(spark, odd, "returned_orders").count()
    first = returns_export_stamped(spark, odd, dt.date(2024, 1, 31), "overwrite", target)
    assert first.count() == n and {r.return_date for r in first.select("return_date").distinct().collect()} == {dt.date(2024, 1, 31)}
    both = returns_export_stamped(spark, odd, dt.date(2024, 2, 29), "append", target)
    assert both.count() == 2 * n
    again = returns_export_stamped(spark, odd, dt.date(2024, 3, 31), "overwrite", target)
    assert again.count() == n and again.select("return_date").distinct().count() == 1


def test_command_line_runs_a_job(spark, small):
    from tessera.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "week")
    main(["plans.calls.calls_busiest_week", small, out, "--arg", "year=2018"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].calls_qty > 0
