"""Stream jobs on small arriving files built by the test (call records made up for the test)."""

import os
import tempfile

from tessera.streaming.calls import start_daily_counts, start_ingest, write_final_counts

SCHEMA = ("CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, CallDate STRING, WatchDate STRING, "
          "Zipcode INT, Neighborhood STRING, City STRING, NumAlarms INT, Delay FLOAT, RowID STRING")


def _row(n, unit, day, call_type="Fire", date_text=None):
    date = date_text or f"01/{day:02d}/2019"
    return (n, unit, n * 10, call_type, date, f"01/{day:02d}/2019", 73104, "Centre", "Port Halcyon", 1, 1.5, f"{n}-{unit}")


BATCHES = [
    [_row(1, "E1", 1), _row(2, "E2", 2), _row(2, "E2", 2)],
    [_row(3, "E3", 20), _row(1, "E1", 1), _row(4, "E4", 3)],          # a repeat from the first file and a late call
    [_row(5, "E5", 21, call_type=None), _row(6, "E6", 21, date_text="2019-01-21"), _row(7, "E7", 22, date_text="bad")],
]


def _arrive(spark, inbox, i):
    spark.createDataFrame(BATCHES[i], SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"part-{i}"))


def _run(spark, starter):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ckpt = os.path.join(base, "inbox"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    os.makedirs(inbox)
    for first, last in ((0, 2), (2, 3)):  # two files arrive, the job stops, one more arrives, the job restarts
        for i in range(first, last):
            _arrive(spark, inbox, i)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(inbox)
        starter(stream, out, ckpt).awaitTermination()
    return out


def test_ingest_keeps_each_record_once(spark):
    out = _run(spark, start_ingest)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    rows = spark.read.parquet(out).collect()
    assert sorted(r.RowID for r in rows) == ["1-E1", "2-E2", "3-E3", "4-E4", "5-E5", "6-E6", "7-E7"]
    dates = {r.RowID: r.call_date for r in rows}
    assert str(dates["6-E6"]) == "2019-01-21" and dates["7-E7"] is None


def test_daily_counts_equal_batch_counts(spark):
    out = _run(spark, start_daily_counts)
    target = out + "-target"
    write_final_counts(spark, out, target)
    got = {(str(r.call_date), r.CallType): r.calls for r in spark.read.parquet(target).collect()}
    assert got == {("2019-01-01", "Fire"): 1, ("2019-01-02", "Fire"): 1, ("2019-01-20", "Fire"): 1,
                   ("2019-01-03", "Fire"): 1, ("2019-01-21", None): 1, ("2019-01-21", "Fire"): 1}
