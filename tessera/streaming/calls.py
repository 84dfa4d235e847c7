"""Continuous ingest of arriving call records, and streaming daily counts.

Both jobs are restart-safe through Spark's checkpoint log: the ingest writes
with the file sink (its commit log makes each micro-batch land exactly once),
and the counts job writes each micro-batch's added counts under its batch id,
so a replayed batch replaces only what it wrote before.

Repeats are recognised by RowID with no event-time limit. Call dates cannot
bound the state, because day and month are swapped on some records, putting
them months ahead of their neighbours; a watermark on them would drop genuine
later records. The RowID state lives in the RocksDB state store, on local
disk of the executors that own each key range and checkpointed with the
query, so it can grow past memory. A caller with a trustworthy event-time
column can pass ``lateness`` to bound the state instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import parse_date, parse_date_mixed

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
INGEST_COLUMNS = ("RowID", "CallNumber", "UnitID", "IncidentNumber", "CallType", "CallDate", "Zipcode",
                  "Neighborhood", "City", "NumAlarms", "Delay")


def with_event_time(df: DataFrame) -> DataFrame:
    """call_date (MM/dd/yyyy, else yyyy-MM-dd) and event_time, the call day as a timestamp
    (the watch date when the call date is unreadable), for callers who bound state by it."""
    d = parse_date_mixed("CallDate")
    return (df.withColumn("call_date", d)
            .withColumn("event_time", F.coalesce(d, parse_date("WatchDate", "MM/dd/yyyy")).cast("timestamp")))


def deduplicated_calls(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Arriving call records with repeats of a RowID dropped across micro-batches."""
    typed = with_event_time(stream).select(*INGEST_COLUMNS, "call_date", "event_time")
    if lateness:
        return typed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["RowID"])
    return typed.dropDuplicates(["RowID"])


def _use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose another store.

    The store is recorded in the query's checkpoint at its first start, so a
    restarted query keeps the store it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append deduplicated records to a Parquet table at ``target``; progress lives in ``checkpoint``."""
    _use_disk_state(stream.sparkSession)
    w = (deduplicated_calls(stream).drop("event_time").writeStream.format("parquet")
         .option("path", target).option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_daily_counts(stream: DataFrame, deltas: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count distinct records per (call_date, CallType) as they arrive.

    The stream is deduplicated on RowID (the only stateful step, so records
    pass on the moment they are first seen); each micro-batch then writes the
    counts it adds under ``deltas/batch_id=<n>``. A replay of batch n after a
    restart recomputes the same rows from the checkpointed state and replaces
    only batch n's own folder. ``final_counts`` sums the increments.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("call_date").isNotNull()).groupBy("call_date", "CallType")
         .agg(F.count(F.lit(1)).alias("calls"))
         .write.mode("overwrite").parquet(os.path.join(deltas, f"batch_id={batch_id}")))

    _use_disk_state(stream.sparkSession)
    w = (deduplicated_calls(stream).writeStream.outputMode("append").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def final_counts(spark: SparkSession, deltas: str) -> DataFrame:
    """Counts per (call_date, CallType): the sum of every micro-batch's increments."""
    return (spark.read.parquet(deltas).groupBy("call_date", "CallType")
            .agg(F.sum("calls").cast("long").alias("calls")))


def write_final_counts(spark: SparkSession, deltas: str, target: str) -> DataFrame:
    """Write the final counts to the table at ``target``, replacing what it held, and read it back."""
    final_counts(spark, deltas).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
