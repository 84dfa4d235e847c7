"""Exported issues with nested change logs, read as JSON with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of one exported issue with its expanded change log.
ISSUE_SCHEMA = (
    "key STRING, title STRING, sp DOUBLE, project STRING, type STRING, team STRING, resolution STRING, "
    "resolution_date STRING, histories ARRAY<STRUCT<created: STRING, "
    "items: ARRAY<STRUCT<field: STRING, fromString: STRING, toString: STRING>>>>")


def read_issue_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines of exported issues; no schema inference, no cap on the issue count."""
    return spark.read.schema(ISSUE_SCHEMA).json(path)


def write_change_events(events: DataFrame, path: str) -> None:
    """Store the flat change-event table, clustered by issue key for later per-issue work."""
    events.repartition("key").sortWithinPartitions("key", "history_pos", "item_pos").write.mode("errorifexists").parquet(path)
