"""Finding what differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import join_suffixed
from tessera.session import shared_dir

#: Keys whose rows share a digest.
RANGE = 1024
#: Up to this many keys of changed rows, some 100 MB, are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 4_000_000


def _row_digest(rows: DataFrame) -> Column:
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(rows.columns)))


def _digests(rows: DataFrame, key: str) -> DataFrame:
    """One digest for each range of keys; repeated rows don't change it."""
    return (rows.groupBy(F.floor(F.col(key) / RANGE).alias("range"))
            .agg(F.xxhash64(F.sort_array(F.collect_set(_row_digest(rows)))).alias("digest")))


def _different_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """key, before, now: the digests of rows that are not the same in both versions, null where there is no row."""
    pair = _digests(old, key).join(_digests(new, key).withColumnRenamed("digest", "now"), "range", "full")
    differ = pair.where(~F.col("digest").eqNullSafe(F.col("now"))).select("range")

    def suspects(rows: DataFrame, before: bool) -> DataFrame:
        digest, none = _row_digest(rows), F.lit(None).cast("long")
        short = rows.select(F.floor(F.col(key) / RANGE).alias("range"), F.col(key).alias("key"),
                            (digest if before else none).alias("before"), (none if before else digest).alias("now"))
        return short.join(differ, "range", "left_semi")

    return (suspects(old, True).unionByName(suspects(new, False)).groupBy("key").agg(F.max("before").alias("before"), F.max("now").alias("now"))
            .where(~F.col("before").eqNullSafe(F.col("now"))))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every difference between two versions with the same columns and a whole-number key.

    Columns: the key, change ("added", "removed" or "changed"), column_name, old_value, new_value (as text).
    A changed row has one row per column that differs, an added or removed one only that of its key. Rows
    with the same key are copies. Ranges of keys are first compared by digests, then the rows
    of ranges that differ, and only changed rows are joined whole. So little more than digests is moved.
    """
    shared_dir(old.sparkSession)
    keys = _different_keys(old, new, key).checkpoint()  # counted and used three times, but worked out once
    both_there = F.col("before").isNotNull() & F.col("now").isNotNull()
    changed = keys.where(both_there).select("key")
    if changed.count() <= BROADCAST_KEYS:
        changed = F.broadcast(changed)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.join(changed, rows[key] == changed["key"], "left_semi").dropDuplicates([key])

    both = join_suffixed(whole(old), whole(new), key, "inner", "_old", "_new")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_old").cast("string").alias("old_value"),
                      F.col(f"{c}_new").cast("string").alias("new_value")) for c in old.columns if c != key]
    cells = F.filter(F.array(*cells), lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    added = F.col("before").isNull()
    name = F.col("key").cast("string")
    one_sided = keys.where(~both_there).select(
        F.col("key").alias(key), F.when(added, "added").otherwise("removed").alias("change"), F.lit(key).alias("column_name"),
        F.when(~added, name).alias("old_value"), F.when(added, name).alias("new_value"))
    return one_sided.unionByName(both.select(key, F.lit("changed").alias("change"), F.inline(cells)))
