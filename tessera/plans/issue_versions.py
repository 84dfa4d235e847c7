"""Every state an issue ever had, rebuilt from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.maps import merge_maps, set_key, without_deleted
from tessera.plans.cycle_time import change_events
from tessera.tables import read_table

#: Changes that are replayed one after the other; longer logs are replayed in parallel.
STRETCH = 64
FIELDS = "map<string,string>"


def version_history(issues: DataFrame) -> DataFrame:
    """key, version, valid_from, valid_to, fields: each issue before its first change and after every change.

    A log is cut into stretches. The fields at the start of a stretch come from the last
    change of each field before it, so stretches need not wait for each other; inside a
    stretch each change edits the map that the one before it left.
    """
    events = change_events(issues).where("field is not null")
    item = F.struct("item_pos", "field", "to_value")
    empty = F.create_map().cast(FIELDS)
    edit = F.aggregate(F.sort_array(F.collect_list(item)), empty, lambda done, e: set_key(done, e["field"], e["to_value"]))
    log = Window.partitionBy("key").orderBy("history_pos")
    changes = (events.groupBy("key", "history_pos").agg(F.first("created").alias("valid_from"), edit.alias("edit"))
               .withColumn("version", F.row_number().over(log)).withColumn("valid_to", F.lead("valid_from").over(log)))

    # Which value a field has from which version on, version 0 included.
    numbered = changes.select("key", "version", F.explode("edit").alias("field", "value"))
    first = events.groupBy("key", "field").agg(F.min_by("from_value", F.struct("history_pos", "item_pos")).alias("value"))
    values = numbered.unionByName(first.withColumn("version", F.lit(0)))
    until = F.lead("version").over(Window.partitionBy("key", "field").orderBy("version"))
    last = changes.groupBy("key").agg(F.max("version").alias("last"))
    # A value stands at the start of each stretch that begins while it holds.
    reach = F.floor((F.coalesce("until", F.col("last") + 1) - 1) / STRETCH)
    begin = F.ceil(F.col("version") / STRETCH)
    starts = (values.withColumn("until", until).join(last, "key").where(begin <= reach)
              .select("key", F.explode(F.sequence(begin, reach)).alias("stretch"), "field", "value")
              .groupBy("key", "stretch").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("start")))

    step = F.struct("version", "valid_from", "valid_to", "edit")
    stretches = (changes.groupBy("key", F.floor((F.col("version") - 1) / STRETCH).alias("stretch"))
                 .agg(F.array_sort(F.collect_list(step), lambda a, b: a["version"] - b["version"]).alias("steps")))
    # Version 0 is the start of the first stretch; it ends with the first change.
    kind = f"array<struct<version:int,valid_from:timestamp_ntz,valid_to:timestamp_ntz,fields:{FIELDS}>>"

    def state(version, valid_from, valid_to, fields):
        return F.array(F.struct(version.alias("version"), valid_from.alias("valid_from"), valid_to.alias("valid_to"),
                                fields.alias("fields"))).cast(kind)

    before = state(F.lit(0), F.lit(None), F.col("steps")[0]["valid_from"], F.col("start"))
    replayed = F.aggregate("steps", before, lambda done, s: F.concat(done, state(
        s["version"], s["valid_from"], s["valid_to"],
        merge_maps(F.element_at(done, -1)["fields"], s["edit"]))))
    states = F.when(F.col("stretch") == 0, replayed).otherwise(F.slice(replayed, 2, STRETCH))
    made = stretches.join(starts, ["key", "stretch"]).select("key", F.inline(states))
    unchanged = (issues.select("key").distinct().join(last, "key", "left_anti")
                 .select("key", F.inline(state(F.lit(0), F.lit(None), F.lit(None), empty))))
    return made.unionByName(unchanged).withColumn("fields", without_deleted(F.col("fields"))).select(
        "key", "version", "valid_from", "valid_to", "fields")


def issue_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """All fields of every issue after each of its changes, and the time they held."""
    return version_history(read_table(spark, folder, "issues"))
