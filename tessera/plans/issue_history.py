"""What the change logs of issues say about a day in the past and about the ways through the workflow."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import iso_wallclock
from tessera.operators.alignment import list_differences
from tessera.plans.cycle_time import LOG_ORDER, change_events
from tessera.tables import read_table

NOT_SET = "not set"
STANDARD_WORKFLOW = ("open", "development: in progress", "feedback", "closed")


def state_on(issues: DataFrame, day: dt.date) -> DataFrame:
    """Every issue's fields at the end of ``day``, as a map from field to value.

    A field has the value of its last change up to that day, else the one that it
    had before its first change. Fields without a value are not in the map.
    """
    order = F.struct(*LOG_ORDER)
    events = change_events(issues).where("created is not null and field is not null")
    seen = F.to_date("created") <= F.lit(day)
    # Values are wrapped, so that a change to null counts as the last one.
    values = events.groupBy("key", "field").agg(
        F.max_by(F.when(seen, F.struct("to_value")), F.when(seen, order)).alias("now"), F.min_by("from_value", order).alias("first"))
    value = F.when(F.col("now").isNotNull(), F.col("now.to_value")).otherwise(F.col("first"))
    maps = (values.select("key", "field", value.alias("value")).where("value is not null").groupBy("key")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("field", "value")))).alias("fields")))
    known = issues.select("key").distinct().join(maps, "key", "left").select(
        "key", F.coalesce("fields", F.create_map().cast("map<string,string>")).alias("fields"))
    return known.select("*", *(F.coalesce(F.try_element_at("fields", F.lit(name)), F.lit(NOT_SET)).alias(name)
                               for name in ("status", "assignee", "duedate")))


def issue_state_on_date(spark: SparkSession, folder: str, day: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Every issue as it stood on a reporting date, with defaults for fields never set."""
    return state_on(read_table(spark, folder, "issues"), day)


def issue_paths(issues: DataFrame) -> DataFrame:
    """key and path: the statuses an issue went through, lower case, without those that follow themselves."""
    moves = (change_events(issues).where("field = 'status'").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct(*LOG_ORDER, "from_value", "to_value"))).alias("moves")))
    steps = F.concat(F.array(F.col("moves")[0]["from_value"]), F.transform("moves", lambda m: m["to_value"]))
    named = moves.select("key", F.transform(F.filter(steps, lambda s: s.isNotNull()), F.lower).alias("steps"))
    path = F.filter("steps", lambda s, i: (i == 0) | (s != F.get("steps", i - 1)))
    return named.select("key", path.alias("path")).where(F.size("path") > 0)


def workflow_paths(issues: DataFrame) -> DataFrame:
    """Distinct ways through the workflow: path, issues, share, revisited (statuses that are come back to)."""
    paths = issue_paths(issues).groupBy("path").agg(F.count("*").alias("issues"))
    total = paths.agg(F.sum("issues")).first()[0] or 0
    again = F.filter(F.array_distinct("path"), lambda s: F.size(F.filter("path", lambda p: p == s)) > 1)
    return paths.select("path", "issues", (F.col("issues") / F.lit(total)).alias("share"), again.alias("revisited"))


def issue_workflow_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which ways issues take through the workflow, how common each is, and which statuses they come back to."""
    return workflow_paths(read_table(spark, folder, "issues"))


def workflow_conformance(issues: DataFrame, standard: Sequence[str] = STANDARD_WORKFLOW) -> DataFrame:
    """key, deviations, skipped, added: how the way of each resolved issue departs from the standard one."""
    resolved = issues.where("resolution is not null").select("key").distinct()
    compared = issue_paths(issues).join(resolved, "key", "left_semi").select("key", list_differences(standard, F.col("path")).alias("d"))
    return compared.select("key", (F.size("d.skipped") + F.size("d.added")).alias("deviations"), "d.skipped", "d.added")


def issue_workflow_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Steps of the standard workflow that each resolved issue skipped, and steps that it added."""
    return workflow_conformance(read_table(spark, folder, "issues"))


def cumulative_flow(issues: DataFrame) -> DataFrame:
    """team, day, status, issues: how many of a team's issues stood in each status at the end of every day.

    Each issue adds one to a status on the day it gets there and takes one away on the day
    it leaves; running sums over the days give the levels. An issue counts once a
    day, with its last change in log order.
    """
    order = F.struct(*LOG_ORDER)
    events = (change_events(issues).where("field = 'status' and created is not null and to_value is not null")
              .select("key", F.to_date("created").alias("day"), order.alias("at"), F.lower("to_value").alias("status")))
    # Logs may be out of time order: a day's status is the last in log order of all changes up to that day.
    days = events.groupBy("key", "day").agg(F.max("at").alias("at"), F.max_by("status", "at").alias("status"))
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stands = days.select("key", "day", F.max(F.struct("at", "status")).over(so_far)["status"].alias("status"))
    was = F.lag("status").over(Window.partitionBy("key").orderBy("day"))
    moves = stands.withColumn("was", was).where(~F.col("was").eqNullSafe(F.col("status")))
    steps = moves.select("key", "day", F.explode(F.array(
        F.struct("status", F.lit(1).alias("n")), F.struct(F.col("was").alias("status"), F.lit(-1).alias("n")))).alias("s")).select("key", "day", "s.*")
    teams = issues.select("key", "team").dropDuplicates(["key"])
    changes = (steps.where("status is not null").join(teams, "key")
               .groupBy(F.coalesce("team", F.lit("")).alias("t"), F.col("team").isNull().alias("none"), "day", "status").agg(F.sum("n").alias("n")))
    first, last = (F.lit(day).cast("date") for day in events.agg(F.min("day"), F.max("day")).first())
    grid = (teams.select(F.coalesce("team", F.lit("")).alias("t"), F.col("team").isNull().alias("none"), "team").distinct()
            .crossJoin(events.select("status").distinct())  # teams by statuses: the rows that are asked for
            .select("t", "none", "team", "status", F.explode(F.sequence(first, last)).alias("day")))
    level = Window.partitionBy("t", "none", "status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changes, ["t", "none", "day", "status"], "left").select(
        "team", "day", "status", F.coalesce(F.sum("n").over(level), F.lit(0)).alias("issues"))


def issue_cumulative_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative flow per team: issues in each status at the end of every day."""
    return cumulative_flow(read_table(spark, folder, "issues"))


def carryover(sprints: DataFrame, logs: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per sprint: issues planned at its start, present at its end, done by then, and carried over.

    Each change puts an issue into a sprint until a later one in log order; for a
    moment, the last change in log order of those before it counts. So an issue is in a
    sprint at a moment if no change after its own, in log order, came before that moment.
    """
    known = issues.select("key", "sp", iso_wallclock("resolution_date").alias("resolved")).dropDuplicates(["key"])
    moves = (logs.dropDuplicates(["key"]).select("key", F.posexplode("changes").alias("pos", "c"))
             .select("key", "pos", iso_wallclock("c.created").alias("since"), F.col("c.to_sprint").alias("sprint")).where("since is not null"))
    later = Window.partitionBy("key").orderBy("pos").rowsBetween(1, Window.unboundedFollowing)
    stays = moves.withColumn("until", F.min("since").over(later)).where("sprint is not null").join(known, "key")
    planned_at = sprints.select("sprint", F.col("start_date").cast("timestamp_ntz").alias("a"),
                                F.date_add("end_date", 1).cast("timestamp_ntz").alias("b"))  # the last day counts

    def inside(moment: str):
        return (F.col("since") < F.col(moment)) & (F.col("until").isNull() | (F.col("until") >= F.col(moment)))

    done = F.coalesce(F.col("resolved") < F.col("b"), F.lit(False))
    sums = stays.join(planned_at, "sprint").groupBy("sprint").agg(
        F.count_if(inside("a")).alias("planned"), F.count_if(inside("b")).alias("at_end"), F.count_if(inside("b") & done).alias("done"),
        F.sum(F.when(inside("b") & ~done, F.coalesce("sp", F.lit(0.0)))).alias("points"))
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("planned", "at_end", "done")}
    carried = zero["at_end"] - zero["done"]
    return sprints.join(sums, "sprint", "left").select(
        "sprint", "team", "start_date", "end_date", *(c.alias(name) for name, c in zero.items()), carried.alias("carried"),
        F.coalesce("points", F.lit(0.0)).alias("carried_points"), F.try_divide(carried, zero["at_end"]).alias("carried_share"))


def sprint_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and story points still unresolved when the planned end of their sprint has passed."""
    return carryover(*(read_table(spark, folder, name) for name in ("sprints", "sprint_logs", "issues")))
