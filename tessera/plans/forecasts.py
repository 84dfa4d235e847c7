"""Checking and refining forecasts of a team's work by its own past."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.cycle_time import change_events, select_issues, time_in_status
from tessera.tables import read_table

#: Story points are counted in millionths, so that sums and quotients are exact.
POINT = 1_000_000


#: Weeks of a team's past that stand for its coming ones, and the confidence wanted, in percent.
PAST_WEEKS = 26
CONFIDENCE = (50, 85, 95)


def weeks_needed(backlog: int, pace: list[int], percents: tuple[int, ...] = CONFIDENCE) -> list[int | None]:
    """Weeks after which ``backlog`` issues are resolved with at least each probability.

    Every coming week resolves as many issues as one of the weeks in ``pace``, all equally likely. The ways in
    which weeks can add up to less than the backlog are counted as whole numbers, so nothing is rounded.
    """
    if not any(pace):
        return [None] * len(percents)
    ways, found, weeks = np.array([1] + [0] * (backlog - 1), object), {}, 0
    while len(found) < len(percents):
        weeks += 1
        after = np.zeros(backlog, object)
        for n, times in Counter(pace).items():
            if n < backlog:
                after[n:] += times * ways[:backlog - n]
        ways = after
        short = int(ways.sum()) * 100
        for percent in percents:
            if short <= (100 - percent) * len(pace) ** weeks:
                found.setdefault(percent, weeks)
    return [found[percent] for percent in percents]


def backlog_odds(issues: DataFrame, start: dt.date = dt.date(2019, 11, 25)) -> DataFrame:
    """team, backlog, resolved, weeks_50, weeks_85, weeks_95 for every team with open issues.

    ``resolved`` counts the issues of the weeks before ``start``, a Monday. Without any, the weeks are null.
    """
    first = start - dt.timedelta(weeks=PAST_WEEKS)
    open_ = (issues.where((F.col("project") == "Development") & F.col("team").isNotNull() & ~F.col("type").eqNullSafe("Epic")
                          & F.col("resolution").isNull()).select("key", "team").distinct().groupBy("team").agg(F.count("*").alias("backlog")))
    done = select_issues(issues, team=None, begin=first, end=start - dt.timedelta(1))
    week = F.floor(F.datediff(F.to_date("resolution_date"), F.lit(first)) / 7)
    weekly = done.groupBy("team", week.alias("week")).agg(F.count("*").alias("n")).groupBy("team").agg(
        F.collect_list("n").alias("pace"), F.sum("n").alias("resolved"))

    @F.pandas_udf("array<int>")
    def odds(backlog: pd.Series, pace: pd.Series) -> pd.Series:
        return pd.Series([weeks_needed(b, [*map(int, p)] + [0] * (PAST_WEEKS - len(p))) for b, p in zip(backlog, pace)])

    teams = open_.join(weekly, "team", "left").select("team", "backlog", F.coalesce("resolved", F.lit(0)).alias("resolved"),
                                                      odds("backlog", F.coalesce("pace", F.array().cast("array<long>"))).alias("weeks"))
    return teams.select("team", "backlog", "resolved", *(F.get("weeks", F.lit(i)).alias(f"weeks_{p}") for i, p in enumerate(CONFIDENCE)))


def issue_backlog_odds(spark: SparkSession, folder: str) -> DataFrame:
    """How many weeks each team needs for its open backlog, by its own weekly pace."""
    return backlog_odds(read_table(spark, folder, "issues"))


def forecast_backtest(issues: DataFrame) -> DataFrame:
    """What the days-per-point forecast would have said each month, and how far off it was.

    One row per team and month of resolution: issues, days_per_point over all the team's earlier
    months, mean_abs_error and bias (mean of forecast less actual working days). An issue's forecast
    is its points times that rate, rounded up to a whole day as an exact fraction.
    """
    resolved = select_issues(issues, team=None, begin=None, end=None).where("sp > 0")
    days = time_in_status(issues, change_events(issues)).select("key", F.col("total_wrkdays").alias("actual"))
    # Issues of equal size and length are one row from here on, so a busy team is no hot spot.
    alike = (resolved.join(days, "key")
             .groupBy("team", F.trunc("resolution_date", "month").alias("month"),
                      (F.col("sp").cast("decimal(24,6)") * POINT).cast("decimal(18,0)").alias("points"), "actual")
             .agg(F.count("*").alias("n")))
    months = alike.groupBy("team", "month").agg(F.sum(F.col("actual") * F.col("n")).alias("days"),
                                                F.sum(F.col("points") * F.col("n")).alias("all_points"))
    earlier = Window.partitionBy("team").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rates = months.select("team", "month", F.sum("days").over(earlier).alias("days"),
                          F.sum("all_points").over(earlier).cast("decimal(38,0)").alias("all_points"))
    made = alike.join(rates, ["team", "month"]).withColumn("product", (F.col("points") * F.col("days")).cast("decimal(38,0)"))
    # Whole division cuts towards zero, which rounds up what is below it.
    error = F.expr("(product + if(product > 0, all_points - 1, 0)) div all_points") - F.col("actual")
    return made.withColumn("error", error).groupBy("team", "month").agg(
        F.sum("n").alias("issues"), F.first(F.col("days") / (F.col("all_points") / POINT).cast("double")).alias("days_per_point"),
        (F.sum(F.abs("error") * F.col("n")) / F.sum("n")).alias("mean_abs_error"),
        (F.sum(F.col("error") * F.col("n")) / F.sum("n")).alias("bias"))


def issue_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How good the days-per-point forecast would have been in every past month of every team."""
    return forecast_backtest(read_table(spark, folder, "issues"))
