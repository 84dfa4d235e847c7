"""Places that call again and again."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date_mixed
from tessera.tables import read_table

EARTH_METRES = 6_371_000
#: Width of a cube, in distances. Wider ones need fewer copies of a call, but more comparisons.
CUBE = 4
PLACE = r"^\s*\(\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*\)\s*$"


def near_counts(daily: DataFrame, metres: float, days: int) -> DataFrame:
    """For every lat, lon and call_date of ``daily``: calls_near and last_near, from its counts ``n`` of calls.

    Places are points in space here, sorted into cubes a few times as wide as the distance, and days into spans.
    Calls then meet only those in the cubes and spans that they reach, also across the date line and at the
    poles, and are counted where they meet, so pairs are never stored.
    """
    lat, lon, day = F.radians("lat"), F.radians("lon"), F.unix_date("call_date")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = daily.select("*", day.alias("day"), *((EARTH_METRES * c).alias(name) for name, c in at.items()))
    width, span = CUBE * metres, 2 * days + 1

    def cell(name: str, reach: float = 0) -> Column:
        return F.floor((F.col(name) + reach) / (span if name == "day" else width))

    keys = [*at, "day"]
    calls = points.drop("n")
    for name in keys:
        # A little more than the distance, so that rounding loses no one at a border.
        back, ahead = (-days, 0) if name == "day" else (-1.001 * metres, 1.001 * metres)
        calls = calls.select("*", F.explode(F.sequence(cell(name, back), cell(name, ahead))).alias(f"cell_{name}"))
    others = points.select("n", *(F.col(c).alias(f"near_{c}") for c in keys), *(cell(c).alias(f"cell_{c}") for c in keys))
    # The straight line between two places that are this far apart on the ground.
    chord = 2 * EARTH_METRES * math.sin(metres / 2 / EARTH_METRES)
    apart = sum(((F.col(name) - F.col(f"near_{name}")) ** 2 for name in at), F.lit(0.0))
    ago = F.col("day") - F.col("near_day")
    today = F.sum(F.when(ago == 0, F.col("n")))
    before = F.max(F.when(ago > 0, F.col("near_day")))
    return (calls.join(others, [f"cell_{c}" for c in keys]).where(ago.between(0, days) & (apart <= chord * chord))
            .groupBy("lat", "lon", "call_date")
            .agg((F.sum("n") - 1).alias("calls_near"), F.when(today > 1, F.col("call_date")).otherwise(F.date_from_unix_date(before)).alias("last_near")))


def repeat_places(records: DataFrame, metres: float = 100, days: int = 7) -> DataFrame:
    """CallNumber, call_date, calls_near, last_near: for every call, the others from nearby on its day or shortly before.

    Calls are counted per place and day first, so a place that calls very often is a row a day.
    """
    first = records.groupBy("CallNumber").agg(F.min_by(F.struct("Location", "CallDate"), "RowID").alias("r")).select("CallNumber", "r.*")
    lat, lon = (F.regexp_extract("Location", PLACE, i).try_cast("double") for i in (1, 2))
    calls = (first.select("CallNumber", lat.alias("lat"), lon.alias("lon"), parse_date_mixed("CallDate").alias("call_date"))
             .where("lat is not null and lon is not null and call_date is not null"))
    daily = calls.groupBy("lat", "lon", "call_date").agg(F.count("*").alias("n"))
    return (calls.join(near_counts(daily, metres, days), ["lat", "lon", "call_date"])
            .select("CallNumber", "call_date", "calls_near", "last_near"))


def calls_repeat_places(spark: SparkSession, folder: str) -> DataFrame:
    """For every call, the other calls from within 100 metres in the week before it."""
    return repeat_places(read_table(spark, folder, "fire_calls"))
