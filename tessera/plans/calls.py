"""Service-call dispatch reports.

Call dates arrive as text (``MM/dd/yyyy``, a few ``yyyy-MM-dd``); reports
that name a year read only ``MM/dd/yyyy`` and filter on a half-open date
range. Rankings order fully before their limit, so the rows shown are
reproducible; Spark runs such a sort-then-limit as a per-partition top-k. Reports
that show any few matching rows stop reading once they have them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import DISPATCH_TIME_PATTERN, parse_date, parse_date_mixed, parse_wallclock
from tessera.operators.ordering import backfill_next, top_k
from tessera.operators.profiling import cardinality, info
from tessera.operators.frequent import frequent_values
from tessera.operators.stats import describe, histogram, iqr_outliers, kde_1d
from tessera.tables import read_table

# Declared 28-field schema of the call export, in file order.
CALL_SCHEMA = (
    "CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, CallDate STRING, "
    "WatchDate STRING, CallFinalDisposition STRING, AvailableDtTm STRING, Address STRING, City STRING, "
    "Zipcode INT, Battalion STRING, StationArea STRING, Box STRING, OriginalPriority STRING, "
    "Priority STRING, FinalPriority INT, ALSUnit BOOLEAN, CallTypeGroup STRING, NumAlarms INT, "
    "UnitType STRING, UnitSequenceInCallDispatch INT, FirePreventionDistrict STRING, "
    "SupervisorDistrict STRING, Neighborhood STRING, Location STRING, RowID STRING, Delay FLOAT")


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fire_calls")


def in_year(df: DataFrame, year: int, pattern: str = "MM/dd/yyyy") -> DataFrame:
    d = parse_date("CallDate", pattern)
    return df.withColumn("call_date", d).filter((F.col("call_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("call_date") < F.lit(dt.date(year + 1, 1, 1))))


def with_typed_dates(df: DataFrame) -> DataFrame:
    """Add call_date (MM/dd/yyyy, else yyyy-MM-dd) and available_at (wall-clock dispatch time)."""
    return df.withColumn("call_date", parse_date_mixed("CallDate")).withColumn("available_at", parse_wallclock("AvailableDtTm", DISPATCH_TIME_PATTERN))


def calls_excluding_type(spark: SparkSession, folder: str, call_type: str = "Medical Incident", n: int = 5) -> DataFrame:
    """n call records whose (non-null) call type differs from ``call_type``."""
    c = _calls(spark, folder).filter(F.col("CallType").isNotNull() & (F.col("CallType") != F.lit(call_type)))
    return c.select("IncidentNumber", "AvailableDtTm", "CallType").limit(n)


def calls_type_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct non-null call types."""
    return _calls(spark, folder).agg(F.count_distinct("CallType").alias("DistinctCallTypes"))


def calls_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-null call types."""
    return _calls(spark, folder).filter(F.col("CallType").isNotNull()).select("CallType").distinct()


def calls_delayed(spark: SparkSession, folder: str, threshold: float = 5.0, n: int = 5) -> DataFrame:
    """n response delays above the threshold (minutes)."""
    c = _calls(spark, folder).filter(F.col("Delay") > F.lit(threshold))
    return c.select(F.col("Delay").alias("ResponseDelayedinMins")).limit(n)


def calls_by_type_zip(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n most frequent (call type, zip code) pairs; null groups kept."""
    g = _calls(spark, folder).groupBy("CallType", "Zipcode").agg(F.count(F.lit(1)).alias("calls_qty"))
    return top_k(g, n, [F.desc("calls_qty"), F.asc_nulls_first("CallType"), F.asc_nulls_first("Zipcode")])


def calls_by_neighborhood(spark: SparkSession, folder: str, zips=(73104, 73105), n: int = 5) -> DataFrame:
    """Top neighborhoods by non-null incident numbers within the zip codes."""
    g = (_calls(spark, folder).filter(F.col("Zipcode").isin(*zips)).groupBy("Neighborhood")
         .agg(F.count("IncidentNumber").alias("incident_qty")))
    return top_k(g, n, [F.desc("incident_qty"), F.asc_nulls_first("Neighborhood")])


def calls_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total alarms; minimum, maximum and mean delay."""
    return _calls(spark, folder).agg(F.sum("NumAlarms").cast("long").alias("total_alarms"), F.min("Delay").alias("min_delay"),
                                     F.max("Delay").alias("max_delay"), F.avg(F.col("Delay").cast("double")).alias("avg_delay"))


def calls_busiest_week(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """ISO week of the year with the most call records."""
    g = in_year(_calls(spark, folder), year).groupBy(F.weekofyear("call_date").alias("week")).agg(F.count(F.lit(1)).alias("calls_qty"))
    return top_k(g, 1, [F.desc("calls_qty"), F.asc("week")]).select(F.col("week").cast("int"), "calls_qty")


def calls_slowest_neighborhoods(spark: SparkSession, folder: str, city: str = "Port Halcyon", year: int = 2018, n: int = 3) -> DataFrame:
    """Neighborhoods of one city with the highest mean delay in a year."""
    g = (in_year(_calls(spark, folder).filter(F.col("City") == F.lit(city)), year)
         .groupBy("Neighborhood").agg(F.avg(F.col("Delay").cast("double")).alias("avg_delay"))
         .filter(F.col("avg_delay").isNotNull()))
    return top_k(g, n, [F.desc("avg_delay"), F.asc_nulls_first("Neighborhood")])


def call_date_parse_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Call dates written in several formats read into one date column."""
    return _calls(spark, folder).select("RowID", "CallDate", parse_date_mixed("CallDate").alias("call_date"))


def day_of_month_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of the month of the parsed call date."""
    d = parse_date_mixed("CallDate")
    return (_calls(spark, folder).select(F.dayofmonth(d).alias("day")).filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows")).orderBy("day"))


def calls_delay_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing delays filled with the next recorded delay in dispatch order, else 0."""
    c = _calls(spark, folder).select("CallNumber", "UnitSequenceInCallDispatch", "RowID", "Delay")
    out = backfill_next(c, "Delay", ["CallNumber", "UnitSequenceInCallDispatch", "RowID"], "delay_filled", 0)
    return out.select("RowID", "Delay", F.col("delay_filled").cast("float"))


def calls_delay_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per call type from mergeable fixed-size sketches."""
    c = _calls(spark, folder).filter(F.col("Delay").isNotNull())
    q = F.percentile_approx("Delay", [0.5, 0.9, 0.99], accuracy)
    g = c.groupBy("CallType").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("CallType", "n", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90"),
                    F.col("q")[2].cast("float").alias("p99"))


def calls_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values that at least a hundredth of the call records hold, for every column."""
    return frequent_values(_calls(spark, folder))


CALLS_FREQUENT_VALUES_SQL = """
WITH cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fire_calls) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, CASE WHEN column_name = 'Delay' THEN regexp_replace(v, '\\.0$', '') ELSE v END AS value, count(*) AS rows
FROM cells GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fire_calls)
"""


def call_type_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each non-null call type, most frequent first."""
    return (_calls(spark, folder).filter(F.col("CallType").isNotNull()).groupBy("CallType")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "CallType"))


def profile_describe_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of response delay per call type."""
    c = _calls(spark, folder).filter(F.col("CallType").isNotNull())
    return describe(c, "Delay", ["CallType"])


def outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Call records whose delay lies outside the 1.5 IQR fences."""
    return iqr_outliers(_calls(spark, folder).select("RowID", "Delay"), "Delay")


def profile_info(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and fill summary of the call table."""
    return info(_calls(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values per column of the call table."""
    return cardinality(_calls(spark, folder))


def delay_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of response delays."""
    return histogram(_calls(spark, folder), "Delay", bins)


def delay_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of response delay."""
    return kde_1d(_calls(spark, folder), "Delay", points)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALLS_TYPE_COUNT_SQL = "SELECT count(DISTINCT CallType) AS DistinctCallTypes FROM fire_calls"
CALLS_TYPES_SQL = "SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL"
CALLS_BY_TYPE_ZIP_SQL = """
SELECT CallType, Zipcode, count(*) AS calls_qty FROM fire_calls GROUP BY 1, 2
ORDER BY calls_qty DESC, CallType NULLS FIRST, Zipcode NULLS FIRST LIMIT 5
"""
CALLS_BY_NEIGHBORHOOD_SQL = """
SELECT Neighborhood, count(IncidentNumber) AS incident_qty FROM fire_calls WHERE Zipcode IN (73104, 73105)
GROUP BY 1 ORDER BY incident_qty DESC, Neighborhood NULLS FIRST LIMIT 5
"""
CALLS_DELAY_SUMMARY_SQL = """
SELECT CAST(sum(NumAlarms) AS BIGINT) AS total_alarms, min(Delay) AS min_delay, max(Delay) AS max_delay,
       avg(CAST(Delay AS DOUBLE)) AS avg_delay FROM fire_calls
"""
CALLS_BUSIEST_WEEK_SQL = """
WITH d AS (SELECT CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) AS call_date FROM fire_calls
           WHERE regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
SELECT CAST(weekofyear(call_date) AS INTEGER) AS week, count(*) AS calls_qty FROM d
WHERE call_date >= DATE '2018-01-01' AND call_date < DATE '2019-01-01'
GROUP BY 1 ORDER BY calls_qty DESC, week LIMIT 1
"""
CALLS_SLOWEST_NEIGHBORHOODS_SQL = """
WITH d AS (SELECT *, CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) AS call_date FROM fire_calls
           WHERE regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND City = 'Port Halcyon')
SELECT Neighborhood, avg(CAST(Delay AS DOUBLE)) AS avg_delay FROM d
WHERE call_date >= DATE '2018-01-01' AND call_date < DATE '2019-01-01'
GROUP BY 1 HAVING avg(Delay) IS NOT NULL ORDER BY avg_delay DESC, Neighborhood NULLS FIRST LIMIT 3
"""
_MIXED_DATE = """CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE)
                      WHEN regexp_full_match(CallDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(CallDate, '%Y-%m-%d') AS DATE) END"""
CALL_DATE_PARSE_MIXED_SQL = f"SELECT RowID, CallDate, {_MIXED_DATE} AS call_date FROM fire_calls"
DAY_OF_MONTH_AUDIT_SQL = f"""
SELECT CAST(day(d) AS INTEGER) AS day, count(*) AS rows FROM (SELECT {_MIXED_DATE} AS d FROM fire_calls)
WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
"""
CALLS_DELAY_BACKFILL_SQL = """
SELECT RowID, Delay,
       CAST(coalesce(Delay, first_value(Delay IGNORE NULLS) OVER (ORDER BY CallNumber, UnitSequenceInCallDispatch, RowID
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS FLOAT) AS delay_filled
FROM fire_calls
"""
CALL_TYPE_VALUE_COUNTS_SQL = """
SELECT CallType, count(*) AS count FROM fire_calls WHERE CallType IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""
PROFILE_DESCRIBE_GROUPED_SQL = """
SELECT CallType, count(Delay) AS count, avg(CAST(Delay AS DOUBLE)) AS mean, stddev_samp(CAST(Delay AS DOUBLE)) AS std,
       CAST(min(Delay) AS DOUBLE) AS min, quantile_cont(CAST(Delay AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(Delay AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(Delay AS DOUBLE), 0.75) AS q75,
       CAST(max(Delay) AS DOUBLE) AS max
FROM fire_calls WHERE CallType IS NOT NULL GROUP BY 1
"""
OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(CAST(Delay AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Delay AS DOUBLE), 0.75) AS q3 FROM fire_calls)
SELECT RowID, Delay FROM fire_calls, q WHERE Delay < q1 - 1.5 * (q3 - q1) OR Delay > q3 + 1.5 * (q3 - q1)
"""
DELAY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(Delay AS DOUBLE) AS v FROM fire_calls WHERE Delay IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS BIGINT) + 1, 20) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 20) AS lower,
       CASE WHEN g.bin = 20 THEN hi ELSE lo + g.bin * ((hi - lo) / 20) END AS upper, coalesce(c.rows, 0) AS rows
FROM r, range(1, 21) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

PROFILE_INFO_SQL = """
WITH c AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns WHERE table_name = 'fire_calls')
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       non_null, rows
FROM c JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM (SELECT count(COLUMNS(*)) FROM fire_calls))
             ON COLUMNS(*) INTO NAME column_name VALUE non_null_text) n USING (column_name),
     (SELECT count(*) AS rows FROM fire_calls)
""".replace("non_null, rows", "CAST(non_null_text AS BIGINT) AS non_null, rows")
PROFILE_CARDINALITY_SQL = """
UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM fire_calls) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
"""
DELAY_DENSITY_SQL = """
WITH v AS (SELECT CAST(Delay AS DOUBLE) AS v FROM fire_calls WHERE Delay IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx FROM v
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, mn - 3 * h + (i - 1) * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x, n, h FROM s, range(1, 201) r(i))
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, n, h
"""
