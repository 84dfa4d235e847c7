"""Issue cycle time from exported issues with nested change logs.

Everything is an operation on one change-event table keyed by issue (one row
per changed field, in log order), so the work shuffles by issue key and never
loops over issues. "First" and "last" mean log order, (history_pos, item_pos),
whatever the timestamps say. Field names match exactly; values match
ignoring case.

Spans: an item whose from-value is the tracked value is an *exit*, one whose
to-value is the value an *entry* (an item that is both counts as exit, then
entry). In log order, an exit closes a span when the mark just before it is an
entry; orphan exits, repeated entries and open spans yield nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import add_workdays, calendar_days, iso_wallclock, workdays_between
from tessera.functions.numeric import half_even_ratio
from tessera.operators.quantiles import exact_percentiles
from tessera.session import run_dir, shared_dir
from tessera.tables import read_table

TRACKED_STATUS = "Development: In Progress"
FEEDBACK_STATUS = "Feedback"
EXCLUDED_RESOLUTIONS = ("Won't Fix", "Duplicate", "Hold On", "Not a bug")
TEAM = "Falcon"
BEGIN = dt.date(2019, 7, 1)
END = dt.date(2019, 12, 31)
LOG_ORDER = ("history_pos", "item_pos")
DAY_MEASURES = ("wrkdays_wo_block", "cldays_wo_block", "total_wrkdays", "total_cldays")
POINT_RATIOS = ("wdays_wo_block_in_sp", "cldays_wo_block_in_sp", "ttl_wdays_in_sp", "ttl_cldays_in_sp")
CHART_SERIES = ("wrkdays_wo_block", "cldays_wo_block", "total_wrkdays", "total_cldays",
                "wdays_wo_block_in_sp", "cldays_wo_block_in_sp", "ttl_wdays_in_sp", "ttl_cldays_in_sp",
                "dd_move_qty", "abs_dd_err", "rel_dd_err")


# ---------------------------------------------------------------- ingest

def distinct_issues(issues: DataFrame) -> DataFrame:
    """One row per issue key (exported copies of an issue are identical)."""
    return issues.dropDuplicates(["key"])


def change_events(issues: DataFrame) -> DataFrame:
    """One row per item of each history: key, positions, wall-clock time, field and values."""
    h = distinct_issues(issues).select("key", F.posexplode("histories").alias("hpos", "h"))
    e = h.select("key", (F.col("hpos") + 1).alias("history_pos"), F.col("h.created").alias("created_raw"),
                 F.posexplode("h.items").alias("ipos", "it"))
    return e.select("key", F.col("history_pos").cast("int"), (F.col("ipos") + 1).cast("int").alias("item_pos"),
                    iso_wallclock("created_raw").alias("created"), F.col("it.field").alias("field"),
                    F.col("it.fromString").alias("from_value"), F.col("it.toString").alias("to_value"), "created_raw")


def _keys(issues: DataFrame) -> DataFrame:
    return issues.select("key").distinct()


def _same(c: str, value: str):
    return F.lower(F.col(c)) == F.lit(value.lower())


def _first_last(events: DataFrame, cond, first: str, last: str) -> DataFrame:
    order = F.struct(*LOG_ORDER)
    return events.filter(cond).groupBy("key").agg(F.min_by("created", order).alias(first), F.max_by("created", order).alias(last))


def status_entered(issues: DataFrame, events: DataFrame, status: str = TRACKED_STATUS) -> DataFrame:
    hits = _first_last(events, (F.col("field") == "status") & _same("to_value", status), "first_entered", "last_entered")
    return _keys(issues).join(hits, "key", "left")


def status_left(issues: DataFrame, events: DataFrame, status: str = TRACKED_STATUS) -> DataFrame:
    hits = _first_last(events, (F.col("field") == "status") & _same("from_value", status), "first_left", "last_left")
    return _keys(issues).join(hits, "key", "left")


def dev_window(issues: DataFrame, events: DataFrame, status: str = TRACKED_STATUS) -> DataFrame:
    """dev_start: first entry to the status; dev_end: last exit from it (both in log order)."""
    order = F.struct(*LOG_ORDER)
    st = events.filter(F.col("field") == "status")
    agg = st.groupBy("key").agg(
        F.min_by(F.when(_same("to_value", status), F.col("created")), F.when(_same("to_value", status), order)).alias("dev_start"),
        F.max_by(F.when(_same("from_value", status), F.col("created")), F.when(_same("from_value", status), order)).alias("dev_end"))
    return _keys(issues).join(agg, "key", "left")


def property_intervals(events: DataFrame, field: str, value: str) -> DataFrame:
    """Closed spans during which ``field`` held ``value``, with working and calendar days."""
    ev = events.filter(F.col("field") == F.lit(field))
    marks = F.filter(F.array(F.when(_same("from_value", value), F.lit(0)), F.when(_same("to_value", value), F.lit(1))),
                     lambda m: m.isNotNull())
    m = ev.select("key", *LOG_ORDER, "created", F.explode(marks).alias("is_entry"))
    w = Window.partitionBy("key").orderBy(*LOG_ORDER, "is_entry")
    m = m.withColumn("prev_entry", F.lag("is_entry").over(w)).withColumn("prev_created", F.lag("created").over(w))
    spans = m.filter((F.col("is_entry") == 0) & (F.col("prev_entry") == 1))
    spans = spans.select("key", *LOG_ORDER, F.col("prev_created").alias("begin_at"), F.col("created").alias("end_at"))
    pos = Window.partitionBy("key").orderBy(*LOG_ORDER)
    return spans.select(
        "key", F.row_number().over(pos).cast("int").alias("span_pos"), "begin_at", "end_at",
        workdays_between("begin_at", "end_at").alias("workdays"),
        calendar_days("begin_at", "end_at").cast("decimal(20,2)").alias("caldays_dec"))


def _public_intervals(spans: DataFrame) -> DataFrame:
    return spans.select("key", "span_pos", "begin_at", "end_at", "workdays", F.col("caldays_dec").cast("double").alias("caldays"))


def time_in_status(issues: DataFrame, events: DataFrame, statuses=(TRACKED_STATUS,)) -> DataFrame:
    """Working and calendar days per issue summed over its spans in the listed statuses."""
    spans = None
    for s in statuses:
        p = property_intervals(events, "status", s)
        spans = p if spans is None else spans.unionByName(p)
    sums = spans.groupBy("key").agg(F.sum("workdays").alias("w"), F.sum("caldays_dec").alias("c"))
    return (_keys(issues).join(sums, "key", "left")
            .select("key", F.coalesce("w", F.lit(0)).cast("long").alias("total_wrkdays"),
                    F.coalesce("c", F.lit(0)).cast("decimal(20,2)").alias("total_cldays_dec")))


def blocked_time(issues: DataFrame, events: DataFrame, window: DataFrame) -> DataFrame:
    """Impediment-flag spans lying wholly inside the development window (by date)."""
    spans = property_intervals(events, "Flagged", "Impediment")
    win = window.filter(F.col("dev_start").isNotNull() & F.col("dev_end").isNotNull())
    inside = spans.join(win, "key").filter((F.to_date("begin_at") >= F.to_date("dev_start")) & (F.to_date("end_at") <= F.to_date("dev_end")))
    sums = inside.groupBy("key").agg(F.sum("workdays").alias("w"), F.sum("caldays_dec").alias("c"))
    return (win.select("key").join(sums, "key", "left")
            .select("key", F.coalesce("w", F.lit(0)).cast("long").alias("block_wrkdays"),
                    F.coalesce("c", F.lit(0)).cast("decimal(20,2)").alias("block_cldays_dec")))


def duedate_moves(events: DataFrame, window: DataFrame) -> DataFrame:
    """Changes to an existing due date made on days strictly inside the window."""
    win = window.filter(F.col("dev_start").isNotNull())
    moves = (events.filter((F.col("field") == "duedate") & F.col("from_value").isNotNull())
             .join(win.filter(F.col("dev_end").isNotNull()), "key")
             .filter((F.to_date("created") > F.to_date("dev_start")) & (F.to_date("created") < F.to_date("dev_end")))
             .groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                 F.sort_array(F.collect_list(F.struct(*LOG_ORDER, F.substring("created_raw", 1, 16).alias("t")))).alias("m")))
    out = win.join(moves, "key", "left")
    has_end = F.col("dev_end").isNotNull()
    return out.select("key", F.when(has_end, F.coalesce("n", F.lit(0))).cast("int").alias("dd_move_qty"),
                      F.when(has_end, F.coalesce(F.transform("m", lambda s: s["t"]), F.array().cast("array<string>"))).alias("move_dates"))


def duedate_error(events: DataFrame, window: DataFrame) -> DataFrame:
    """First due date set later than dev_start and how far dev_end missed it."""
    win = window.filter(F.col("dev_start").isNotNull())
    due = F.try_to_date(F.col("to_value"), "yyyy-MM-dd")
    cand = (events.filter(F.col("field") == "duedate").withColumn("due", due).filter(F.col("due").isNotNull())
            .join(win, "key").filter(F.col("due").cast("timestamp_ntz") > F.col("dev_start")))
    first = cand.groupBy("key", "dev_start", "dev_end").agg(F.min_by("due", F.struct(*LOG_ORDER)).alias("due"))
    abs_err = F.datediff(F.to_date("dev_end"), F.col("due"))
    span = F.datediff(F.col("due"), F.to_date("dev_start"))
    rel = half_even_ratio(abs_err, span, 2).cast("double") * 100.0
    has_end = F.col("dev_end").isNotNull()
    return first.select("key", F.col("due").cast("timestamp_ntz").alias("first_duedate"), "dev_start", "dev_end",
                        F.when(has_end, abs_err).cast("int").alias("abs_dd_err"),
                        F.when(has_end & (span != 0), rel.cast("int")).alias("rel_dd_err"))


def select_issues(issues: DataFrame, team: str | None = TEAM, begin: dt.date | None = BEGIN, end: dt.date | None = END) -> DataFrame:
    """A team's resolved, non-epic development issues resolved within [begin, end].

    Without a team, those of every team; without a bound, those with any readable resolution date.
    """
    resolved = iso_wallclock("resolution_date")
    day = F.to_date(resolved)
    whose = F.col("team").isNotNull() if team is None else F.col("team") == F.lit(team)
    inside = day.isNotNull() & F.lit(True if begin is None else day >= F.lit(begin)) & F.lit(True if end is None else day <= F.lit(end))
    # Copies of an issue are identical, so the filters may come first and reach the scan.
    return (distinct_issues(issues
            .filter((F.col("project") == "Development") & F.col("type").isNotNull() & (F.col("type") != "Epic")
                    & whose & F.col("resolution").isNotNull()
                    & ~F.col("resolution").isin(*EXCLUDED_RESOLUTIONS) & inside))
            .select("key", "title", "sp", "team", "resolution", resolved.alias("resolution_date")))


def _per_point(days, sp):
    million = F.lit(1_000_000)
    return F.when(F.col("sp") > 0, half_even_ratio(days.cast("decimal(20,2)") * million, sp.cast("decimal(24,6)") * million, 2)
                  .cast("double"))


def issue_metrics_of(issues: DataFrame, team: str = TEAM, begin: dt.date = BEGIN, end: dt.date = END,
                     status: str = TRACKED_STATUS) -> DataFrame:
    """Twenty cycle-time figures per selected issue.

    The events of the selected issues are materialized once and read by three
    per-issue aggregations: the development window with the last feedback
    entry, the spans (tracked status and impediment flag paired in one window
    pass), and the due dates (first later due date and the moves).
    """
    selected = select_issues(issues, team, begin, end)
    scoped = issues.join(selected.select("key"), "key", "left_semi")
    shared_dir(issues.sparkSession)
    events = change_events(scoped).checkpoint(eager=True)
    order = F.struct(*LOG_ORDER)

    st = F.col("field") == "status"
    into, out_of = st & _same("to_value", status), st & _same("from_value", status)
    fb = st & _same("to_value", FEEDBACK_STATUS)
    window = events.groupBy("key").agg(
        F.min_by(F.when(into, F.col("created")), F.when(into, order)).alias("dev_start"),
        F.max_by(F.when(out_of, F.col("created")), F.when(out_of, order)).alias("dev_end"),
        F.max_by(F.when(fb, F.col("created")), F.when(fb, order)).alias("feedback_at"))

    # Spans of both tracked properties in one pass, partitioned by (issue, property).
    tracked = {"status": status, "Flagged": "Impediment"}
    prop = events.filter(F.col("field").isin(*tracked))
    value = F.when(F.col("field") == "status", F.lit(status.lower())).otherwise(F.lit("impediment"))
    marks = F.filter(F.array(F.when(F.lower("from_value") == value, F.lit(0)), F.when(F.lower("to_value") == value, F.lit(1))),
                     lambda m: m.isNotNull())
    m = prop.select("key", "field", *LOG_ORDER, "created", F.explode(marks).alias("is_entry"))
    w = Window.partitionBy("key", "field").orderBy(*LOG_ORDER, "is_entry")
    m = m.withColumn("prev_entry", F.lag("is_entry").over(w)).withColumn("prev_created", F.lag("created").over(w))
    spans = (m.filter((F.col("is_entry") == 0) & (F.col("prev_entry") == 1))
             .select("key", "field", F.col("prev_created").alias("b"), F.col("created").alias("e"))
             .withColumn("wd", workdays_between("b", "e"))
             .withColumn("cd", calendar_days("b", "e").cast("decimal(20,2)"))
             .join(window.select("key", "dev_start", "dev_end"), "key", "left"))
    is_status = F.col("field") == "status"
    counted_block = ((F.col("field") == "Flagged") & F.col("dev_start").isNotNull() & F.col("dev_end").isNotNull()
                     & (F.to_date("b") >= F.to_date("dev_start")) & (F.to_date("e") <= F.to_date("dev_end")))
    span_sums = spans.groupBy("key").agg(
        F.sum(F.when(is_status, F.col("wd"))).alias("tw"), F.sum(F.when(is_status, F.col("cd"))).alias("tc"),
        F.sum(F.when(counted_block, F.col("wd"))).alias("bw"), F.sum(F.when(counted_block, F.col("cd"))).alias("bc"))

    # Due dates: the first later due date (with its error) and the moves inside the window.
    due = F.try_to_date(F.col("to_value"), "yyyy-MM-dd")
    dd = (events.filter(F.col("field") == "duedate").withColumn("due", due)
          .join(window.filter(F.col("dev_start").isNotNull()).select("key", "dev_start", "dev_end"), "key"))
    later = F.col("due").isNotNull() & (F.col("due").cast("timestamp_ntz") > F.col("dev_start"))
    move = (F.col("from_value").isNotNull() & F.col("dev_end").isNotNull()
            & (F.to_date("created") > F.to_date("dev_start")) & (F.to_date("created") < F.to_date("dev_end")))
    due_agg = dd.groupBy("key").agg(F.min_by(F.when(later, F.col("due")), F.when(later, order)).alias("due"),
                                    F.count_if(move).alias("moves"))

    m = (selected.join(window, "key", "left").join(span_sums, "key", "left").join(due_agg, "key", "left"))
    has_err = F.col("due").isNotNull()
    has_end = F.col("dev_end").isNotNull()
    abs_err = F.datediff(F.to_date("dev_end"), F.col("due"))
    span = F.datediff(F.col("due"), F.to_date("dev_start"))
    rel = half_even_ratio(abs_err, span, 2).cast("double") * 100.0
    tw = F.coalesce(F.col("tw"), F.lit(0)).cast("long")
    tc = F.coalesce(F.col("tc"), F.lit(0)).cast("decimal(20,2)")
    bw = F.coalesce(F.col("bw"), F.lit(0)).cast("long")
    bc = F.coalesce(F.col("bc"), F.lit(0)).cast("decimal(20,2)")
    nw, nc = tw - bw, tc - bc
    return m.select(
        "title", "key",
        F.when(has_err, F.col("dev_start")).alias("dev_start"), F.when(has_err, F.col("dev_end")).alias("dev_end"),
        F.col("due").cast("timestamp_ntz").alias("first_duedate"),
        F.when(has_err & has_end, abs_err).cast("int").alias("abs_dd_err"),
        F.when(has_err & has_end & (span != 0), rel.cast("int")).alias("rel_dd_err"),
        F.when(has_err & has_end, F.col("moves")).cast("int").alias("dd_move_qty"),
        F.coalesce("feedback_at", "resolution_date").alias("resolution_date"),
        tw.alias("total_wrkdays"), tc.cast("double").alias("total_cldays"),
        bw.alias("block_wrkdays"), bc.cast("double").alias("block_cldays"),
        nw.cast("long").alias("wrkdays_wo_block"), nc.cast("double").alias("cldays_wo_block"), "sp",
        _per_point(nw, F.col("sp")).alias("wdays_wo_block_in_sp"), _per_point(nc, F.col("sp")).alias("cldays_wo_block_in_sp"),
        _per_point(tw, F.col("sp")).alias("ttl_wdays_in_sp"), _per_point(tc, F.col("sp")).alias("ttl_cldays_in_sp"))


def cohort_of(metrics: DataFrame, excluded=(), begin: dt.date = BEGIN) -> DataFrame:
    """metrics with ``kept``: not excluded, with a per-point ratio, resolved on or after begin."""
    kept = (F.col("ttl_cldays_in_sp").isNotNull() & (F.col("resolution_date") >= F.lit(dt.datetime.combine(begin, dt.time())).cast("timestamp_ntz")))
    if excluded:
        kept = kept & ~F.col("key").isin(*excluded)
    return metrics.withColumn("kept", F.coalesce(kept, F.lit(False)))


def days_per_point_of(cohort: DataFrame) -> DataFrame:
    """Ratio of summed days to summed points over kept issues, one row per day measure."""
    kept = cohort.filter("kept")
    sums = kept.agg(*[F.sum(F.col(c).cast("decimal(20,2)")).alias(c) for c in DAY_MEASURES],
                    F.sum(F.col("sp").cast("decimal(24,6)")).alias("sp_sum"))
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"),
                                        half_even_ratio(F.col(c) * 1_000_000, F.col("sp_sum") * 1_000_000, 2).cast("double").alias("days_per_point"))
                               for c in DAY_MEASURES]))
    return sums.select(rows.alias("r")).select("r.*")


def point_percentiles_of(cohort: DataFrame, percents=(50, 75, 85, 100)) -> DataFrame:
    """Linearly interpolated percentiles of the four per-point ratios over kept issues.

    The ratios are unpivoted to (measure, value) so one sorted pass serves all four.
    """
    kept = cohort.filter("kept")
    long = kept.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in POINT_RATIOS])).alias("m")).select("m.*")
    # The ratios are exact two-place decimals, so the interpolation runs in
    # decimal arithmetic and the half-even rounding sees exact values.
    q = exact_percentiles(long, "value", ["measure"], [p / 100 for p in percents], decimal_scale=2)
    q = q.select("measure", F.round(F.col("prob") * 100).cast("int").alias("percentile"),
                 F.bround("value", 2).cast("double").alias("value"))
    wide = q.groupBy("percentile").agg(*[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c) for c in POINT_RATIOS])
    grid = kept.sparkSession.createDataFrame([(p,) for p in percents], "percentile int")
    return grid.join(wide, "percentile", "left").select("percentile", *POINT_RATIOS)


def chart_series_of(cohort: DataFrame) -> DataFrame:
    """Kept issues' figures in long form: (key, title, sp, resolution_date, series, value)."""
    kept = cohort.filter("kept")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in CHART_SERIES]))
    return (kept.select("key", "title", "sp", "resolution_date", cells.alias("c"))
            .select("key", "title", "sp", "resolution_date", "c.series", "c.value").filter(F.col("value").isNotNull()))


def forecast_of(issues: DataFrame, start: dt.date = dt.date(2019, 11, 25), days_in_sp: float = 2.82,
                use_workdays: bool = True, team: str = TEAM) -> DataFrame:
    """Completion dates for a team's open backlog: start shifted by ceil(sp * days_in_sp) days."""
    backlog = distinct_issues(issues.filter((F.col("project") == "Development") & (F.col("team") == F.lit(team))
                                            & ~F.col("type").eqNullSafe(F.lit("Epic")) & F.col("resolution").isNull() & (F.col("sp") > 0)))
    days = F.ceil(F.col("sp") * F.lit(days_in_sp)).cast("int")
    shift = add_workdays(F.lit(start), F.col("days")) if use_workdays else \
        F.when(F.col("days") <= 0, F.lit(start)).otherwise(F.date_add(F.lit(start), F.col("days")))
    return backlog.select("key", "sp", days.alias("days")).withColumn("forecast_date", shift)


def status_durations_of(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Working and calendar days every issue spent in every status it entered.

    All statuses are paired in one pass: marks are keyed by (issue, lower-cased
    status), so the window partitions by both and no per-status loop is needed.
    """
    st = events.filter(F.col("field") == "status")
    marks = F.filter(F.array(
        F.when(F.col("from_value").isNotNull(), F.struct(F.lower("from_value").alias("status"), F.lit(0).alias("is_entry"))),
        F.when(F.col("to_value").isNotNull(), F.struct(F.lower("to_value").alias("status"), F.lit(1).alias("is_entry")))),
        lambda m: m.isNotNull())
    m = st.select("key", *LOG_ORDER, "created", F.explode(marks).alias("m")).select("key", *LOG_ORDER, "created", "m.*")
    w = Window.partitionBy("key", "status").orderBy(*LOG_ORDER, "is_entry")
    m = m.withColumn("prev_entry", F.lag("is_entry").over(w)).withColumn("prev_created", F.lag("created").over(w))
    spans = (m.filter((F.col("is_entry") == 0) & (F.col("prev_entry") == 1))
             .select("key", "status", workdays_between("prev_created", "created").alias("wd"),
                     calendar_days("prev_created", "created").alias("cd")))
    entered = st.filter(F.col("to_value").isNotNull()).select("key", F.lower("to_value").alias("status")).distinct()
    sums = spans.groupBy("key", "status").agg(F.count(F.lit(1)).alias("spans"), F.sum("wd").alias("w"), F.sum("cd").alias("c"))
    return (entered.join(sums, ["key", "status"], "left")
            .select("key", "status", F.coalesce("spans", F.lit(0)).cast("long").alias("spans"),
                    F.coalesce("w", F.lit(0)).cast("long").alias("wrkdays"),
                    F.coalesce("c", F.lit(0)).cast("double").alias("cldays")))


# ---------------------------------------------------------------- queries

def _issues(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "issues")


def issue_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events of every distinct issue in log order."""
    return change_events(_issues(spark, folder)).drop("created_raw")


def issue_select(spark: SparkSession, folder: str) -> DataFrame:
    """Team Falcon's resolved development issues of the second half of 2019."""
    return select_issues(_issues(spark, folder))


def issue_status_entered(spark: SparkSession, folder: str) -> DataFrame:
    """First and last entry of each issue to the tracked status."""
    i = _issues(spark, folder)
    return status_entered(i, change_events(i))


def issue_status_left(spark: SparkSession, folder: str) -> DataFrame:
    """First and last exit of each issue from the tracked status."""
    i = _issues(spark, folder)
    return status_left(i, change_events(i))


def issue_dev_window(spark: SparkSession, folder: str) -> DataFrame:
    """Development window of each issue."""
    i = _issues(spark, folder)
    return dev_window(i, change_events(i))


def issue_duedate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Due-date moves inside each issue's development window."""
    i = _issues(spark, folder)
    e = change_events(i)
    return duedate_moves(e, dev_window(i, e))


def issue_duedate_error(spark: SparkSession, folder: str) -> DataFrame:
    """First due date after development started and the miss against it."""
    i = _issues(spark, folder)
    e = change_events(i)
    return duedate_error(e, dev_window(i, e))


def issue_property_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in the tracked status of every issue."""
    return _public_intervals(property_intervals(change_events(_issues(spark, folder)), "status", TRACKED_STATUS))


def issue_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Working and calendar days each issue spent in the tracked status."""
    i = _issues(spark, folder)
    t = time_in_status(i, change_events(i))
    return t.select("key", "total_wrkdays", F.col("total_cldays_dec").cast("double").alias("total_cldays"))


def issue_blocked_time(spark: SparkSession, folder: str) -> DataFrame:
    """Impediment time inside each issue's development window."""
    i = _issues(spark, folder)
    e = change_events(i)
    b = blocked_time(i, e, dev_window(i, e))
    return b.select("key", "block_wrkdays", F.col("block_cldays_dec").cast("double").alias("block_cldays"))


def issue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-issue cycle-time figures for team Falcon, 2019-07-01 to 2019-12-31."""
    return issue_metrics_of(_issues(spark, folder))


def issue_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Which selected issues enter the analysis cohort."""
    return cohort_of(issue_metrics(spark, folder)).select("key", "kept")


def issue_days_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Days per story point over the cohort."""
    return days_per_point_of(cohort_of(issue_metrics(spark, folder)))


def issue_point_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of the per-point ratios over the cohort."""
    return point_percentiles_of(cohort_of(issue_metrics(spark, folder)))


def issue_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data of the cohort in long form."""
    return chart_series_of(cohort_of(issue_metrics(spark, folder)))


def issue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast dates for team Falcon's open backlog."""
    return forecast_of(_issues(spark, folder))


def issue_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Days in every status of every issue over the whole export."""
    i = _issues(spark, folder)
    return status_durations_of(i, change_events(i))


def team_cycle_time_report(spark: SparkSession, folder: str, team: str = TEAM, begin: dt.date = BEGIN,
                           end: dt.date = END, excluded=(), out_dir: str | None = None) -> DataFrame:
    """Whole cycle-time analysis for one team and period; returns the cohort summary row.

    The per-issue metrics are materialized once (checkpoint in the shared
    folder) and feed the cohort, point size, percentiles and chart data.
    The five tables are written under ``out_dir`` (default: a new folder in
    the shared folder).
    """
    shared_dir(spark)
    out_dir = out_dir or run_dir(spark, "cycle-time-report")
    metrics = issue_metrics_of(_issues(spark, folder), team, begin, end).checkpoint(eager=True)
    cohort = cohort_of(metrics, excluded, begin)
    cohort.orderBy(F.desc_nulls_last("ttl_cldays_in_sp")).write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    cohort.filter(~F.col("kept")).select("key", "title").write.mode("errorifexists").parquet(f"{out_dir}/excluded")
    days_per_point_of(cohort).write.mode("errorifexists").parquet(f"{out_dir}/days_per_point")
    point_percentiles_of(cohort).write.mode("errorifexists").parquet(f"{out_dir}/percentiles")
    chart_series_of(cohort).write.mode("errorifexists").parquet(f"{out_dir}/chart_series")
    return cohort.agg(F.lit(team).alias("team"), F.count(F.lit(1)).alias("issues_total"),
                      F.count_if(~F.col("kept")).alias("issues_excluded"), F.count_if("kept").alias("issues_kept"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EVENTS_SQL = """
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key) AS rn FROM issues) WHERE rn = 1),
h AS (SELECT key, unnest(generate_series(1, len(histories))) AS history_pos, unnest(histories) AS h FROM i),
e AS (SELECT key, history_pos, h.created AS created_raw,
             unnest(generate_series(1, len(h.items))) AS item_pos, unnest(h.items) AS it FROM h)
"""

ISSUE_CHANGE_EVENTS_SQL = _EVENTS_SQL + """
SELECT key, CAST(history_pos AS INTEGER) AS history_pos, CAST(item_pos AS INTEGER) AS item_pos,
       TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created,
       it.field AS field, it.fromString AS from_value, it.toString AS to_value
FROM e
"""

ISSUE_STATUS_ENTERED_SQL = _EVENTS_SQL + """
, x AS (SELECT key, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, history_pos, item_pos FROM e
        WHERE it.field = 'status' AND lower(it.toString) = lower('Development: In Progress'))
SELECT k.key, arg_min(created, history_pos * 100000 + item_pos) AS first_entered,
       arg_max(created, history_pos * 100000 + item_pos) AS last_entered
FROM (SELECT DISTINCT key FROM issues) k LEFT JOIN x USING (key) GROUP BY k.key
"""

ISSUE_STATUS_LEFT_SQL = _EVENTS_SQL + """
, x AS (SELECT key, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, history_pos, item_pos FROM e
        WHERE it.field = 'status' AND lower(it.fromString) = lower('Development: In Progress'))
SELECT k.key, arg_min(created, history_pos * 100000 + item_pos) AS first_left,
       arg_max(created, history_pos * 100000 + item_pos) AS last_left
FROM (SELECT DISTINCT key FROM issues) k LEFT JOIN x USING (key) GROUP BY k.key
"""

ISSUE_SELECT_SQL = """
SELECT DISTINCT key, title, sp, team, resolution, TRY_CAST(left(resolution_date, 19) AS TIMESTAMP) AS resolution_date
FROM issues
WHERE project = 'Development' AND type IS NOT NULL AND type <> 'Epic' AND team = 'Falcon'
  AND resolution IS NOT NULL AND resolution NOT IN ('Won''t Fix', 'Duplicate', 'Hold On', 'Not a bug')
  AND CAST(TRY_CAST(left(resolution_date, 19) AS TIMESTAMP) AS DATE) BETWEEN DATE '2019-07-01' AND DATE '2019-12-31'
"""

ISSUE_DEV_WINDOW_SQL = _EVENTS_SQL + """
, x AS (SELECT key, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, history_pos * 100000 + item_pos AS pos,
               lower(it.toString) = lower('Development: In Progress') AS is_in,
               lower(it.fromString) = lower('Development: In Progress') AS is_out
        FROM e WHERE it.field = 'status')
SELECT k.key, arg_min(created, pos) FILTER (WHERE is_in) AS dev_start, arg_max(created, pos) FILTER (WHERE is_out) AS dev_end
FROM (SELECT DISTINCT key FROM issues) k LEFT JOIN x USING (key) GROUP BY k.key
"""

# Working days before a date: 5 per whole week since Monday 1970-01-05 plus the weekdays into the week.
_W = "(5 * CAST(floor(date_diff('day', DATE '1970-01-05', {d}) / 7.0) AS BIGINT) + least(((date_diff('day', DATE '1970-01-05', {d}) % 7) + 7) % 7, 5))"


def _workdays_sql(b: str, e: str) -> str:
    fwd = f"({_W.format(d=e)} - {_W.format(d=b)})"
    back = f"({_W.format(d=f'({e} + 1)')} - {_W.format(d=f'({b} + 1)')})"
    return f"CAST(CASE WHEN {b} <= {e} THEN {fwd} ELSE {back} END AS INTEGER)"


def _caldays_sql(b: str, e: str) -> str:
    """Days between two timestamps, half-even to 2 places, computed exactly in integers."""
    num = f"((epoch_us({e}) - epoch_us({b})) * 100)"
    den = "86400000000"
    q = f"CAST(floor({num} / {den}) AS BIGINT)"
    r = f"({num} - {q} * {den})"
    return (f"(CASE WHEN 2 * {r} > {den} THEN {q} + 1 WHEN 2 * {r} = {den} THEN {q} + ({q} % 2 + 2) % 2 ELSE {q} END)")


_SPANS_SQL = _EVENTS_SQL + """
, m AS (SELECT key, history_pos, item_pos, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, 0 AS is_entry
        FROM e WHERE it.field = 'status' AND lower(it.fromString) = lower('{value}')
        UNION ALL
        SELECT key, history_pos, item_pos, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, 1 AS is_entry
        FROM e WHERE it.field = 'status' AND lower(it.toString) = lower('{value}')),
l AS (SELECT *, lag(is_entry) OVER w AS prev_entry, lag(created) OVER w AS prev_created
      FROM m WINDOW w AS (PARTITION BY key ORDER BY history_pos, item_pos, is_entry)),
s AS (SELECT key, history_pos, item_pos, prev_created AS begin_at, created AS end_at FROM l WHERE is_entry = 0 AND prev_entry = 1)
"""

ISSUE_PROPERTY_INTERVALS_SQL = _SPANS_SQL.format(value="Development: In Progress") + f"""
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY history_pos, item_pos) AS INTEGER) AS span_pos, begin_at, end_at,
       {_workdays_sql('CAST(begin_at AS DATE)', 'CAST(end_at AS DATE)')} AS workdays,
       {_caldays_sql('begin_at', 'end_at')} / 100.0 AS caldays
FROM s
"""

ISSUE_TIME_IN_STATUS_SQL = _SPANS_SQL.format(value="Development: In Progress") + f"""
, t AS (SELECT key, sum({_workdays_sql('CAST(begin_at AS DATE)', 'CAST(end_at AS DATE)')}) AS w,
               sum({_caldays_sql('begin_at', 'end_at')}) AS c FROM s GROUP BY key)
SELECT k.key, CAST(coalesce(w, 0) AS BIGINT) AS total_wrkdays, coalesce(c, 0) / 100.0 AS total_cldays
FROM (SELECT DISTINCT key FROM issues) k LEFT JOIN t USING (key)
"""

ISSUE_FORECAST_SQL = f"""
WITH b AS (SELECT DISTINCT key, sp FROM issues WHERE project = 'Development' AND team = 'Falcon' AND type IS DISTINCT FROM 'Epic'
             AND resolution IS NULL AND sp > 0),
d AS (SELECT key, sp, CAST(ceil(sp * 2.82) AS INTEGER) AS days FROM b),
j AS (SELECT *, {_W.format(d="DATE '2019-11-26'")} + days - 1 AS jj FROM d)
SELECT key, sp, days, CASE WHEN days <= 0 THEN DATE '2019-11-25'
       ELSE CAST(DATE '1970-01-05' + CAST(7 * floor(jj / 5.0) + ((jj % 5) + 5) % 5 AS INTEGER) AS DATE) END AS forecast_date
FROM j
"""

_WINDOW_CTE = """
, win AS (SELECT key, arg_min(TRY_CAST(left(created_raw, 19) AS TIMESTAMP), history_pos * 100000 + item_pos)
                     FILTER (WHERE it.field = 'status' AND lower(it.toString) = lower('Development: In Progress')) AS dev_start,
                 arg_max(TRY_CAST(left(created_raw, 19) AS TIMESTAMP), history_pos * 100000 + item_pos)
                     FILTER (WHERE it.field = 'status' AND lower(it.fromString) = lower('Development: In Progress')) AS dev_end
          FROM e GROUP BY key)
"""

_FLAG_SPANS_SQL = _SPANS_SQL.replace("it.field = 'status'", "it.field = 'Flagged'").format(value="Impediment")

ISSUE_BLOCKED_TIME_SQL = _FLAG_SPANS_SQL + _WINDOW_CTE + f"""
, inside AS (SELECT s.key, {_workdays_sql('CAST(begin_at AS DATE)', 'CAST(end_at AS DATE)')} AS w, {_caldays_sql('begin_at', 'end_at')} AS c
             FROM s JOIN win USING (key)
             WHERE CAST(begin_at AS DATE) >= CAST(dev_start AS DATE) AND CAST(end_at AS DATE) <= CAST(dev_end AS DATE))
SELECT win.key, CAST(coalesce(sum(w), 0) AS BIGINT) AS block_wrkdays, coalesce(sum(c), 0) / 100.0 AS block_cldays
FROM win LEFT JOIN inside USING (key) WHERE dev_start IS NOT NULL AND dev_end IS NOT NULL GROUP BY win.key
"""

ISSUE_DUEDATE_MOVES_SQL = _EVENTS_SQL + _WINDOW_CTE + """
, mv AS (SELECT e.key, history_pos, item_pos, left(created_raw, 16) AS t FROM e JOIN win USING (key)
         WHERE it.field = 'duedate' AND it.fromString IS NOT NULL AND dev_end IS NOT NULL
           AND CAST(TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS DATE) > CAST(dev_start AS DATE)
           AND CAST(TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS DATE) < CAST(dev_end AS DATE))
SELECT win.key, CASE WHEN dev_end IS NOT NULL THEN CAST(count(mv.t) AS INTEGER) END AS dd_move_qty,
       CASE WHEN dev_end IS NOT NULL THEN coalesce(list(mv.t ORDER BY mv.history_pos, mv.item_pos) FILTER (WHERE mv.t IS NOT NULL), []) END AS move_dates
FROM win LEFT JOIN mv USING (key) WHERE dev_start IS NOT NULL GROUP BY win.key, dev_end
"""

ISSUE_DUEDATE_ERROR_SQL = _EVENTS_SQL + _WINDOW_CTE + """
, d AS (SELECT e.key, history_pos, item_pos, CAST(try_strptime(it.toString, '%Y-%m-%d') AS DATE) AS due, dev_start, dev_end
        FROM e JOIN win USING (key)
        WHERE it.field = 'duedate' AND dev_start IS NOT NULL AND regexp_full_match(it.toString, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
f AS (SELECT key, arg_min(due, history_pos * 100000 + item_pos) AS due, any_value(dev_start) AS dev_start, any_value(dev_end) AS dev_end
      FROM d WHERE due IS NOT NULL AND CAST(due AS TIMESTAMP) > dev_start GROUP BY key),
g AS (SELECT *, date_diff('day', due, CAST(dev_end AS DATE)) AS a, date_diff('day', CAST(dev_start AS DATE), due) AS span FROM f)
SELECT key, CAST(due AS TIMESTAMP) AS first_duedate, dev_start, dev_end, CAST(a AS INTEGER) AS abs_dd_err,
       CASE WHEN dev_end IS NOT NULL AND span <> 0
            THEN CAST(trunc(CAST(round_even(CAST(a AS DECIMAL(20,0)) / CAST(span AS DECIMAL(20,0)), 2) AS DOUBLE) * 100) AS INTEGER) END AS rel_dd_err
FROM g
"""

ISSUE_STATUS_DURATIONS_SQL = _EVENTS_SQL + f"""
, m AS (SELECT key, history_pos, item_pos, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, lower(it.fromString) AS status, 0 AS is_entry
        FROM e WHERE it.field = 'status' AND it.fromString IS NOT NULL
        UNION ALL
        SELECT key, history_pos, item_pos, TRY_CAST(left(created_raw, 19) AS TIMESTAMP) AS created, lower(it.toString) AS status, 1 AS is_entry
        FROM e WHERE it.field = 'status' AND it.toString IS NOT NULL),
l AS (SELECT *, lag(is_entry) OVER w AS prev_entry, lag(created) OVER w AS prev_created
      FROM m WINDOW w AS (PARTITION BY key, status ORDER BY history_pos, item_pos, is_entry)),
s AS (SELECT key, status, {_workdays_sql('CAST(prev_created AS DATE)', 'CAST(created AS DATE)')} AS w,
             {_caldays_sql('prev_created', 'created')} AS c FROM l WHERE is_entry = 0 AND prev_entry = 1),
entered AS (SELECT DISTINCT key, status FROM m WHERE is_entry = 1)
SELECT entered.key, entered.status, count(s.w) AS spans, CAST(coalesce(sum(s.w), 0) AS BIGINT) AS wrkdays,
       coalesce(sum(s.c), 0) / 100.0 AS cldays
FROM entered LEFT JOIN s USING (key, status) GROUP BY entered.key, entered.status
"""
