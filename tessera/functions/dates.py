"""Date and time expressions: parsing, calendar keys and working-day arithmetic.

Working days are computed in closed form, so they run inside whole-stage
codegen with no per-row Python. Monday 1970-01-05 is the epoch: with ``n`` the
days since that Monday, ``W(d) = 5 * floor(n / 7) + least(pmod(n, 7), 5)``
counts the Monday-to-Friday days before ``d``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numeric import half_even_ratio

_MONDAY = _dt.date(1970, 1, 5)

# Patterns of a call date, tried in this order.
CALL_DATE_PATTERNS = ("MM/dd/yyyy", "yyyy-MM-dd")
# Pattern of a dispatch time such as '05/09/2017 09:45:46 PM'.
DISPATCH_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, pattern: str) -> Column:
    """Date read with one pattern over the whole value; null when it does not fit."""
    return F.try_to_date(_col(c), pattern)


def parse_date_mixed(c, patterns=CALL_DATE_PATTERNS) -> Column:
    """Date read with the first pattern that fits the whole value, else null."""
    return F.coalesce(*[parse_date(c, p) for p in patterns])


def parse_wallclock(c, pattern: str) -> Column:
    """Timestamp without zone read with a pattern; null when it does not fit."""
    # Read as a one-field record: only this reader gives times without a detour over the session's zone.
    options = {"timestampNTZFormat": pattern, "sep": "\u0001", "quote": ""}
    return F.from_csv(_col(c), "t timestamp_ntz", options)["t"]


def iso_wallclock(c) -> Column:
    """ISO time with an offset read as wall-clock time, the offset dropped.

    '2019-06-03T23:30:00.000+0300' gives 2019-06-03 23:30:00; unreadable text gives null.
    """
    return _col(c).try_cast("timestamp_ntz")


def date_key(c) -> Column:
    """Integer key yyyymmdd of a date; null for a null date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_from_jan1(c) -> Column:
    """Week number counted in seven-day blocks from 1 January (1-based)."""
    return (F.floor((F.dayofyear(_col(c)) - 1) / 7) + 1).cast("int")


def _days_since_monday(d: Column) -> Column:
    return F.datediff(d, F.lit(_MONDAY))


def _workdays_before(d: Column) -> Column:
    n = _days_since_monday(d)
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def workdays_between(begin, end) -> Column:
    """Monday-to-Friday days in [begin, end), no holidays.

    When begin is later than end the count is negative: minus the working
    days in [end + 1, begin + 1).
    """
    b, e = F.to_date(_col(begin)), F.to_date(_col(end))
    forward = _workdays_before(e) - _workdays_before(b)
    backward = _workdays_before(F.date_add(e, 1)) - _workdays_before(F.date_add(b, 1))
    return F.when(b <= e, forward).otherwise(backward).cast("int")


def add_workdays(start, days) -> Column:
    """The days-th Monday-to-Friday day after start (start itself not counted).

    ``days <= 0`` returns start unchanged, even on a weekend.
    """
    s = F.to_date(_col(start))
    k = _col(days)
    j = _workdays_before(F.date_add(s, 1)) + k - 1
    shifted = F.date_add(F.lit(_MONDAY), (F.floor(j / 5) * 7 + F.pmod(j, F.lit(5))).cast("int"))
    return F.when(k <= 0, s).otherwise(shifted)


def calendar_days(begin, end) -> Column:
    """Days from one wall-clock time to another, rounded half-even to two places, as a decimal."""
    seconds = (_col(end) - _col(begin)).cast("interval second").cast("decimal(18,6)")
    return half_even_ratio(seconds * 1_000_000, F.lit(86_400_000_000), 2)


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
