"""Text expressions for free-typed contact data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c, chars: str) -> Column:
    """Remove every character of ``chars`` from both ends (not from the middle)."""
    return F.btrim(_col(c), F.lit(chars))


def phone_dashes(c) -> Column:
    """Digits of a free-typed phone laid out as ddd-ddd-dddd, without validation.

    Only ASCII digits are kept; digits past the tenth are cut; parts that do
    not exist are left empty and every '--' is then deleted. Null gives ''.
    """
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    laid = F.concat(F.substring(d, 1, 3), F.lit("-"), F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4))
    return F.coalesce(F.replace(laid, F.lit("--"), F.lit("")), F.lit(""))


def split_part_at_commas(c, index: int, parts: int = 3) -> Column:
    """Part ``index`` (0-based) of a split at the first ``parts - 1`` commas; null if absent."""
    return F.get(F.split(_col(c), ",", parts), index)


def recode(c, mapping: dict) -> Column:
    """Whole-value mapping; values that are not keys, null included, pass through."""
    expr = None
    for key, value in mapping.items():
        cond = _col(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return _col(c) if expr is None else expr.otherwise(_col(c))


def blank_missing(c, markers=("N/a",)) -> Column:
    """Null and whole values equal to a marker become ''."""
    return F.when(_col(c).isNull() | _col(c).isin(*markers), F.lit("")).otherwise(_col(c))
