"""Rounding and ratio expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_away(c, places: int = 0) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    Decimal input (money sums) is rounded exactly before the conversion.
    """
    return F.round(_col(c), places).cast("double") + F.lit(0.0)


def ratio(num, den) -> Column:
    """num / den in double precision; null when den is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def half_even_ratio(num, den, places: int) -> Column:
    """num / den rounded half-even to ``places`` decimals in one step, as a decimal.

    ``num`` and ``den`` must be exact integers. The remainder decides, so no
    earlier rounding can push a value onto a half. Null when den is zero or null.
    """
    whole = "decimal(38,0)"
    d = _col(den).cast(whole)
    n = _col(num).cast(whole) * F.lit(10 ** places).cast(whole) * F.signum(d).cast("int")
    n, d = n.cast(whole), F.when(d != 0, F.abs(d))
    rest = F.pmod(n, d)
    low = ((n - rest) / d).cast(whole)
    up = (2 * rest > d) | ((2 * rest == d) & (F.pmod(low, F.lit(2)) == 1))
    return ((low + up.cast("int")) / F.lit(10 ** places)).cast(f"decimal(30,{places})")


def rounded_ratio(num, den, places: int, scale_out: int | None = None) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must be exact integers (integral decimals or longs).
    The rounding is integer arithmetic, sign * ((2|n| * 10^p + |d|) div 2|d|),
    so a ratio that sits exactly on a half is never pushed either way by
    binary fractions. The result is that integer divided by 10^scale_out
    (default: ``places``) as a double; null when den is zero or null.
    """
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    top = F.abs(n) * F.lit(2 * 10 ** places).cast("decimal(38,0)") + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    # Exact integer division: remove the remainder first, then divide evenly.
    q = F.try_divide(top - F.pmod(top, bottom), bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = 10 ** (places if scale_out is None else scale_out)
    # Still a decimal here, so only the last step, to a double, can round.
    return F.when(d != 0, (signed / F.lit(out).cast("decimal(7,0)")).cast("double") + F.lit(0.0))
