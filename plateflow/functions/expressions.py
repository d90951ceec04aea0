"""Column expressions shared by every operator.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their unaccented base letters.

    Built by rule from the Unicode decomposition of U+00C0..U+1EFF: every
    letter whose canonical decomposition starts with an ASCII letter maps to
    that letter. Combining marks, which have no counterpart, are removed.
    Used with ``translate``, which runs in the JVM.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x1F00):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    marks = [chr(code) for code in range(0x0300, 0x0370)]
    return "".join(src + marks), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()

# A valid clock time: two-digit hours 00-23, minutes and seconds 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

SPIKE, DROP, NORMAL = "SPIKE", "DROP", "NORMAL"


def normalize_label(c: Column) -> Column:
    """Lower-case, drop trailing spaces and strip accents; NULL stays NULL."""
    return F.translate(F.rtrim(F.lower(c)), _ACCENTED, _UNACCENTED)


def normalize_code(c: Column) -> Column:
    """Lower-case and drop trailing spaces (event types, payment methods)."""
    return F.rtrim(F.lower(c))


def valid_clock(time_col: Column) -> Column:
    """True when the trimmed text is an ``HH:MM:SS`` clock time; false for NULL."""
    return F.coalesce(F.trim(time_col).rlike(CLOCK_PATTERN), F.lit(False))


def combine_datetime(date_col: Column, time_col: Column) -> Column:
    """Date plus clock time as ``timestamp_ntz``.

    NULL when the date is NULL or the time is not a valid clock time, so a
    missing or malformed time never turns into midnight.
    """
    t = F.trim(time_col)
    return F.when(
        date_col.isNotNull() & valid_clock(time_col),
        F.make_timestamp_ntz(
            F.year(date_col),
            F.month(date_col),
            F.dayofmonth(date_col),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
        ),
    )


def idiv(a: Column, b: Column | int) -> Column:
    """Integral division of longs, truncating toward zero (SQL ``div``)."""
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a.cast("long"), b.cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``: seconds / 60 truncated toward zero."""
    return idiv(seconds_between(start, end), 60)


def round_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals.

    Works on integer-valued operands (counts, amounts in cents) with exact
    integer arithmetic, so there is no double rounding. Only the remainder is
    scaled up, so large amounts don't overflow. NULL when the
    denominator is 0 or either side is NULL. Result type ``decimal(38, scale)``;
    callers cast to their column type.
    """
    n = num.cast("long") * F.lit(factor)
    d = den.cast("long")
    unit = 10**scale
    whole = idiv(F.abs(n), F.abs(d))
    rest = F.abs(n) - whole * F.abs(d)
    q = whole * F.lit(unit) + idiv(F.lit(2 * unit) * rest + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.signum(n).cast("long") * F.signum(d).cast("long") * q
    return F.when(d != 0, to_scaled_decimal(signed, scale))


def to_scaled_decimal(units: Column, scale: int) -> Column:
    """Integer ``units`` of ``10**-scale`` as an exact decimal."""
    step = Decimal(1).scaleb(-scale)
    return (units.cast(DecimalType(38 - scale, 0)) * F.lit(step)).cast(DecimalType(38, scale))


def cents(amount: Column) -> Column:
    """A two-decimal amount as integer cents."""
    return (amount * F.lit(100)).cast("long")


def pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den`` to two decimals, as ``decimal(18,2)``."""
    return round_ratio(num, den, 2, factor=100).cast(DecimalType(18, 2))


def mean_of_counts(total: Column, n: Column, scale: int = 4) -> Column:
    """Mean of integer values from their sum and count, rounded to ``scale``."""
    return round_ratio(total, n, scale).cast(DecimalType(24, scale))


def sunday_week_label(monday: Column) -> Column:
    """``YYYY-Www`` with a Sunday-first week number (strftime ``%U``).

    Week 00 holds the days before the year's first Sunday; every Sunday starts
    the next week. The year is the calendar year of the given day. These are
    not ISO weeks.
    """
    week = idiv(F.dayofyear(monday) + F.lit(7) - F.dayofweek(monday), 7)
    return F.concat(
        F.year(monday).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")
    )


def monday_on_or_before(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def anomaly_flag(value: Column, baseline: Column, high: str = "1.5", low: str = "0.5") -> Column:
    """``SPIKE`` above ``high`` times the baseline, ``DROP`` below ``low`` times it.

    Comparisons are strict and exact (decimal factors); a NULL value or
    baseline is ``NORMAL``.
    """
    hi = F.lit(Decimal(high)) * baseline
    lo = F.lit(Decimal(low)) * baseline
    v = value.cast(DecimalType(38, 6))
    return (
        F.when(baseline.isNull() | value.isNull(), F.lit(NORMAL))
        .when(v > hi, F.lit(SPIKE))
        .when(v < lo, F.lit(DROP))
        .otherwise(F.lit(NORMAL))
    )


def two_decimals_text(value: Column) -> Column:
    """A number as text with exactly two decimals and a leading ``-`` if negative."""
    return value.cast(DecimalType(38, 2)).cast("string")
