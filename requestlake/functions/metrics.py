"""Calendar keys and report measures as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """Zone-free timestamp literal of a ``datetime`` (or ISO text), unaffected by the session time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def wall_micros(c: str) -> Column:
    """Microseconds from 1970 to a zone-free timestamp by its own clock, the same in every session time zone."""
    return F.expr(f"(`{c}` - timestamp_ntz'1970-01-01 00:00:00') div interval '0.000001' second").cast("long")


def report_month(created: str | Column = "created_date") -> Column:
    """First day of the creation month, as a date (NULL stays NULL)."""
    return F.trunc(_col(created).cast("date"), "month")


def report_year(created: str | Column = "created_date") -> Column:
    """Calendar year of creation as a 64-bit integer."""
    return F.year(_col(created)).cast("long")


def resolution_hours(created: str = "created_date", closed: str = "closed_date") -> Column:
    """Whole hours elapsed from creation to closing, truncated toward zero.

    Computed on zone-free values by interval arithmetic, so daylight saving in
    the session zone changes nothing (02:30 to 04:00 is 1 hour); minus 90
    minutes is -1.  NULL when either end is NULL.
    """
    return F.expr(f"(`{closed}` - `{created}`) div interval '1' hour").cast("long")


def closure_rate_pct(closed: str | Column, total: str | Column) -> Column:
    """closed / total * 100, unrounded; NULL when total is 0."""
    return F.try_divide(_col(closed).cast("double"), _col(total)) * F.lit(100.0)


def month_start_from_key(load_month: str | Column = "load_month") -> Column:
    """First day of a ``yyyy_MM`` month key, as a date."""
    return F.to_date(F.concat(_col(load_month), F.lit("_01")), "yyyy_MM_dd")


def month_key(month_start: str | Column) -> Column:
    """Zero-padded ``yyyy_MM`` key of a date."""
    return F.date_format(_col(month_start), "yyyy_MM")


def window_bound_text(month_start: str | Column) -> Column:
    """Request window bound ``yyyy-MM-01T00:00:00`` for a month start date."""
    return F.date_format(_col(month_start), "yyyy-MM-dd'T'00:00:00")


def thousands_label(n: str | Column) -> Column:
    """Whole number with comma thousands separators: ``1,234,567``."""
    return F.format_number(_col(n), 0)


def hours_label(x: str | Column) -> Column:
    """Mean with exactly two decimals (round half even on the exact binary value) and `` Hours``; NULL stays NULL."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.regexp_replace(F.format_number(x, 2), ",", ""), F.lit(" Hours")))
