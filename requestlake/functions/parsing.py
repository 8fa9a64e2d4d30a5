"""Column expressions that turn extract text into typed values.

Every parser is a plain Spark expression (regex guard plus ``try_cast``), so
typing stays inside whole-stage code generation and never leaves the JVM.
A value that does not parse becomes NULL and its row is kept.  Patterns end with
``\\z``, since ``$`` would also match before a last line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlake.schemas import COORDINATE_DECIMAL, NULL_TOKENS

# Date text the extract writes: ISO date, a literal T, time, optional milliseconds.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\z"
# Whole number: optional sign and decimal digits, nothing else (no spaces, no separators).
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# WKT point: POINT (lon lat), any letter case, optional spaces around the parentheses.
POINT_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
POINT_PATTERN = rf"(?i)^POINT\s*\(\s*({POINT_NUMBER})\s+({POINT_NUMBER})\s*\)\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column) -> Column:
    """NULL when the text is exactly one of the extract's null tokens; otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_timestamp(c: str | Column) -> Column:
    """Zone-free timestamp from ``yyyy-MM-ddTHH:mm:ss[.SSS]``; impossible dates and other shapes give NULL.

    The value is read as wall-clock time with no zone shift, so a session time
    zone with daylight saving changes nothing.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_long(c: str | Column) -> Column:
    """64-bit integer from sign-and-digits text (``07`` is 7); anything else or overflow gives NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_double(c: str | Column) -> Column:
    """Double from decimal-number text; exactly ``NaN`` gives NaN; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN) | (c == F.lit("NaN")), c.try_cast("double"))


def to_coordinate_decimal(c: str | Column) -> Column:
    """decimal(38,9) from an integer or double.

    A double converts from its shortest round-trip decimal text, rounded half
    away from zero; NaN and infinity give NULL.
    """
    return _col(c).try_cast(COORDINATE_DECIMAL)


def parse_point(c: str | Column) -> Column:
    """Struct (longitude, latitude) from WKT ``POINT (lon lat)``; other shapes and out-of-range values give NULL."""
    c = _col(c)
    lon = F.regexp_extract(c, POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(c, POINT_PATTERN, 2).try_cast("double")
    valid = (
        c.rlike(POINT_PATTERN)
        & lon.between(F.lit(-180.0), F.lit(180.0))
        & lat.between(F.lit(-90.0), F.lit(90.0))
    )
    return F.when(valid, F.struct(lon.alias("longitude"), lat.alias("latitude")))
