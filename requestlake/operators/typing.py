"""Typing landed records: null tokens, lenient numbers, ISO dates, WKT points.

All of it is one projection over the landed table, so Spark keeps it inside a
single code-generated stage next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.parsing import (
    null_tokens_to_null,
    parse_double,
    parse_long,
    parse_point,
    parse_timestamp,
    to_coordinate_decimal,
)
from requestlake.schemas import (
    DATE_COLUMNS,
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    LOAD_COLUMNS,
    RAW_TICKET_COLUMNS,
)


def typed_column(name: str):
    """Typed value of one raw ticket column after null tokens become NULL."""
    v = null_tokens_to_null(name)
    if name in DATE_COLUMNS:
        return parse_timestamp(v).alias(name)
    if name in INTEGER_COLUMNS:
        return parse_long(v).alias(name)
    if name in FLOAT_COLUMNS:
        return parse_double(v).alias(name)
    return v.alias(name)


def clean_null_tokens(landed: DataFrame) -> DataFrame:
    """file_id and the 44 ticket columns as text, with exact null tokens turned into NULL."""
    return landed.select("file_id", *[null_tokens_to_null(c).alias(c) for c in RAW_TICKET_COLUMNS])


def clean_lenient_numeric(landed: DataFrame) -> DataFrame:
    """The three integer and two float columns parsed leniently; a bad value becomes NULL, the row stays."""
    return landed.select(
        "file_id",
        null_tokens_to_null("unique_key").alias("unique_key"),
        *[typed_column(c) for c in INTEGER_COLUMNS + FLOAT_COLUMNS],
    )


def parse_dates(landed: DataFrame) -> DataFrame:
    """The four date columns as zone-free timestamps; other text becomes NULL."""
    return landed.select(
        "file_id",
        null_tokens_to_null("unique_key").alias("unique_key"),
        *[typed_column(c) for c in DATE_COLUMNS],
    )


def parse_locations(landed: DataFrame) -> DataFrame:
    """The WKT location of each record as a (longitude, latitude) struct."""
    return landed.select(
        "file_id",
        null_tokens_to_null("unique_key").alias("unique_key"),
        parse_point(null_tokens_to_null("location")).alias("location"),
    )


def type_records(landed: DataFrame) -> DataFrame:
    """Type every landed record into the raw schema; no row is dropped.

    Load columns pass unchanged; text columns lose their null tokens; dates,
    integers and floats are parsed leniently; ``location`` stays WKT text.
    """
    return landed.select(*LOAD_COLUMNS, *[typed_column(c) for c in RAW_TICKET_COLUMNS])


def cast_coordinates(typed: DataFrame) -> DataFrame:
    """The four typed coordinates as decimal(38,9), keyed by file_id and unique_key."""
    return typed.select(
        "file_id",
        "unique_key",
        *[
            to_coordinate_decimal(c).alias(c)
            for c in ["x_coordinate_state_plane", "y_coordinate_state_plane", "latitude", "longitude"]
        ],
    )


def quarantine_reasons(landed: DataFrame) -> DataFrame:
    """Every landed record with the sorted list of rules it breaks (empty when clean).

    Rules: ``null_key``; ``bad_date:<column>`` and ``bad_number:<column>`` when
    text is present but does not parse; ``bad_location`` likewise for the WKT
    point; ``outside_month`` when the creation time parses but lies outside the
    record's requested month.
    """
    from requestlake.functions.metrics import month_start_from_key

    checks = [F.when(null_tokens_to_null("unique_key").isNull(), F.lit("null_key"))]
    for c in DATE_COLUMNS:
        raw = null_tokens_to_null(c)
        checks.append(F.when(raw.isNotNull() & parse_timestamp(raw).isNull(), F.lit(f"bad_date:{c}")))
    for c in INTEGER_COLUMNS:
        raw = null_tokens_to_null(c)
        checks.append(F.when(raw.isNotNull() & parse_long(raw).isNull(), F.lit(f"bad_number:{c}")))
    for c in FLOAT_COLUMNS:
        raw = null_tokens_to_null(c)
        checks.append(F.when(raw.isNotNull() & parse_double(raw).isNull(), F.lit(f"bad_number:{c}")))
    loc = null_tokens_to_null("location")
    checks.append(F.when(loc.isNotNull() & parse_point(loc).isNull(), F.lit("bad_location")))
    created = parse_timestamp(null_tokens_to_null("created_date"))
    start = month_start_from_key("load_month").cast("timestamp_ntz")
    end = F.add_months(month_start_from_key("load_month"), 1).cast("timestamp_ntz")
    checks.append(F.when(created.isNotNull() & ((created < start) | (created >= end)), F.lit("outside_month")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return landed.withColumn("reasons", reasons)


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# The typing rules restated in DuckDB SQL over a ``landed_requests`` view; the
# tests compare the Spark operators with these statements.

_SQL_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?"
_SQL_INT = r"[+-]?\d+"
_SQL_DEC = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IN ('NA', 'N/A', '') THEN NULL ELSE {c} END"


def _sql_typed(c: str) -> str:
    v = _sql_text(c)
    if c in DATE_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '{_SQL_ISO}') THEN try_cast({v} AS TIMESTAMP) END AS {c}"
    if c in INTEGER_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '{_SQL_INT}') THEN try_cast({v} AS BIGINT) END AS {c}"
    if c in FLOAT_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '{_SQL_DEC}') OR {v} = 'NaN' THEN try_cast({v} AS DOUBLE) END AS {c}"
    return f"{v} AS {c}"


# Every landed record typed into the raw schema.
TYPED_RECORDS_SQL = (
    "SELECT file_id, load_month, pulled_at, "
    + ", ".join(_sql_typed(c) for c in RAW_TICKET_COLUMNS)
    + " FROM landed_requests"
)

# file_id and the 44 ticket columns with null tokens turned into NULL.
CLEAN_NULL_TOKENS_SQL = (
    "SELECT file_id, " + ", ".join(f"{_sql_text(c)} AS {c}" for c in RAW_TICKET_COLUMNS) + " FROM landed_requests"
)

# The five numeric columns parsed leniently.
CLEAN_LENIENT_NUMERIC_SQL = (
    f"SELECT file_id, {_sql_text('unique_key')} AS unique_key, "
    + ", ".join(_sql_typed(c) for c in INTEGER_COLUMNS + FLOAT_COLUMNS)
    + " FROM landed_requests"
)

# The four date columns parsed as zone-free timestamps.
PARSE_DATES_SQL = (
    f"SELECT file_id, {_sql_text('unique_key')} AS unique_key, "
    + ", ".join(_sql_typed(c) for c in DATE_COLUMNS)
    + " FROM landed_requests"
)
