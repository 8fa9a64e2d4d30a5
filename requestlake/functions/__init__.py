"""Column expressions: lenient parsers, calendar keys and report measures."""

from requestlake.functions.metrics import (
    closure_rate_pct,
    hours_label,
    month_key,
    month_start_from_key,
    report_month,
    report_year,
    resolution_hours,
    thousands_label,
    window_bound_text,
)
from requestlake.functions.parsing import (
    null_tokens_to_null,
    parse_double,
    parse_long,
    parse_point,
    parse_timestamp,
    to_coordinate_decimal,
)

__all__ = [
    "closure_rate_pct",
    "hours_label",
    "month_key",
    "month_start_from_key",
    "null_tokens_to_null",
    "parse_double",
    "parse_long",
    "parse_point",
    "parse_timestamp",
    "report_month",
    "report_year",
    "resolution_hours",
    "thousands_label",
    "to_coordinate_decimal",
    "window_bound_text",
]
