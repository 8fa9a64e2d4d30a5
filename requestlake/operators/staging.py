"""Staging: rename, cast and reorder the 44 ticket columns of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.parsing import parse_point, to_coordinate_decimal
from requestlake.schemas import DECIMAL_COLUMNS, STAGING_NAMES, STAGING_RENAMES

_SOURCE_OF = {v: k for k, v in STAGING_RENAMES.items()}


def stage_tickets(typed: DataFrame) -> DataFrame:
    """One staging row per lake row, repeats included; load columns are dropped.

    ``unique_key`` becomes ``ticket_id``, ``complaint_type`` ``problem``,
    ``descriptor`` ``problem_detail`` and ``descriptor_2`` ``additional_details``;
    coordinates become decimal(38,9) and the WKT location a point struct.
    """
    cols = []
    for name in STAGING_NAMES:
        src = _SOURCE_OF.get(name, name)
        if name in DECIMAL_COLUMNS:
            cols.append(to_coordinate_decimal(src).alias(name))
        elif name == "location":
            cols.append(parse_point(F.col(src)).alias(name))
        else:
            cols.append(F.col(src).alias(name))
    return typed.select(*cols)


# ------------------------------------------------------------------ the same rules as DuckDB SQL
_SQL_NUM = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_SQL_POINT = rf"(?i)POINT\s*\(\s*({_SQL_NUM})\s+({_SQL_NUM})\s*\)\s*"


def decimal_sql(c: str) -> str:
    """DuckDB expression casting a typed coordinate to decimal(38,9) as the staging layer does."""
    if c in ("latitude", "longitude"):
        return (
            f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL "
            f"ELSE CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,9)) END AS {c}"
        )
    return f"CAST({c} AS DECIMAL(38,9)) AS {c}"


_SQL_LON = f"try_cast(regexp_extract(location, '{_SQL_POINT}', 1) AS DOUBLE)"
_SQL_LAT = f"try_cast(regexp_extract(location, '{_SQL_POINT}', 2) AS DOUBLE)"
LOCATION_SQL = (
    f"CASE WHEN regexp_full_match(location, '{_SQL_POINT}') AND {_SQL_LON} BETWEEN -180 AND 180 "
    f"AND {_SQL_LAT} BETWEEN -90 AND 90 THEN struct_pack(longitude := {_SQL_LON}, latitude := {_SQL_LAT}) END AS location"
)


def _sql_staged(name: str) -> str:
    if name in DECIMAL_COLUMNS:
        return decimal_sql(name)
    if name == "location":
        return LOCATION_SQL
    src = _SOURCE_OF.get(name, name)
    return f"{src} AS {name}" if src != name else name


# Staging rows from a typed ``lake`` relation.
STAGED_FROM_LAKE_SQL = "SELECT " + ", ".join(_sql_staged(n) for n in STAGING_NAMES) + " FROM lake"
