"""Duplicate-report counting and deduplication into one row per incident.

An incident is the set of enriched ticket rows sharing the incident key
(problem, creation time, agency, address, both state-plane coordinates and both
details); NULLs in the key compare equal.  The kept row is the one closed last
(NULL closing last), ties broken by ticket id, public view and program, each
ascending with NULLs last.

Both the count and the choice of row are ordinary aggregates over the key, so
Spark combines them map-side before the single shuffle: an incident reported
millions of times costs one partial row per input partition, not one task
holding every report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.schemas import ENRICHED_NAMES, INCIDENT_KEY

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def keep_order(c_closed: str = "closed_date") -> list[Column]:
    """Sort fields whose struct minimum is the row to keep.

    ``closed_date`` descending with NULLs last is encoded as (is NULL, negated
    interval since the epoch); the tie breakers ascend with NULLs last.
    """
    closed = F.col(c_closed)
    return [
        closed.isNull().alias("o0"),
        (-(closed - _epoch())).alias("o1"),
        *[e.alias(f"o{2 + i}") for i, e in enumerate(
            _asc_nulls_last("ticket_id") + _asc_nulls_last("is_public_view") + _asc_nulls_last("building_management_program")
        )],
    ]


# Columns compared right after the sort fields when rows tie on them.  Every
# other varying column comes later, so a dedup that carries only the sort
# fields, these columns and key columns picks a row that agrees with the full
# table on all of them.
TIE_COLUMNS = ["status", "borough", "due_date", "location"]

# Columns the performance reports and profiles read from incidents.
REPORT_COLUMNS = [
    "ticket_id",
    "created_date",
    "closed_date",
    "due_date",
    "agency",
    "problem",
    "incident_address",
    "status",
    "borough",
    "location",
    "is_public_view",
]


def _payload_order(columns: list[str]) -> list[str]:
    return [c for c in TIE_COLUMNS if c in columns] + [c for c in columns if c not in TIE_COLUMNS]


def _pick(columns: list[str]) -> Column:
    """Minimum over (sort fields, row): the kept row of each group."""
    row = F.struct(*[F.col(c) for c in _payload_order(columns)]).alias("row")
    return F.min(F.struct(*keep_order(), row)).alias("_kept")


def incidents_from_enriched(enriched: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per incident key: the kept row plus ``multiple_tickets_count``.

    ``multiple_tickets_count`` counts the non-NULL ticket ids of every joined
    row sharing the key, so lookup fan-out and exact repeats each count.
    ``columns`` narrows the carried row (for example to ``REPORT_COLUMNS``):
    the shuffle then moves only those columns and the scan skips the rest,
    while the kept values agree with the full table.
    """
    cols = list(columns or ENRICHED_NAMES)
    needed = sorted(set(cols) | set(TIE_COLUMNS), key=ENRICHED_NAMES.index)
    agg = enriched.groupBy(*INCIDENT_KEY).agg(
        F.count("ticket_id").alias("multiple_tickets_count"), _pick(needed)
    )
    return agg.select(*[F.col(f"_kept.row.{c}").alias(c) for c in cols], "multiple_tickets_count")


def keep_latest(enriched: DataFrame) -> DataFrame:
    """One enriched row per incident key, chosen as ``incidents_from_enriched`` does, without the count."""
    cols = list(enriched.columns)
    agg = enriched.groupBy(*INCIDENT_KEY).agg(_pick(cols))
    return agg.select(*[F.col(f"_kept.row.{c}").alias(c) for c in cols])


def null_safe_key_join(left: DataFrame, right: DataFrame, key: list[str], how: str = "left") -> DataFrame:
    """Join on ``key`` treating NULL as equal to NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in key])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in key])


def duplicate_counts(enriched: DataFrame) -> DataFrame:
    """Every enriched row with ``multiple_tickets_count`` of its incident key.

    The counts are a partial aggregate joined back on the key; adaptive
    execution splits an oversized key partition of the join.
    """
    counts = enriched.groupBy(*INCIDENT_KEY).agg(F.count("ticket_id").alias("multiple_tickets_count"))
    return null_safe_key_join(enriched, counts, INCIDENT_KEY, "left").select(
        *enriched.columns, "multiple_tickets_count"
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL
_SQL_KEY = ", ".join(INCIDENT_KEY)

# Incidents from an ``enriched`` relation: duplicate count and the row closed last.
INCIDENTS_FROM_ENRICHED_SQL = f"""
SELECT {", ".join(ENRICHED_NAMES)}, multiple_tickets_count FROM (
  SELECT *, count(ticket_id) OVER (PARTITION BY {_SQL_KEY}) AS multiple_tickets_count,
         row_number() OVER (PARTITION BY {_SQL_KEY}
           ORDER BY closed_date DESC NULLS LAST, ticket_id ASC NULLS LAST,
                    is_public_view ASC NULLS LAST, building_management_program ASC NULLS LAST) AS rn
  FROM enriched) t
WHERE rn = 1
"""

# Every enriched row with its incident's duplicate count.
DUPLICATE_COUNTS_FROM_ENRICHED_SQL = f"""
SELECT *, count(ticket_id) OVER (PARTITION BY {_SQL_KEY}) AS multiple_tickets_count FROM enriched
"""
