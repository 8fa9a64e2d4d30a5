"""Monthly and annual performance reports computed from deduplicated incidents.

Both are plain group-bys with partial aggregation.  The annual report is
computed from incidents, not from the monthly report: the mean of per-incident
hours cannot be rebuilt from monthly means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.metrics import closure_rate_pct, report_month, report_year, resolution_hours
from requestlake.schemas import ANNUAL_REPORT_NAMES, MONTHLY_REPORT_NAMES

# Status value that counts a ticket as closed (exact text).
CLOSED_STATUS = "Closed"


def _measures():
    return [
        F.count("ticket_id").alias("total_requests"),
        F.count_if(F.col("status") == F.lit(CLOSED_STATUS)).alias("closed_requests"),
        F.avg(resolution_hours()).alias("avg_resolution_hours"),
    ]


def report_monthly(incidents: DataFrame) -> DataFrame:
    """Incidents, closed incidents, closure rate and mean resolution hours per month, borough, agency, problem and public view."""
    grouped = incidents.groupBy(
        report_month().alias("report_month"), "borough", "agency", "problem", "is_public_view"
    ).agg(*_measures())
    return grouped.withColumn(
        "closure_rate_pct", closure_rate_pct("closed_requests", "total_requests")
    ).select(*MONTHLY_REPORT_NAMES)


def report_annual(incidents: DataFrame) -> DataFrame:
    """Incidents, closed incidents and mean resolution hours per year, borough, agency and problem."""
    grouped = incidents.groupBy(report_year().alias("report_year"), "borough", "agency", "problem").agg(*_measures())
    return grouped.select(*ANNUAL_REPORT_NAMES)


def incident_resolution_hours(incidents: DataFrame) -> DataFrame:
    """ticket_id, created_date, closed_date and whole resolution hours of every incident."""
    return incidents.select(
        "ticket_id", "created_date", "closed_date", resolution_hours().alias("resolution_hours")
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL

# Monthly report from an ``incidents`` relation.
REPORT_MONTHLY_FROM_INCIDENTS_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS report_month, borough, agency, problem, is_public_view,
       count(ticket_id) AS total_requests,
       CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed_requests,
       CAST(count(*) FILTER (WHERE status = 'Closed') AS DOUBLE) / NULLIF(count(ticket_id), 0) * 100 AS closure_rate_pct,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM incidents GROUP BY ALL
"""

# Annual report from an ``incidents`` relation.
REPORT_ANNUAL_FROM_INCIDENTS_SQL = """
SELECT CAST(year(created_date) AS BIGINT) AS report_year, borough, agency, problem,
       count(ticket_id) AS total_requests,
       CAST(count(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS closed_requests,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM incidents GROUP BY ALL
"""

# Resolution hours of every incident.
RESOLUTION_HOURS_FROM_INCIDENTS_SQL = """
SELECT ticket_id, created_date, closed_date, date_sub('hour', created_date, closed_date) AS resolution_hours
FROM incidents
"""
