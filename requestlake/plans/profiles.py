"""Profile jobs over the lake and the incident table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import profiles, reports
from requestlake.operators.profiles import (
    COLUMN_COMPLETENESS_FROM_LAKE_SQL,
    GRID_DENSITY_FROM_INCIDENTS_SQL,
    HOTSPOTS_FROM_INCIDENTS_SQL,
    MONTH_OVER_MONTH_FROM_MONTHLY_SQL,
    TOP_PROBLEMS_FROM_MONTHLY_SQL,
    CREATION_TIME_PROFILE_FROM_INCIDENTS_SQL,
    DUE_BREACHES_FROM_INCIDENTS_SQL,
    DUPLICATE_PROFILE_FROM_INCIDENTS_SQL,
    EXACT_PERCENTILES_FROM_INCIDENTS_SQL,
    OPEN_BACKLOG_FROM_INCIDENTS_SQL,
)
from requestlake.operators.reports import REPORT_MONTHLY_FROM_INCIDENTS_SQL
from requestlake.operators.rounds import DEFAULT_AS_OF
from requestlake.plans.transform import INCIDENTS_CTE_SQL, LAKE_CTE_SQL, lake, report_incidents


def column_completeness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per month and ticket column of the published lake."""
    return profiles.column_completeness(lake(spark, data_dir))


def repeat_location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty addresses with most incidents per borough."""
    return profiles.location_hotspots(report_incidents(spark, data_dir))


def approx_distinct_addresses_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct addresses per month and borough."""
    return profiles.approx_distinct_addresses(report_incidents(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of resolution hours per agency and year."""
    return profiles.approx_hour_percentiles(report_incidents(spark, data_dir))


def resolution_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of resolution hours per agency and year."""
    return profiles.exact_hour_percentiles(report_incidents(spark, data_dir))


def open_backlog_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incidents still open at ``as_of`` per agency and borough."""
    return profiles.open_backlog(report_incidents(spark, data_dir), as_of)


def top_problems_per_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five problems with most incidents per borough and month."""
    return profiles.top_problems(reports.report_monthly(report_incidents(spark, data_dir)))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per borough and agency against the previous calendar month."""
    return profiles.month_over_month(reports.report_monthly(report_incidents(spark, data_dir)))


def sla_due_breaches(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incidents closed after their due date or open past it, per agency and year."""
    return profiles.due_breaches(report_incidents(spark, data_dir), as_of)


def duplicate_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate reporting per agency and problem."""
    return profiles.duplicate_profile(report_incidents(spark, data_dir))


def incident_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 0.01-degree map cell and year, with the top problem."""
    return profiles.grid_density(report_incidents(spark, data_dir))


def created_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per agency by weekday and hour of creation, with midnight-only recording counted apart."""
    return profiles.creation_time_profile(report_incidents(spark, data_dir))


def agency_resolution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly exact median and 90th percentile of resolution hours per agency, with the median's change."""
    return profiles.resolution_trend(report_incidents(spark, data_dir))



# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Full statements over views named after the tables; the tests compare each job with its statement.
OPEN_BACKLOG_SQL = f"{INCIDENTS_CTE_SQL} {OPEN_BACKLOG_FROM_INCIDENTS_SQL}"
DUE_BREACHES_SQL = f"{INCIDENTS_CTE_SQL} {DUE_BREACHES_FROM_INCIDENTS_SQL}"
DUPLICATE_PROFILE_SQL = f"{INCIDENTS_CTE_SQL} {DUPLICATE_PROFILE_FROM_INCIDENTS_SQL}"
CREATION_TIME_PROFILE_SQL = f"{INCIDENTS_CTE_SQL} {CREATION_TIME_PROFILE_FROM_INCIDENTS_SQL}"
EXACT_PERCENTILES_SQL = f"{INCIDENTS_CTE_SQL} {EXACT_PERCENTILES_FROM_INCIDENTS_SQL}"
COLUMN_COMPLETENESS_SQL = f"{LAKE_CTE_SQL} {COLUMN_COMPLETENESS_FROM_LAKE_SQL}"
GRID_DENSITY_SQL = f"{INCIDENTS_CTE_SQL} {GRID_DENSITY_FROM_INCIDENTS_SQL}"
HOTSPOTS_SQL = f"{INCIDENTS_CTE_SQL} {HOTSPOTS_FROM_INCIDENTS_SQL}"
_MONTHLY_CTE_SQL = f"{INCIDENTS_CTE_SQL}, monthly AS ({REPORT_MONTHLY_FROM_INCIDENTS_SQL})"
TOP_PROBLEMS_SQL = f"{_MONTHLY_CTE_SQL} {TOP_PROBLEMS_FROM_MONTHLY_SQL}"
MONTH_OVER_MONTH_SQL = f"{_MONTHLY_CTE_SQL} SELECT * FROM ({MONTH_OVER_MONTH_FROM_MONTHLY_SQL})"
