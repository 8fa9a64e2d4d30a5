"""Dashboard jobs over the written performance reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import dashboard, reports
from requestlake.operators.reports import REPORT_ANNUAL_FROM_INCIDENTS_SQL, REPORT_MONTHLY_FROM_INCIDENTS_SQL
from requestlake.plans.transform import INCIDENTS_CTE_SQL, report_incidents
from requestlake.sources import lake as lake_io
from requestlake.sources import tables
from requestlake.workspace import run_dir


def report_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both reports built from incidents written once, each written and read back."""
    out = run_dir(spark, "reports")
    inc = lake_io.write_and_read(spark, report_incidents(spark, data_dir), f"{out}/incidents")
    monthly = lake_io.write_and_read(spark, reports.report_monthly(inc), f"{out}/report_monthly")
    annual = lake_io.write_and_read(spark, reports.report_annual(inc), f"{out}/report_annual")
    return monthly, annual


def scan_report_level(spark: SparkSession, data_dir: str, level: str = "Monthly") -> DataFrame:
    """Rows of the chosen report with the period as text."""
    monthly, annual = report_tables(spark, data_dir)
    return dashboard.scan_level(monthly, annual, level)


def dash_agency_options(spark: SparkSession, data_dir: str, level: str = "Monthly") -> DataFrame:
    """The agency filter's choices, sorted."""
    monthly, annual = report_tables(spark, data_dir)
    return dashboard.agency_options(dashboard.level_rows(monthly, annual, level))


def dash_date_bounds(spark: SparkSession, data_dir: str, agencies: list[str] | None = None) -> DataFrame:
    """Default month range of the monthly view after the agency filter."""
    monthly, _ = report_tables(spark, data_dir)
    return dashboard.date_bounds(monthly, agencies)


def _view(spark, data_dir, level, agencies, start, end) -> DataFrame:
    monthly, annual = report_tables(spark, data_dir)
    return dashboard.filter_view(dashboard.level_rows(monthly, annual, level), level, agencies, start, end)


def dash_kpis(
    spark: SparkSession,
    data_dir: str,
    level: str = "Monthly",
    agencies: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Headline total and average of a filtered view, with labels."""
    return dashboard.kpis(_view(spark, data_dir, level, agencies, start, end))


def dash_requests_over_time(
    spark: SparkSession,
    data_dir: str,
    level: str = "Monthly",
    agencies: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Requests per period of a filtered view, in period order."""
    return dashboard.requests_over_time(_view(spark, data_dir, level, agencies, start, end))


def dash_requests_by_borough(
    spark: SparkSession,
    data_dir: str,
    level: str = "Monthly",
    agencies: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Requests per borough of a filtered view, largest first."""
    return dashboard.requests_by_borough(_view(spark, data_dir, level, agencies, start, end))


def dashboard_views_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged dashboard request."""
    monthly, annual = report_tables(spark, data_dir)
    return dashboard.evaluate_views(tables.dashboard_views(spark, data_dir), monthly, annual)


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Full statements over views named after the tables; the tests compare each job with its statement.
REPORTS_CTE_SQL = (
    f"{INCIDENTS_CTE_SQL}, monthly AS ({REPORT_MONTHLY_FROM_INCIDENTS_SQL}), "
    f"annual AS ({REPORT_ANNUAL_FROM_INCIDENTS_SQL})"
)
SCAN_REPORT_LEVEL_SQL = f"{REPORTS_CTE_SQL} {dashboard.SCAN_LEVEL_FROM_REPORTS_SQL}"
AGENCY_OPTIONS_SQL = f"{REPORTS_CTE_SQL} {dashboard.AGENCY_OPTIONS_FROM_REPORTS_SQL}"
DATE_BOUNDS_SQL = f"{REPORTS_CTE_SQL} {dashboard.DATE_BOUNDS_FROM_REPORTS_SQL}"
KPIS_SQL = f"{REPORTS_CTE_SQL} {dashboard.KPIS_FROM_REPORTS_SQL}"
REQUESTS_OVER_TIME_SQL = f"{REPORTS_CTE_SQL} {dashboard.OVER_TIME_FROM_REPORTS_SQL}"
REQUESTS_BY_BOROUGH_SQL = f"{REPORTS_CTE_SQL} {dashboard.BY_BOROUGH_FROM_REPORTS_SQL}"
VIEWS_EVAL_SQL = f"{REPORTS_CTE_SQL}, picked AS ({dashboard.PICKED_VIEW_ROWS_SQL}) {dashboard.VIEWS_FROM_REPORTS_SQL}"
