"""Dashboard queries over the performance reports: level, filters, KPIs, trend and ranking.

A view picks a report level (``Monthly`` or ``Yearly``), optionally a list of
agencies (empty means all) and, for the monthly level only, a month range
whose missing ends default to the first or last month left after the agency
filter.  Rankings and option lists are small (bounded by periods, boroughs or
agencies), so their final ordering runs on the aggregated rows only.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.metrics import hours_label, thousands_label
from requestlake.operators.sizing import bounded_broadcast

log = logging.getLogger(__name__)

LEVELS = ("Monthly", "Yearly")


def check_level(level: str) -> None:
    if level not in LEVELS:
        raise ValueError(f"report level must be one of {LEVELS}, not {level!r}")


def level_rows(monthly: DataFrame, annual: DataFrame, level: str) -> DataFrame:
    """Rows of the chosen report with ``period`` as text (``yyyy-MM-dd`` or the year) and ``report_month`` (monthly only)."""
    check_level(level)
    if level == "Monthly":
        return monthly.select(
            F.date_format("report_month", "yyyy-MM-dd").alias("period"),
            "report_month",
            "borough",
            "agency",
            "total_requests",
            "avg_resolution_hours",
        )
    return annual.select(
        F.col("report_year").cast("string").alias("period"),
        F.lit(None).cast("date").alias("report_month"),
        "borough",
        "agency",
        "total_requests",
        "avg_resolution_hours",
    )


def scan_level(monthly: DataFrame, annual: DataFrame, level: str) -> DataFrame:
    """Every row of the chosen report with its period as text; an empty report logs a warning and gives no rows."""
    rows = level_rows(monthly, annual, level).select(
        "period", "borough", "agency", "total_requests", "avg_resolution_hours"
    )
    if rows.isEmpty():
        log.warning("the %s report is empty", level)
    return rows


def filter_view(
    rows: DataFrame,
    level: str,
    agencies: list[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Rows kept by the agency filter and, for the monthly level, the month range.

    A missing bound defaults to the first or last month left after the agency
    filter, so it never excludes a dated row; rows without a month drop out of
    the monthly view, as in a date-range comparison.  A mid-month start drops
    that month.
    """
    check_level(level)
    if agencies:
        rows = rows.where(F.col("agency").isin(list(agencies)))
    if level == "Monthly":
        m = F.col("report_month")
        cond = m.isNotNull()
        if start is not None:
            cond = cond & (m >= F.lit(start))
        if end is not None:
            cond = cond & (m <= F.lit(end))
        rows = rows.where(cond)
    return rows


def agency_options(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL agencies of the unfiltered report with their 1-based position in text order."""
    distinct = rows.where(F.col("agency").isNotNull()).select("agency").distinct()
    return distinct.select(F.row_number().over(Window.orderBy("agency")).alias("position"), "agency")


def date_bounds(monthly: DataFrame, agencies: list[str] | None = None) -> DataFrame:
    """First and last report month left after the agency filter (NULL when nothing is left)."""
    if agencies:
        monthly = monthly.where(F.col("agency").isin(list(agencies)))
    return monthly.agg(F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"))


def kpis(filtered: DataFrame) -> DataFrame:
    """Total requests, unweighted mean of group averages, and their display labels."""
    agg = filtered.agg(
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("long").alias("total_requests"),
        F.avg("avg_resolution_hours").alias("avg_resolution_hours"),
    )
    return agg.select(
        "total_requests",
        "avg_resolution_hours",
        thousands_label("total_requests").alias("total_label"),
        hours_label("avg_resolution_hours").alias("avg_label"),
    )


def requests_over_time(filtered: DataFrame) -> DataFrame:
    """Requests per period present, in period order, with 1-based position."""
    per = (
        filtered.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.sum("total_requests").cast("long").alias("total_requests"))
    )
    return per.select(F.row_number().over(Window.orderBy("period")).alias("position"), "period", "total_requests")


def requests_by_borough(filtered: DataFrame) -> DataFrame:
    """Requests per non-NULL borough, largest first (ties by borough), with 1-based position."""
    per = (
        filtered.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.sum("total_requests").cast("long").alias("total_requests"))
    )
    w = Window.orderBy(F.desc("total_requests"), F.asc("borough"))
    return per.select(F.row_number().over(w).alias("position"), "borough", "total_requests")


def _summary(rows: DataFrame, level: str) -> DataFrame:
    """Report rows summed to (scope, period, borough): per agency, and once over all agencies."""
    measures = [
        F.sum("total_requests").cast("long").alias("total"),
        F.sum("avg_resolution_hours").alias("sum_avg"),
        F.count("avg_resolution_hours").alias("n_avg"),
    ]
    keys = ["period", "report_month", "borough"]
    per_agency = (
        rows.where(F.col("agency").isNotNull())
        .groupBy("agency", *keys)
        .agg(*measures)
        .withColumn("all_agencies", F.lit(False))
    )
    overall = rows.groupBy(*keys).agg(*measures).withColumn("agency", F.lit(None).cast("string")).withColumn(
        "all_agencies", F.lit(True)
    )
    return per_agency.unionByName(overall).withColumn("level", F.lit(level))


def evaluate_views(views: DataFrame, monthly: DataFrame, annual: DataFrame) -> DataFrame:
    """Answer every logged dashboard request.

    Per view: total requests, mean of group averages, number of distinct
    periods and the borough with most requests (ties to the smallest name).
    A level other than exactly ``Monthly`` or ``Yearly`` gives total 0 and
    NULL elsewhere.

    Each report is first summed to (agency, period, borough); that summary is
    bounded by agencies x periods x boroughs, not by tickets, and is broadcast
    after a size check.  Each view is expanded only to its own agencies (or one
    all-agency scope) and joined to the summary, so work grows with the number
    of views times their agency lists, never with views x report rows.
    """
    summary = _summary(level_rows(monthly, annual, "Monthly"), "Monthly").unionByName(
        _summary(level_rows(monthly, annual, "Yearly"), "Yearly")
    )
    bound = summary.count()
    summary = bounded_broadcast(summary, bound)

    agencies = F.array_distinct(F.filter("agencies", lambda a: a.isNotNull()))
    scoped = views.select(
        "view_id",
        "level",
        "start_month",
        "end_month",
        (F.col("agencies").isNull() | (F.size("agencies") == 0)).alias("all_agencies"),
        F.when(F.col("agencies").isNull() | (F.size("agencies") == 0), F.array(F.lit(None).cast("string")))
        .otherwise(F.when(F.size(agencies) > 0, agencies).otherwise(F.array(F.lit("\u0000none"))))
        .alias("scope"),
    ).withColumn("agency", F.explode("scope"))

    s = summary.alias("s")
    v = scoped.alias("v")
    m = F.col("s.report_month")
    in_range = (F.col("v.level") == "Yearly") | (
        m.isNotNull()
        & (F.col("v.start_month").isNull() | (m >= F.col("v.start_month")))
        & (F.col("v.end_month").isNull() | (m <= F.col("v.end_month")))
    )
    cond = (
        (F.col("v.level") == F.col("s.level"))
        & (F.col("v.all_agencies") == F.col("s.all_agencies"))
        & F.col("v.agency").eqNullSafe(F.col("s.agency"))
        & in_range
    )
    matched = v.join(s, cond, "inner").select(
        F.col("v.view_id").alias("view_id"),
        F.col("s.period").alias("period"),
        F.col("s.borough").alias("borough"),
        F.col("s.total").alias("total"),
        F.col("s.sum_avg").alias("sum_avg"),
        F.col("s.n_avg").alias("n_avg"),
    )
    per_borough = matched.groupBy("view_id", "borough").agg(
        F.sum("total").alias("total"),
        F.sum("sum_avg").alias("sum_avg"),
        F.sum("n_avg").alias("n_avg"),
        F.collect_set("period").alias("periods"),
    )
    per_view = per_borough.groupBy("view_id").agg(
        F.sum("total").cast("long").alias("total_requests"),
        F.try_divide(F.sum("sum_avg"), F.sum("n_avg")).alias("avg_resolution_hours"),
        F.size(F.array_distinct(F.flatten(F.collect_list("periods")))).cast("long").alias("periods"),
        F.min(
            F.when(F.col("borough").isNotNull(), F.struct((-F.col("total")).alias("neg"), F.col("borough").alias("b")))
        ).getField("b").alias("top_borough"),
    )
    valid = F.col("level").isin(*LEVELS)
    out = views.select("view_id", "level").join(per_view, "view_id", "left")
    return out.select(
        "view_id",
        F.coalesce(F.col("total_requests"), F.lit(0)).cast("long").alias("total_requests"),
        F.when(valid, F.col("avg_resolution_hours")).alias("avg_resolution_hours"),
        F.when(valid, F.coalesce(F.col("periods"), F.lit(0))).cast("long").alias("periods"),
        F.when(valid, F.col("top_borough")).alias("top_borough"),
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Statements over ``monthly`` and ``annual`` report relations (default view: monthly level, no filters).

MONTHLY_VIEW_ROWS_SQL = "SELECT * FROM monthly WHERE report_month IS NOT NULL"

SCAN_LEVEL_FROM_REPORTS_SQL = """
SELECT strftime(report_month, '%Y-%m-%d') AS period, borough, agency, total_requests, avg_resolution_hours
FROM monthly
"""

AGENCY_OPTIONS_FROM_REPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY agency) AS INTEGER) AS position, agency
FROM (SELECT DISTINCT agency FROM monthly WHERE agency IS NOT NULL)
"""

DATE_BOUNDS_FROM_REPORTS_SQL = "SELECT min(report_month) AS first_month, max(report_month) AS last_month FROM monthly"

KPIS_FROM_REPORTS_SQL = f"""
SELECT CAST(COALESCE(sum(total_requests), 0) AS BIGINT) AS total_requests,
       avg(avg_resolution_hours) AS avg_resolution_hours,
       format('{{:,}}', CAST(COALESCE(sum(total_requests), 0) AS BIGINT)) AS total_label,
       CASE WHEN avg(avg_resolution_hours) IS NULL THEN NULL
            ELSE format('{{:.2f}}', avg(avg_resolution_hours)) || ' Hours' END AS avg_label
FROM ({MONTHLY_VIEW_ROWS_SQL})
"""

OVER_TIME_FROM_REPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position, period, total_requests FROM (
  SELECT strftime(report_month, '%Y-%m-%d') AS period, CAST(sum(total_requests) AS BIGINT) AS total_requests
  FROM ({MONTHLY_VIEW_ROWS_SQL}) GROUP BY period)
"""

BY_BOROUGH_FROM_REPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_requests DESC, borough ASC) AS INTEGER) AS position,
       borough, total_requests FROM (
  SELECT borough, CAST(sum(total_requests) AS BIGINT) AS total_requests
  FROM ({MONTHLY_VIEW_ROWS_SQL}) WHERE borough IS NOT NULL GROUP BY borough)
"""

VIEWS_FROM_REPORTS_SQL = """
SELECT v.view_id,
       CAST(COALESCE(a.total_requests, 0) AS BIGINT) AS total_requests,
       CASE WHEN v.level IN ('Monthly', 'Yearly') THEN a.avg_resolution_hours END AS avg_resolution_hours,
       CASE WHEN v.level IN ('Monthly', 'Yearly') THEN CAST(COALESCE(a.periods, 0) AS BIGINT) END AS periods,
       CASE WHEN v.level IN ('Monthly', 'Yearly') THEN t.borough END AS top_borough
FROM dashboard_views v
LEFT JOIN (
  SELECT view_id, sum(total_requests) AS total_requests, avg(avg_resolution_hours) AS avg_resolution_hours,
         count(DISTINCT period) AS periods
  FROM picked GROUP BY view_id) a ON a.view_id = v.view_id
LEFT JOIN (
  SELECT view_id, borough FROM (
    SELECT view_id, borough, row_number() OVER (PARTITION BY view_id ORDER BY sum(total_requests) DESC, borough) AS rn
    FROM picked WHERE borough IS NOT NULL GROUP BY view_id, borough) WHERE rn = 1) t ON t.view_id = v.view_id
"""

PICKED_VIEW_ROWS_SQL = """
SELECT v.view_id, r.* FROM dashboard_views v
JOIN (
  SELECT 'Monthly' AS level, strftime(report_month, '%Y-%m-%d') AS period, report_month AS m, borough, agency,
         total_requests, avg_resolution_hours FROM monthly
  UNION ALL
  SELECT 'Yearly', CAST(report_year AS VARCHAR), NULL, borough, agency, total_requests, avg_resolution_hours FROM annual
) r ON r.level = v.level
 AND (v.agencies IS NULL OR len(v.agencies) = 0 OR list_contains(v.agencies, r.agency))
 AND (v.level = 'Yearly' OR (r.m IS NOT NULL AND (v.start_month IS NULL OR r.m >= v.start_month)
                             AND (v.end_month IS NULL OR r.m <= v.end_month)))
"""
