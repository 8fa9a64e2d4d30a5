"""Profiles of the lake and the incident table for exploration and upkeep.

All of them are grouped aggregates; top-k lists use ``row_number() <= k``,
which Spark pre-limits inside each task before the shuffle, so a large group
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.metrics import ntz_literal, report_month, report_year, resolution_hours
from requestlake.schemas import RAW_TICKET_COLUMNS

# Relative standard deviation asked of the distinct-count sketch (estimates land well inside 5%).
DISTINCT_SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_SKETCH_ACCURACY = 1000


def column_completeness(lake: DataFrame, columns: list[str] = RAW_TICKET_COLUMNS) -> DataFrame:
    """Per month and ticket column: rows, NULL values after typing, and their share in percent."""
    agg = lake.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in columns]
    )
    stacked = agg.select(
        "load_month",
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("nulls")) for c in columns])
        ).alias("c"),
    )
    return stacked.select(
        "load_month",
        F.col("c.column_name").alias("column_name"),
        "rows",
        F.col("c.nulls").alias("nulls"),
        (F.col("c.nulls") / F.col("rows") * 100.0).alias("null_pct"),
    )


def normalised_address(c: str = "incident_address"):
    """Address without commas, white-space runs (no-break space included) as one space, trimmed, upper case."""
    no_commas = F.regexp_replace(F.col(c), ",", "")
    spaced = F.regexp_replace(no_commas, r"[\s\u00A0\u2007\u202F]+", " ")
    return F.upper(F.trim(spaced))


def location_hotspots(incidents: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` addresses with most incidents per borough (NULL borough as a group)."""
    addr = normalised_address()
    per_address = (
        incidents.where(F.col("incident_address").isNotNull())
        .select("borough", addr.alias("address"), "problem")
        .where(F.col("address") != "")
        .groupBy("borough", "address")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_distinct("problem").alias("problems"))
    )
    w = Window.partitionBy("borough").orderBy(F.desc("incidents"), F.asc("address"))
    ranked = per_address.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("borough", "rank", "address", "incidents", "problems")


def approx_distinct_addresses(incidents: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Per month and borough: exact incident count and a sketch estimate of distinct addresses."""
    return incidents.groupBy(report_month().alias("report_month"), "borough").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.approx_count_distinct("incident_address", rsd).alias("distinct_addresses"),
    )


def _hours_by_agency_year(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "agency", report_year().alias("report_year"), resolution_hours().alias("h")
    ).where(F.col("h").isNotNull())


def exact_percentiles(values: DataFrame, groups: list[str], value: str = "h") -> DataFrame:
    """Exact median and 90th percentile of ``value`` per ``groups``: the smallest v with at least 50% (90%) of values <= v.

    Values are first counted per distinct value (map-side), so the cumulative
    window runs over distinct values per group, not over rows.
    """
    per_value = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    g = Window.partitionBy(*groups)
    cum = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("total", F.sum("n").over(g)).withColumn("cum", F.sum("n").over(cum))
    return ranked.groupBy(*groups).agg(
        F.max("total").cast("long").alias("incidents"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col(value))).alias("p50_hours"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col(value))).alias("p90_hours"),
    )


def exact_hour_percentiles(incidents: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of resolution hours per agency and year."""
    return exact_percentiles(_hours_by_agency_year(incidents), ["agency", "report_year"])


def resolution_trend(incidents: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of resolution hours per agency and creation month, with the median's change."""
    hours = incidents.select("agency", report_month().alias("report_month"), resolution_hours().alias("h")).where(
        F.col("h").isNotNull() & F.col("report_month").isNotNull()
    )
    pct = exact_percentiles(hours, ["agency", "report_month"])
    w = Window.partitionBy("agency").orderBy("report_month")
    prev = F.when(F.lag("report_month").over(w) == F.add_months(F.col("report_month"), -1), F.lag("p50_hours").over(w))
    return pct.withColumn("prev_p50_hours", prev).withColumn(
        "p50_change_hours", F.col("p50_hours") - F.col("prev_p50_hours")
    )


def approx_hour_percentiles(incidents: DataFrame, accuracy: int = QUANTILE_SKETCH_ACCURACY) -> DataFrame:
    """Sketch median and 90th percentile of resolution hours per agency and year; exact incident count."""
    hours = _hours_by_agency_year(incidents)
    agg = hours.groupBy("agency", "report_year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "agency",
        "report_year",
        "incidents",
        F.col("q")[0].cast("long").alias("p50_hours"),
        F.col("q")[1].cast("long").alias("p90_hours"),
    )


def open_backlog(incidents: DataFrame, as_of) -> DataFrame:
    """Incidents open at ``as_of`` (created by then, not closed by then) per agency and borough."""
    cut = ntz_literal(as_of)
    open_rows = incidents.where(
        (F.col("created_date") <= cut) & (F.col("closed_date").isNull() | (F.col("closed_date") > cut))
    )
    return open_rows.groupBy("agency", "borough").agg(
        F.count("ticket_id").alias("open_incidents"), F.min("created_date").alias("oldest_created")
    )


def top_problems(monthly: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` problems by incidents in each month and borough (ties by problem, NULL last)."""
    per_problem = monthly.groupBy("report_month", "borough", "problem").agg(
        F.sum("total_requests").cast("long").alias("total_requests")
    )
    w = Window.partitionBy("report_month", "borough").orderBy(
        F.desc("total_requests"), F.asc_nulls_last("problem")
    )
    ranked = per_problem.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("report_month", "borough", "rank", "problem", "total_requests")


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Monthly totals per borough and agency with the previous calendar month's total and the change in percent."""
    totals = (
        monthly.where(F.col("report_month").isNotNull())
        .groupBy("report_month", "borough", "agency")
        .agg(F.sum("total_requests").cast("long").alias("total"))
    )
    w = Window.partitionBy("borough", "agency").orderBy("report_month")
    prev_month = F.lag("report_month").over(w)
    prev_total = F.lag("total").over(w)
    with_prev = totals.withColumn(
        "prev_total", F.when(prev_month == F.add_months(F.col("report_month"), -1), prev_total)
    )
    return with_prev.select(
        "report_month",
        "borough",
        "agency",
        "total",
        F.col("prev_total").cast("long").alias("prev_total"),
        F.when(F.col("prev_total") != 0, (F.col("total") - F.col("prev_total")) / F.col("prev_total") * 100.0).alias(
            "pct_change"
        ),
    )


def due_breaches(incidents: DataFrame, as_of) -> DataFrame:
    """Per agency and year: incidents with a due date, closed after it, and open past it at ``as_of``."""
    due = incidents.where(F.col("due_date").isNotNull())
    return due.groupBy("agency", report_year().alias("report_year")).agg(
        F.count(F.lit(1)).alias("with_due"),
        F.count_if(F.col("closed_date") > F.col("due_date")).alias("closed_late"),
        F.count_if(F.col("closed_date").isNull() & (F.col("due_date") < ntz_literal(as_of))).alias("open_past_due"),
    )


def duplicate_profile(incidents: DataFrame) -> DataFrame:
    """Per agency and problem: incidents, incidents reported more than once, largest report count, tickets merged away."""
    m = F.col("multiple_tickets_count")
    return incidents.groupBy("agency", "problem").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(m > 1).alias("multi_reported"),
        F.max(m).alias("max_reports"),
        (F.coalesce(F.sum(m), F.lit(0)) - F.count_if(m > 0)).cast("long").alias("tickets_merged"),
    )


def grid_density(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Incidents per year and map cell (1/``cells_per_degree`` degree squares), with distinct and top problem."""
    located = incidents.where(F.col("location").isNotNull() & F.col("created_date").isNotNull()).select(
        report_year().alias("report_year"),
        F.floor(F.col("location.latitude") * cells_per_degree).cast("long").alias("lat_cell"),
        F.floor(F.col("location.longitude") * cells_per_degree).cast("long").alias("lon_cell"),
        "ticket_id",
        "problem",
    )
    cell = ["report_year", "lat_cell", "lon_cell"]
    per_problem = located.groupBy(*cell, "problem").agg(
        F.count("ticket_id").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    best = F.min(F.when(F.col("problem").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("problem").alias("p"))))
    return per_problem.groupBy(*cell).agg(
        F.sum("n").cast("long").alias("incidents"),
        F.count("problem").alias("problems"),
        best.getField("p").alias("top_problem"),
    )


def creation_time_profile(incidents: DataFrame) -> DataFrame:
    """Incidents per agency, weekday (1 = Monday) and hour of creation, with those recorded at exactly midnight."""
    c = F.col("created_date")
    at_midnight = c == c.cast("date").cast("timestamp_ntz")
    dated = incidents.where(c.isNotNull()).select(
        "agency",
        (F.weekday(c) + 1).alias("weekday"),
        F.hour(c).alias("hour"),
        "ticket_id",
        at_midnight.alias("midnight"),
    )
    return dated.groupBy("agency", "weekday", "hour").agg(
        F.count("ticket_id").alias("incidents"), F.count_if("midnight").alias("at_midnight")
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Statements over an ``incidents`` relation (or ``monthly`` for report-based profiles).

OPEN_BACKLOG_FROM_INCIDENTS_SQL = """
SELECT agency, borough, count(ticket_id) AS open_incidents, min(created_date) AS oldest_created
FROM incidents
WHERE created_date <= TIMESTAMP '2026-08-15 09:30:00'
  AND (closed_date IS NULL OR closed_date > TIMESTAMP '2026-08-15 09:30:00')
GROUP BY agency, borough
"""

DUE_BREACHES_FROM_INCIDENTS_SQL = """
SELECT agency, CAST(year(created_date) AS BIGINT) AS report_year, count(*) AS with_due,
       count(*) FILTER (WHERE closed_date > due_date) AS closed_late,
       count(*) FILTER (WHERE closed_date IS NULL AND due_date < TIMESTAMP '2026-08-15 09:30:00') AS open_past_due
FROM incidents WHERE due_date IS NOT NULL
GROUP BY agency, report_year
"""

DUPLICATE_PROFILE_FROM_INCIDENTS_SQL = """
SELECT agency, problem, count(*) AS incidents,
       count(*) FILTER (WHERE multiple_tickets_count > 1) AS multi_reported,
       max(multiple_tickets_count) AS max_reports,
       CAST(COALESCE(sum(multiple_tickets_count), 0) - count(*) FILTER (WHERE multiple_tickets_count > 0) AS BIGINT)
         AS tickets_merged
FROM incidents GROUP BY agency, problem
"""

CREATION_TIME_PROFILE_FROM_INCIDENTS_SQL = """
SELECT agency, CAST(isodow(created_date) AS INTEGER) AS weekday, CAST(hour(created_date) AS INTEGER) AS hour,
       count(ticket_id) AS incidents,
       count(*) FILTER (WHERE created_date = CAST(CAST(created_date AS DATE) AS TIMESTAMP)) AS at_midnight
FROM incidents WHERE created_date IS NOT NULL
GROUP BY agency, weekday, hour
"""

EXACT_PERCENTILES_FROM_INCIDENTS_SQL = """
SELECT agency, report_year, CAST(max(total) AS BIGINT) AS incidents,
       min(v) FILTER (WHERE cum * 2 >= total) AS p50_hours,
       min(v) FILTER (WHERE cum * 10 >= total * 9) AS p90_hours
FROM (
  SELECT *, sum(n) OVER (PARTITION BY agency, report_year ORDER BY v) AS cum,
         sum(n) OVER (PARTITION BY agency, report_year) AS total
  FROM (
    SELECT agency, CAST(year(created_date) AS BIGINT) AS report_year,
           date_sub('hour', created_date, closed_date) AS v, count(*) AS n
    FROM incidents WHERE date_sub('hour', created_date, closed_date) IS NOT NULL
    GROUP BY ALL) c) r
GROUP BY agency, report_year
"""

COLUMN_COMPLETENESS_FROM_LAKE_SQL = (
    "SELECT load_month, column_name, rows, nulls, nulls * 100.0 / rows AS null_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT load_month, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
        f"FROM lake GROUP BY load_month"
        for c in RAW_TICKET_COLUMNS
    )
    + ")"
)

TOP_PROBLEMS_FROM_MONTHLY_SQL = """
SELECT report_month, borough, CAST(rank AS INTEGER) AS rank, problem, total_requests FROM (
  SELECT report_month, borough, problem, total_requests,
         row_number() OVER (PARTITION BY report_month, borough
                            ORDER BY total_requests DESC, problem ASC NULLS LAST) AS rank
  FROM (SELECT report_month, borough, problem, CAST(sum(total_requests) AS BIGINT) AS total_requests
        FROM monthly GROUP BY ALL))
WHERE rank <= 5
"""

MONTH_OVER_MONTH_FROM_MONTHLY_SQL = """
WITH t AS (
  SELECT report_month, borough, agency, CAST(sum(total_requests) AS BIGINT) AS total
  FROM monthly WHERE report_month IS NOT NULL GROUP BY ALL)
SELECT a.report_month, a.borough, a.agency, a.total, b.total AS prev_total,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) * 100.0 / b.total END AS pct_change
FROM t a LEFT JOIN t b
  ON b.report_month = a.report_month - INTERVAL 1 MONTH
 AND b.borough IS NOT DISTINCT FROM a.borough AND b.agency IS NOT DISTINCT FROM a.agency
"""

GRID_DENSITY_FROM_INCIDENTS_SQL = """
SELECT report_year, lat_cell, lon_cell, CAST(sum(n) AS BIGINT) AS incidents, count(problem) AS problems,
       arg_min(problem, (-n, problem)) FILTER (WHERE problem IS NOT NULL) AS top_problem
FROM (
  SELECT CAST(year(created_date) AS BIGINT) AS report_year,
         CAST(floor(location.latitude * 100) AS BIGINT) AS lat_cell,
         CAST(floor(location.longitude * 100) AS BIGINT) AS lon_cell,
         problem, count(ticket_id) AS n
  FROM incidents WHERE location IS NOT NULL AND created_date IS NOT NULL
  GROUP BY ALL)
GROUP BY report_year, lat_cell, lon_cell
"""

HOTSPOTS_FROM_INCIDENTS_SQL = """
SELECT borough, CAST(rank AS INTEGER) AS rank, address, incidents, problems FROM (
  SELECT borough, address, count(*) AS incidents, count(DISTINCT problem) AS problems,
         row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, address) AS rank
  FROM (
    SELECT borough, problem,
           upper(trim(regexp_replace(replace(incident_address, ',', ''), '[\\s\\x{00A0}\\x{2007}\\x{202F}]+', ' ', 'g')))
             AS address
    FROM incidents WHERE incident_address IS NOT NULL)
  WHERE address <> ''
  GROUP BY borough, address)
WHERE rank <= 20
"""
