"""Transform jobs: lake to staging, incidents and performance reports.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose product is a table write it (full refresh) into a run
folder under the shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlake.operators.incidents import DUPLICATE_COUNTS_FROM_ENRICHED_SQL, INCIDENTS_FROM_ENRICHED_SQL
from requestlake.operators.lookups import COVERAGE_GAPS_FROM_STAGED_SQL
from requestlake.operators.quality import (
    CHECK_SUMMARY_FROM_STAGED_SQL,
    DUPLICATE_IDS_FROM_STAGED_SQL,
    NULL_VIOLATIONS_FROM_STAGED_SQL,
)
from requestlake.operators.reports import (
    REPORT_ANNUAL_FROM_INCIDENTS_SQL,
    REPORT_MONTHLY_FROM_INCIDENTS_SQL,
    RESOLUTION_HOURS_FROM_INCIDENTS_SQL,
)
from requestlake.operators.rounds import LAKE_RECORDS_SQL
from requestlake.operators.staging import STAGED_FROM_LAKE_SQL
from requestlake.operators import incidents as inc
from requestlake.operators import lookups, quality, reports, staging
from requestlake.operators.rounds import DEFAULT_AS_OF, lake_records
from requestlake.schemas import STAGING_SCHEMA
from requestlake.sources import lake as lake_io
from requestlake.sources import tables
from requestlake.workspace import run_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- building blocks


def lake(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF, lake_path: str | None = None
) -> DataFrame:
    """Typed records of each month's published round, from the lake at ``lake_path`` where a load has stored one."""
    if lake_path is not None:
        return lake_io.read_lake(spark, lake_path)
    return lake_records(tables.extract_files(spark, data_dir), tables.landed_requests(spark, data_dir), as_of)


def staged(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF, lake_path: str | None = None
) -> DataFrame:
    return staging.stage_tickets(lake(spark, data_dir, as_of, lake_path))


def enriched(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF, lake_path: str | None = None
) -> DataFrame:
    return lookups.enrich(
        staged(spark, data_dir, as_of, lake_path),
        tables.agency_details(spark, data_dir),
        tables.housing_details(spark, data_dir),
    )


def incidents(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    columns: list[str] | None = None,
    lake_path: str | None = None,
) -> DataFrame:
    return inc.incidents_from_enriched(enriched(spark, data_dir, as_of, lake_path), columns)


def report_incidents(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = DEFAULT_AS_OF, lake_path: str | None = None
) -> DataFrame:
    """Incidents narrowed to the report columns: the reports' input without the wide text columns."""
    return incidents(spark, data_dir, as_of, inc.REPORT_COLUMNS, lake_path)


def incidents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated incidents written once (full refresh) and read back, for jobs that reuse them."""
    return lake_io.write_and_read(spark, incidents(spark, data_dir), run_dir(spark, "incidents"))


# ---------------------------------------------------------------- jobs


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published lake: typed records of every month's latest passing round."""
    return lake(spark, data_dir)


def stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows: renamed, cast and reordered lake rows, none dropped."""
    return staged(spark, data_dir)


def join_agency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tickets with their public-view flag (fan-out kept, ``Unknown`` when unmatched)."""
    ad = tables.agency_details(spark, data_dir)
    return lookups.join_agency_lookup(staged(spark, data_dir), lookups.agency_lookup(ad), ad.count())


def join_housing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with public view and, for the full housing agency name, the management program."""
    return enriched(spark, data_dir)


def window_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched row with the number of ticket rows reporting the same incident."""
    rows = lake_io.write_and_read(spark, enriched(spark, data_dir), run_dir(spark, "enriched"))
    return inc.duplicate_counts(rows)


def window_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per incident: the report closed last, fixed tie order."""
    return inc.keep_latest(enriched(spark, data_dir))


def incidents_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table: enriched, counted and deduplicated; written as a full refresh and read back."""
    return incidents_table(spark, data_dir)


def fn_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole resolution hours of every incident."""
    return reports.incident_resolution_hours(report_incidents(spark, data_dir))


def report_monthly(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Monthly performance report, written as a full refresh and read back."""
    rpt = reports.report_monthly(report_incidents(spark, data_dir, lake_path=lake_path))
    return lake_io.write_and_read(spark, rpt, run_dir(spark, "report_monthly"))


def report_annual(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Annual performance report, written as a full refresh and read back."""
    rpt = reports.report_annual(report_incidents(spark, data_dir, lake_path=lake_path))
    return lake_io.write_and_read(spark, rpt, run_dir(spark, "report_annual"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging ticket ids occurring more than once, with their counts."""
    return quality.duplicate_ids(staged(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a NULL ticket_id or created_date, one row per failing column."""
    return quality.null_violations(staged(spark, data_dir))


def quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per staging check."""
    return quality.check_summary(staged(spark, data_dir))


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket (agency, problem, detail) combinations the agency lookup does not cover."""
    return lookups.coverage_gaps(staged(spark, data_dir), tables.agency_details(spark, data_dir))


def build_all(
    spark: SparkSession, data_dir: str, out_dir: str, day_partitions: bool = True, lake_path: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild staging, incidents and both reports under ``out_dir`` in full; run the checks.

    Staging is written partitioned by creation day and sorted by problem and
    borough inside each partition.  Every later step starts from a table that was
    written before it: incidents and checks from staging, reports from incidents.  The
    checks run on the staging rows after the build; failures are logged and
    block nothing.
    """
    stg = staged(spark, data_dir, lake_path=lake_path)
    if day_partitions:
        write_staging_partitioned(stg, f"{out_dir}/staging")
        stg = read_staging_partitioned(spark, f"{out_dir}/staging").drop("created_day")
    else:
        stg = lake_io.write_and_read(spark, stg, f"{out_dir}/staging")
    ad = tables.agency_details(spark, data_dir)
    hd = tables.housing_details(spark, data_dir)
    inc_df = inc.incidents_from_enriched(lookups.enrich(stg, ad, hd))
    inc_back = lake_io.write_and_read(spark, inc_df, f"{out_dir}/incidents")
    monthly = lake_io.write_and_read(spark, reports.report_monthly(inc_back), f"{out_dir}/report_monthly")
    annual = lake_io.write_and_read(spark, reports.report_annual(inc_back), f"{out_dir}/report_annual")
    checks = quality.check_summary(stg)
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        log.warning("data checks failed: %s", ", ".join(failed))
    return {
        "staging": stg,
        "incidents": inc_back,
        "report_monthly": monthly,
        "report_annual": annual,
        "checks": checks,
    }


def transform_build(spark: SparkSession, data_dir: str, lake_path: str | None = None) -> DataFrame:
    """Full rebuild of staging, incidents and reports with checks; returns the monthly report."""
    return build_all(spark, data_dir, run_dir(spark, "transform"), lake_path=lake_path)["report_monthly"]


def sink_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents and both reports as full refreshes; one row per table with its row count read back."""
    out = run_dir(spark, "full_refresh")
    inc_back = lake_io.write_and_read(spark, incidents(spark, data_dir), f"{out}/incidents")
    monthly = lake_io.write_and_read(spark, reports.report_monthly(inc_back), f"{out}/report_monthly")
    annual = lake_io.write_and_read(spark, reports.report_annual(inc_back), f"{out}/report_annual")
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, t in [("incidents", inc_back), ("report_monthly", monthly), ("report_annual", annual)]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_staging_partitioned(stg: DataFrame, path: str) -> None:
    """Write staging partitioned by creation day, sorted by problem and borough in each file.

    The rebalance hint lets adaptive execution size the writer tasks: small
    days are coalesced into one task, and a day holding a large share of all
    tickets is split over several tasks instead of one.  Every file of a day
    folder is sorted, so row-group statistics on problem and borough can skip.
    """
    day = stg.withColumn("created_day", F.to_date("created_date"))
    ordered = day.hint("rebalance", "created_day").sortWithinPartitions("created_day", "problem", "borough")
    lake_io.write_table(ordered, path, ["created_day"])


def read_staging_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Staging written by creation day, with its ``created_day`` partition column."""
    schema = T.StructType([*STAGING_SCHEMA.fields, T.StructField("created_day", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def sink_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging written by creation day; one row per stored partition with its row count read back."""
    out = run_dir(spark, "staging_by_day")
    write_staging_partitioned(staged(spark, data_dir), out)
    back = read_staging_partitioned(spark, out)
    return back.groupBy("created_day").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Full statements over views named after the tables; the tests compare each job with its statement.

# WITH prefixes: ``lake`` and ``staged`` from the tables, ``incidents`` from a relation ``enriched`` of enriched tickets.
LAKE_CTE_SQL = f"WITH lake AS ({LAKE_RECORDS_SQL}), staged AS ({STAGED_FROM_LAKE_SQL})"
INCIDENTS_CTE_SQL = f"WITH incidents AS ({INCIDENTS_FROM_ENRICHED_SQL})"

SCAN_LAKE_SQL = LAKE_RECORDS_SQL
STAGE_TICKETS_SQL = f"{LAKE_CTE_SQL} SELECT * FROM staged"
DUPLICATE_COUNTS_SQL = DUPLICATE_COUNTS_FROM_ENRICHED_SQL
INCIDENTS_SQL = f"{INCIDENTS_CTE_SQL} SELECT * FROM incidents"
REPORT_MONTHLY_SQL = f"{INCIDENTS_CTE_SQL} {REPORT_MONTHLY_FROM_INCIDENTS_SQL}"
REPORT_ANNUAL_SQL = f"{INCIDENTS_CTE_SQL} {REPORT_ANNUAL_FROM_INCIDENTS_SQL}"
RESOLUTION_HOURS_SQL = f"{INCIDENTS_CTE_SQL} {RESOLUTION_HOURS_FROM_INCIDENTS_SQL}"
DUPLICATE_IDS_SQL = f"{LAKE_CTE_SQL} {DUPLICATE_IDS_FROM_STAGED_SQL}"
NULL_VIOLATIONS_SQL = f"{LAKE_CTE_SQL} {NULL_VIOLATIONS_FROM_STAGED_SQL}"
CHECK_SUMMARY_SQL = f"{LAKE_CTE_SQL} SELECT *, failures = 0 AS passed FROM ({CHECK_SUMMARY_FROM_STAGED_SQL})"
COVERAGE_GAPS_SQL = f"{LAKE_CTE_SQL} {COVERAGE_GAPS_FROM_STAGED_SQL}"
DAY_PARTITIONS_SQL = f"{LAKE_CTE_SQL} SELECT CAST(created_date AS DATE) AS created_day, count(*) AS rows FROM staged GROUP BY ALL"
FULL_REFRESH_SQL = (
    f"{INCIDENTS_CTE_SQL}, monthly AS ({REPORT_MONTHLY_FROM_INCIDENTS_SQL}), annual AS ({REPORT_ANNUAL_FROM_INCIDENTS_SQL}) "
    "SELECT 'incidents' AS table_name, count(*) AS rows FROM incidents "
    "UNION ALL SELECT 'report_monthly', count(*) FROM monthly UNION ALL SELECT 'report_annual', count(*) FROM annual"
)
