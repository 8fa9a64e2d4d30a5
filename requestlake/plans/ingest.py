"""Ingest jobs: typing landed records, count reconciliation, the publish gate and month helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlake.functions.metrics import month_key, month_start_from_key, window_bound_text
from requestlake.operators import capping, lookups, rounds, typing
from requestlake.operators.history import month_window_filter
from requestlake.operators.rounds import LAKE_RECORDS_SQL
from requestlake.operators.staging import LOCATION_SQL, decimal_sql
from requestlake.operators.typing import TYPED_RECORDS_SQL
from requestlake.sources import lake as lake_io
from requestlake.sources import tables
from requestlake.workspace import run_dir, shared_dir

# Default row cap per month of the extract API.
DEFAULT_ROW_CAP = 1_000_000


def clean_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with the extract's null tokens turned into NULL."""
    return typing.clean_null_tokens(tables.landed_requests(spark, data_dir))


def clean_lenient_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric columns of every landed record, parsed leniently."""
    return typing.clean_lenient_numeric(tables.landed_requests(spark, data_dir))


def fn_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four date columns of every landed record as zone-free timestamps."""
    return typing.parse_dates(tables.landed_requests(spark, data_dir))


def fn_parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WKT location of every landed record as a point struct."""
    return typing.parse_locations(tables.landed_requests(spark, data_dir))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.type_records(tables.landed_requests(spark, data_dir))


def fn_cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four coordinates of every typed record as decimal(38,9)."""
    return typing.cast_coordinates(typed_records(spark, data_dir))


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record typed into the raw schema, written as Parquet with one partition per month, read back."""
    out = run_dir(spark, "typed")
    typed = typed_records(spark, data_dir)
    lake_io.write_table(typed.hint("rebalance", "load_month"), out, ["load_month"])
    return lake_io.read_lake(spark, out)


def split_by_reasons(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with and without ``reasons``.

    Each part is written on its own: one write into two partitions would first sort all records in the tasks' memory.
    """
    none = F.array().cast(checked.schema["reasons"].dataType)
    return checked.where(F.size("reasons") > 0), checked.where(F.size("reasons") == 0).withColumn("reasons", none)


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records breaking a typing rule, with every rule they break.

    Quarantined records (with reasons) and clean records (unchanged) are
    written side by side under one run folder; the quarantined rows are
    returned.
    """
    out = run_dir(spark, "quarantine")
    checked = typing.quarantine_reasons(tables.landed_requests(spark, data_dir))
    broken, clean = split_by_reasons(checked)
    lake_io.write_table(broken, f"{out}/quarantined=true")
    lake_io.write_table(clean, f"{out}/quarantined=false")
    back = spark.read.schema(T.StructType([*checked.schema.fields, T.StructField("quarantined", T.BooleanType())])).parquet(out)
    quarantined = back.where(F.col("quarantined"))
    return quarantined.select(
        "file_id", "load_month", typing.null_tokens_to_null("unique_key").alias("unique_key"), "reasons"
    )


def filter_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records created inside the month they were requested for."""
    return month_window_filter(typed_records(spark, data_dir))


def load_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against landed rows for every successful file."""
    return rounds.reconcile_counts(tables.extract_files(spark, data_dir), tables.landed_requests(spark, data_dir))


def load_publish_gate(spark: SparkSession, data_dir: str, as_of: dt.datetime = rounds.DEFAULT_AS_OF) -> DataFrame:
    """Per month: rounds, the published round, rounds held back and the gate status."""
    r = rounds.pull_rounds(tables.extract_files(spark, data_dir), tables.landed_requests(spark, data_dir), as_of)
    return rounds.publish_gate(r)


def fn_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested month: key parts and the start-inclusive, end-exclusive request window."""
    months = tables.extract_files(spark, data_dir).select("load_month").distinct()
    start = month_start_from_key("load_month")
    return months.select(
        "load_month",
        F.year(start).alias("year"),
        F.month(start).alias("month"),
        window_bound_text(start).alias("window_start"),
        window_bound_text(F.add_months(start, 1)).alias("window_end"),
        month_key(start).alias("file_key"),
    )


def limit_month_cap(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Lake rows capped at ``n`` per month by ascending ticket number, with the capped flag."""
    shared_dir(spark)
    ef = tables.extract_files(spark, data_dir)
    lake = rounds.lake_records(ef, tables.landed_requests(spark, data_dir))
    return capping.cap_per_month(lake, n, month_bound=ef.count())


def filter_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lookups renamed to ticket names, rows with a NULL leading key dropped, repeats kept."""
    return lookups.stack_lookups(
        lookups.agency_lookup_rows(tables.agency_details(spark, data_dir)),
        lookups.housing_lookup_rows(tables.housing_details(spark, data_dir)),
    )


def agg_distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both filtered lookups with exact repeats removed over all their columns."""
    return lookups.stack_lookups(
        lookups.agency_lookup(tables.agency_details(spark, data_dir)),
        lookups.housing_lookup(tables.housing_details(spark, data_dir)),
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Statements over views named after the tables.

MONTH_KEYS_SQL = """
SELECT load_month, CAST(substr(load_month, 1, 4) AS INTEGER) AS year, CAST(substr(load_month, 6, 2) AS INTEGER) AS month,
       strftime(strptime(load_month || '_01', '%Y_%m_%d'), '%Y-%m-%dT00:00:00') AS window_start,
       strftime(strptime(load_month || '_01', '%Y_%m_%d') + INTERVAL 1 MONTH, '%Y-%m-%dT00:00:00') AS window_end,
       load_month AS file_key
FROM (SELECT DISTINCT load_month FROM extract_files)
"""

FILTER_LOOKUP_ROWS_SQL = """
SELECT 'agency' AS lookup, agency, complaint_type AS problem, descriptor AS problem_detail, public_view, location_type,
       NULL AS building_management_program
FROM agency_details WHERE agency IS NOT NULL
UNION ALL
SELECT 'housing', NULL, complaint_type, descriptor, NULL, NULL, bmp FROM housing_details WHERE complaint_type IS NOT NULL
"""

DISTINCT_LOOKUPS_SQL = f"SELECT DISTINCT * FROM ({FILTER_LOOKUP_ROWS_SQL})"

FILTER_MONTH_WINDOW_SQL = f"""
SELECT * FROM ({TYPED_RECORDS_SQL}) t
WHERE created_date >= strptime(load_month || '_01', '%Y_%m_%d')
  AND created_date < strptime(load_month || '_01', '%Y_%m_%d') + INTERVAL 1 MONTH
"""

MONTH_CAP_SQL = f"""
WITH lake AS ({LAKE_RECORDS_SQL})
SELECT * EXCLUDE (rn, month_rows), month_rows > {DEFAULT_ROW_CAP} AS capped FROM (
  SELECT *, row_number() OVER (PARTITION BY load_month ORDER BY unique_key ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY load_month) AS month_rows
  FROM lake)
WHERE rn <= {DEFAULT_ROW_CAP}
"""
CAST_COORDINATES_SQL = (
    f"WITH typed AS ({TYPED_RECORDS_SQL}) SELECT file_id, unique_key, "
    + ", ".join(decimal_sql(c) for c in ["x_coordinate_state_plane", "y_coordinate_state_plane", "latitude", "longitude"])
    + " FROM typed"
)
PARSE_LOCATIONS_SQL = f"WITH typed AS ({TYPED_RECORDS_SQL}) SELECT file_id, unique_key, {LOCATION_SQL} FROM typed"
