"""Readers for the service-request tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from requestlake.schemas import EXTRACT_FILES_SCHEMA, LANDED_SCHEMA

_LOOKUP_AGENCY = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["agency", "complaint_type", "descriptor", "public_view", "location_type"]
    ]
)
_LOOKUP_HOUSING = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["complaint_type", "descriptor", "bmp"]]
)
_DASHBOARD_VIEWS = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("agencies", T.ArrayType(T.StringType())),
        T.StructField("start_month", T.DateType()),
        T.StructField("end_month", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Declared schema of every table this library reads.
TABLE_SCHEMAS = {
    "landed_requests": LANDED_SCHEMA,
    "extract_files": EXTRACT_FILES_SCHEMA,
    "agency_details": _LOOKUP_AGENCY,
    "housing_details": _LOOKUP_HOUSING,
    "dashboard_views": _DASHBOARD_VIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def landed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed extract file, all ticket fields as text."""
    return read_table(spark, data_dir, "landed_requests")


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pull attempt of a month: status, declared rows, row cap."""
    return read_table(spark, data_dir, "extract_files")


def agency_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agency_details")


def housing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_details")


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_views")
