"""Reading the two pipe-delimited lookup files, whose headers contain spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of each lookup file and the column name each header becomes.
AGENCY_SEED_HEADER = {
    "Agency": "agency",
    "Complaint Type": "complaint_type",
    "Descriptor": "descriptor",
    "Public View": "public_view",
    "Location_Type": "location_type",
}
HOUSING_SEED_HEADER = {
    "Complaint Type": "complaint_type",
    "Descriptor": "descriptor",
    "BMP": "bmp",
}
SEED_COLUMNS = ["lookup", "agency", "complaint_type", "descriptor", "public_view", "location_type", "bmp"]

SEED_OPTIONS = {
    "header": "true",
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_seed(spark: SparkSession, path: str, header: dict[str, str]) -> DataFrame:
    """One lookup file as text columns renamed from its header; empty fields are NULL."""
    df = spark.read.options(**SEED_OPTIONS).csv(path)
    return df.select(*[F.col(f"`{h}`").alias(name) for h, name in header.items()])


def read_lookup_seeds(spark: SparkSession, agency_path: str, housing_path: str) -> DataFrame:
    """Both lookup files stacked, tagged ``agency`` or ``housing``; columns a file lacks are NULL."""
    a = read_seed(spark, agency_path, AGENCY_SEED_HEADER).withColumn("lookup", F.lit("agency"))
    h = read_seed(spark, housing_path, HOUSING_SEED_HEADER).withColumn("lookup", F.lit("housing"))
    return a.unionByName(h, allowMissingColumns=True).select(*SEED_COLUMNS)
