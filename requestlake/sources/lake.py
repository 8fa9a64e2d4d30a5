"""Writing and reading materialised tables of the lake.

Month partitions are replaced with dynamic partition overwrite, so a reload
touches only the months it writes.  A month reloaded with zero records is
removed explicitly, because a dynamic overwrite without rows for a partition
leaves that partition in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlake.schemas import TYPED_SCHEMA


# Longest generated method, in bytes of bytecode, that the JVM compiles; it interprets longer ones for every row.
COMPILED_METHOD = "spark.sql.codegen.hugeMethodLimit", "8000"


@contextmanager
def compiled_steps(spark: SparkSession) -> Iterator[None]:
    """Jobs started within it run fused steps over wide rows one by one where the fused one would be too long to compile.

    Tickets have 44 columns, so that typing them in one fused step takes two to
    three times as long.  A limit that the session has set itself is kept.
    """
    key, limit = COMPILED_METHOD
    if spark.conf.get(key, None) not in (None, "65535"):
        yield
        return
    spark.conf.set(key, limit)
    try:
        yield
    finally:
        spark.conf.unset(key)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compiled_steps(df.sparkSession):
        writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a full refresh and return the table read back under the same schema.

    Partition columns come back in their original position and type.
    """
    write_table(df, path, partition_by)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# Storage partition of the lake: the month of the round a record was published with.
LAKE_PARTITION = "lake_month"


def replace_months(
    df: DataFrame, path: str, empty_months: list[str] | None = None, partition_column: str = LAKE_PARTITION
) -> None:
    """Replace the month partitions present in ``df``; other months stay untouched.

    ``empty_months`` lists months whose new round holds no record: each is
    replaced by an empty partition, so the stale rows of the earlier round go.
    """
    with compiled_steps(df.sparkSession):
        (
            df.hint("rebalance", partition_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(path)
        )
    if empty_months:
        spark = df.sparkSession
        empty = spark.createDataFrame([], df.drop(partition_column).schema)
        for m in empty_months:
            empty.write.mode("overwrite").parquet(f"{path}/{partition_column}={m}")


def read_lake(spark: SparkSession, path: str, schema: T.StructType = TYPED_SCHEMA) -> DataFrame:
    """All months of the published lake as one table under the declared typed schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_schema(schema: T.StructType = TYPED_SCHEMA) -> T.StructType:
    """Typed schema plus the round's pull time and the month partition, as stored in the lake."""
    return T.StructType(
        [*schema.fields, T.StructField("round_at", T.TimestampNTZType()), T.StructField(LAKE_PARTITION, T.StringType())]
    )


def month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored month, with the pulled_at of the round stored there."""
    lake = spark.read.schema(stored_schema()).parquet(path)
    return lake.groupBy(F.col(LAKE_PARTITION).alias("load_month")).agg(
        F.max("round_at").alias("pulled_at"), F.count(F.lit(1)).alias("rows")
    )
