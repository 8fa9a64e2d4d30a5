"""Deterministic per-month row cap without a per-month sort task.

The cap keeps, in each month, the N rows with the smallest ``unique_key``
(text order, NULLs last).  A window ``row_number`` per month would sort every
month in a single task; instead the months over the cap are range-partitioned
on (month, key) across all tasks and sorted inside each task.  A row's rank is
then its position inside its task plus the rows of the same month in earlier
tasks, taken from a small per-task count table.  Months at or under the cap
pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.operators.sizing import bounded_broadcast


def cap_per_month(
    df: DataFrame,
    n: int,
    month_bound: int,
    key: str = "unique_key",
    month: str = "load_month",
    partitions: int | None = None,
) -> DataFrame:
    """Rows of ``df`` capped at ``n`` per ``month`` by ascending ``key`` (NULLs last), plus ``capped``.

    ``month_bound`` bounds the number of distinct months (for broadcasting the
    month tables).  The ranked rows are checkpointed so positions stay fixed
    if a task is recomputed.
    """
    spark = df.sparkSession
    counts = df.groupBy(month).agg(F.count(F.lit(1)).alias("_month_rows"))
    flags = bounded_broadcast(counts.select(month, (F.col("_month_rows") > n).alias("capped")), month_bound)
    flagged = df.join(flags, month, "inner")
    under = flagged.where(~F.col("capped"))
    over = flagged.where(F.col("capped"))

    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(month), F.col(key).isNull(), F.col(key)]
    ranked = (
        over.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy("_part", month).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    earlier = Window.partitionBy(month).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = bounded_broadcast(offsets.select("_part", month, "_before", "_first_pos"), parts * month_bound)
    kept = (
        ranked.join(offsets, ["_part", month], "inner")
        .withColumn("_rank", F.col("_before") + (F.col("_pos") - F.col("_first_pos")) + 1)
        .where(F.col("_rank") <= n)
    )
    cols = df.columns + ["capped"]
    return under.select(*cols).unionByName(kept.select(*cols))
