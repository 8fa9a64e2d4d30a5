"""Continuous merge of landed records into the keyed ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.operators.sizing import bounded_broadcast
from requestlake.operators.typing import type_records
from requestlake.schemas import LANDED_SCHEMA, TYPED_SCHEMA
from requestlake.sources.keyed_table import KeyedTable
from requestlake.streaming import batch_limit


def run_upsert(
    spark: SparkSession,
    records_source: str,
    extract_files: DataFrame,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    compact_every: int = 16,
    max_bytes_per_trigger: int | None = None,
) -> KeyedTable:
    """Merge every landed batch into the keyed table until the source is exhausted.

    Records of files that were not successful pulls are ignored; the merge
    rule (latest pulled_at, then largest file_id) makes late-arriving older
    versions harmless.  A restart replays at most the last batch, which
    replaces its own delta folder.  ``max_bytes_per_trigger``
    bounds batches by size instead of files.
    """
    table = KeyedTable(spark, table_root, TYPED_SCHEMA)
    ok = extract_files.where(F.col("http_status") == 200).select("file_id")
    ok = bounded_broadcast(ok, extract_files.count())

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = type_records(batch.join(ok, "file_id", "left_semi"))
        table.merge(records, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact(batch_id)

    query = (
        spark.readStream.schema(LANDED_SCHEMA)
        .options(**batch_limit(max_files_per_trigger, max_bytes_per_trigger))
        .parquet(records_source)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
