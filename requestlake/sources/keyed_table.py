"""A ticket table keyed by ticket number, merged batch by batch on plain Parquet.

Layout under ``root``:

* ``delta/batch_id=N`` -- the records of merge batch N, written with overwrite,
  so applying batch N again replaces it instead of adding it twice;
* ``snapshot/v=N`` -- the compacted table as of batch N;
* ``_manifest`` -- one row per finished snapshot;
* ``_merged`` -- one row per merge: the batch id and the snapshot of that time.

Reading applies the latest-version rule to the newest snapshot plus every
batch merged since, whatever its id, so a merge costs one write of the batch, and compaction
(which rewrites the table) runs only when asked.  The rule is order- and
repeat-insensitive, which makes merges idempotent and lets a stopped job
resume by re-running its last batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlake.operators.history import latest_versions

_MANIFEST = T.StructType([T.StructField("version", T.LongType()), T.StructField("last_batch", T.LongType())])
_MERGED = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("version", T.LongType())])


class KeyedTable:
    """Latest version per key of every record merged into ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "unique_key"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _read_or_none(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def latest_snapshot(self) -> tuple[int, int] | None:
        """(version, last batch) of the newest finished snapshot, or None."""
        manifest = self._read_or_none(f"{self.root}/_manifest", _MANIFEST)
        if manifest is None:
            return None
        row = manifest.orderBy(F.desc("version")).first()
        return (row["version"], row["last_batch"]) if row else None

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Merge ``records`` as batch ``batch_id`` (re-merging the same id replaces it)."""
        rows = records.where(F.col(self.key).isNotNull()).select(*self.schema.fieldNames())
        rows.write.mode("overwrite").parquet(f"{self.root}/delta/batch_id={batch_id}")
        snap = self.latest_snapshot()
        self.spark.createDataFrame([(batch_id, snap[0] if snap else 0)], _MERGED).write.mode("append").parquet(f"{self.root}/_merged")

    def last_merged(self) -> int | None:
        """Largest batch id merged so far, or None."""
        merged = self._read_or_none(f"{self.root}/_merged", _MERGED)
        return None if merged is None else merged.agg(F.max("batch_id")).first()[0]

    def _merged_since(self, version: int) -> list[int]:
        """Batches merged since snapshot ``version`` was written; few, as compaction starts the list anew."""
        merged = self._read_or_none(f"{self.root}/_merged", _MERGED)
        if merged is None:
            return []
        return [r[0] for r in merged.where(F.col("version") >= version).select("batch_id").distinct().collect()]

    def _deltas(self, batches: list[int]) -> DataFrame | None:
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        deltas = self._read_or_none(f"{self.root}/delta", schema)
        if deltas is None:
            return None
        return deltas.where(F.col("batch_id").isin(batches)).drop("batch_id")

    def read(self) -> DataFrame:
        """The keyed table: one row per key, its latest version."""
        snap = self.latest_snapshot()
        since = self._merged_since(snap[0] if snap else 0)
        if snap is not None and not since:
            # Nothing merged after the snapshot: it already holds one row per key.
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshot/v={snap[0]}")
        parts = []
        if snap is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshot/v={snap[0]}"))
        deltas = self._deltas(since)
        if deltas is not None:
            parts.append(deltas)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_versions(combined, self.key).select(*self.schema.fieldNames())

    def compact(self, last_batch: int) -> None:
        """Write the table as of ``last_batch`` as a new snapshot and record it."""
        snap = self.latest_snapshot()
        version = (snap[0] + 1) if snap else 1
        self.read().write.mode("overwrite").parquet(f"{self.root}/snapshot/v={version}")
        self.spark.createDataFrame([(version, last_batch)], _MANIFEST).write.mode("append").parquet(
            f"{self.root}/_manifest"
        )
