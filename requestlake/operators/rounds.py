"""Pull rounds, count reconciliation and the publish gate.

A *round* is every successful (HTTP 200) extract file of one month pulled at
one moment.  A round passes when each of its files landed exactly the rows the
downloader declared (or declared nothing).  A month publishes its latest
passing round; a failing reload leaves the earlier copy in place.

Only one pass over the landed table is needed here: a ``file_id`` count with
map-side partial aggregation.  Everything after that works on one row per file,
which the metadata table bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.metrics import ntz_literal
from requestlake.operators.sizing import bounded_broadcast
from requestlake.operators.typing import TYPED_RECORDS_SQL, type_records

# Moment of the last pull in the shipped extract calendar; the default cut-off for loads.
DEFAULT_AS_OF = dt.datetime(2026, 8, 15, 9, 30)


def _as_of_filter(df: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    if as_of is None:
        return df
    return df.where(F.col("pulled_at") <= ntz_literal(as_of))


def landed_counts(landed: DataFrame) -> DataFrame:
    """Landed records per ``file_id`` (repeats counted)."""
    return landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed_rows"))


def reconcile_counts(extract_files: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per successful file: declared and landed counts, whether they match, whether the cap was hit.

    ``matches`` is NULL when nothing was declared (unchecked).
    """
    return reconcile_with_counts(extract_files, landed_counts(landed.select("file_id")))


def reconcile_with_counts(extract_files: DataFrame, counts: DataFrame) -> DataFrame:
    """``reconcile_counts`` from per-file landed counts (file_id, landed_rows) kept elsewhere."""
    ok = extract_files.where(F.col("http_status") == 200)
    joined = ok.join(counts.select("file_id", "landed_rows"), "file_id", "left")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    return joined.select(
        "file_id",
        "load_month",
        "pulled_at",
        F.col("declared_rows").cast("long").alias("declared_rows"),
        landed_rows.alias("landed_rows"),
        (F.col("declared_rows") == landed_rows).alias("matches"),
        (landed_rows == F.col("row_limit")).alias("capped"),
    )


def pull_rounds(
    extract_files: DataFrame, landed: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """One row per round pulled at or before ``as_of``, with its file and row counts and pass flag."""
    return _rounds_of(_as_of_filter(reconcile_counts(extract_files, landed), as_of))


def pull_rounds_from_counts(
    extract_files: DataFrame, counts: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """``pull_rounds`` from per-file landed counts (file_id, landed_rows)."""
    return _rounds_of(_as_of_filter(reconcile_with_counts(extract_files, counts), as_of))


def _rounds_of(rec: DataFrame) -> DataFrame:
    return (
        rec.groupBy("load_month", "pulled_at")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("landed_rows").cast("long").alias("landed_rows"),
            F.count_if(F.col("matches") == F.lit(False)).alias("mismatched_files"),
            F.count_if(F.col("capped")).alias("capped_files"),
        )
        .withColumn("passes", F.col("mismatched_files") == 0)
    )


def publish_gate(rounds: DataFrame) -> DataFrame:
    """Per month: number of rounds, the round that may be published and how many are held back.

    ``status`` is ``published`` when the latest round passes, ``kept_previous``
    when it fails but an earlier round passed, and ``none`` when no round passes.
    """
    per_month = Window.partitionBy("load_month")
    marked = rounds.withColumn(
        "published_at", F.max(F.when(F.col("passes"), F.col("pulled_at"))).over(per_month)
    ).withColumn("latest_at", F.max("pulled_at").over(per_month))
    return marked.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.max("published_at").alias("published_at"),
        F.count_if(F.col("published_at").isNull() | (F.col("pulled_at") > F.col("published_at"))).alias(
            "held_back"
        ),
        F.when(F.max(F.when(F.col("pulled_at") == F.col("latest_at"), F.col("passes").cast("int"))) == 1, "published")
        .when(F.max(F.col("passes").cast("int")) == 1, "kept_previous")
        .otherwise("none")
        .alias("status"),
    )


def published_rounds(
    extract_files: DataFrame, landed: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """(load_month, pulled_at) of each month's latest passing round at or before ``as_of``."""
    passing = pull_rounds(extract_files, landed, as_of).where("passes")
    return passing.groupBy("load_month").agg(F.max("pulled_at").alias("pulled_at"))


def published_files(
    extract_files: DataFrame, landed: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """file_id, load_month and pulled_at of every file belonging to a published round."""
    ok = extract_files.where(F.col("http_status") == 200).select("file_id", "load_month", "pulled_at")
    return ok.join(published_rounds(extract_files, landed, as_of), ["load_month", "pulled_at"], "left_semi")


def lake_records(
    extract_files: DataFrame, landed: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Typed records of every month's published round: the content of the lake.

    The published file list has at most one row per extract file, so it is
    broadcast (after counting the metadata table) and the landed table is
    filtered without a shuffle.
    """
    files = published_files(extract_files, landed, as_of).select("file_id")
    files = bounded_broadcast(files, extract_files.count())
    return type_records(landed.join(files, "file_id", "left_semi"))


def tag_rounds(records: DataFrame, files: DataFrame, files_bound: int) -> DataFrame:
    """Records of ``files`` (file_id, load_month, pulled_at) with their round: ``round_month`` and ``round_at``.

    A round is defined by its files, so a record belongs to its file's month
    and pull time even when its own load_month or pulled_at text says otherwise.
    """
    tags = files.select(
        "file_id", F.col("load_month").alias("round_month"), F.col("pulled_at").alias("round_at")
    )
    return records.join(bounded_broadcast(tags, files_bound), "file_id", "inner")


def round_records(extract_files: DataFrame, landed: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Typed records of every passing round (not only the latest), tagged with ``round_month`` and ``round_at``."""
    ok = extract_files.where(F.col("http_status") == 200).select("file_id", "load_month", "pulled_at")
    passing = pull_rounds(extract_files, landed, as_of).where("passes").select("load_month", "pulled_at")
    files = ok.join(passing, ["load_month", "pulled_at"], "left_semi")
    return tag_rounds(type_records(landed), files, extract_files.count())


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Views: ``landed_requests``, ``extract_files``.  The cut-off is the default as_of.

# Declared against landed rows per successful file.
RECONCILE_COUNTS_SQL = """
SELECT f.file_id, f.load_month, f.pulled_at, f.declared_rows,
       COALESCE(c.landed_rows, 0) AS landed_rows,
       f.declared_rows = COALESCE(c.landed_rows, 0) AS matches,
       COALESCE(c.landed_rows, 0) = f.row_limit AS capped
FROM extract_files f
LEFT JOIN (SELECT file_id, count(*) AS landed_rows FROM landed_requests GROUP BY file_id) c USING (file_id)
WHERE f.http_status = 200
"""

# One row per round at or before the cut-off, with its counts and pass flag.
PULL_ROUNDS_SQL = f"""
SELECT load_month, pulled_at, count(*) AS files, CAST(sum(landed_rows) AS BIGINT) AS landed_rows,
       CAST(count(*) FILTER (WHERE matches = false) AS BIGINT) AS mismatched_files,
       CAST(count(*) FILTER (WHERE capped) AS BIGINT) AS capped_files,
       count(*) FILTER (WHERE matches = false) = 0 AS passes
FROM ({RECONCILE_COUNTS_SQL}) r
WHERE pulled_at <= TIMESTAMP '2026-08-15 09:30:00'
GROUP BY load_month, pulled_at
"""

# Per month: rounds, published round, rounds held back and gate status.
PUBLISH_GATE_SQL = f"""
WITH r AS ({PULL_ROUNDS_SQL}),
m AS (SELECT load_month, count(*) AS rounds, max(pulled_at) FILTER (WHERE passes) AS published_at,
             max(pulled_at) AS latest_at FROM r GROUP BY load_month)
SELECT m.load_month, m.rounds, m.published_at,
       CAST((SELECT count(*) FROM r WHERE r.load_month = m.load_month
             AND (m.published_at IS NULL OR r.pulled_at > m.published_at)) AS BIGINT) AS held_back,
       CASE WHEN m.published_at = m.latest_at THEN 'published'
            WHEN m.published_at IS NOT NULL THEN 'kept_previous' ELSE 'none' END AS status
FROM m
"""

# Typed records of every month's latest passing round.
LAKE_RECORDS_SQL = f"""
WITH r AS ({PULL_ROUNDS_SQL}),
pub AS (SELECT load_month, max(pulled_at) AS pulled_at FROM r WHERE passes GROUP BY load_month),
pub_files AS (SELECT f.file_id FROM extract_files f JOIN pub USING (load_month, pulled_at) WHERE f.http_status = 200),
typed AS ({TYPED_RECORDS_SQL})
SELECT * FROM typed WHERE file_id IN (SELECT file_id FROM pub_files)
"""
