"""Ticket-history jobs: latest version per ticket, state changes, late arrivals and reload audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.operators import history, rounds, typing
from requestlake.operators.typing import TYPED_RECORDS_SQL
from requestlake.schemas import RAW_TICKET_COLUMNS, TYPED_SCHEMA
from requestlake.sources import tables
from requestlake.sources.keyed_table import KeyedTable
from requestlake.workspace import run_dir


def _successful(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typing.type_records(tables.landed_requests(spark, data_dir))
    return history.successful_records(typed, tables.extract_files(spark, data_dir))


def upsert_ticket_latest(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """The keyed ticket table: each ticket's most recently pulled version from every successful pull.

    The successful records are merged into a keyed table as one batch and
    compacted; merging the same batch again leaves the table unchanged.
    """
    table = KeyedTable(spark, run_dir(spark, "tickets"), TYPED_SCHEMA)
    table.merge(_successful(spark, data_dir), batch_id)
    table.compact(batch_id)
    return table.read()


def ticket_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How status and closing changed between a ticket's first and last pull."""
    typed = typing.type_records(tables.landed_requests(spark, data_dir))
    return history.state_changes(typed)


def late_ticket_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets a month's first pull missed and a later reload brought in."""
    ef = tables.extract_files(spark, data_dir)
    return history.late_arrivals(_successful(spark, data_dir), ef.count())


def reload_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reload: tickets added, dropped, changed and unchanged against the month's previous passing round."""
    ef = tables.extract_files(spark, data_dir)
    landed = tables.landed_requests(spark, data_dir)
    passing = rounds.pull_rounds(ef, landed).where("passes").select("load_month", "pulled_at")
    recs = rounds.round_records(ef, landed)
    return history.reload_differences(recs, passing, ef.count())


def store_versions(spark: SparkSession, path: str, typed: DataFrame, extract_files: DataFrame, pull: int) -> DataFrame:
    """Add the pulls in ``typed`` to the version table at ``path`` and return the whole table.

    ``pull`` numbers the additions from 0, each with pulls later than all before.
    An addition writes a folder of its own: versions that ended with it, and all that
    are current after it.  Earlier folders stay as they are, so an addition that was
    stopped is simply run again.
    """
    states = history.pulled_states(typed, extract_files)
    if pull:
        current = _versions(spark, path, pull - 1).where("valid_to is null")
        last = _versions(spark, path, pull - 1).agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        first = states.agg(F.min("pulled_at")).first()[0]
        if first is not None and last is not None and first <= last:
            raise ValueError(f"the table already has pulls up to {last}")
        versions = history.add_states(current, states)
    else:
        versions = history.ticket_versions(states)
    ended = F.col("valid_to").isNotNull().alias("ended")
    versions.select("*", ended).write.mode("overwrite").partitionBy("ended").parquet(f"{path}/addition={pull}")
    return _versions(spark, path, pull)


def _versions(spark: SparkSession, path: str, pull: int) -> DataFrame:
    """All versions after addition ``pull``: those that ended until then, and the current ones."""
    added = spark.read.option("basePath", path).parquet(*[f"{path}/addition={i}" for i in range(pull + 1)])
    return added.where(F.col("ended") | (F.col("addition") == pull)).drop("ended", "addition")


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every ticket with the time it was valid, from all successful pulls; written and read back."""
    typed = typing.type_records(tables.landed_requests(spark, data_dir))
    return store_versions(spark, run_dir(spark, "versions"), typed, tables.extract_files(spark, data_dir), 0)


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Full statements over views named after the tables.
STATE_CHANGES_SQL = f"WITH typed AS ({TYPED_RECORDS_SQL}) {history.STATE_CHANGES_FROM_TYPED_SQL}"
LATE_ARRIVALS_SQL = (
    f"WITH typed AS ({TYPED_RECORDS_SQL}), ok AS (SELECT * FROM typed WHERE unique_key IS NOT NULL AND file_id IN "
    f"(SELECT file_id FROM extract_files WHERE http_status = 200)) {history.LATE_ARRIVALS_FROM_TYPED_SQL}"
)

_TICKET_STRUCT_SQL = "struct_pack(" + ", ".join(f"{c} := t.{c}" for c in RAW_TICKET_COLUMNS) + ")"
RELOAD_DIFF_SQL = f"""
WITH r AS ({rounds.PULL_ROUNDS_SQL}),
pr AS (
  SELECT load_month, pulled_at, row_number() OVER (PARTITION BY load_month ORDER BY pulled_at) AS n,
         lag(pulled_at) OVER (PARTITION BY load_month ORDER BY pulled_at) AS previous_pulled_at
  FROM r WHERE passes),
f AS (SELECT e.file_id, pr.load_month, pr.n FROM extract_files e JOIN pr USING (load_month, pulled_at)
      WHERE e.http_status = 200),
v AS (
  SELECT f.load_month, f.n, t.unique_key, count(DISTINCT {_TICKET_STRUCT_SQL}) AS versions,
         min({_TICKET_STRUCT_SQL}) AS lo
  FROM ({TYPED_RECORDS_SQL}) t JOIN f USING (file_id)
  WHERE t.unique_key IS NOT NULL
  GROUP BY f.load_month, f.n, t.unique_key),
p AS (
  SELECT COALESCE(a.load_month, b.load_month) AS load_month, COALESCE(a.n, b.n + 1) AS n,
         CASE WHEN b.unique_key IS NULL THEN 'added'
              WHEN a.unique_key IS NULL THEN 'dropped'
              WHEN a.versions > 1 OR b.versions > 1 OR a.lo IS DISTINCT FROM b.lo THEN 'changed'
              ELSE 'unchanged' END AS state
  FROM v a FULL OUTER JOIN v b
    ON a.load_month = b.load_month AND a.n = b.n + 1 AND a.unique_key = b.unique_key)
SELECT pr.load_month, pr.pulled_at, pr.previous_pulled_at,
       count(*) FILTER (WHERE state = 'added') AS added,
       count(*) FILTER (WHERE state = 'dropped') AS dropped,
       count(*) FILTER (WHERE state = 'changed') AS changed,
       count(*) FILTER (WHERE state = 'unchanged') AS unchanged
FROM pr LEFT JOIN p ON p.load_month = pr.load_month AND p.n = pr.n
WHERE pr.n > 1
GROUP BY pr.load_month, pr.pulled_at, pr.previous_pulled_at
"""
