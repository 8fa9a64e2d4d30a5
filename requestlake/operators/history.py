"""Ticket history across pulls: latest version, state changes, late arrivals, reload differences.

Every operator here groups by ticket (or month and ticket) with aggregates
that Spark combines map-side, so a ticket pulled many times, or a month with
many reloads, never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.operators.sizing import bounded_broadcast
from requestlake.schemas import RAW_TICKET_COLUMNS

STATE_COLUMNS = [c for c in RAW_TICKET_COLUMNS if c != "unique_key"]


def successful_records(typed: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Typed records whose file is a successful (HTTP 200) pull."""
    ok = extract_files.where(F.col("http_status") == 200).select("file_id")
    return typed.join(bounded_broadcast(ok, extract_files.count()), "file_id", "left_semi")


def latest_versions(records: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per non-NULL ``key``: the version with the latest pulled_at, then the largest file_id.

    A later version replaces every column, NULLs included.  The result does not
    depend on the order or batching of the input, and repeated input changes
    nothing.  Exact repeats collapse; if one file holds differing versions of a
    key, the largest row by value wins, so the choice is still deterministic.
    """
    cols = records.columns
    best = F.max(
        F.struct(F.col("pulled_at").alias("_p"), F.col("file_id").alias("_f"), F.struct(*cols).alias("row"))
    )
    agg = records.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_best"))
    return agg.select(*[F.col(f"_best.row.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "unique_key") -> DataFrame:
    """The keyed table after merging ``incoming`` into ``current`` by the latest-version rule."""
    return latest_versions(current.unionByName(incoming.select(*current.columns)), key)


def state_changes(records: DataFrame) -> DataFrame:
    """For tickets seen at two or more distinct pull times: first and last status and closing.

    First and last versions are ordered by pulled_at then file_id.
    ``closed_later`` is true when the first version has no closed_date and the
    last one has.
    """
    def version():
        return F.struct(
            F.col("pulled_at").alias("p"),
            F.col("file_id").alias("f"),
            F.col("status").alias("status"),
            F.col("closed_date").alias("closed"),
        )

    agg = (
        records.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.min(version()).alias("first"), F.max(version()).alias("last"))
        .where(F.col("first.p") < F.col("last.p"))
    )
    return agg.select(
        "unique_key",
        F.col("first.p").alias("first_pulled_at"),
        F.col("last.p").alias("last_pulled_at"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        (F.col("first.closed").isNull() & F.col("last.closed").isNotNull()).alias("closed_later"),
    )


def late_arrivals(records: DataFrame, month_bound: int) -> DataFrame:
    """(load_month, unique_key) first seen in a pull later than the month's first pull.

    ``created_date`` comes from the earliest version (latest file_id among
    several); ``lag_hours`` is whole hours from creation to first sighting.
    """
    keyed = records.where(F.col("unique_key").isNotNull())
    first_pull = keyed.groupBy("load_month").agg(F.min("pulled_at").alias("month_first_pull_at"))
    earliest = keyed.groupBy("load_month", "unique_key").agg(
        F.min(
            F.struct(
                F.col("pulled_at").alias("p"), (-F.col("file_id")).alias("neg_f"), F.col("created_date").alias("c")
            )
        ).alias("e")
    )
    joined = earliest.join(bounded_broadcast(first_pull, month_bound), "load_month", "inner")
    late = joined.where(F.col("e.p") > F.col("month_first_pull_at"))
    return late.select(
        "load_month",
        "unique_key",
        F.col("e.p").alias("first_seen_at"),
        "month_first_pull_at",
        F.col("e.c").alias("created_date"),
        F.expr("(e.p - e.c) div interval '1' hour").cast("long").alias("lag_hours"),
    )


def state_hash() -> Column:
    """A 64-bit number for the 44 ticket columns; which of them are NULL counts, NaN equals NaN."""
    columns = [F.col(c) for c in RAW_TICKET_COLUMNS]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def reload_differences(round_records: DataFrame, rounds: DataFrame, round_bound: int) -> DataFrame:
    """Per month and passing round after the first: keys added, dropped, changed and unchanged.

    ``round_records`` are typed records of passing rounds tagged with
    ``round_month`` and ``round_at`` (the round they were pulled in); ``rounds`` lists the
    passing rounds (load_month, pulled_at).  Each round is compared with the
    month's previous passing round.  A key changed when its 44 ticket columns
    differ (NULL equals NULL) or when either round holds differing versions.

    One pass: a key's states are hashed, gathered over its month's few rounds and
    compared there, so neither the records nor the joined versions move again.
    """
    seq = Window.partitionBy("load_month").orderBy("pulled_at")
    numbered = rounds.select("load_month", "pulled_at").withColumn("round_no", F.row_number().over(seq))
    numbered = numbered.withColumn("previous_pulled_at", F.lag("pulled_at").over(seq))
    last = F.max("round_no").over(Window.partitionBy("load_month"))
    numbered = bounded_broadcast(numbered.withColumn("last_round", last), round_bound)
    places = numbered.select(F.col("load_month").alias("round_month"), F.col("pulled_at").alias("round_at"), "round_no", "last_round")

    hashed = round_records.where(F.col("unique_key").isNotNull()).select("round_month", "round_at", "unique_key", state_hash().alias("state"))
    versions = hashed.join(places, ["round_month", "round_at"]).groupBy("round_month", "last_round", "unique_key", "round_no").agg(
        F.min("state").alias("state"), (F.min("state") != F.max("state")).alias("mixed")
    )
    by_key = versions.groupBy("round_month", "last_round", "unique_key").agg(
        F.map_from_entries(F.collect_list(F.struct("round_no", F.struct("state", "mixed")))).alias("seen")
    )
    each = by_key.where("last_round > 1").select("*", F.explode(F.sequence(F.lit(2), F.col("last_round"))).alias("n"))
    new, old = F.try_element_at("seen", F.col("n")), F.try_element_at("seen", F.col("n") - 1)
    outcome = (
        F.when(old.isNull() & new.isNull(), None)
        .when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(new["mixed"] | old["mixed"] | (new["state"] != old["state"]), "changed")
        .otherwise("unchanged")
    )
    outcomes = ["added", "dropped", "changed", "unchanged"]
    counts = each.select(F.col("round_month").alias("load_month"), F.col("n").alias("round_no"), outcome.alias("outcome"))
    counts = counts.groupBy("load_month", "round_no").agg(*[F.count_if(F.col("outcome") == s).alias(s) for s in outcomes])
    out = numbered.where(F.col("round_no") > 1).join(counts, ["load_month", "round_no"], "left")
    return out.select(
        "load_month",
        "pulled_at",
        "previous_pulled_at",
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in outcomes],
    )


def pulled_states(typed: DataFrame, extract_files: DataFrame) -> DataFrame:
    """(unique_key, pulled_at, state): how every ticket stood at each successful pull that has it.

    ``state`` holds the other ticket columns.  Where a pull has several rows of a
    ticket, the largest file_id wins, then the row that sorts first by its ticket
    columns, NULL last.
    """
    pulls = extract_files.where(F.col("http_status") == 200).select("file_id", F.col("pulled_at").alias("pulled"))
    rows = typed.where(F.col("unique_key").isNotNull()).join(bounded_broadcast(pulls, extract_files.count()), "file_id")
    order = F.struct((-F.col("file_id")).alias("f"), *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in STATE_COLUMNS])
    first = rows.groupBy("unique_key", F.col("pulled").alias("pulled_at")).agg(F.min(order).alias("row"))
    return first.select("unique_key", "pulled_at", F.struct(*[F.col(f"row.{c}.v").alias(c) for c in STATE_COLUMNS]).alias("state"))


def ticket_versions(states: DataFrame) -> DataFrame:
    """Runs of equal states as versions: unique_key, version (from 1), valid_from, valid_to and the state's columns.

    A state that comes back later is a new version; ``valid_to`` is NULL for the
    last one.  What one task sorts of a ticket is at most one row a pull.
    """
    in_time = Window.partitionBy("unique_key").orderBy("pulled_at")
    before = F.lag(F.struct("state")).over(in_time)  # a struct around it, so that only a first state has none
    starts = states.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state")))
    return starts.select(
        "unique_key",
        F.row_number().over(in_time).alias("version"),
        F.col("pulled_at").alias("valid_from"),
        F.lead("pulled_at").over(in_time).alias("valid_to"),
        "state.*",
    )


def add_states(current: DataFrame, states: DataFrame) -> DataFrame:
    """Versions that follow from the ``current`` ones (those without an end) and from ``states`` of later pulls.

    Together with the versions that had ended before, they are the same as all
    pulls at once would give.
    """
    known = current.select("unique_key", F.col("valid_from").alias("pulled_at"), F.struct(*STATE_COLUMNS).alias("state"))
    numbers = current.select("unique_key", (F.col("version") - 1).alias("earlier"))
    added = ticket_versions(known.unionByName(states)).join(numbers, "unique_key", "left")
    return added.withColumn("version", F.col("version") + F.coalesce("earlier", F.lit(0))).drop("earlier")


def month_window_filter(typed: DataFrame) -> DataFrame:
    """Typed records whose creation time falls inside their requested month (start inclusive, end exclusive)."""
    from requestlake.functions.metrics import month_start_from_key

    start = month_start_from_key("load_month")
    return typed.where(
        (F.col("created_date") >= start.cast("timestamp_ntz"))
        & (F.col("created_date") < F.add_months(start, 1).cast("timestamp_ntz"))
    )


# ------------------------------------------------------------------ the same rules as DuckDB SQL
# Statements over a ``typed`` relation of typed records; versions tied on pull time and file are
# ordered by value with NULL smallest, as the grouped minimum and maximum above order them.

STATE_CHANGES_FROM_TYPED_SQL = """
SELECT unique_key, first_pulled_at, last_pulled_at, first_status, last_status, closed_later FROM (
  SELECT f.unique_key, f.pulled_at AS first_pulled_at, l.pulled_at AS last_pulled_at,
         f.status AS first_status, l.status AS last_status,
         f.closed_date IS NULL AND l.closed_date IS NOT NULL AS closed_later
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY pulled_at, file_id,
                                      status ASC NULLS FIRST, closed_date ASC NULLS FIRST) AS rn
        FROM typed WHERE unique_key IS NOT NULL) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY pulled_at DESC, file_id DESC,
                                      status DESC NULLS LAST, closed_date DESC NULLS LAST) AS rn
        FROM typed WHERE unique_key IS NOT NULL) l
    ON f.unique_key = l.unique_key AND f.rn = 1 AND l.rn = 1
  WHERE f.pulled_at < l.pulled_at)
"""

LATE_ARRIVALS_FROM_TYPED_SQL = """
SELECT e.load_month, e.unique_key, e.pulled_at AS first_seen_at, fp.month_first_pull_at, e.created_date,
       date_sub('hour', e.created_date, e.pulled_at) AS lag_hours
FROM (
  SELECT *, row_number() OVER (PARTITION BY load_month, unique_key
                               ORDER BY pulled_at, file_id DESC, created_date ASC NULLS FIRST) AS rn
  FROM ok) e
JOIN (SELECT load_month, min(pulled_at) AS month_first_pull_at FROM ok GROUP BY load_month) fp USING (load_month)
WHERE e.rn = 1 AND e.pulled_at > fp.month_first_pull_at
"""
