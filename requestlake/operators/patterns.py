"""Patterns of incidents over time: days of unusual volume, and problems that come back after they were resolved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.metrics import ntz_literal, wall_micros
from requestlake.operators.profiles import normalised_address

BASELINE_DAYS = 28
DAY_SECONDS = 86_400


def surge_days(incidents: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Incidents per day, borough and problem against the mean of the 28 days before; days without any count as zero.

    ``score`` is the difference in units of the baseline's usual spread; a day
    with ``threshold`` or more is a surge.  The first 28 days have no full baseline
    and are left out.
    """
    rows = incidents.where(F.col("ticket_id").isNotNull() & F.col("created_date").isNotNull())
    daily = rows.groupBy(F.col("created_date").cast("date").alias("day"), "borough", "problem").agg(F.count("*").alias("incidents"))
    before = Window.partitionBy("borough", "problem").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    baseline = F.coalesce(F.sum("incidents").over(before), F.lit(0)) / BASELINE_DAYS
    first = rows.agg(F.min("created_date").cast("date").alias("first_day"))
    scored = daily.withColumn("baseline", baseline).join(F.broadcast(first), F.col("day") >= F.date_add("first_day", BASELINE_DAYS))
    score = (F.col("incidents") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)
    return scored.select("day", "borough", "problem", "incidents", "baseline", score.alias("score"), (score >= threshold).alias("surge"))


def recurrences(incidents: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    """Per agency and problem: resolved incidents, and those followed by another at the same place within ``days``.

    Only the next creation after a closing matters, so no pairs are formed.  A
    place's history is cut into spans of ``days``; creations are entered in their own
    span and the one before, so that a closing finds all it needs in its own.
    Creations and closings of the same second are counted, not listed, which bounds
    what one span of one place can hold.
    """
    span = days * DAY_SECONDS * 1_000_000
    rows = incidents.where(F.col("problem").isNotNull() & F.col("incident_address").isNotNull()).select(
        "agency", "problem", "borough", normalised_address().alias("address"), "closed_date",
        wall_micros("created_date").alias("created"), wall_micros("closed_date").alias("closed"),
    ).where(F.col("address") != "")
    place = ["problem", "borough", "address"]
    nothing = F.lit(None).cast("long")

    created = rows.where("created is not null").groupBy(*place, "created").agg(F.count("*").alias("n"))
    own = F.floor(F.col("created") / span)
    created = created.withColumn("span", F.explode(F.array(own, own - 1))).select(
        *place, "span", F.col("created").alias("at"), F.lit(1).alias("kind"), "n", F.lit(None).cast("string").alias("agency"), nothing.alias("itself")
    )
    # A row that closes before it was created must not be taken for its own recurrence.
    itself = F.when(F.col("created") > F.col("closed"), F.col("created")).alias("itself")
    resolved = rows.where(F.col("closed_date") <= ntz_literal(as_of - dt.timedelta(days=days)))
    resolved = resolved.groupBy(*place, "agency", "closed", itself).agg(F.count("*").alias("n")).select(
        *place, F.floor(F.col("closed") / span).alias("span"), F.col("closed").alias("at"), F.lit(0).alias("kind"), "n", "agency", "itself"
    )
    # From late to early; of equal times the closing comes first and does not see the creation.
    later = Window.partitionBy(*place, "span").orderBy(F.desc("at"), "kind")
    seen = later.rowsBetween(Window.unboundedPreceding, -1)
    events = created.unionByName(resolved).withColumn("creation", F.when(F.col("kind") == 1, F.struct("at", "n")))
    events = events.withColumn("next", F.last("creation", ignorenulls=True).over(seen))
    # What follows a creation, for closings whose next creation is their own row.
    events = events.withColumn("following", F.when(F.col("kind") == 1, F.struct(F.col("next.at").alias("at"))))
    events = events.withColumn("after_next", F.last("following", ignorenulls=True).over(seen)["at"])
    limit = F.col("at") + span
    another = F.when(
        F.col("next.at") == F.col("itself"), ((F.col("next.n") > 1) & (F.col("next.at") <= limit)) | (F.col("after_next") <= limit)
    ).otherwise(F.col("next.at") <= limit)
    found = events.where("kind = 0").withColumn("back", F.coalesce(another, F.lit(False)))
    out = found.groupBy("agency", "problem").agg(
        F.sum("n").alias("resolved"), F.sum(F.when(F.col("back"), F.col("n")).otherwise(0)).alias("recurred")
    )
    return out.withColumn("recurred_pct", F.col("recurred") / F.col("resolved") * 100)
