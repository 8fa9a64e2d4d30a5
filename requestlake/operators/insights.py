"""Predictive and descriptive summaries built from incidents: resolution model, volume forecast, text topics.

All three are grouped aggregates and joins against small model tables, so
they scale with the incident table and never collect a group anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.functions.metrics import report_month, resolution_hours
from requestlake.operators.sizing import bounded_broadcast

# Model levels from the most specific to all incidents.
MODEL_LEVELS = [
    ("agency_problem_borough", ["agency", "problem", "borough"]),
    ("agency_problem", ["agency", "problem"]),
    ("agency", ["agency"]),
    ("all", []),
]
# A group's mean counts as much as that of its parent level once it has this many closed incidents.
PARENT_WEIGHT = 5.0


def training_rows(incidents: DataFrame) -> DataFrame:
    """Closed incidents with a non-negative whole resolution time: the model's training set."""
    h = resolution_hours()
    return incidents.where((F.col("status") == "Closed") & h.isNotNull() & (h >= 0)).withColumn("hours", h)


def fit_resolution_model(train: DataFrame) -> DataFrame:
    """Mean resolution hours and number of incidents per level and group key.

    One row per (level, key): the model is bounded by the distinct attribute
    combinations, not by incidents.
    """
    parts = []
    for level, cols in MODEL_LEVELS:
        key = F.to_json(F.struct(*[F.col(c) for c in cols])) if cols else F.lit("{}")
        agg = train.groupBy(key.alias("key")).agg(
            F.avg("hours").alias("mean_hours"), F.count(F.lit(1)).alias("support")
        )
        parts.append(agg.withColumn("level", F.lit(level)))
    model = parts[0]
    for p in parts[1:]:
        model = model.unionByName(p)
    return model


def predict_resolution(rows: DataFrame, model: DataFrame, model_bound: int) -> DataFrame:
    """Predicted hours for each row: its groups' means, each drawn towards its parent level by lack of support.

    ``basis`` is the most specific level that knows the row's attributes.
    """
    m = bounded_broadcast(model, model_bound)
    out = rows
    for level, cols in MODEL_LEVELS:
        key = F.to_json(F.struct(*[F.col(c) for c in cols])) if cols else F.lit("{}")
        lm = m.where(F.col("level") == level).select(
            F.col("key").alias(f"_k_{level}"), F.col("mean_hours").alias(f"_h_{level}"), F.col("support").alias(f"_n_{level}")
        )
        out = out.withColumn(f"_key_{level}", key).join(lm, F.col(f"_key_{level}") == F.col(f"_k_{level}"), "left")
    predicted = F.col(f"_h_{MODEL_LEVELS[-1][0]}")
    for lv, _ in reversed(MODEL_LEVELS[:-1]):
        mean, n = F.col(f"_h_{lv}"), F.col(f"_n_{lv}")
        predicted = F.when(mean.isNull(), predicted).otherwise(
            (n * mean + PARENT_WEIGHT * predicted) / (n + PARENT_WEIGHT)
        )
    basis = F.coalesce(*[F.when(F.col(f"_h_{lv}").isNotNull(), F.lit(lv)) for lv, _ in MODEL_LEVELS])
    helper = [c for c in out.columns if c.startswith("_key_") or c.startswith("_k_") or c.startswith("_h_") or c.startswith("_n_")]
    return out.withColumn("predicted_hours", predicted).withColumn("basis", basis).drop(*helper)


def open_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with neither a closing time nor a closed status, in any spelling."""
    closed = F.coalesce(F.lower(F.trim("status")) == "closed", F.lit(False))
    return incidents.where(F.col("closed_date").isNull() & ~closed & F.col("ticket_id").isNotNull())


def open_incident_predictions(incidents: DataFrame) -> DataFrame:
    """Predicted resolution hours and expected closing time for every open incident."""
    model = fit_resolution_model(training_rows(incidents))
    open_rows = open_incidents(incidents).select(
        "ticket_id", "agency", "problem", "borough", "created_date", "status"
    )
    bound = model.count()
    pred = predict_resolution(open_rows, model, bound)
    expected = F.col("created_date") + F.make_dt_interval(hours=F.lit(0), mins=F.round(F.col("predicted_hours") * 60).cast("int"))
    return pred.withColumn("expected_close", expected)


def model_error(test: DataFrame, model: DataFrame, model_bound: int) -> DataFrame:
    """Mean absolute error of the model and of the global mean on held-out closed incidents."""
    pred = predict_resolution(test, model, model_bound)
    global_mean = model.where(F.col("level") == "all").first()["mean_hours"]
    return pred.agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("hours"))).alias("model_mae"),
        F.avg(F.abs(F.lit(global_mean) - F.col("hours"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("incidents"),
    )


def monthly_volume(incidents: DataFrame) -> DataFrame:
    """Incidents per creation month, borough and problem."""
    return (
        incidents.where(F.col("created_date").isNotNull())
        .groupBy(report_month().alias("month"), "borough", "problem")
        .agg(F.count("ticket_id").alias("incidents"))
    )


def forecast_volume(volume: DataFrame, last_month, horizon: int = 3) -> DataFrame:
    """Forecast incidents for the ``horizon`` months after ``last_month`` per borough and problem.

    Each forecast blends the mean of the last three months with the mean of
    the same calendar month over all years since the history began; where it is
    younger than a year the recent mean is used alone.  Months without incidents
    count as zero.  A NULL
    borough or problem is a series like any other.  Work is per series and
    bounded by the calendar.
    """
    last = F.lit(last_month).cast("date")
    known = volume.where(F.col("month") <= last)
    recent = F.sum(F.when(F.col("month") > F.add_months(last, -3), F.col("incidents"))) / 3.0
    series = known.groupBy("borough", "problem").agg(
        recent.alias("recent_mean"),
        F.collect_list(F.struct(F.month("month").alias("m"), "incidents")).alias("history"),  # one entry a month
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    begin = F.broadcast(known.agg(F.min("month").alias("begin")))
    targets = series.join(begin, F.col("begin") <= last).select("*", steps).withColumn("forecast_month", F.add_months(last, F.col("step")))
    years = F.floor(F.months_between("forecast_month", "begin") / 12)
    same = F.filter("history", lambda h: h["m"] == F.month("forecast_month"))
    total = F.aggregate(same, F.lit(0).cast("long"), lambda t, h: t + h["incidents"])
    joined = targets.withColumn("seasonal", F.when(years > 0, total / years))
    recent_mean = F.coalesce(F.col("recent_mean"), F.lit(0.0))
    forecast = F.when(F.col("seasonal").isNotNull(), (recent_mean + F.col("seasonal")) / 2.0).otherwise(recent_mean)
    return joined.select(
        "borough",
        "problem",
        "forecast_month",
        "step",
        forecast.alias("forecast_incidents"),
        F.when(F.col("seasonal").isNotNull(), "recent_and_seasonal").otherwise("recent").alias("method"),
    )


# Sentence boundary in resolution text: end punctuation followed by white space.
SENTENCE_BREAK = r"(?<=[.!?])\s+"


def normalised_sentence(c):
    """Lower case, inner white space as one space, without trailing punctuation or spaces."""
    text = F.lower(F.regexp_replace(c, r"[\s\u00A0]+", " "))
    return F.trim(F.regexp_replace(text, r"[\s.!?;:,]+\z", ""))


def resolution_topics(records: DataFrame) -> DataFrame:
    """Topics of resolution text per agency: every sentence of every description, normalised and counted.

    Descriptions are split into all their sentences (whole texts, no
    prefixes); each normalised sentence is a topic.  One row per (agency,
    topic) with the tickets using it and its share of the agency's described
    tickets.
    """
    described = records.where(F.col("resolution_description").isNotNull() & F.col("unique_key").isNotNull())
    sentences = described.select(
        "agency", "unique_key", F.explode(F.split("resolution_description", SENTENCE_BREAK)).alias("sentence")
    ).select("agency", "unique_key", normalised_sentence(F.col("sentence")).alias("topic"))
    per_topic = (
        sentences.where(F.col("topic") != "")
        .groupBy("agency", "topic")
        .agg(F.count_distinct("unique_key").alias("tickets"))
    )
    per_agency = described.groupBy(F.col("agency").alias("_agency")).agg(
        F.count_distinct("unique_key").alias("agency_tickets")
    )
    joined = per_topic.join(per_agency, F.col("agency").eqNullSafe(F.col("_agency")), "left").drop("_agency")
    return joined.withColumn("share", F.col("tickets") / F.col("agency_tickets")).drop("agency_tickets")
