"""Resolution model by held-out accuracy, forecasts on invented series, topics and trend by brute force."""

import datetime as dt

from pyspark.sql import functions as F

from requestlake.operators import insights, profiles
from requestlake.plans import transform


def test_model_beats_the_global_mean_on_held_out_incidents(spark, sf001):
    inc = transform.report_incidents(spark, sf001)
    rows = insights.training_rows(inc)
    held_out = F.pmod(F.xxhash64("ticket_id"), F.lit(5)) == 0
    model = insights.fit_resolution_model(rows.where(~held_out))
    err = insights.model_error(rows.where(held_out), model, model.count()).first()
    assert err.incidents > 100
    assert err.model_mae < err.baseline_mae


def test_every_open_incident_gets_a_prediction(spark, sf001):
    inc = transform.report_incidents(spark, sf001)
    pred = insights.open_incident_predictions(inc)
    assert pred.count() == insights.open_incidents(inc).count()
    assert pred.where(F.lower(F.trim("status")) == "closed").count() == 0
    assert pred.where(F.col("predicted_hours").isNull()).count() == 0


def test_forecast_on_invented_series(spark):
    # Invented history: a flat series and a seasonal one.
    rows = []
    for m in range(1, 25):
        month = dt.date(2022 + (m - 1) // 12, (m - 1) % 12 + 1, 1)
        rows.append((month, "B", "flat", 10))
        rows.append((month, "B", "seasonal", 100 if month.month == 1 else 10))
    vol = spark.createDataFrame(rows, "month date, borough string, problem string, incidents long")
    got = {(r.problem, r.step): r.forecast_incidents for r in insights.forecast_volume(vol, dt.date(2023, 12, 1)).collect()}
    assert got[("flat", 1)] == 10.0 and got[("flat", 3)] == 10.0
    assert got[("seasonal", 1)] == (10.0 + 100.0) / 2


def test_forecast_keeps_series_without_a_borough(spark):
    rows = [(dt.date(2023, m, 1), None, None, 10) for m in range(1, 13)]  # an invented steady series
    vol = spark.createDataFrame(rows, "month date, borough string, problem string, incidents long")
    assert {r.forecast_incidents for r in insights.forecast_volume(vol, dt.date(2023, 12, 1)).collect()} == {10.0}


def test_years_without_incidents_count_as_zero(spark):
    # An invented problem seen in one January of five, beside one that shows how long the history is.
    rows = [(dt.date(2021, 1, 1), "B", "rare", 100)] + [(dt.date(y, m, 1), "B", "steady", 10) for y in range(2019, 2024) for m in range(1, 13)]
    vol = spark.createDataFrame(rows, "month date, borough string, problem string, incidents long")
    got = {(r.problem, r.step): r.forecast_incidents for r in insights.forecast_volume(vol, dt.date(2023, 12, 1)).collect()}
    assert got[("rare", 1)] == 10.0 and got[("rare", 2)] == 0.0 and got[("steady", 1)] == 10.0


def test_topics_count_every_sentence(spark):
    # Invented resolution texts.
    df = spark.createDataFrame(
        [
            ("1", "NYPD", "Officers responded. Nothing found."),
            ("2", "NYPD", "Officers  responded.\nA notice was left!"),
            ("3", "DOT", None),
        ],
        "unique_key string, agency string, resolution_description string",
    )
    got = {(r.agency, r.topic): (r.tickets, r.share) for r in insights.resolution_topics(df).collect()}
    assert got == {
        ("NYPD", "officers responded"): (2, 1.0),
        ("NYPD", "nothing found"): (1, 0.5),
        ("NYPD", "a notice was left"): (1, 0.5),
    }


def test_trend_medians(spark, sf001):
    inc = transform.report_incidents(spark, sf001)
    got = {(r.agency, r.report_month): (r.p50_hours, r.incidents) for r in profiles.resolution_trend(inc).collect()}
    pdf = inc.select("agency", "created_date", profiles.resolution_hours().alias("h")).toPandas()
    pdf = pdf[pdf.h.notna() & pdf.created_date.notna()]
    pdf["m"] = pdf.created_date.map(lambda t: dt.date(t.year, t.month, 1))
    for (a, m), g in pdf.groupby(["agency", "m"]):
        vals = sorted(int(x) for x in g.h)
        p50 = next(v for i, v in enumerate(vals) if (i + 1) * 2 >= len(vals))
        assert got[(a, m)] == (p50, len(vals))
