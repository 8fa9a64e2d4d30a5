"""Jobs that learn from incidents: resolution-time predictions, volume forecasts, resolution text topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import insights
from requestlake.operators.rounds import DEFAULT_AS_OF
from requestlake.plans.transform import lake, report_incidents
from requestlake.sources.lake import write_and_read
from requestlake.workspace import run_dir


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted resolution hours for every open incident, learned from closed incidents."""
    incidents = write_and_read(spark, report_incidents(spark, data_dir), run_dir(spark, "incidents"))
    return insights.open_incident_predictions(incidents)


def complaint_volume_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Incident volume per borough and problem for the three months after the last complete month."""
    first_of_month = dt.date(as_of.year, as_of.month, 1)
    last_complete = (first_of_month - dt.timedelta(days=1)).replace(day=1)
    volume = insights.monthly_volume(report_incidents(spark, data_dir))
    return insights.forecast_volume(volume, last_complete)


def resolution_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of resolution descriptions per agency, from every sentence of every published record."""
    return insights.resolution_topics(lake(spark, data_dir))
