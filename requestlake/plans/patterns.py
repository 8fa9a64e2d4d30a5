"""Jobs that look for patterns in incidents: clusters in space and time, surges, and problems that come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from requestlake.operators import clusters, patterns
from requestlake.operators.rounds import DEFAULT_AS_OF
from requestlake.plans.transform import report_incidents
from requestlake.sources.lake import write_and_read
from requestlake.workspace import run_dir


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that can be clustered, on the grid; only what the grid is computed from is written."""
    return clusters.on_grid(write_and_read(spark, clusters.places(report_incidents(spark, data_dir)), run_dir(spark, "located")))


def incident_spatial_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located ticket with its cluster: incidents of one problem, chained within an hour and 50 metres."""
    return clusters.spatial_clusters(_located(spark, data_dir))


def incident_spatial_clusters_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, time span and bounds of every such cluster."""
    rows = _located(spark, data_dir)
    return clusters.cluster_summary(rows, clusters.ticket_clusters(rows))


def complaint_surge_days(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Each day's incidents per borough and problem against the four weeks before, to spot outages and emergencies."""
    return patterns.surge_days(report_incidents(spark, data_dir), threshold)


def recurrence_after_closure(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """How often a resolved incident comes back at the same address within ``days``, per agency and problem."""
    return patterns.recurrences(report_incidents(spark, data_dir), days, as_of)
