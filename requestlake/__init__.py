"""Service-request analytics on Spark.

Loads monthly ticket extracts into a month-partitioned Parquet lake behind a
row-count gate, stages and types the tickets, enriches them from two lookup
files, collapses duplicate reports into incidents, and computes monthly and
annual volume, closure-rate and resolution-time reports with dashboard
queries on top.
"""

__version__ = "0.1.0"
