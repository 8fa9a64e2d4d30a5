"""Pulls, loads and refreshes one after another on small invented tables."""

import datetime as dt
import io
import os
import sys
import tempfile
import urllib.error
import urllib.parse

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from requestlake.functions import parsing
from requestlake.operators import incidents as inc
from requestlake.plans import  transform
from requestlake.schemas import LANDED_SCHEMA
from requestlake.sources.keyed_table import KeyedTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks use the endpoint defined here


def add_lookups(spark, data_root, folder):
    for name in ("agency_details", "housing_details"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    tables = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("agency_details", "housing_details")]
    return tables


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("7\r\n",)], "a string")
    assert [r[0] for r in df.select(parsing.parse_long("a")).collect()] == [7, None, None]
    when = "2024-01-02T03:04:05"
    df = spark.createDataFrame([(when,), (when + "\n",), (when + "\r\n",)], "a string")
    assert [r[0] is None for r in df.select(parsing.parse_timestamp("a")).collect()] == [False, True, True]


def test_a_lower_batch_after_compaction_is_kept(spark):
    def full(key):
        record = {"file_id": 1, "load_month": "2024_01", "pulled_at": dt.datetime(2024, 1, 1), "unique_key": key}
        return spark.createDataFrame([tuple(record.get(n) for n in LANDED_SCHEMA.fieldNames())], LANDED_SCHEMA)

    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), LANDED_SCHEMA)
    table.merge(full("1"), 5)
    table.compact(5)
    table.merge(full("2"), 3)
    assert {r.unique_key for r in table.read().collect()} == {"1", "2"}
    table.compact(5)
    assert {r.unique_key for r in table.read().collect()} == {"1", "2"}


class TicketEndpoint:
    """Invented tickets by month; notes what it is asked for, and refuses what is ``broken``."""

    tickets = {"2024-01": 9, "2024-02": 2, "2024-03": 3}

    def __init__(self, log, broken=()):
        self.log, self.broken = log, set(broken)

    def __call__(self, url, timeout):
        query = {k: v[0] for k, v in urllib.parse.parse_qs(urllib.parse.urlparse(url).query).items()}
        month, start, n = query["$where"].split("'")[1][:7], int(query["$offset"]), int(query["$limit"])
        with open(self.log, "a") as fh:
            fh.write(f"{month} {start}\n")
        if (month, start) in self.broken:
            raise urllib.error.HTTPError(url, 404, "gone", {}, None)
        numbers = range(self.tickets.get(month, 0))[start : start + n]
        body = ("agency,extra,unique_key,created_date,status\n" + "".join(f"NYPD,,{month}{i},{month}-0{i + 1}T10:00:00.000,Closed\n" for i in numbers)).encode()
        answer = io.BytesIO(body)
        answer.headers = {"Content-Length": str(len(body))}
        return answer


def test_latest_report_of_an_incident_stays(spark, sf0001):
    rows = transform.enriched(spark, sf0001)
    kept = inc.keep_latest(rows)
    key = list(inc.INCIDENT_KEY)
    latest = rows.groupBy(*key).agg(F.max("closed_date").alias("latest"))
    assert kept.count() == latest.count()
    match = [F.col(f"k.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key]
    joined = kept.alias("k").join(latest.alias("l"), match)
    assert joined.where(~F.col("k.closed_date").eqNullSafe(F.col("l.latest"))).count() == 0
