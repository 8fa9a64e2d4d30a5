"""Laws the reports and loads must keep, on the odd tables and on invented records."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from requestlake.functions import null_tokens_to_null, parse_long, parse_timestamp
from requestlake.operators import incidents, reports
from requestlake.plans import transform
from requestlake.schemas import INCIDENT_KEY


def test_report_totals_equal_incident_count(spark, odd):
    inc = transform.report_incidents(spark, odd)
    tickets = inc.where(F.col("ticket_id").isNotNull()).count()
    monthly = reports.report_monthly(inc).agg(F.sum("total_requests")).first()[0]
    annual = reports.report_annual(inc).agg(F.sum("total_requests")).first()[0]
    assert monthly == annual == tickets


def test_incident_keys_are_unique(spark, odd):
    inc = transform.incidents(spark, odd)
    keyed = inc.select(F.to_json(F.struct(*INCIDENT_KEY)).alias("k"))
    assert keyed.count() == keyed.distinct().count()


def test_repartitioning_changes_nothing(spark, odd):
    enriched = transform.enriched(spark, odd)
    a = incidents.incidents_from_enriched(enriched)
    b = incidents.incidents_from_enriched(enriched.repartition(7, "ticket_id"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_narrow_and_full_dedup_agree(spark, odd):
    enriched = transform.enriched(spark, odd)
    full = incidents.incidents_from_enriched(enriched).select(*incidents.REPORT_COLUMNS, "multiple_tickets_count")
    narrow = incidents.incidents_from_enriched(enriched, incidents.REPORT_COLUMNS)
    assert full.exceptAll(narrow).isEmpty() and narrow.exceptAll(full).isEmpty()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=12), st.integers(-10**20, 10**20).map(str)), max_size=30))
def test_parsers_never_drop_rows_and_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        null_tokens_to_null("v").alias("c"),
        null_tokens_to_null(null_tokens_to_null("v")).alias("cc"),
        parse_long("v").alias("n"),
        parse_timestamp("v").alias("t"),
    ).collect()
    assert len(out) == len(values)
    for v, r in zip(values, out):
        assert r.c == r.cc
        if r.n is not None:
            assert int(v) == r.n and -(2**63) <= r.n < 2**63
        assert r.t is None or isinstance(r.t, dt.datetime)
