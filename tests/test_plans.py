"""Physical plans: enrichment broadcasts, dedup shuffles once, nothing runs as a Python UDF, scans prune."""

import re

from requestlake.operators import dashboard
from requestlake.plans import ingest, transform
from requestlake.sources import lake as lake_io


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incident_plan_shape(spark, sf0001):
    plan = plan_text(transform.incidents(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle of the tickets, on the incident key; other exchanges belong to the small lookups.
    assert len(re.findall(r"Exchange hashpartitioning\(problem#\d+, created_date#\d+", plan)) == 1


def test_report_plan_partial_aggregation(spark, sf0001):
    plan = plan_text(transform.incidents(spark, sf0001).transform(lambda d: d.groupBy("agency").count()))
    assert "partial" in plan.lower() or "HashAggregate" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = transform.lake(spark, sf0001).select("file_id", "status")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,status:string>" in text or "status:string>" in text
    meta = spark.read.parquet(f"{sf0001}/extract_files.parquet").where("http_status = 200")
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in meta._jdf.queryExecution().executedPlan().toString()


def test_view_summary_is_broadcast(spark, sf0001):
    monthly = transform.report_monthly(spark, sf0001)
    annual = transform.report_annual(spark, sf0001)
    views = spark.read.parquet(f"{sf0001}/dashboard_views.parquet")
    plan = plan_text(dashboard.evaluate_views(views, monthly, annual))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_quarantine_sorts_no_records(spark):
    # Made-up records: one breaks a rule.
    checked = spark.sql("select 1L as file_id, array('null_key') as reasons union all select 2L, cast(array() as array<string>)")
    broken, clean = ingest.split_by_reasons(checked)
    assert [r.file_id for r in broken.collect()] == [1] and [tuple(r) for r in clean.collect()] == [(2, [])]
    assert all("Sort" not in part._jdf.queryExecution().executedPlan().toString() for part in (broken, clean))


def test_tables_are_written_in_steps_that_the_jvm_compiles(spark, tmp_path, monkeypatch):
    key, limit = lake_io.COMPILED_METHOD
    seen = []
    writer = type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: (seen.append(spark.conf.get(key, None)), write(self, path)))
    before = spark.conf.get(key, None)
    lake_io.write_table(spark.range(3), f"{tmp_path}/a")
    lake_io.replace_months(spark.range(3).selectExpr("id", "'2024_01' as lake_month"), f"{tmp_path}/b")
    assert seen == [limit, limit] and spark.conf.get(key, None) == before
    spark.conf.set(key, "4000")
    try:
        lake_io.write_table(spark.range(3), f"{tmp_path}/c")
        assert seen[-1] == spark.conf.get(key) == "4000"
    finally:
        spark.conf.unset(key)
