"""Spark jobs against DuckDB statements of the same rules, on the small and the odd tables."""

import tempfile

import pytest

from compare import assert_same, duck
from requestlake.plans import  transform


@pytest.fixture(scope="module")
def enriched(spark, data_root):
    """Enriched tickets of each folder as Parquet, for the statements that start from them."""
    paths = {}

    def path(folder):
        if folder not in paths:
            paths[folder] = tempfile.mkdtemp(prefix="enriched-") + "/rows"
            transform.join_housing_lookup(spark, f"{data_root}/{folder}").write.parquet(paths[folder])
        return paths[folder]

    return path


def connect(data_dir, sql, enriched):
    con = duck(data_dir)
    if "enriched" in sql:
        con.execute(f"CREATE VIEW enriched AS SELECT * FROM read_parquet('{enriched(data_dir.split('/')[-1])}/*.parquet')")
    return con


def test_matches_duckdb_in_new_york_session(new_york, sf001, enriched):
    sql = transform.REPORT_MONTHLY_SQL
    assert_same(transform.report_monthly(new_york, sf001), connect(sf001, sql, enriched), sql) > 0
