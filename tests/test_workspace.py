"""Run folders live under the session's shared checkpoint folder and are fresh per run."""

from requestlake.workspace import run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "report"), run_dir(spark, "report")
    assert a != b
    assert a.startswith(f"{root}/requestlake/report-") and b.startswith(f"{root}/requestlake/report-")
