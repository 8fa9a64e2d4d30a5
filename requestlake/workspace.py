"""Where jobs write their tables: a run folder under the cluster's shared checkpoint folder.

Every job that materialises a table writes it below ``spark.checkpoint.dir``
(the shared folder the cluster names), in a folder of its own per run, and
reads it back.  Reading back cuts the lineage, so a lost executor costs one
stage, not a recomputation from the landed files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When it is unset and Spark runs in local mode, a fresh local folder is set
    as the checkpoint folder (local runs and tests); on a cluster an unset
    folder is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="requestlake-")
    spark.conf.set(_CONF_KEY, local)
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name``."""
    return f"{shared_dir(spark)}/requestlake/{name}-{uuid.uuid4().hex[:12]}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, for tasks that write files themselves, and the path within."""
    return fs.FileSystem.from_uri(path.replace("file:///", "/", 1).replace("file:/", "/", 1))
