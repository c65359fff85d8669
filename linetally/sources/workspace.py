"""Shared working folders for jobs that write intermediate or final tables.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster must point at shared storage.  When a local session has none, a folder
under the session's warehouse directory is used and registered as the
checkpoint folder, so ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not yet created)."""
    return f"{checkpoint_root(spark)}/linetally/{name}-{uuid.uuid4().hex[:12]}"
