"""Snapshot store for incrementally maintained tables.

A store is a folder of numbered versions.  Each commit writes a complete new
snapshot of one or more named parts (``v=<n>/<part>``) and only then a commit
marker (``_commits/v=<n>``), so a failed commit is never read.  Readers take
the highest committed version.  Snapshots are written by Spark jobs in
parallel; the Spark driver only lists marker files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

_VERSION = re.compile(r"/_commits/v=(\d+)(?:/|$)")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet; other errors must not pass for an empty table."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> int | None:
        """Highest committed version, or None for an empty store."""
        try:
            files = self.spark.read.text(f"{self.path}/_commits").inputFiles()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        versions = [int(m.group(1)) for f in files if (m := _VERSION.search(f))]
        return max(versions) if versions else None

    def meta(self, version: int) -> str:
        """The text recorded with a committed version."""
        row = self.spark.read.text(f"{self.path}/_commits/v={version}").first()
        return row.value if row else ""

    def read(self, part: str, schema: str) -> DataFrame:
        """Latest snapshot of ``part``; an empty frame with ``schema`` if none."""
        v = self.latest()
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={v}/{part}")

    def commit(self, parts: dict[str, DataFrame], meta: str = "") -> int:
        """Write every part as version latest+1, then mark the version committed."""
        v = (self.latest() or 0) + 1
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self.path}/v={v}/{name}")
        marker = self.spark.createDataFrame([(meta,)], "value string").coalesce(1)
        marker.write.mode("overwrite").text(f"{self.path}/_commits/v={v}")
        return v
