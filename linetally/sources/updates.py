"""Append-only update logs for streaming outputs.

Every micro-batch writes only the rows it changed into its own folder
``batch=<id>``; writing a batch again (a replay after a failure) overwrites
that folder, so each batch counts once.  Readers fold the log with the
log's ``fold`` (latest row per key, sums per key, extremes, ...).  A
micro-batch therefore costs as much as its own updates, not as much as the
whole result.

Compaction folds everything up to a batch into a snapshot (kept in a
:class:`~linetally.sources.store.SnapshotStore` beside the log).  Readers
then read the newest snapshot plus only the later batch folders, which the
``batch`` partition filter prunes, so reading stays bounded as the log
grows.  Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.store import SnapshotStore, is_missing

_BATCH = re.compile(r"/batch=(\d+)/")


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold keeping, per key, the row of the highest batch (running results)."""

    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        last = F.max_by(F.struct(*values), F.col("batch"))
        return rows.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return fold


def sums_per_key(keys: Sequence[str], sums: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Fold adding up, per key, the partial results of every batch."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])

    return fold


class UpdateLog:
    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.snapshots = SnapshotStore(spark, self.path + "-compacted")

    def _columns(self) -> list[str]:
        return [f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self._columns()).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch has written."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def next_batch(self) -> int:
        """One more than the highest batch written so far."""
        try:
            files = self.spark.read.parquet(self.path).inputFiles()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return 0
        return max((int(m.group(1)) + 1 for f in files if (m := _BATCH.search(f))), default=0)

    def _batches(self) -> DataFrame:
        try:
            return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], f"{self.schema}, batch bigint")

    def read(self) -> DataFrame:
        """Logged rows with their ``batch``: the newest snapshot (stamped with
        the batch it covers) followed by the batches after it."""
        v = self.snapshots.latest()
        if v is None:
            return self._batches()
        upto = int(self.snapshots.meta(v))
        snap = self.snapshots.read("rows", self.schema).withColumn("batch", F.lit(upto).cast("bigint"))
        return snap.unionByName(self._batches().filter(F.col("batch") > upto))

    def current(self) -> DataFrame:
        """The folded result."""
        return self.fold(self.read())

    def compact(self, upto: int) -> None:
        """Fold every row up to batch ``upto`` into a new snapshot, unless one covers them already."""
        v = self.snapshots.latest()
        if v is not None and upto <= int(self.snapshots.meta(v)):
            return
        rows = self.read().filter(F.col("batch") <= upto)
        self.snapshots.commit({"rows": self.fold(rows).select(*self._columns())}, meta=str(upto))

    def latest(self, keys: Sequence[str]) -> DataFrame:
        return latest_per_key(keys)(self.read())

    def totals(self, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
        return sums_per_key(keys, sums)(self.read())
