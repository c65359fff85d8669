"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import table_path
from linetally.sources.workspace import checkpoint_root, work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Queries that run within it hand about ``size`` bytes at a time to Python workers.

    Spark's own batches hold 10,000 rows, whatever the length of their texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read from there.

    Unlike a checkpoint, this also resets Spark's size estimates.  In loops of
    joins those would multiply from round to round.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` doesn't have yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def bounded_sample(df: DataFrame, rows: int, id_col: str) -> DataFrame:
    """Up to ``rows`` rows of ``df``, the same ones on every run.

    Rows are taken in the order of a hash of their id.  Most are left out by
    that hash before any sorting, so the work doesn't grow with the sample's source.
    """
    order = F.xxhash64(F.col(id_col))
    share = 2 * rows / max(df.count(), 1)
    likely = df.filter(F.pmod(order, F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))) if share < 1 else df
    return likely.orderBy(order, id_col).limit(rows)
