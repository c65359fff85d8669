"""Landing tables: one row per text line, as a line reader delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Every landing table carries the source file, the byte offset of the line and
# the line itself (null where the bytes were not valid text).
LINE_SCHEMA = "file string, offset bigint, value string"
# The access log also records when the collector stored the line.
ACCESS_SCHEMA = "file string, offset bigint, value string, landed_at timestamp"


def table_path(root: str, name: str) -> str:
    """Path of the parquet landing table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landing table; columns are pruned later by the optimizer."""
    return spark.read.parquet(table_path(root, name))


SCAN_PARTITIONS = "spark.linetally.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt to as many partitions as the setting ``spark.linetally.scanPartitions`` says.

    It is unset by default, and the scan stays as it is.  Setting it pays only
    for tables of a few large row groups, which few tasks could read otherwise.
    """
    partitions = int(df.sparkSession.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df
