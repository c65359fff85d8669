"""Small landing tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def landing_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    """Rows (file, offset, value) with byte offsets as a line reader gives them."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len((line or "").encode("utf-8")) + 1
    return rows


def land(spark: SparkSession, folder: str, table: str, files: dict[str, list[str | None]], landed=None) -> None:
    rows = landing_rows(files)
    if table == "access_log":
        base = landed or dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
        rows = [(*r, base + dt.timedelta(seconds=i)) for i, r in enumerate(rows)]
        schema = "file string, offset bigint, value string, landed_at timestamp"
    else:
        schema = "file string, offset bigint, value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def read_text(spark: SparkSession, folder: str) -> list[str]:
    """All lines of a text output folder, in part-file order."""
    return [r.value for r in spark.read.text(folder).collect()]
