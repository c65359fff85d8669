"""Sinks: delimited text lines, key-clustered sorted files, quarantines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sources.workspace import checkpoint_root, work_dir


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def text_sink(
    df: DataFrame,
    path: str,
    cols: Sequence[Column | str],
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write one text line per row: ``cols`` joined by ``sep``.

    Nulls print as empty fields so that columns keep their positions.  An
    existing output folder is an error unless ``mode`` says otherwise.  Row
    order within and across part files follows the partitioning of ``df``.
    """
    line = F.concat_ws(sep, *[_text(c) for c in cols]) if len(cols) > 1 else _text(cols[0])
    df.select(line.alias("value")).write.mode(mode).text(path)


def clustered_sink(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_files: int,
    cols: Sequence[Column | str] | None = None,
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write so that all rows of a key land in one file and each file is sorted.

    Rows are hash-partitioned by ``keys`` into at most ``num_files`` partitions
    and sorted within each partition by the keys and then ``order_by``.
    """
    clustered = df.repartition(num_files, *keys).sortWithinPartitions(*keys, *order_by)
    text_sink(clustered, path, list(cols) if cols else [*keys, *order_by], sep, mode)


def write_quarantine(bad: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected lines (file, offset, value, reason...) as parquet."""
    bad.write.mode(mode).parquet(path)


def save_result(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder.

    The returned DataFrame reads the stored rows, so writing a text copy and
    handing the typed table back do not compute the plan twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read from there.

    It takes less disk than ``save_result``, and later steps read only the columns they use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
