"""Plain-text line readers: the file-to-file entry point of every job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def text_scan(spark: SparkSession, paths: str | Sequence[str], line_sep: str = "\n") -> DataFrame:
    """Read files or folders as one bag of lines; several paths act as UNION ALL.

    Lines end at LF only, so a trailing CR stays part of the line, as in the
    landing tables; pass ``line_sep=None`` to also end lines at CR and CRLF.
    The underlying line reader drops a UTF-8 byte order mark at the very
    start of a file.
    """
    return _reader(spark, line_sep).text(_as_list(paths)).select("value")


def _reader(spark: SparkSession, line_sep: str | None):
    reader = spark.read
    return reader.option("lineSep", line_sep) if line_sep else reader


def text_scan_with_file(
    spark: SparkSession, paths: str | Sequence[str], full_path: bool = False, line_sep: str = "\n"
) -> DataFrame:
    """Lines labelled with their file: base name by default, or the full path.

    The file name comes from the scan's hidden ``_metadata`` column, which is
    percent-encoded; ``+`` is protected before decoding so it stays a plus.
    """
    df = _reader(spark, line_sep).text(_as_list(paths))
    raw = F.col("_metadata.file_path") if full_path else F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    if full_path:
        decoded = F.regexp_replace(decoded, r"^file:", "")
    return df.select(decoded.alias("file"), "value")
