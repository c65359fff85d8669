"""Finding copies: repeated files, repeated lines, latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import caseless_form
from linetally.operators.ordering import number_rows
from linetally.sources.sinks import save_table

SLICE_BYTES = 1 << 20


def file_fingerprints(lines: DataFrame, file: str = "file", offset: str = "offset", value: str = "value") -> DataFrame:
    """``(file, lines, h1, h2)``: an order-aware fingerprint of each file's content.

    Each line is hashed with its position in the file, with two seeds and null
    distinct from every string, and the hashes are summed per file.  Positions
    are numbered over hashes of the lines, so no text is shuffled.  Every
    ``SLICE_BYTES`` of a file are numbered by themselves, so a large file is
    spread over many tasks.
    """
    tag = F.col(value).isNull()
    hashed = lines.select(F.col(file), F.col(offset).alias("_at"), F.xxhash64(F.lit(17), tag, value).alias("_a"), F.xxhash64(F.lit(91), value, tag).alias("_b"))
    placed = number_rows(hashed, [file], F.floor(F.col("_at") / SLICE_BYTES), ["_at"], "_line")
    # Hashes are summed as exact decimals, so the sums never overflow.
    return placed.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("_line", "_a").cast("decimal(20,0)")).alias("h1"),
        F.sum(F.xxhash64("_b", "_line").cast("decimal(20,0)")).alias("h2"),
    )


def duplicate_files(lines: DataFrame, file: str = "file", offset: str = "offset", value: str = "value") -> DataFrame:
    """``(file, group_file)`` for every file that has an identical copy.

    ``group_file`` is the smallest path among the copies.  Files with unique
    content give no row.
    """
    fp = file_fingerprints(lines, file, offset, value)
    groups = fp.groupBy("lines", "h1", "h2").agg(
        F.min(file).alias("group_file"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") > 1)
    return fp.join(groups, ["lines", "h1", "h2"]).select(F.col(file).alias("file"), "group_file")


def drop_copied_files(lines: DataFrame, rows: DataFrame | None = None, file: str = "file", offset: str = "offset", value: str = "value") -> DataFrame:
    """``rows`` (or the lines) of all files except the later copies of a repeated file."""
    copies = duplicate_files(lines, file, offset, value).filter(F.col("file") != F.col("group_file"))
    return (lines if rows is None else rows).join(copies.select(F.col("file").alias(file)), file, "left_anti")


def first_occurrences(df: DataFrame, key: str, order: Sequence[str], copies: str = "copies") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` and the count.

    ``min`` over a struct picks the earliest row inside a grouped aggregate,
    so repeats of a very common key are reduced on every task before the
    shuffle instead of being sorted in one window.
    """
    others = [c for c in df.columns if c != key]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order]))
    out = df.groupBy(key).agg(first.alias("_first"), F.count(F.lit(1)).alias(copies))
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in others], copies)


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], versions: str) -> DataFrame:
    """One row per ``key``: ``cols`` from the row with the largest ``order``."""
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order]))
    out = df.groupBy(key).agg(last.alias("_last"), F.count(F.lit(1)).alias(versions))
    return out.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols], versions)


def split_keys(rows: DataFrame, source: str = "source", spelling: str = "spelling") -> DataFrame:
    """``(source, spelling, lines, usual)``: keys of a source that other spellings of it stand for too.

    Spellings mean the same if they differ only in case, composition of letters
    or white space.  ``usual`` is the one on most lines, then the first in code-point order.
    """
    counted = rows.groupBy(source, spelling).agg(F.count(F.lit(1)).alias("lines")).withColumn("form", caseless_form(spelling))
    counted = save_table(counted, "spellings")
    groups = counted.groupBy(source, "form").agg(
        F.min(F.struct(-F.col("lines"), F.col(spelling).alias("usual"))).getField("usual").alias("usual"), F.count(F.lit(1)).alias("spellings")
    )
    return counted.join(groups.filter("spellings > 1"), [source, "form"]).select(source, spelling, "lines", "usual")
