"""The classic jobs from plain text files to a text output folder.

Each function takes one or more input paths (files or folders, read as one
bag of lines, so several inputs act as UNION ALL) and a new output folder,
runs the same job as the landing-table version and returns its result.
Text input has no byte offsets, so quarantined lines carry the file path
and a null offset.  Rejected lines go to ``<out>-quarantine``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans import corpus, family, records, staff, weblog
from linetally.sources.text import text_scan_with_file


def text_lines(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """``(file, offset, value)`` from text files: full path, null offset, line."""
    lines = text_scan_with_file(spark, inputs, full_path=True)
    return lines.select("file", F.lit(None).cast("bigint").alias("offset"), "value")


def _bad(out: str) -> str:
    return out.rstrip("/") + "-quarantine"


def word_count(spark: SparkSession, inputs, out: str) -> DataFrame:
    return corpus.publish_word_count(text_lines(spark, inputs), out)


def inverted_index(spark: SparkSession, inputs, out: str) -> DataFrame:
    return corpus.publish_inverted_index(text_lines(spark, inputs), out)


def score_average(spark: SparkSession, inputs, out: str) -> DataFrame:
    return records.publish_score_average(text_lines(spark, inputs), out, _bad(out))


def max_min(spark: SparkSession, inputs, out: str) -> DataFrame:
    return records.publish_max_min(text_lines(spark, inputs), out, _bad(out))


def top_costs(spark: SparkSession, inputs, out: str, n: int = 3) -> DataFrame:
    return records.publish_top_costs(text_lines(spark, inputs), out, _bad(out), n)


def sorted_values(spark: SparkSession, inputs, out: str) -> DataFrame:
    return records.publish_sorted_values(text_lines(spark, inputs), out, _bad(out))


def price_filter_sum(spark: SparkSession, inputs, out: str, gt=100, lt=10000, total_gt=5000) -> DataFrame:
    return records.publish_price_filter_sum(text_lines(spark, inputs), out, _bad(out), gt, lt, total_gt)


def worker_department_join(spark: SparkSession, inputs, out: str) -> DataFrame:
    return staff.publish_worker_department_join(text_lines(spark, inputs), out, _bad(out))


def member_address_join(spark: SparkSession, inputs, out: str) -> DataFrame:
    return staff.publish_member_address_join(text_lines(spark, inputs), out, _bad(out))


def grandparents(spark: SparkSession, inputs, out: str) -> DataFrame:
    return family.publish_grandparents(text_lines(spark, inputs), out, _bad(out))


def url_hit_count(spark: SparkSession, inputs, out: str) -> DataFrame:
    return weblog.publish_url_hit_count(text_lines(spark, inputs), out)
