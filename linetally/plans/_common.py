"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.sinks import save_result, text_sink, write_quarantine
from linetally.sources.workspace import work_dir


def output_dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    """Text output folder and its quarantine folder for one run of ``job``."""
    out = out_dir or work_dir(spark, job)
    return out, out.rstrip("/") + "-quarantine"


def publish(result: DataFrame, out: str, cols, sep: str = "\t") -> DataFrame:
    """Store ``result`` once, write its text lines to ``out``, return it."""
    stored = save_result(result)
    text_sink(stored, out, cols, sep)
    return stored


def quarantine(bad: DataFrame, path: str) -> None:
    write_quarantine(bad, path)
