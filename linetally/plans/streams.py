"""Streaming jobs wired to a folder of landing tables.

Each function streams one landing table of ``tables_dir`` through its job
until everything available is processed (``availableNow``), then returns the
stored result.  The same ``start_*`` functions run continuously on a folder
where files keep landing when given a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.plans import corpus as _corpus
from linetally.plans import records as _records
from linetally.plans import weblog as _weblog
from linetally.sources.tables import ACCESS_SCHEMA, LINE_SCHEMA, table_path
from linetally.sources.workspace import work_dir
from linetally.streaming import jobs


def _source(
    spark: SparkSession, tables_dir: str, table: str, schema: str = LINE_SCHEMA, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of one table, stored as a single file or as a folder of part files.

    Spark streams a folder or a glob but no single file, so the path is a glob
    that matches the table alone.
    """
    path = table_path(tables_dir, table)
    return jobs.line_stream(spark, f"{path[:-1]}[{path[-1]}]", "*", schema, files_per_batch=files_per_batch)


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def url_hits_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "url_hits_stream")
    log = jobs.url_hits_log(spark, f"{root}/table")
    _finish(jobs.start_url_hits(_source(spark, tables_dir, "access_log", ACCESS_SCHEMA), log, f"{root}/checkpoint"))
    return jobs.read_url_hits(log)


def word_count_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "word_count_stream")
    log = jobs.word_counts_log(spark, f"{root}/table")
    # Text files are counted a file at a time.
    _finish(jobs.start_word_counts(_source(spark, tables_dir, "doc_lines", files_per_batch=1), log, f"{root}/checkpoint"))
    return jobs.read_word_counts(log)


def max_min_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "max_min_stream")
    log = jobs.extremes_log(spark, f"{root}/table")
    _finish(jobs.start_max_min(_source(spark, tables_dir, "number_lines"), log, f"{root}/checkpoint", f"{root}/quarantine"))
    return jobs.read_max_min(log)


def top_costs_stream(spark: SparkSession, tables_dir: str, n: int = 3, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "top_costs_stream")
    log = jobs.top_costs_log(spark, f"{root}/table", n)
    _finish(jobs.start_top_costs(_source(spark, tables_dir, "cost_lines"), log, f"{root}/checkpoint", n))
    return jobs.read_top_costs(log)


def score_average_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "score_average_stream")
    log = jobs.score_sums_log(spark, f"{root}/table")
    _finish(jobs.start_score_average(_source(spark, tables_dir, "score_lines"), log, f"{root}/checkpoint", f"{root}/quarantine"))
    return jobs.read_score_average(log)


def price_filter_sum_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "price_filter_sum_stream")
    log = jobs.price_totals_log(spark, f"{root}/table")
    _finish(jobs.start_price_filter_sum(_source(spark, tables_dir, "price_lines"), log, f"{root}/checkpoint"))
    return jobs.read_price_filter_sum(log)


def hits_per_hour_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "hits_per_hour_stream")
    log = jobs.hourly_log(spark, f"{root}/table")
    _finish(jobs.start_hits_per_hour(_source(spark, tables_dir, "access_log", ACCESS_SCHEMA), log, f"{root}/checkpoint"))
    return jobs.read_hits_per_hour(log)


def hits_per_hour_watermarked(spark: SparkSession, tables_dir: str, delay: str = "2 hours", work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "hits_per_hour_watermarked")
    _finish(jobs.start_hits_per_hour_watermarked(
        _source(spark, tables_dir, "access_log", ACCESS_SCHEMA), f"{root}/table", f"{root}/checkpoint", delay
    ))
    return spark.read.schema("window_start timestamp, window_end timestamp, requests bigint").parquet(f"{root}/table")


def log_ingest_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "log_ingest_stream")
    _finish(jobs.start_log_ingest(
        _source(spark, tables_dir, "access_log", ACCESS_SCHEMA), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"
    ))
    return jobs.read_log_ingest(spark, f"{root}/table")


def first_seen_urls_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    root = work or work_dir(spark, "first_seen_urls_stream")
    log = jobs.first_seen_log(spark, f"{root}/table")
    _finish(jobs.start_first_seen(
        _source(spark, tables_dir, "access_log", ACCESS_SCHEMA), log, f"{root}/alerts", f"{root}/checkpoint"
    ))
    return jobs.read_first_seen(log)


# ------------------------------------------------------------------------
# DuckDB SQL stating the final results, used by the tests as a check.


URL_HITS_STREAM_SQL = _weblog.URL_HIT_COUNT_SQL
WORD_COUNT_STREAM_SQL = _corpus.WORD_COUNT_SQL
MAX_MIN_STREAM_SQL = _records.MAX_MIN_SQL
TOP_COSTS_STREAM_SQL = _records.TOP_COSTS_SQL
PRICE_FILTER_SUM_STREAM_SQL = _records.PRICE_FILTER_SUM_SQL
SCORE_AVERAGE_STREAM_SQL = f"""
SELECT name, avg(score) AS mean, count(*)::BIGINT AS n FROM ({_records.SCORE_LINES_SQL}) WHERE reason = 'ok' GROUP BY name
"""
HITS_PER_HOUR_STREAM_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS requests, count(DISTINCT client)::BIGINT AS clients
FROM ({_weblog.PARSE_ACCESS_LOG_SQL}) GROUP BY 1, 2
"""
LOG_INGEST_STREAM_SQL = f"""
SELECT file, "offset", client, "user", event_time, CAST(event_time AS DATE) AS event_date, method, url, protocol,
       status, bytes, referer, agent, landed_at
FROM ({_weblog.PARSE_ACCESS_LOG_SQL})
"""
FIRST_SEEN_URLS_STREAM_SQL = f"""
SELECT r.method, r.url, min(a.landed_at) AT TIME ZONE 'UTC' AS first_landed, min(p.event_time) AS first_event
FROM ({_weblog.EXTRACT_REQUESTS_SQL}) r JOIN access_log a USING (file, "offset")
LEFT JOIN ({_weblog.PARSE_ACCESS_LOG_SQL}) p USING (file, "offset")
GROUP BY 1, 2
"""
