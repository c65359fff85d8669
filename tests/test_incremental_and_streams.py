"""Merged tables and streams end where the batch jobs end."""

from __future__ import annotations

import os

import pytest

from linetally.plans import incremental, records, staff, streams, weblog
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "word_count_merge": (incremental.word_count_merge, incremental.WORD_COUNT_MERGE_SQL),
    "price_totals_merge": (incremental.price_totals_merge, records.GROUP_SUM_PRICES_SQL),
    "sorted_values_merge": (incremental.sorted_values_merge, records.SORTED_VALUES_SQL),
    "inverted_index_upsert": (incremental.inverted_index_upsert, incremental.INVERTED_INDEX_UPSERT_SQL),
    "url_hits_daily_merge": (incremental.url_hits_daily_merge, incremental.URL_HITS_DAILY_MERGE_SQL),
    "address_book_upsert": (incremental.address_book_upsert, incremental.ADDRESS_BOOK_SQL),
    "worker_table_upsert": (incremental.worker_table_upsert, incremental.WORKER_TABLE_SQL),
    "member_address_join_incremental": (incremental.member_address_join_incremental, staff.MEMBER_ADDRESS_JOIN_SQL),
    "parse_access_log": (weblog.parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    "url_hits_per_day": (weblog.url_hits_per_day, weblog.URL_HITS_PER_DAY_SQL),
    "late_log_lines": (weblog.late_log_lines, weblog.LATE_LOG_LINES_SQL),
    "url_hits_stream": (streams.url_hits_stream, streams.URL_HITS_STREAM_SQL),
    "word_count_stream": (streams.word_count_stream, streams.WORD_COUNT_STREAM_SQL),
    "max_min_stream": (streams.max_min_stream, streams.MAX_MIN_STREAM_SQL),
    "top_costs_stream": (streams.top_costs_stream, streams.TOP_COSTS_STREAM_SQL),
    "score_average_stream": (streams.score_average_stream, streams.SCORE_AVERAGE_STREAM_SQL),
    "price_filter_sum_stream": (streams.price_filter_sum_stream, streams.PRICE_FILTER_SUM_STREAM_SQL),
    "hits_per_hour_stream": (streams.hits_per_hour_stream, streams.HITS_PER_HOUR_STREAM_SQL),
    "log_ingest_stream": (streams.log_ingest_stream, streams.LOG_INGEST_STREAM_SQL),
    "first_seen_urls_stream": (streams.first_seen_urls_stream, streams.FIRST_SEEN_URLS_STREAM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_final_state_matches(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, folder))
    want = duckdb_rows(folder, sql)
    assert got == want, diff(got, want)
