"""Each query against DuckDB SQL that states the same result independently."""

from __future__ import annotations

import os

import pytest

from linetally.plans import corpus, family, records, search, staff, weblog
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "word_count": (corpus.word_count, corpus.WORD_COUNT_SQL),
    "word_count_job": (corpus.word_count_job, corpus.WORD_COUNT_SQL),
    "term_frequency": (corpus.term_frequency, corpus.TERM_FREQUENCY_SQL),
    "inverted_index_job": (corpus.inverted_index_job, corpus.INVERTED_INDEX_SQL),
    "inverted_index_full_path": (corpus.inverted_index_full_path, corpus.INVERTED_INDEX_FULL_PATH_SQL),
    "document_frequency": (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    "distinct_word_count": (corpus.distinct_word_count, corpus.DISTINCT_WORD_COUNT_SQL),
    "vocabulary_per_file": (corpus.vocabulary_per_file, corpus.VOCABULARY_PER_FILE_SQL),
    "line_count_per_file": (corpus.line_count_per_file, corpus.LINE_COUNT_PER_FILE_SQL),
    "tokenize_lines": (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    "top_words": (corpus.top_words, corpus.TOP_WORDS_SQL),
    "conjunctive_word_search": (corpus.conjunctive_word_search, corpus.CONJUNCTIVE_WORD_SEARCH_SQL),
    "duplicate_files": (corpus.duplicate_files, corpus.DUPLICATE_FILES_SQL),
    "score_average_job": (records.score_average_job, records.SCORE_AVERAGE_SQL),
    "parse_score_lines": (records.parse_score_lines, records.PARSE_SCORE_LINES_SQL),
    "score_summary": (records.score_summary, records.SCORE_SUMMARY_SQL),
    "max_min_job": (records.max_min_job, records.MAX_MIN_SQL),
    "max_min_per_file": (records.max_min_per_file, records.MAX_MIN_PER_FILE_SQL),
    "extreme_number_lines": (records.extreme_number_lines, records.EXTREME_NUMBER_LINES_SQL),
    "top_costs_job": (records.top_costs_job, records.TOP_COSTS_SQL),
    "top_costs_with_repeats": (records.top_costs_with_repeats, records.TOP_COSTS_WITH_REPEATS_SQL),
    "wellformed_cost_lines": (records.wellformed_cost_lines, records.WELLFORMED_COST_LINES_SQL),
    "sorted_values_job": (records.sorted_values_job, records.SORTED_VALUES_SQL),
    "multi_key_sort_pairs": (records.multi_key_sort_pairs, records.MULTI_KEY_SORT_PAIRS_SQL),
    "clustered_pairs_write": (records.clustered_pairs_write, records.CLUSTERED_PAIRS_SQL),
    "median_value_per_key": (records.median_value_per_key, records.MEDIAN_VALUE_PER_KEY_SQL),
    "top_values_per_key": (records.top_values_per_key, records.TOP_VALUES_PER_KEY_SQL),
    "price_filter_sum_job": (records.price_filter_sum_job, records.PRICE_FILTER_SUM_SQL),
    "group_sum_prices": (records.group_sum_prices, records.GROUP_SUM_PRICES_SQL),
    "price_sum_in_range": (records.price_sum_in_range, records.PRICE_SUM_IN_RANGE_SQL),
    "range_filter_prices": (records.range_filter_prices, records.RANGE_FILTER_PRICES_SQL),
    "top_items_by_total": (records.top_items_by_total, records.TOP_ITEMS_BY_TOTAL_SQL),
    "worker_department_join_job": (staff.worker_department_join_job, staff.WORKER_DEPARTMENT_JOIN_SQL),
    "member_address_join_job": (staff.member_address_join_job, staff.MEMBER_ADDRESS_JOIN_SQL),
    "route_staff_lines": (staff.route_staff_lines, staff.ROUTE_STAFF_LINES_SQL),
    "department_headcount": (staff.department_headcount, staff.DEPARTMENT_HEADCOUNT_SQL),
    "members_per_address": (staff.members_per_address, staff.MEMBERS_PER_ADDRESS_SQL),
    "members_without_address": (staff.members_without_address, staff.MEMBERS_WITHOUT_ADDRESS_SQL),
    "workers_without_department": (staff.workers_without_department, staff.WORKERS_WITHOUT_DEPARTMENT_SQL),
    "departments_without_workers": (staff.departments_without_workers, staff.DEPARTMENTS_WITHOUT_WORKERS_SQL),
    "repeated_dimension_keys": (staff.repeated_dimension_keys, staff.REPEATED_DIMENSION_KEYS_SQL),
    "dedup_worker_lines": (staff.dedup_worker_lines, staff.DEDUP_WORKER_LINES_SQL),
    "grandparent_job": (family.grandparent_job, family.GRANDPARENT_SQL),
    "great_grandparent_join": (family.great_grandparent_join, family.GREAT_GRANDPARENT_SQL),
    "grandchildren_per_grandparent": (family.grandchildren_per_grandparent, family.GRANDCHILDREN_PER_GRANDPARENT_SQL),
    "url_hit_count_job": (weblog.url_hit_count_job, weblog.URL_HIT_COUNT_SQL),
    "extract_requests": (weblog.extract_requests, weblog.EXTRACT_REQUESTS_SQL),
    "top_urls": (weblog.top_urls, weblog.TOP_URLS_SQL),
    "hits_per_client": (weblog.hits_per_client, weblog.HITS_PER_CLIENT_SQL),
    "url_hit_count_dedup": (weblog.url_hit_count_dedup, weblog.URL_HIT_COUNT_DEDUP_SQL),
    "parsed_pairs": (records.parsed_pairs, records.MULTI_KEY_SORT_PAIRS_SQL),
    "items_over_total": (records.items_over_total, records.ITEMS_OVER_TOTAL_SQL),
    "top_costs": (records.top_costs, records.TOP_COSTS_SQL),
    "sorted_values": (records.sorted_values, records.SORTED_VALUES_SQL),
    "inverted_index": (corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    "max_min": (records.max_min, records.MAX_MIN_SQL),
    "score_average": (records.score_average, records.SCORE_AVERAGE_SQL),
    "equi_join": (staff.worker_department_join, staff.WORKER_DEPARTMENT_JOIN_SQL),
    "lookup_join": (staff.member_address_join, staff.MEMBER_ADDRESS_JOIN_SQL),
    "two_hop_join": (family.grandparent_pairs, family.GRANDPARENT_SQL),
    "filter_sum_filter": (records.price_totals, records.PRICE_FILTER_SUM_SQL),
    "status_per_day": (weblog.status_per_day, weblog.STATUS_PER_DAY_SQL),
    "bytes_per_url": (weblog.bytes_per_url, weblog.BYTES_PER_URL_SQL),
    "document_keywords_job": (corpus.document_keywords_job, corpus.DOCUMENT_KEYWORDS_SQL),
    "word_pairs_job": (corpus.word_pairs_job, corpus.WORD_PAIRS_SQL),
    "search_results_job": (search.search_results_job, search.SEARCH_RESULTS_SQL),
    "page_moves_job": (weblog.page_moves_job, weblog.PAGE_MOVES_SQL),
    "broken_links_job": (weblog.broken_links_job, weblog.BROKEN_LINKS_SQL),
    "outages_job": (weblog.outages_job, weblog.OUTAGES_SQL),
    "related_parents_job": (family.related_parents_job, family.RELATED_PARENTS_SQL),
    "sessions_per_client": (weblog.sessions_per_client, weblog.SESSIONS_PER_CLIENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, folder))
    want = duckdb_rows(folder, sql)
    assert got == want, diff(got, want)
