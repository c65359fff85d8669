"""Estimates stay within their stated error bounds against exact answers."""

from __future__ import annotations

import bisect

from linetally.plans import corpus, records, weblog
from tests.compare import duckdb_rows


def _exact(folder, sql):
    return list(duckdb_rows(folder, sql).elements())


def test_distinct_words_within_five_percent(spark, sf001):
    row = corpus.approx_distinct_words(spark, sf001).first()
    (truth,) = _exact(sf001, f"SELECT count(DISTINCT word), sum(n) FROM ({corpus.WORD_COUNT_SQL})")[0:1]
    assert abs(row.distinct_words - truth[0]) <= 0.05 * truth[0]
    assert row.tokens == truth[1]


def test_distinct_clients_per_url(spark, sf001):
    got = {(r.method, r.url): (r.hits, r.clients) for r in weblog.approx_distinct_clients_per_url(spark, sf001).collect()}
    sql = f"""
        SELECT r.method, r.url, count(*), count(DISTINCT split_part(a.value, ' ', 1))
        FROM ({weblog.EXTRACT_REQUESTS_SQL}) r JOIN access_log a USING (file, "offset") GROUP BY 1, 2"""
    want = {(m, u): (h, c) for m, u, h, c in _exact(sf001, sql)}
    assert set(got) == set(want)
    for key, (hits, clients) in want.items():
        assert got[key][0] == hits
        if clients <= 10:
            assert got[key][1] == clients, key
        else:
            assert abs(got[key][1] - clients) <= 0.05 * clients, key


def test_heavy_urls(spark, sf001):
    got = {(r.method, r.url): r.est_hits for r in weblog.approx_top_urls(spark, sf001).collect()}
    exact = {(m, u): h for m, u, h in _exact(sf001, weblog.URL_HIT_COUNT_SQL)}
    total = sum(exact.values())
    for key, hits in exact.items():
        if hits >= 0.01 * total:
            assert key in got
        if hits < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_cost_quantiles_rank_error(spark, sf001):
    got = {r.p: r.v for r in records.approx_cost_quantiles(spark, sf001).collect()}
    costs = sorted(v for (v,) in _exact(sf001, f"SELECT cost FROM ({records.COST_LINES_SQL}) WHERE reason = 'ok'"))
    n = len(costs)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, v in got.items():
        lo, hi = bisect.bisect_left(costs, v) + 1, bisect.bisect_right(costs, v)
        assert lo <= hi, "estimate is not one of the costs"
        assert min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.001 * n


def test_median_score_rank_error(spark, sf001):
    got = {r.name: (r.n, r.median) for r in records.approx_median_score_per_name(spark, sf001).collect()}
    rows = _exact(sf001, f"SELECT name, list(score ORDER BY score) FROM ({records.SCORE_LINES_SQL}) WHERE reason = 'ok' GROUP BY name")
    assert len(got) == len(rows)
    for name, scores in rows:
        n, med = got[name]
        assert n == len(scores)
        ks = [i + 1 for i, s in enumerate(scores) if s == med]
        assert ks and min(abs(k - n / 2) for k in ks) <= 0.01 * n + 1


def test_word_count_estimates_never_low(spark, sf001):
    got = {r.word: r.est_n for r in corpus.approx_word_counts(spark, sf001).collect()}
    exact = {w: n for w, n in _exact(sf001, corpus.WORD_COUNT_SQL)}
    total = sum(exact.values())
    assert set(got) == set(exact)
    assert all(got[w] >= n for w, n in exact.items())
    close = sum(1 for w, n in exact.items() if got[w] <= n + 0.0005 * total)
    assert close >= 0.99 * len(exact)


def test_bounds_hold_on_odd_tables(spark):
    import os

    from tests.conftest import data_dir

    folder = data_dir("odd")
    if not os.path.isdir(folder):
        import pytest

        pytest.skip("no odd tables")
    test_distinct_clients_per_url(spark, folder)
    test_heavy_urls(spark, folder)
    test_word_count_estimates_never_low(spark, folder)
    test_median_score_rank_error(spark, folder)
