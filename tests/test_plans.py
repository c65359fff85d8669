"""Physical plan shapes: one shuffle where one is enough, no Python in the core."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from linetally.plans import corpus, records, staff, weblog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("fn", [
    corpus.word_count, corpus.term_frequency, records.price_totals, records.score_average,
    weblog.url_hit_count, staff.worker_department_join, records.top_costs,
])
def test_no_python_in_core(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_shuffles_once(spark, sf0001):
    plan = _plan(corpus.word_count(spark, sf0001))
    assert _hash_exchanges(plan) == 1
    assert "partial_count" in plan


def test_filter_sum_filter_shuffles_once(spark, sf0001):
    plan = _plan(records.price_totals(spark, sf0001))
    assert _hash_exchanges(plan) == 1
    assert "ReadSchema: struct<value:string>" in plan


def test_top_n_limits_before_numbering(spark, sf0001):
    plan = _plan(records.top_costs(spark, sf0001))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_scans_read_only_used_columns(spark, sf0001):
    for fn in (records.group_sum_prices, records.sorted_values, records.max_min, corpus.word_count):
        plan = _plan(fn(spark, sf0001))
        assert "ReadSchema: struct<value:string>" in plan, fn.__name__


def test_competition_top_reuses_the_aggregate(spark, sf0001):
    from linetally.plans import weblog

    df = weblog.top_urls(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in _plan(df)
