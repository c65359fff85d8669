"""Operators on small inputs the tests build, checked by brute force."""

from __future__ import annotations

import random
from collections import defaultdict


from linetally.functions.fields import java_split, parse_decimal, parse_long, strip_control
from linetally.operators.aggregates import exact_median
from linetally.operators.ordering import sorted_group_values, top_n_per_key


def test_exact_median(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(-2**62, 2**62)) for _ in range(3000)] + [("hot", 7)] * 200
    rows += [("dup", 5)] * 50 + [("one", 1)] + [("two", 1), ("two", 4)]
    rows += [("halves", 1)] * 30 + [("halves", 2)] * 30 + [("apart", x) for x in (*range(20), *range(10**9, 10**9 + 20))]
    rows += [("close", 2**62 + x) for x in range(8)]
    rows += [("edge", x) for x in [3, 3, 3, 9, 9, -2**63, 2**63 - 1]] + [(None, 1), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v").collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if k is not None and v is not None:
            groups[k].append(v)
    want = {}
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        want[k] = (n, (float(vs[(n + 1) // 2 - 1]) + float(vs[n // 2])) / 2)
    assert got == want


def test_top_per_key_with_hot_key(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 10**6)) for _ in range(5000)] + [("cold", 1), ("cold", 1), ("cold", 2)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r.k, r.rnk): r.v for r in top_n_per_key(df, "k", "v", 3, salt_buckets=8).collect()}
    hot = sorted({v for k, v in rows if k == "hot"}, reverse=True)[:3]
    assert [got[("hot", i)] for i in (1, 2, 3)] == hot
    assert got[("cold", 1)] == 2 and got[("cold", 2)] == 1 and ("cold", 3) not in got


def test_sorted_group_values_keeps_repeats(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", -1), ("a", None)], "k string, v long")
    got = {r.k: r.vs for r in sorted_group_values(df, ["k"], "v").collect()}
    assert got == {"a": [1, 3, 3], "b": [-1]}


def test_field_functions(spark):
    rows = [("a\tb\t\t",), ("\t\t",), ("",), ("a\t\tb",), ("\tx",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.f for r in df.select(java_split("s", "\t").alias("f")).collect()]
    assert got == [["a", "b"], [], [""], ["a", "", "b"], ["", "x"], None]
    nums = ["+5", "007", "-0", "99999999999999999999", " 5", "1e3", "٣", "-9223372036854775808"]
    got = [r.v for r in spark.createDataFrame([(x,) for x in nums], "s string").select(parse_long("s").alias("v")).collect()]
    assert got == [5, 7, 0, None, None, None, None, -9223372036854775808]
    decs = ["70e0", "+4", ".5", "5.", "NaN", "Infinity", "1,5", "9.5.1", "1e999", "-2.5E-3"]
    got = [r.v for r in spark.createDataFrame([(x,) for x in decs], "s string").select(parse_decimal("s").alias("v")).collect()]
    assert got == [70.0, 4.0, 0.5, 5.0, None, None, None, None, None, -0.0025]
    got = [r.v for r in spark.createDataFrame([("\t x \x01",)], "s string").select(strip_control("s").alias("v")).collect()]
    assert got == ["x"]


def test_parse_delimited_fails_or_drops(spark):
    import pytest

    from linetally.operators.records import parse_delimited

    lines = spark.createDataFrame([("ann 90",), ("",), ("bob abc",), ("cy",)], "value string")
    fields = [("name", 0, "string"), ("score", 1, "double")]
    kept = parse_delimited(lines, fields, " ", on_error="drop").collect()
    assert [(r.name, r.score) for r in kept] == [("ann", 90.0)]
    with pytest.raises(Exception, match="bad record line"):
        parse_delimited(lines, fields, " ", on_error="fail").collect()


def test_sessions_stitch_across_chunks(spark):
    import datetime as dt

    from linetally.operators.logs import sessions

    base = dt.datetime(2024, 1, 1)
    times = [i * 50 for i in range(200)]                 # one long session over many chunks
    times += [times[-1] + 1801 + i * 7 for i in range(30)]  # a gap just above the limit, then a second one
    times += [times[-1] + 1800]                          # exactly the limit: still the same session
    times += [times[-1] + 5000, times[-1] + 5000]        # a new session of two equal stamps
    rows = [("hot", base + dt.timedelta(seconds=s)) for s in times] + [("solo", base), (None, base)]
    df = spark.createDataFrame(rows, "client string, event_time timestamp")
    got = sorted((r.client, r.requests, (r.session_end - r.session_start).total_seconds())
                 for r in sessions(df, chunk_seconds=60).collect())
    assert got == sorted([
        ("hot", 200, 199 * 50.0), ("hot", 31, 29 * 7 + 1800.0), ("hot", 2, 0.0), ("solo", 1, 0.0),
    ])


def test_lines_are_routed_by_their_number_of_fields(spark):
    from linetally.operators.records import route_by_arity

    lines = spark.createDataFrame([("a|b",), ("a|b|c|",), ("a",), ("a|b|c|d",), ("",), (" \t",), (None,)], "value string")
    match, rest = route_by_arity(lines, "|", 2, 3)
    assert {r.value for r in match.collect()} == {"a|b", "a|b|c|"} and {r.value for r in rest.collect()} == {"a", "a|b|c|d"}
    match, rest = route_by_arity(lines, "|", 2)
    assert match.count() == 3 and rest.count() == 1
