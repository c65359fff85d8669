"""The file-to-file jobs on small hand-built inputs, including odd lines."""

from __future__ import annotations

import os

import pytest

from linetally.plans import corpus, family, records, staff, weblog
from tests.fixtures import land, read_text


@pytest.fixture()
def tables(scratch):
    return os.path.join(scratch, "tables")


def test_word_count_and_index(spark, scratch, tables):
    land(spark, tables, "doc_lines", {
        "in/a.txt": ["red fox red", "", "Red\tfox, 9:30", None],
        "in/b c+d.txt": ["  fox  red", "x\x0by z﻿w \f q"],
        "resent/a.txt": ["red"],
    })
    out = os.path.join(scratch, "wc")
    got = {r.word: r.n for r in corpus.word_count_job(spark, tables, out_dir=out).collect()}
    assert got == {"9:30": 1, "Red": 1, "fox": 2, "fox,": 1, "red": 4, "x\x0by z﻿w": 1, "q": 1}
    lines = read_text(spark, out)
    assert lines == sorted(lines, key=lambda s: s.split("\t")[0].encode("utf-8"))
    assert "red\t4" in lines
    with pytest.raises(Exception):
        corpus.word_count_job(spark, tables, out_dir=out)

    out = os.path.join(scratch, "idx")
    idx = {r.word: [(p.doc, p.tf) for p in r.postings] for r in corpus.inverted_index_job(spark, tables, out_dir=out).collect()}
    assert idx["red"] == [("a.txt", 3), ("b c+d.txt", 1)]
    assert idx["9:30"] == [("a.txt", 1)]
    assert "red\ta.txt:3;b c+d.txt:1" in read_text(spark, out)
    full = {r.word: [(p.doc, p.tf) for p in r.postings] for r in corpus.inverted_index_full_path(spark, tables).collect()}
    assert full["red"] == [("in/a.txt", 2), ("in/b c+d.txt", 1), ("resent/a.txt", 1)]


def test_score_average(spark, scratch, tables):
    land(spark, tables, "score_lines", {"s.txt": [
        "ann 90", "bob\t70.5 ignored", "", "ann   85", "ann abc", "ann", "cy NaN", "cy Infinity",
        "cy 1,5", "cy 9.5.1", "  di 70e0  ", "di +4", "   ", None,
    ]})
    out = os.path.join(scratch, "avg")
    got = {r.name: r.mean for r in records.score_average_job(spark, tables, out_dir=out).collect()}
    assert got == {"ann": 87.5, "bob": 70.5, "di": 37.0}
    assert sorted(read_text(spark, out)) == ["ann\t87.5", "bob\t70.5", "di\t37.0"]
    bad = spark.read.parquet(out + "-quarantine").collect()
    assert sorted(r.value for r in bad) == ["ann", "ann abc", "cy 1,5", "cy 9.5.1", "cy Infinity", "cy NaN"]
    summary = {r.name: (r.n, r.lo, r.hi, r.sd) for r in records.score_summary(spark, tables).collect()}
    assert summary["ann"] == (2, 85.0, 90.0, 2.5) and summary["bob"][3] == 0.0


def test_max_min(spark, scratch, tables):
    land(spark, tables, "number_lines", {"n.txt": [
        "7", " -3 ", "9000000000", "+0012", "1,000", "0x1F", "3.0", "99999999999999999999", "٣٤", "", None,
        "9223372036854775807",
    ]})
    out = os.path.join(scratch, "mm")
    got = {r.stat: r.v for r in records.max_min_job(spark, tables, out_dir=out).collect()}
    assert got == {"max": 9223372036854775807, "min": -3}
    assert sorted(read_text(spark, out)) == ["MaxVal:\t9223372036854775807", "minVal:\t-3"]
    assert len(spark.read.parquet(out + "-quarantine").collect()) == 5


def test_max_min_empty(spark, scratch, tables):
    land(spark, tables, "number_lines", {"n.txt": ["", "abc", None]})
    assert records.max_min(spark, tables).collect() == []


def test_top_costs(spark, scratch, tables):
    land(spark, tables, "cost_lines", {"c.txt": [
        "1,a,50,x", "2,b,90,x", "3,c,70,x", "4,d,70,x", "5,e,-10,x", "6,f,999", "7,g,888,", "8,h, 60 ,x",
        "9,i,12.50,x", "1,a,5,x,,", "",
    ]})
    out = os.path.join(scratch, "top")
    got = [(r.rnk, r.v) for r in records.top_costs_job(spark, tables, out_dir=out).orderBy("rnk").collect()]
    assert got == [(1, 90), (2, 70), (3, 60)]
    assert read_text(spark, out) == ["1\t90", "2\t70", "3\t60"]
    rep = [(r.rnk, r.v) for r in records.top_costs_with_repeats(spark, tables).orderBy("rnk").collect()]
    assert rep == [(1, 90), (2, 70), (3, 70), (4, 60), (5, 50), (6, 5), (7, -10)]
    assert [r.value for r in spark.read.parquet(out + "-quarantine").collect()] == ["9,i,12.50,x"]


def test_sorted_values_and_sort(spark, scratch, tables):
    land(spark, tables, "pair_lines", {"p.txt": [
        "b\t2147483647", "a\t10", "\ta\t9", "a\t-1", "a\t9", "b\t-2", "b\t2147483648", "A\t1", "c", "c\tx", "",
    ]})
    out = os.path.join(scratch, "sv")
    got = {r.key: r.vs for r in records.sorted_values_job(spark, tables, out_dir=out).collect()}
    assert got == {"a": [-1, 9, 9, 10], "b": [-2, 2147483647, 2147483648], "A": [1]}
    assert read_text(spark, out) == ["A\t1", "a\t-1,9,9,10", "b\t-2,2147483647,2147483648"]
    rows = [(r.k, r.v) for r in records.multi_key_sort_pairs(spark, tables).collect()]
    assert rows == sorted(rows, key=lambda kv: (kv[0].encode("utf-8"), kv[1]))
    med = {r.k: (r.n, r.median) for r in records.median_value_per_key(spark, tables).collect()}
    assert med["a"] == (4, 9.0) and med["b"] == (3, 2147483647.0)
    top = {(r.k, r.rnk): r.v for r in records.top_values_per_key(spark, tables).collect()}
    assert top[("a", 1)] == 10 and top[("a", 2)] == 9 and top[("a", 3)] == -1


def test_clustered_write_layout(spark, scratch, tables):
    land(spark, tables, "pair_lines", {"p.txt": [f"k{i % 7}\t{(i * 37) % 101 - 50}" for i in range(300)]})
    out = os.path.join(scratch, "cl")
    back = records.clustered_pairs_write(spark, tables, num_files=4, out_dir=out)
    assert back.count() == 300
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(parts) <= 4
    seen = {}
    for part in parts:
        rows = [line.rstrip("\n").split("\t") for line in open(os.path.join(out, part), encoding="utf-8")]
        pairs = [(k, int(v)) for k, v in rows]
        assert pairs == sorted(pairs)
        for k, _ in pairs:
            assert seen.setdefault(k, part) == part


def test_price_chain(spark, scratch, tables):
    land(spark, tables, "price_lines", {"p.txt": [
        "tv\t4000", "tv\t3000", "tv\t10000", "pen\t100", "pen\t101", "", "desk\t5000", "TV\t9999", "  x\t-5 ",
        "y\tabc", "z",
    ]})
    out = os.path.join(scratch, "price")
    got = sorted((r.item, r.total) for r in records.price_filter_sum_job(spark, tables, out_dir=out).collect())
    assert got == [("TV", 9999), ("tv", 7000)]
    assert sorted(read_text(spark, out)) == ["TV\t9999", "tv\t7000"]
    in_range = {r.item: r.total for r in records.price_sum_in_range(spark, tables).collect()}
    assert in_range == {"tv": 7000, "pen": 101, "desk": 5000, "TV": 9999}
    sums = {r.item: (r.total, r.n) for r in records.group_sum_prices(spark, tables).collect()}
    assert sums["x"] == (-5, 1) and sums["tv"] == (17000, 3)


def test_worker_join(spark, scratch, tables):
    land(spark, tables, "dept_lines", {"d.txt": ["10\tSales\tnorth", "20\tResearch", "30\tEmpty", "10\tSales2", "D1\tBad"]})
    land(spark, tables, "worker_lines", {"w.txt": [
        "w1\tann\tx\tx\tx\tx\t\t10", "w2\tbob\tx\tx\tx\tx\tx\t010", "w3\tcy\tx\tx\tx\tx\tx\t20",
        "w4\tdi\tx\tx\tx\tx\tx\t99", "w5\tcut\tx", "w6\tfive\tx\tx\tx", "w7\tna\tx\tx\tx\tx\tx\tn/a",
    ]})
    out = os.path.join(scratch, "wj")
    got = sorted(tuple(r) for r in staff.worker_department_join_job(spark, tables, out_dir=out).collect())
    assert got == [
        ("w1", "ann", 10, "Sales"), ("w1", "ann", 10, "Sales2"), ("w2", "bob", 10, "Sales"),
        ("w2", "bob", 10, "Sales2"), ("w3", "cy", 20, "Research"),
    ]
    assert "w3\tcy\t20\tResearch" in read_text(spark, out)
    kinds = {r.offset: r.kind for r in staff.route_staff_lines(spark, tables).filter("file = 'w.txt'").collect()}
    assert sorted(kinds.values()) == ["bad", "bad", "bad", "worker", "worker", "worker", "worker"]
    missing = [r.worker_no for r in staff.workers_without_department(spark, tables).collect()]
    assert missing == ["w4"]
    empty = [r.dept_no for r in staff.departments_without_workers(spark, tables).collect()]
    assert sorted(empty) == [30] and len(staff.department_headcount(spark, tables).collect()) == 2


def test_member_join(spark, scratch, tables):
    land(spark, tables, "address_lines", {"a.txt": ["1\tOslo", "2\tLima\t", "3\tUnused", "007\tBond"]})
    land(spark, tables, "member_lines", {"m.txt": ["m1\tann\t1", "m2\tbob\t1", "m3\tcy\t2", "m4\tdi\t9", "m5\tbo\t7", "m6\tx"]})
    out = os.path.join(scratch, "mj")
    got = sorted(tuple(r) for r in staff.member_address_join_job(spark, tables, out_dir=out).collect())
    assert got == [("m1", "ann", "Oslo"), ("m2", "bob", "Oslo"), ("m3", "cy", "Lima"), ("m4", "di", None), ("m5", "bo", "Bond")]
    assert "m4\tdi\t" in read_text(spark, out)


def test_grandparents(spark, scratch, tables):
    land(spark, tables, "family_lines", {"f.txt": [
        "tom\tlee", "tom\tkim", "amy\tlee", "lee\tmax", "kim\tmax", "kim\tjo_b", "solo", "", "a\tb\tc",
    ]})
    out = os.path.join(scratch, "gp")
    got = sorted(tuple(r) for r in family.grandparent_job(spark, tables, out_dir=out).collect())
    assert got == [("amy", "max"), ("tom", "jo_b"), ("tom", "max"), ("tom", "max")]
    assert sorted(read_text(spark, out)) == ["amy\tmax", "tom\tjo_b", "tom\tmax", "tom\tmax"]
    assert [r.value for r in spark.read.parquet(out + "-quarantine").collect()] == ["solo"]


def test_url_hits(spark, scratch, tables):
    land(spark, tables, "access_log", {"l.log": [
        '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.0" 200 1',
        '10.0.0.2 - - [01/Jan/2024:00:00:02 +0000] "GET /a HTTP/1.1" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:03 +0000] "GET /a?x=1 HTTP/1.0" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:04 +0000] "POST /a HTTP/1.0" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:05 +0000] "POST /WIDGET/1 HTTP/2.0" 200 1 "-" "agent GET /x HTTP/1.0"',
        '10.0.0.1 - - [01/Jan/2024:00:00:06 +0000] "HEAD /a HTTP/1.0" 200 1',
        '10.0.0.3 - - [01/Jan/2024:01:00:06 +0100] "get /a HTTP/1.0" 200 -\r',
        "junk", "", None,
    ]})
    out = os.path.join(scratch, "hits")
    got = {(r.method, r.url): r.hits for r in weblog.url_hit_count_job(spark, tables, out_dir=out).collect()}
    assert got == {("GET", "/a"): 2, ("GET", "/a?x=1"): 1, ("POST", "/WIDGET/1"): 1, ("POST", "/a"): 1}
    assert read_text(spark, out) == ["GET /a\t2", "GET /a?x=1\t1", "POST /WIDGET/1\t1", "POST /a\t1"]
    parsed = {r.offset: r for r in weblog.parse_access_log(spark, tables).collect()}
    assert len(parsed) == 7
    lower = [r for r in parsed.values() if r.method == "get"][0]
    assert lower.bytes is None and str(lower.event_time) == "2024-01-01 00:00:06"
    agent = [r for r in parsed.values() if r.url == "/WIDGET/1"][0]
    assert agent.referer is None and agent.agent == "agent GET /x HTTP/1.0"
    clients = {r.client: (r.lines, r.requests) for r in weblog.hits_per_client(spark, tables).collect()}
    assert clients["10.0.0.1"] == (5, 4) and clients["junk"] == (1, 0)
