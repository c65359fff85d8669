"""The classic jobs from text files to text files, on small golden inputs."""

from __future__ import annotations

import os

from linetally.plans import files
from tests.fixtures import read_text


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def test_word_count_and_index_from_files(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.txt", ["red fox red", "", "Red\tfox, 9:30"])
    _write(src, "b c+d.txt", ["  fox  red"])
    out = os.path.join(scratch, "wc")
    files.word_count(spark, src, out)
    assert read_text(spark, out) == ["9:30\t1", "Red\t1", "fox\t2", "fox,\t1", "red\t3"]
    out = os.path.join(scratch, "idx")
    files.inverted_index(spark, src, out)
    assert sorted(read_text(spark, out)) == [
        "9:30\ta.txt:1", "Red\ta.txt:1", "fox\ta.txt:1;b c+d.txt:1", "fox,\ta.txt:1", "red\ta.txt:2;b c+d.txt:1",
    ]


def test_records_from_files(spark, scratch):
    src = os.path.join(scratch, "in")
    scores = _write(src, "scores.txt", ["ann 90", "bob\t70.5 ignored", "", "ann   85"])
    numbers = _write(src, "numbers.txt", ["7", "-3", "9000000000"])
    costs = _write(src, "costs.txt", ["1,a,50,x", "2,b,90,x", "3,c,70,x", "4,d,70,x", "5,e,-10,x", "6,f,999", "7,g,888,"])
    pairs = _write(src, "pairs.txt", ["b\t2147483647", "a\t10", "\ta\t9", "a\t-1", "a\t9", "b\t-2"])
    prices = _write(src, "prices.txt", ["tv\t4000", "tv\t3000", "tv\t10000", "pen\t100", "pen\t101", "", "desk\t5000"])
    out = lambda name: os.path.join(scratch, name)
    files.score_average(spark, scores, out("avg"))
    assert sorted(read_text(spark, out("avg"))) == ["ann\t87.5", "bob\t70.5"]
    files.max_min(spark, numbers, out("mm"))
    assert sorted(read_text(spark, out("mm"))) == ["MaxVal:\t9000000000", "minVal:\t-3"]
    files.top_costs(spark, costs, out("top"))
    assert read_text(spark, out("top")) == ["1\t90", "2\t70", "3\t50"]
    files.sorted_values(spark, pairs, out("sv"))
    assert read_text(spark, out("sv")) == ["a\t-1,9,9,10", "b\t-2,2147483647"]
    files.price_filter_sum(spark, prices, out("price"))
    assert read_text(spark, out("price")) == ["tv\t7000"]


def test_joins_from_files(spark, scratch):
    src = os.path.join(scratch, "in")
    mixed = _write(src, "mixed.txt", [
        "10\tSales\tnorth", "20\tResearch", "30\tEmpty",
        "w1\tann\tx\tx\tx\tx\t\t10", "w2\tbob\tx\tx\tx\tx\tx\t010", "w3\tcy\tx\tx\tx\tx\tx\t20", "w4\tdi\tx\tx\tx\tx\tx\t99",
    ])
    out = os.path.join(scratch, "wj")
    files.worker_department_join(spark, mixed, out)
    assert sorted(read_text(spark, out)) == ["w1\tann\t10\tSales", "w2\tbob\t10\tSales", "w3\tcy\t20\tResearch"]
    addr = _write(os.path.join(scratch, "crm"), "addresses.txt", ["1\tOslo", "2\tLima\t", "3\tUnused"])
    memb = _write(os.path.join(scratch, "crm"), "members.txt", ["m1\tann\t1", "m2\tbob\t1", "m3\tcy\t2", "m4\tdi\t9"])
    out = os.path.join(scratch, "mj")
    files.member_address_join(spark, [addr, memb], out)
    assert sorted(read_text(spark, out)) == ["m1\tann\tOslo", "m2\tbob\tOslo", "m3\tcy\tLima", "m4\tdi\t"]
    edges = _write(src, "edges.txt", ["tom\tlee", "tom\tkim", "amy\tlee", "lee\tmax", "kim\tmax", "kim\tjo_b"])
    out = os.path.join(scratch, "gp")
    files.grandparents(spark, edges, out)
    assert sorted(read_text(spark, out)) == ["amy\tmax", "tom\tjo_b", "tom\tmax", "tom\tmax"]


def test_url_hits_from_files(spark, scratch):
    log = _write(os.path.join(scratch, "in"), "access.log", [
        '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.0" 200 1',
        '10.0.0.2 - - [01/Jan/2024:00:00:02 +0000] "GET /a HTTP/1.1" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:03 +0000] "GET /a?x=1 HTTP/1.0" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:04 +0000] "POST /a HTTP/1.0" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:05 +0000] "POST /WIDGET/1 HTTP/1.0" 200 1',
        '10.0.0.1 - - [01/Jan/2024:00:00:06 +0000] "HEAD /a HTTP/1.0" 200 1',
        "junk",
    ])
    out = os.path.join(scratch, "hits")
    files.url_hit_count(spark, log, out)
    assert read_text(spark, out) == ["GET /a\t2", "GET /a?x=1\t1", "POST /WIDGET/1\t1", "POST /a\t1"]


def test_command_line(spark, scratch):
    from linetally.__main__ import main

    src = _write(os.path.join(scratch, "in"), "a.txt", ["b a b"])
    out = os.path.join(scratch, "out")
    assert main(["word_count", src, out]) == 0
    assert read_text(spark, out) == ["a\t1", "b\t2"]


def test_text_input_quarantine(spark, scratch):
    src = _write(os.path.join(scratch, "in"), "scores.txt", ["ann 90", "bob abc", "", "cy"])
    out = os.path.join(scratch, "avg")
    files.score_average(spark, src, out)
    bad = spark.read.parquet(out + "-quarantine").collect()
    assert sorted((r.value, r.reason) for r in bad) == [("bob abc", "number"), ("cy", "fields")]
    assert all(r.file.endswith("/in/scores.txt") and r.offset is None for r in bad)


def test_search_in_a_stored_index(spark, sf0001, monkeypatch):
    from linetally.plans import corpus
    from linetally.sources.sinks import save_result

    want = sorted(tuple(r) for r in corpus.conjunctive_word_search(spark, sf0001).collect())
    index = save_result(corpus.term_frequency(spark, sf0001))
    monkeypatch.setattr(corpus, "term_frequency", None)
    assert sorted(tuple(r) for r in corpus.conjunctive_word_search(spark, sf0001, index=index).collect()) == want
