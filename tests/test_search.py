"""Searches, keywords, word pairs and page moves on small inputs, checked by brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

from linetally.functions.logs import form_text, query_parameter
from linetally.operators import dedup, logs, ordering, search, text
from linetally.plans import search as search_jobs
from tests.fixtures import land, read_text


def slow_scores(tf: dict[tuple[str, str], int], words: list[str]) -> dict[str, float]:
    length, df = Counter(), Counter(w for w, _ in tf)
    for (_, doc), n in tf.items():
        length[doc] += n
    mean = sum(length.values()) / len(length)
    scores = defaultdict(float)
    for (word, doc), n in tf.items():
        if word in words:
            rarity = math.log(1 + (len(length) - df[word] + 0.5) / (df[word] + 0.5))
            scores[doc] += rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length[doc] / mean))
    return scores


def test_ranking_leaves_no_document_out(spark):
    """Queries of common and rare words, against scores of all documents; many of them are equal."""
    rng = random.Random(1)
    tf = Counter()
    for d in range(150):
        for _ in range(rng.choice([5, 5, 5, 40])):
            tf[f"w{int(rng.paretovariate(0.5)) % 60}", f"d{d:03}"] += 1
    queries = [sorted({f"w{rng.randrange(70)}" for _ in range(rng.choice([1, 2, 3, 6]))}) for _ in range(60)] + [["w1"], ["w1", "w2"], ["none"]]
    table = spark.createDataFrame([(w, d, n) for (w, d), n in tf.items()], "word string, doc string, tf long")
    found = defaultdict(list)
    for r in search.rank_documents(spark.createDataFrame([(q,) for q in queries], "words array<string>"), table, 10).orderBy("rnk").collect():
        found[tuple(r.words)].append((r.rnk, r.doc, round(r.score, 9)))
    for q in queries:
        ranked = sorted(slow_scores(tf, q).items(), key=lambda x: (-round(x[1], 9), x[0]))[:10]
        assert [(r, d) for r, d, _ in found[tuple(q)]] == [(i + 1, d) for i, (d, _) in enumerate(ranked)], q


def test_search_queries(spark, scratch):
    """Made-up requests: broken escapes, invalid UTF-8, repeated and missing parameters."""
    urls = {
        "/search?q=red+fox&page=2": "red fox", "/search?page=1&q=red%20fox": "red fox", "/search?q=caf%C3%A9": "caf\u00e9",
        "/search?q=%zz": None, "/search?q=100%": None, "/search?q=%C3": None, "/search?q=%ED%A0%80": None, "/search?q=+%09": None,
        "/search?q=": None, "/search?q": None, "/search?xq=red": None, "/search?q=&q=red": None, "/search?q=red&q=fox": "red",
        "/search": None, "/find?q=red": None, "/search?q=a%0Ab": "a\nb", "/search?q=none": "none", "/search?q=%2B%25": "+%",
    }
    line = '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET {} HTTP/1.1" 200 1'
    tables = os.path.join(scratch, "tables")
    land(spark, tables, "access_log", {"a.log": [line.format(u) for u in urls] + [None, "junk"]})
    land(spark, tables, "doc_lines", {"a.txt": ["red fox", "red"], "b.txt": ["a fox b", None], "c.txt": [""]})
    asked = {r["query"]: r.searches for r in search_jobs.searches(spark, tables).collect()}
    assert asked == Counter(q for q in urls.values() if q)
    out = os.path.join(scratch, "out")
    rows = search_jobs.search_results_job(spark, tables, out_dir=out).collect()
    assert {(r["query"], r.rnk, r.doc) for r in rows} == {
        ("red fox", 1, "a.txt"), ("red fox", 2, "b.txt"), ("red", 1, "a.txt"), ("a\nb", 1, "b.txt"),
        ("caf\u00e9", 0, None), ("none", 0, None), ("+%", 0, None),
    }
    lines = read_text(spark, out)
    assert len(lines) == len(rows) and "none\t1\t0\t\t" in lines and any(x.startswith("a\\nb\t") for x in lines)


def test_form_text_of_odd_values(spark):
    values = spark.createDataFrame([("/x?a=1&b=2+3&b=4",), ("/x?b",), ("/x",), ("?b=%e2%82%ac?&",), (None,)], "url string")
    assert [r[0] for r in values.select(form_text(query_parameter("url", "b"))).collect()] == ["2 3", "", None, "\u20ac?", None]


def test_keywords_and_pairs(spark):
    rows = [("x x x y",), ("y",), ("",), (None,), ("\tx  y\fx ",), ("the x",)]
    pairs = text.neighbours(spark.createDataFrame(rows, "value string"))
    found = {(r.word, r.next_word): (r.n, r.lift) for r in text.with_lift(pairs).collect()}
    assert found == {("x", "x"): (2, 2 * 6 / (4 * 4)), ("x", "y"): (2, 2 * 6 / (4 * 2)), ("y", "x"): (1, 6 / 4), ("the", "x"): (1, 6 / 4)}
    tf = spark.createDataFrame([("all", "a", 9), ("all", "b", 1), ("b", "a", 1), ("a", "a", 1)], "word string, doc string, tf long")
    top = [(r.doc, r.rnk, r.word) for r in search.keywords(tf, 2).orderBy("doc", "rnk").collect()]
    assert top == [("a", 1, "a"), ("a", 2, "b"), ("b", 1, "all")]


def test_moves_of_a_busy_client(spark):
    """One client has most requests, many of them in the same second, and slices without any."""
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("busy", start + dt.timedelta(seconds=rng.choice([rng.randrange(900), 3000, 4800, 4801])), "a", i, f"/{rng.randrange(4)}") for i in range(600)]
    rows += [(f"c{i % 9}", start + dt.timedelta(minutes=30 * (i // 9)), rng.choice("ab"), i, f"/{rng.randrange(4)}") for i in range(90)]
    df = spark.createDataFrame(rows, "client string, event_time timestamp, file string, offset long, url string").repartition(4)
    moves, clients = Counter(), defaultdict(set)
    last = None
    for row in sorted(rows):
        if last and last[0] == row[0] and row[1] - last[1] <= dt.timedelta(minutes=30):
            moves[last[4], row[4]] += 1
            clients[last[4], row[4]].add(row[0])
        last = row
    assert {(r.from_url, r.to_url): (r.moves, r.clients) for r in logs.page_moves(df).collect()} == {k: (n, len(clients[k])) for k, n in moves.items()}


def test_rows_are_numbered_across_slices(spark):
    rng = random.Random(3)
    rows = [(g, x) for g, n in (("hot", 500), ("cold", 3)) for x in rng.sample(range(-2000, 2000), n)]
    df = spark.createDataFrame(rows, "g string, x long")
    numbered = ordering.number_rows(df, ["g"], (df.x / 100).cast("int"), ["x"], "n").collect()
    assert {(r.g, r.x): r.n for r in numbered} == {
        (g, x): i for g in ("hot", "cold") for i, x in enumerate(sorted(v for k, v in rows if k == g))
    }


def test_outages_of_a_busy_page(spark):
    """One page has most requests, with failures and answers in the same second and stretches without any."""
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for url, n in (("/", 600), ("/a", 40), ("/b", 1), ("/c", 0)):
        for _ in range(n):
            second = rng.choice([rng.randrange(400), 5000, 5001, 9000])
            status = rng.choice([500, 503, 599]) if second % 90 < 60 and rng.random() < 0.9 else rng.choice([200, 404, 499])
            rows.append(("GET", url, start + dt.timedelta(seconds=second), f"c{rng.randrange(5)}", status))
    want, current, page = [], None, None
    for method, url, at, client, status in sorted(rows, key=lambda r: (r[:3], r[4] >= 500)):
        if (method, url) != page:
            page, current = (method, url), None
        if status < 500:
            if current:
                current[3] = at
            current = None
        else:
            if not current:
                current = [method, url, at, None, 0, set()]
                want.append(current)
            current[4] += 1
            current[5].add(client)
    df = spark.createDataFrame(rows, "method string, url string, event_time timestamp, client string, status int").repartition(4)
    found = {(r.method, r.url, r.started.timestamp(), r.ended and r.ended.timestamp(), r.failures, r.clients) for r in logs.outages(df).collect()}
    assert len(want) > 5 and found == {(m, u, s.timestamp(), e and e.timestamp(), n, len(c)) for m, u, s, e, n, c in want}


def test_split_keys(spark):
    rows = {
        ("a", "caf\u00e9"): 2, ("a", "cafe\u0301"): 2, ("a", "CAF\u00c9"): 1, ("a", "cafe"): 9, ("b", "CAFE"): 1,
        ("a", "x\u3000 y"): 1, ("a", "\u00a0X Y"): 3, ("a", "xy"): 1, ("a", "stra\u00dfe"): 1, ("a", "STRASSE"): 1, ("a", "x\x1cy"): 1, ("b", ""): 1,
    }
    df = spark.createDataFrame([k for k, n in rows.items() for _ in range(n)], "source string, spelling string")
    usual = {
        "caf\u00e9": "cafe\u0301", "cafe\u0301": "cafe\u0301", "CAF\u00c9": "cafe\u0301",
        "x\u3000 y": "\u00a0X Y", "\u00a0X Y": "\u00a0X Y", "stra\u00dfe": "STRASSE", "STRASSE": "STRASSE",
    }
    found = {(r.source, r.spelling, r.lines, r.usual) for r in dedup.split_keys(df).collect()}
    assert found == {("a", s, rows["a", s], u) for s, u in usual.items()}
