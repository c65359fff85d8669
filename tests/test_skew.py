"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

import os
from collections import Counter

from linetally.plans import corpus, family, records, staff, weblog
from tests.fixtures import land


def test_hot_keys_everywhere(spark, scratch):
    tables = os.path.join(scratch, "tables")
    n = 3000
    docs = {f"d/{j}.txt": [f"hot hot hot hot hot w{i}" for i in range(j, n, 7)] for j in range(7)}
    docs["d/x.txt"] = ["hot"] * n
    land(spark, tables, "doc_lines", docs)
    land(spark, tables, "pair_lines", {"p.txt": [f"hub\t{i % 977}" for i in range(n)] + [f"k{i}\t{i}" for i in range(n // 2)]})
    land(spark, tables, "address_lines", {"a.txt": ["1\tCentral", "2\tSide"]})
    land(spark, tables, "member_lines", {"m.txt": [f"m{i}\tname{i}\t{1 if i % 3 else 2}" for i in range(n)]})
    land(spark, tables, "family_lines", {"f.txt": [f"c{i}\thub" for i in range(n // 3)] + ["hub\tp1", "hub\tp2"]})

    counts = {r.word: r.n for r in corpus.word_count(spark, tables).collect()}
    assert counts["hot"] == 5 * n + n and counts["w0"] == 1 and len(counts) == n + 1

    vals = {r.key: r.vs for r in records.sorted_values(spark, tables).collect()}
    assert vals["hub"] == sorted(i % 977 for i in range(n))
    med = {r.k: r.median for r in records.median_value_per_key(spark, tables).collect()}
    hub = sorted(i % 977 for i in range(n))
    assert med["hub"] == (hub[(n + 1) // 2 - 1] + hub[n // 2]) / 2
    top = {(r.k, r.rnk): r.v for r in records.top_values_per_key(spark, tables).collect()}
    assert [top[("hub", i)] for i in (1, 2, 3)] == [976, 975, 974]

    joined = Counter(r.address_name for r in staff.member_address_join(spark, tables).collect())
    assert joined == Counter({"Central": 2000, "Side": 1000})

    pairs = Counter((r.grandchild, r.grandparent) for r in family.grandparent_pairs(spark, tables).collect())
    assert len(pairs) == 2 * (n // 3) and all(v == 1 for v in pairs.values())

    land(spark, tables, "access_log", {"l.log": [
        f'10.20.30.40 - - [01/Jan/2024:00:{i % 60:02d}:00 +0000] "GET / HTTP/1.1" 200 1' for i in range(n)
    ] + [f'10.0.0.{i % 9} - - [01/Jan/2024:01:00:00 +0000] "POST /p{i % 5} HTTP/1.1" 200 1' for i in range(n // 2)]})
    hits = {(r.method, r.url): r.hits for r in weblog.url_hit_count(spark, tables).collect()}
    assert hits[("GET", "/")] == n and sum(hits.values()) == n + n // 2
    clients = {r.client: r.lines for r in weblog.hits_per_client(spark, tables).collect()}
    assert clients["10.20.30.40"] == n
