"""Exact, near and passage deduplication against brute-force versions on small and odd tables."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from linetally.llm import exact_dedup, repeats, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone market lantern quiet window yellow engine paper winter garden silver".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(100)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, blank, repeated and id-less rows, and a large group of copies."""
    rng = random.Random(1)
    long_text = prose(rng, 30_000)
    rows = [(i, "the same text over and over", "en", "a", 5) for i in range(100, 400)]
    rows += [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " ", "en", "a", 1), (4, "  \t\n ", "en", None, 3)]
    rows += [(5, "A  b", "en", "a", 4), (6, "A b", "en", "a", 3), (7, "a b", "en", "a", 3), (7, "a b", "en", "a", 3)]
    rows += [(None, "no id", "en", "a", 5), (None, "no id", "en", "a", 5), (None, "A b", "en", "a", 3)]
    rows += [(8, long_text, "en", "a", 1), (9, long_text + " end", "en", "a", 1), (10, "naïve\x0bcafé", "fr", "b", 9)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_copy_groups_match_sql(odd_docs):
    rows = odd_docs.toPandas().astype({"doc_id": "Int64"})
    con = duckdb.connect()
    con.register("documents", rows)
    want = Counter(con.execute(exact_dedup.COPY_GROUPS_SQL).fetchall())
    assert Counter(map(tuple, exact_dedup.copy_groups(odd_docs).collect())) == want


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.lit("clash")])
def test_one_row_of_each_text_stays(odd_docs, digest):
    """Also when all digests collide, as full texts are compared."""
    kept = exact_dedup.first_copies(odd_docs, digest=digest).collect()
    texts = {}
    for row in odd_docs.collect():
        text = " ".join(f"<{row.text or ''}>".replace("\x0b", " ").split()) if (row.text or "").strip() else " " * bool(row.text)
        texts.setdefault(text, []).append(row.doc_id)
    want = Counter(min((i for i in ids if i is not None), default=None) for ids in texts.values())
    assert Counter(r.doc_id for r in kept) == want
    assert kept[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars"}


def test_colliding_digests_stop_the_report(odd_docs):
    with pytest.raises(Exception, match="different texts share the digest"):
        exact_dedup.copy_groups(odd_docs, digest=lambda text: F.lit("clash")).collect()


def test_taken_column_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", 7, 8), (2, "x", 9, 8)], "doc_id long, text string, rank int, Content int")
    assert [tuple(r) for r in exact_dedup.first_copies(docs).collect()] == [(1, "x", 7, 8)]
    assert [tuple(r) for r in simhash.first_of_components(docs).collect()] == [(1, "x", 7, 8)]
    none = docs.limit(0)
    for result in (exact_dedup.first_copies(none), exact_dedup.copy_groups(none), simhash.near_copies(none), repeats.cut_repeats(none)):
        assert result.count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, odd_docs):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        words = prose(rng, 400).split()
        rows.append((1000 + 3 * i, " ".join(words)))
        for k in (1, 2):
            words[rng.randrange(400)] = "changed"
            rows.append((1000 + 3 * i + k, " ".join(words)))
    docs = odd_docs.filter("doc_id is null or doc_id != 8").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = simhash.near_copies(docs).collect()
    marks = [(r.doc_id, slow_fingerprint(r.text)) for r in docs.collect()]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter(marks)

    values = sorted({v for _, v in marks})
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(label[b] for b in values if (a ^ b).bit_count() <= 3)
            changed |= low < label[a]
            label[a] = min(low, label[a])
    first = {}
    for i, v in marks:
        if i is not None:
            first[label[v]] = min(i, first.get(label[v], i))
    assert len(first) < len(values)
    assert all(r.component_id == first.get(label[r.fingerprint % 2**64]) for r in found)


def test_large_tiles_are_split(spark):
    """A chain of values, each one bit from the next, is one component in tiles of any size."""
    values = spark.createDataFrame([((1 << k) - 1,) for k in range(40)] + [(-1,), (-2,)], "fingerprint long")
    for tile in (2, 1024):
        labels = simhash.component_labels(simhash.near_links(values, tile=tile)).collect()
        assert sorted(Counter(r.family for r in labels).values()) == [2, 40]


def slow_repeats(texts: list[str | None]) -> Counter:
    size = repeats.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = Counter()
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        out[bytes(b for b, g in zip(d, gone, strict=True) if not g), len(d)] += 1
    return out


@pytest.mark.parametrize(("limit", "piece"), [(repeats.CLASS_LIMIT, repeats.PIECE), (1, repeats.PIECE), (repeats.CLASS_LIMIT, 150)])
def test_repeated_passages(spark, monkeypatch, limit, piece):
    """Whole copies, quotes at any place, periodic text, and quotes just below and at the length."""
    monkeypatch.setattr(repeats, "CLASS_LIMIT", limit)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(3)
    shared = prose(rng, 200)
    texts = [f"{prose(rng, rng.randrange(60))} {shared[rng.randrange(300) :][: rng.randrange(350, 1200)]} {prose(rng, 30)}" for _ in range(40)]
    copied = prose(rng, 90)
    quote = "é" + prose(rng, 60)[:450]
    texts += [copied, copied, copied + "!", "ab" * 700, "x" * 401, "x" * 400, "y" * 401, None, "", "short", "short"]
    texts += ["<" + quote.encode()[:399].decode() + ">", "{" + quote.encode()[:399].decode() + "}", "[" + quote.encode()[3:403].decode() + "]"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, copied[:500])], "doc_id long, text string")
    found = repeats.cut_repeats(docs).collect()
    assert Counter((bytes(r.kept), r.n_bytes) for r in found) == slow_repeats([*texts, copied[:500]])


def test_pieces_do_not_show_in_the_runs():
    data = random.Random(5).randbytes(5000)
    whole = [*repeats.runs(data)]
    assert all([*repeats.runs(data, piece)] == whole for piece in (1, 7, 150, 1000, 4601))


def test_blind_tries_sort():
    rng = random.Random(4)
    strings = [bytes(rng.choice(b"ab") for _ in range(16)) for _ in range(300)] + [b"a" * 16] * 3
    order, prefixes = repeats.blind_trie_order(strings)
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert prefixes[1:] == [repeats.common_prefix(a, b) for a, b in zip(ordered, ordered[1:], strict=False)]
