"""Common lines, the Merkle manifest and the filter audit against brute-force versions on small and odd tables."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linetally.llm import filter_audit, lines, manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "river stone market lantern quiet window yellow engine paper winter garden silver".split()
SHARED = [f"{i}) This line is part of many made-up documents \u00e9" for i in range(6)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and blank texts, copies, sources of very different sizes, and a long text of many lines."""
    rng = random.Random(1)
    rows = []
    for i in range(160):
        own = [" ".join(rng.choices(WORDS, k=rng.choice([3, 12, 60]))) + rng.choice(["", "", " #", " CAPITALS"]) for _ in range(rng.randrange(5))]
        taken = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str.lower, str])(s) + rng.choice(["", "\r"]) for s in rng.sample(SHARED, rng.randrange(4))]
        mixed = own + taken * rng.choice([1, 1, 2])
        rng.shuffle(mixed)
        rows.append((i * 7 - 300, "\n".join(mixed), "en", rng.choice(["a", "a", "a", "b", "\u00e4", "Z", None, ""]), len(mixed)))
    rows += [(2000 + i, "the same text over and over", "en", "a", 5) for i in range(40)]
    rows += [(3001, None, None, None, None), (3002, "", "", "", 0), (3003, "\n\n", "en", "lone", 2), (3004, " \u2003 ", None, "b", 3)]
    rows += [(3005, "\n".join([SHARED[0], "kept"] * 3000), "en", "a", 1), (3006, "x" * 40, "en", "b", 40), (3007, "X" * 40 + " ", "en", "b", 41)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def slow_lines(rows: list[tuple]) -> dict:
    def key(line: str) -> str:
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip("\t\n\x0b\f\r "))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        found[i] = ("\n".join(kept), len(split), len(split) - len(kept))
    return found


def test_common_lines(odd_docs):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_common_lines(odd_docs).collect()}
    want = slow_lines([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert got == want and sum(n > 0 for *_, n in want.values()) > 50


def test_lines_of_rows_that_share_an_id(spark):
    """They count as one document, and each row loses its own lines."""
    rows = [(i, f"{SHARED[0]}\nrow {i}", 1) for i in range(5)] + [(2, f"first\n{SHARED[0]}", 2), (None, SHARED[0], 3), (None, "x", 4), (None, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Drops int")
    got = Counter((r.doc_id, r.text, r.Drops, r.n_dropped) for r in lines.drop_common_lines(docs).collect())
    assert got == Counter([(i, f"row {i}", 1, 1) for i in range(4)] + [(4, rows[4][1], 1, 0), (2, "first", 2, 1), (None, "", 3, 1), (None, "x", 4, 0), (None, "x", 4, 0)])
    assert lines.drop_common_lines(docs.filter("doc_id < 4")).filter("n_dropped > 0").count() == 0
    with pytest.raises(ValueError, match="n_lines"):
        lines.drop_common_lines(docs.withColumnRenamed("Drops", "N_lines"))


def test_texts_are_split_and_hashed_once(spark):
    """Neither happens again for each line, nor are keys made of lines that are too short."""
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    plan = lines.drop_common_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(lines" in plan and "slice(split(" not in plan
    assert "length(translate(" not in plan
    above_lines = [x for x in plan.replace(lines.WHITE_SPACE, "").split("\n") if "Project" in x and "translate(" in x]
    assert above_lines and not any("xxhash64(text" in x for x in above_lines)


def test_keys_lower_only_ascii_letters(spark):
    texts = ["\t Plain ASCII line_[Z]@ \r", "ÄÖ Grün ΑΣ İI K Plain", "\u00a0É Z\u2003", "", " ", "日本 ABC", None]
    found = spark.createDataFrame([(t,) for t in texts], "line string").select("line", lines.line_key(F.col("line")).alias("key")).collect()
    upper = {ord(c): c.lower() for c in lines.UPPER}
    assert [r.key for r in found] == [t if t is None else t.strip(lines.WHITE_SPACE).translate(upper) for t in texts]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[k : k + 3] for k in range(0, len(nodes), 3)):
            for j, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((digest("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def test_manifest(odd_docs):
    """Also with an id that has two rows, one of which has no other field."""
    docs = odd_docs.union(odd_docs.sparkSession.createDataFrame([(3001, "again", None, None, None), (None, None, None, None, None)], DOCS))
    leaf = manifest.leaf_digest([F.col(f) for f in manifest.FIELDS])
    proven = manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), F.lit(1).alias("tree")))
    got = Counter((r.row.doc_id, r.row.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in proven.collect())

    groups = defaultdict(list)
    for r in docs.collect():
        fields = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        own = digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, own, r.doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: slow_tree([own for _, _, own, _ in sorted(groups[s])]) for s in order}
    root, upper = slow_tree([trees[s][0] for s in order])
    want = Counter()
    for s, above in zip(order, upper, strict=True):
        for (_, _, own, i), steps in zip(sorted(groups[s]), trees[s][1], strict=True):
            want[i, own, trees[s][0], root, tuple(steps + above)] += 1
    assert got == want
    folded = proven.select(manifest.fold(F.col("row.leaf"), F.col("steps")).alias("one"), manifest.fold(F.lit("0"), F.col("steps")).alias("other"))
    assert {tuple(r) for r in folded.select(F.col("one") == root, F.col("other") == root).collect()} == {(True, False)}


def test_manifest_of_one_document(spark):
    row = manifest.prove(spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")).first()
    assert (row.steps, row.subroot, row.root) == ([], "ab", "ab")


def slow_audit(docs: list, labels: dict[int, tuple[int, int]]) -> dict:
    seen, marked = set(), []
    for r in sorted(docs, key=lambda r: r.doc_id):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        marked.append((r.source or "", {f for f, fail in fails.items() if fail}, *labels.get(r.doc_id, (0, 0))))
    rows, removals = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            before = set(order[: step - 1])
            for part in {m[0] for m in marked}:
                own = [m for m in marked if m[0] == part]
                removed = [m for m in own if letter in m[1] and not m[1] & before]
                rows[part, order, step] = (
                    sum(not m[1] & (before | {letter}) for m in own), len(removed), sum(letter in m[1] and bool(m[1] & before) for m in own),
                    sum(m[1] == {letter} for m in own), sum(m[2] == 1 for m in removed), sum(m[3] == 1 for m in removed),
                )
                removals[part, letter] += len(removed)
    return {(p, o, s): (*values, removals[p, o[s - 1]]) for (p, o, s), values in rows.items()}


def test_filter_audit(spark, odd_docs):
    labels = {i * 7 - 300: (i % 2, i % 3 == 0) for i in range(0, 160, 2)} | {2000: (1, 1), 2001: (None, 1), 9999: (1, 1)}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(2000, 1, 1), (None, 1, 1)], LABELS)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(filter_audit.mask_counts(odd_docs, table)).collect()}
    assert got == slow_audit(odd_docs.collect(), labels)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert lines.drop_common_lines(none).count() == 0
    assert manifest.prove(none.select("doc_id", "source", F.col("text").alias("leaf"))).count() == 0
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit(filter_audit.mask_counts(none, labels)).count() == 0
