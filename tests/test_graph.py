"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from linetally.operators import graph
from linetally.plans import family


def _edges(spark, folder):
    return [(r.child, r.parent) for r in family.good_edges(spark, folder).collect()]


def _closure(edges):
    up = defaultdict(set)
    for c, p in edges:
        up[c].add(p)
    out = {}
    for start in {c for c, _ in edges}:
        dist, queue = {}, deque([(start, 0)])
        seen = set()
        while queue:
            node, d = queue.popleft()
            for p in up[node]:
                if p not in seen:
                    seen.add(p)
                    dist[p] = d + 1
                    queue.append((p, d + 1))
        for a, d in dist.items():
            out[(start, a)] = d
    return out


@pytest.fixture(scope="module")
def small_edges():
    # Made-up family: a cycle (x, y), a self-loop (s), repeated edges and underscores in names.
    return [
        ("tom", "lee"), ("tom", "kim"), ("amy", "lee"), ("lee", "max"), ("kim", "max"), ("kim", "jo_b"),
        ("tom", "lee"), ("x", "y"), ("y", "x"), ("s", "s"), ("z", "x"), ("q", "r"),
    ]


def test_closure_small(spark, small_edges):
    df = spark.createDataFrame(small_edges, "child string, parent string")
    got = {(r.person, r.ancestor): r.steps for r in graph.ancestor_closure(df).collect()}
    assert got == _closure(small_edges)
    assert got[("x", "x")] == 2 and got[("s", "s")] == 1


def test_closure_and_descendants_match_brute_force(spark, sf001):
    edges = _edges(spark, sf001)
    want = _closure(edges)
    got = {(r.person, r.ancestor): r.steps for r in family.ancestor_closure(spark, sf001).collect()}
    assert got == want
    per = defaultdict(list)
    for (_, a), d in want.items():
        per[a].append(d)
    desc = {r.ancestor: (r.descendants, r.max_steps) for r in family.descendant_counts(spark, sf001).collect()}
    assert desc == {a: (len(ds), max(ds)) for a, ds in per.items()}


def test_related_parents(spark, small_edges):
    """Also with children who are their own parent, parents in a cycle and long chains."""
    edges = [*small_edges, ("s", "q"), ("q", "s"), ("w", "x"), ("w", "y"), ("u", "lone"), ("u", "tom"), ("v", "a0"), ("v", "a9")]
    edges += [(f"a{i}", f"a{i + 1}") for i in range(12)]
    line = _closure(edges)
    names = {x for e in edges for x in e}
    steps = {n: {n: 0} | {a: d for (p, a), d in line.items() if p == n and a != n} for n in names}
    parents = defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    want = {}
    for a in names:
        for b in names:
            children = sum({a, b} <= ps for ps in parents.values())
            shared = [(steps[a][x] + steps[b][x], x) for x in steps[a].keys() & steps[b].keys()]
            if a < b and children and shared:
                want[a, b] = (children, *min(shared))
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {(r.parent_a, r.parent_b): (r.children, r.distance, r.ancestor) for r in graph.related_parents(df).collect()}
    assert got == want and ("a0", "a9") in got and ("lone", "tom") not in got


def _components(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for c, p in edges:
        ra, rb = find(c), find(p)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in groups.values() for n in ms}


def test_components_match_union_find(spark, sf001, small_edges):
    df = spark.createDataFrame(small_edges, "child string, parent string")
    got = {r.name: (r.family, r.size) for r in graph.connected_components(df).collect()}
    assert got == _components(small_edges)
    got = {r.name: (r.family, r.size) for r in family.family_components(spark, sf001).collect()}
    assert got == _components(_edges(spark, sf001))


def _depths(edges):
    up = defaultdict(set)
    names = set()
    for c, p in edges:
        up[c].add(p)
        names |= {c, p}
    roots = {n for n in names if not up[n]}
    out = {}
    for n in names:
        seen, queue, found = {n}, deque([(n, 0)]), None
        while queue:
            node, d = queue.popleft()
            if node in roots:
                found = d
                break
            for p in up[node]:
                if p not in seen:
                    seen.add(p)
                    queue.append((p, d + 1))
        out[n] = found
    return out


def test_generation_depth_matches_brute_force(spark, sf001, small_edges):
    df = spark.createDataFrame(small_edges, "child string, parent string")
    got = {r.name: r.depth for r in graph.generation_depth(df).collect()}
    assert got == _depths(small_edges)
    assert got["x"] is None and got["s"] is None
    got = {r.name: r.depth for r in family.generation_depth(spark, sf001).collect()}
    assert got == _depths(_edges(spark, sf001))


def test_graph_jobs_on_odd_tables(spark):
    import os

    from tests.conftest import data_dir

    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    edges = _edges(spark, folder)
    got = {(r.person, r.ancestor): r.steps for r in family.ancestor_closure(spark, folder).collect()}
    assert got == _closure(edges)
    got = {r.name: (r.family, r.size) for r in family.family_components(spark, folder).collect()}
    assert got == _components(edges)
    got = {r.name: r.depth for r in family.generation_depth(spark, folder).collect()}
    assert got == _depths(edges)
