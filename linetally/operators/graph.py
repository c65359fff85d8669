"""Graph operators over child-to-parent edges: closure, depth, components.

Each algorithm is a loop of joins and aggregates over whole tables.  The
Spark driver only counts the rows of each round's frontier to decide when to stop;
every round's result is written to the session's checkpoint folder so the
lineage stays short and a lost executor costs one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.sources.workspace import checkpoint_root


def _persist(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    return edges.select(F.col(child).alias("child"), F.col(parent).alias("parent")).distinct()


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """``(person, ancestor, steps)`` for every pair joined by a parent path.

    ``steps`` is the length of the shortest path.  Once all pairs of up to k steps
    are known, those of up to 2k are a pair of exactly k steps followed by another
    known one, so a tree of any depth takes few rounds.  Cycles end the loop
    because no new pair can be found once every reachable pair is known.
    Each round's new pairs are stored once; the result is their union.
    """
    found = _persist(distinct_edges(edges).select(F.col("child").alias("person"), F.col("parent").alias("ancestor"), F.lit(1).alias("steps")))
    rounds, reach = [found], 1
    while not found.isEmpty():
        known = _union_all(rounds)
        onward = known.select(F.col("person").alias("ancestor"), F.col("ancestor").alias("further"), F.col("steps").alias("more"))
        grown = known.filter(F.col("steps") == reach).join(onward, "ancestor").groupBy("person", F.col("further").alias("ancestor"))
        shortest = grown.agg((F.min("more") + reach).alias("steps"))
        found = _persist(shortest.join(known.select("person", "ancestor"), ["person", "ancestor"], "left_anti"))
        rounds.append(found)
        reach *= 2
    return _union_all(rounds).select("person", "ancestor", F.col("steps").cast("int").alias("steps"))


def descendant_counts(closure: DataFrame) -> DataFrame:
    """``(ancestor, descendants, max_steps)`` from the closure pairs."""
    return closure.groupBy("ancestor").agg(
        F.count(F.lit(1)).alias("descendants"), F.max("steps").cast("int").alias("max_steps")
    )


def generation_depth(edges: DataFrame) -> DataFrame:
    """``(name, depth)``: shortest parent path to a person with no parent.

    Roots (names never seen as a child) get depth 0; each round assigns the
    next depth to children of the last round's names.  Names that reach no
    root, as inside a closed cycle, keep a null depth.
    """
    e = _persist(distinct_edges(edges))
    names = _persist(e.select(F.col("child").alias("name")).union(e.select(F.col("parent").alias("name"))).distinct())
    roots = names.join(e.select(F.col("child").alias("name")), "name", "left_anti")
    frontier = _persist(roots.withColumn("depth", F.lit(0)))
    rounds = [frontier]
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        kids = (
            frontier.join(e, frontier["name"] == e["parent"])
            .select(e["child"].alias("name"))
            .distinct()
            .join(_union_all([r.select("name") for r in rounds]), "name", "left_anti")
        )
        frontier = _persist(kids.withColumn("depth", F.lit(depth)))
        rounds.append(frontier)
    assigned = _union_all(rounds)
    return names.join(assigned, "name", "left").select("name", F.col("depth").cast("int").alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(name, family, size)``: undirected components labelled by smallest name.

    Label propagation with pointer jumping: every round each name takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label.  The loop stops when no label changes; rounds grow with the log of
    the component diameter thanks to the jumps.
    """
    e = distinct_edges(edges)
    und = _persist(
        e.select(F.col("child").alias("src"), F.col("parent").alias("dst"))
        .union(e.select(F.col("parent").alias("src"), F.col("child").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    names = e.select(F.col("child").alias("name")).union(e.select(F.col("parent").alias("name"))).distinct()
    labels = _persist(names.withColumn("label", F.col("name")))
    while True:
        via_edges = und.join(labels, und["src"] == labels["name"]).select(und["dst"].alias("name"), labels["label"])
        best = labels.unionByName(via_edges).groupBy("name").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the current label.
        hop = best.alias("x").join(best.alias("y"), F.col("x.label") == F.col("y.name")).select(
            F.col("x.name").alias("name"), F.least(F.col("x.label"), F.col("y.label")).alias("label")
        )
        nxt = _persist(hop)
        changed = not nxt.join(labels, "name").filter(nxt["label"] != labels["label"]).isEmpty()
        labels = nxt
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("family"), "size")


def related_parents(edges: DataFrame) -> DataFrame:
    """``(parent_a, parent_b, children, distance, ancestor)``: couples who share an ancestor.

    A couple are two names that are parents of the same child, the smaller one
    first.  Everyone counts as their own ancestor at a distance of 0, so
    ``distance`` is 1 if one is a parent of the other.  ``ancestor`` is the shared
    one with the smallest sum of steps, then the smallest name.
    """
    e = distinct_edges(edges)
    one, other = e.select("child", F.col("parent").alias("parent_a")), e.select("child", F.col("parent").alias("parent_b"))
    couples = one.join(other, "child").filter("parent_a < parent_b").groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("children"))
    couples = _persist(couples)
    names = couples.select(F.explode(F.array("parent_a", "parent_b")).alias("person")).distinct()
    themselves = names.select("person", F.col("person").alias("ancestor"), F.lit(0).alias("steps"))
    lines = _persist(ancestor_closure(edges).filter("person != ancestor").join(names, "person", "left_semi").union(themselves))
    of_a = lines.select(F.col("person").alias("parent_a"), "ancestor", F.col("steps").alias("steps_a"))
    of_b = lines.select(F.col("person").alias("parent_b"), "ancestor", F.col("steps").alias("steps_b"))
    shared = couples.join(of_a, "parent_a").join(of_b, ["parent_b", "ancestor"])
    nearest = F.min(F.struct((F.col("steps_a") + F.col("steps_b")).alias("distance"), "ancestor")).alias("nearest")
    found = shared.groupBy("parent_a", "parent_b", "children").agg(nearest)
    return found.select("parent_a", "parent_b", "children", F.col("nearest.distance").cast("int").alias("distance"), "nearest.ancestor")
