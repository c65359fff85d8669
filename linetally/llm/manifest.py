"""Merkle manifest of a dataset: proof that each document is the one that was recorded.

Every document is a leaf, the digest of its fields.  Within a source, in the order
of ids, every ``FANOUT`` nodes in a row are hashed into their parent until one is
left.  The nodes that are left of all sources form one more tree, whose root stands
for the dataset.  A document's proof are the siblings on its way to the root: with
them, anyone can fold its leaf into a root again and compare it with the recorded one.

Nodes carry the interval of leaf ranks that they cover.

1. Leaves are dealt out over many tasks in order and ranked, so that a source
   of any size is spread.
2. A level's nodes are grouped by where the interval of their parent begins.
3. From the top down, each level's nodes are joined with the parents whose
   intervals contain theirs.  What a parent covers to the left and right of a
   node's own interval are its siblings, and the parent's own proof follows them.

Only digests are shuffled, never the documents.  Each level has a third of the
nodes of the one below, so all levels together are half as large as the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, saved

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of the fields, each with its length in bytes; a null is ``-``."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[framed(f) for f in fields]), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``place``, ``digest``, ...) with ``rank`` in their tree, from 0, and its ``size``.

    Range partitions hold the leaves in order.  Each one adds how many leaves of
    the tree earlier partitions hold.
    """
    keys = ["tree", "place", "digest"]
    dealt = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    # The upper 31 bits of such an id are the partition's number and the lower 33 the row's.
    dealt = saved(dealt.withColumn("part", F.shiftright("id", 33)), "ranked-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("held"))
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size")
    )
    return dealt.join(parts, ["tree", "part"]).withColumn("rank", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def begin(low: Column, width: int) -> Column:
    """Where the interval of ``width`` leaves that holds ``low`` begins."""
    return low - low % width


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the leaves up to one node for each tree.

    Nodes have ``tree``, ``size``, ``low`` and ``high`` (exclusive), ``digest`` and,
    above the leaves, their ``children``.  A node that covers its whole tree is
    passed on as it is, so that all trees end at the same level.
    """
    level = leaves.select("tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest")
    levels, width = [level], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        width *= FANOUT
        node = F.struct("low", "high", "digest")
        above = level.groupBy("tree", "size", begin(F.col("low"), width).alias("low")).agg(F.max("high").alias("high"), F.array_sort(F.collect_list(node)).alias("children"))
        hashed = F.sha2(F.array_join("children.digest", ""), 256)
        complete = F.get("children", 0)["high"] == F.col("size")
        digest = F.when((F.col("low") == 0) & complete, F.get("children", 0)["digest"]).otherwise(hashed)
        level = saved(above.withColumn("digest", digest), "manifest-level")
        levels.append(level)
    return levels


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(tree, rank, steps, top)``: what the nodes at the top know, handed down to every leaf.

    ``tops`` has ``tree``, ``steps`` and ``top``.  A step is the digests ``left`` and
    ``right`` of a node.  Each leaf's own steps come before those of its tree's top.
    """
    parents = levels[-1].join(tops, "tree")
    width = FANOUT ** (len(levels) - 1)
    for level in reversed(levels[:-1]):
        parent = parents.select("tree", F.col("low").alias("begin"), F.col("high").alias("end"), F.col("children").alias("inside"), "steps", "top")
        nodes = level.withColumn("begin", begin(F.col("low"), width)).join(parent, ["tree", "begin"]).filter("high <= end")
        left = F.filter("inside", lambda other: other["high"] <= F.col("low"))["digest"]
        right = F.filter("inside", lambda other: other["low"] >= F.col("high"))["digest"]
        step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        whole = (F.col("low") == 0) & (F.col("high") == F.col("size"))
        steps = F.when(whole, F.col("steps")).otherwise(F.concat(F.array(step), "steps"))
        parents = nodes.select(*level.columns, steps.alias("steps"), "top")
        width //= FANOUT
    return parents.select("tree", F.col("low").alias("rank"), "steps", "top")


def prove(leaves: DataFrame, order: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """Each row of ``leaves`` as ``row``, with its ``steps`` to the root, the ``subroot`` of its group and the ``root``.

    ``leaf`` is the digest of a document, ``group`` the source and ``order`` the id.
    Rows without a source form a group of their own, before all others.  Rows
    with equal ids, or none, are ordered by their leaf, so the root doesn't depend on how
    the table is stored.  An empty table gives an empty result.
    """
    # An empty text sorts before all others, and a sign before each name sets null apart from it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    rows = saved(ranked(saved(rows, "leaves")), "ranks")
    levels = grow(rows)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest")
    groups = saved(ranked(subroots), "subroots")
    upper = grow(groups)
    root = upper[-1].select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("steps"), F.col("digest").alias("top"))
    above = groups.join(descend(upper, root), ["tree", "rank"])
    tops = above.select(F.col("place").alias("tree"), "steps", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return rows.join(descend(levels, tops), ["tree", "rank"]).select("row", "steps", "top.subroot", "top.root")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings of a proof in one text, level by level and from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, source, leaf, steps, subroot, root)``: the manifest of the corpus, to be stored beside it."""
    docs = read_table(spark, tables_dir, "documents")
    found = prove(docs.select("doc_id", "source", leaf_digest([F.col(f) for f in FIELDS]).alias("leaf")))
    return found.select("row.*", "steps", "subroot", "root")
