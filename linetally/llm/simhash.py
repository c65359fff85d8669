"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits.  Each is the majority of that bit over the hashes
of the text's word shingles.  Documents are linked when their fingerprints
differ in at most ``radius`` bits, and links chain into components.

Every pair of fingerprints within the radius is found, without candidates by
chance.  Distinct fingerprints are laid out in tiles that share the population
counts of their four 16-bit quarters.  Flipping one bit changes one count by
one, so tiles whose counts differ by more than the radius in total hold no
link and never meet.  Tiles that do meet are compared with exclusive-or and
bit counts on whole numpy blocks.

The work that is left grows with the square of the distinct fingerprints,
divided by about 40.  Copies cost nothing, as they share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linetally.llm.frames import read_table, saved, stored

TILE = 1024
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of ``text``; 0 if it is null or has no word.

    Words end at ASCII white space, A-Z are lowered, and repeated shingles
    count each time.  A text of fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fingerprint"))


def _quarter_counts(value: Column) -> Column:
    """The four population counts, five bits each, in one number."""
    counts = [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))) * F.lit(32**i) for i in range(4)]
    return sum(counts[1:], counts[0]).cast("int")


def _steps(radius: int) -> list[int]:
    """Differences of such numbers within the radius; of two opposite ones, the positive."""
    near = (d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius)
    return sorted(s for s in (sum(x * 32**i for i, x in enumerate(d)) for d in near) if s >= 0)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that joins the same components as the links (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_links(values: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(child, parent)`` that join all distinct ``fingerprint`` values within the radius.

    A pair of tiles gives no more links than it has fingerprints, so a large
    cluster of near copies doesn't come out as all its pairs.
    """
    keyed = values.select("fingerprint", _quarter_counts(F.col("fingerprint")).alias("counts"))
    # There are at most 17 ** 4 different counts, whatever the input's size.
    sizes = keyed.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / F.lit(tile)).alias("tiles"))
    tiles = (
        keyed.join(F.broadcast(sizes), "counts")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy("counts", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    steps = F.array(*[F.lit(s) for s in _steps(radius)])
    left = tiles.select(F.col("counts").alias("own"), F.col("tile").alias("own_tile"), F.col("members").alias("a"), F.explode(steps).alias("step"))
    right = tiles.select("counts", "tile", F.col("members").alias("b"))
    met = left.join(right, F.col("own") + F.col("step") == F.col("counts")).filter("step > 0 or own_tile <= tile")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                # As signed numbers, numpy would count the bits of their absolute value.
                apart = a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]
                i, j = np.nonzero(np.bitwise_count(apart) <= radius)
                apart = a[i] != b[j]
                if apart.any():
                    found.append(_spanning(a[i[apart]], b[j[apart]]))
            if found:
                yield pd.DataFrame({"child": np.concatenate([x for x, _ in found]), "parent": np.concatenate([y for _, y in found])})

    return met.select("a", "b").mapInPandas(compare, "child long, parent long")


def component_labels(links: DataFrame) -> DataFrame:
    """``(fingerprint, family)``: one value of its component for each linked value.

    Each round puts the values in a new random order, merges each into the
    first of its neighbours and itself, and keeps the links between values that
    are still apart.  About half of the values go in a round, in chains too.
    """
    links, labels, turn = saved(links.distinct(), "near-links"), None, 0
    while not links.isEmpty():
        turn += 1
        ends = links.union(links.select("parent", "child")).toDF("value", "next")
        place = F.xxhash64(F.lit(turn), F.col("next"))
        ahead = ends.groupBy("value").agg(F.min(place).alias("place"), F.min_by("next", place).alias("next"))
        stays = F.xxhash64(F.lit(turn), F.col("value")) <= F.col("place")
        merged = saved(ahead.select("value", F.when(stays, F.col("value")).otherwise(F.col("next")).alias("target")), "near-merges")
        if labels is None:
            labels = merged.toDF("fingerprint", "family")
        else:
            moved = labels.join(merged, F.col("family") == F.col("value"), "left")
            labels = saved(moved.select("fingerprint", F.coalesce("target", "family").alias("family")), "near-labels")
        a, b = merged.toDF("child", "a"), merged.toDF("parent", "b")
        links = links.join(a, "child").join(b, "parent").filter("a != b")
        links = saved(links.select(F.least("a", "b").alias("child"), F.greatest("a", "b").alias("parent")).distinct(), "near-links")
    return labels if labels is not None else links.toDF("fingerprint", "family")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null, empty and blank texts share fingerprint zero and link like
    any other.  Rows without an id get the component of their text, which is
    null if no row of it has an id.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle))
    values = marks.groupBy("fingerprint").agg(F.min("id").alias("first"))
    families = component_labels(near_links(values, radius))
    placed = values.join(families, "fingerprint", "left").withColumn("family", F.coalesce("family", "fingerprint"))
    lowest = placed.groupBy("family").agg(F.min("first").alias("component_id"))
    return marks.join(placed.join(lowest, "family").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def first_of_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component does.

    That is the one with the smallest id.  An id that several rows carry stays
    if any of them does.  Rows without an id can't be told apart and all stay.
    """
    marks = near_copies(docs, id_col, text_col, **options)
    moved = F.bool_and(F.col(id_col) != F.col("component_id")).alias("moved")
    dropped = marks.groupBy(id_col).agg(moved).filter("moved").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document; fingerprints in hex."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
