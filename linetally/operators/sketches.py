"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters, counts.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged by
  Spark's partial aggregation; a sketch has a fixed size whatever the input.
* Quantiles of integers use KLL sketches, medians per key ``percentile_approx``.
* Heavy hitters use ``approx_top_k``, which tracks a fixed number of groups.
* Per-token counts use a count-min sketch of ``depth x width`` cells built as
  a grouped count over cell coordinates; the sketch table has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_k: int = 14) -> DataFrame:
    """One row: an HLL estimate of distinct values of ``col`` (about 1% error at lg_k=14)."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("distinct"))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_k: int = 14) -> DataFrame:
    """Per key group, exact row count and an HLL estimate of distinct ``col``.

    The sketch keeps exact coupons while a group is small, so small groups are
    counted exactly and large ones within about 1%.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias(out),
    )


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], k: int = 16_000) -> DataFrame:
    """``(p, v)`` per probability for 64-bit integers; no rows if empty.

    Each ``v`` is a value of ``col``, found with a KLL sketch.  At this ``k``
    its rank is off by less than 0.0005 of all rows.
    """
    sketch = df.agg(F.kll_sketch_agg_bigint(col, k).alias("sketch"), F.count(col).alias("n")).filter(F.col("n") > 0)
    ranks = F.array(*[F.lit(float(p)) for p in probs])
    values = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    return sketch.select(F.inline(F.arrays_zip(ranks.alias("p"), values.alias("v"))))


def approx_median_by(df: DataFrame, key: str, col: str, accuracy: int = 1000) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(col).alias("n"), F.percentile_approx(col, 0.5, accuracy).cast("double").alias("median")
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float, tracked: int = 20_000) -> DataFrame:
    """String key groups holding at least ``share`` of all rows, with estimated counts.

    ``approx_top_k`` tracks ``tracked`` groups, whatever the input's size.  Its
    estimates are then off by a small part of ``share``, so all groups of at
    least ``share`` are returned, and none below half of it.
    """
    joined = F.to_json(F.struct(*keys))
    # No more than 2 / share groups can hold half of ``share`` each.
    found = df.agg(F.call_function("approx_top_k", joined, F.lit(math.ceil(2 / share)), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("n"))
    rows = found.select("n", F.inline("top")).filter(F.col("count") >= 0.75 * share * F.col("n"))
    parts = F.from_json("item", ", ".join(f"{k} string" for k in keys))
    return rows.select(parts.alias("item"), F.col("count").alias("est_hits")).select("item.*", "est_hits")


def count_min_counts(items: DataFrame, col: str, eps: float = 0.0005, delta: float = 0.01) -> DataFrame:
    """``(item, est_n)``: count-min estimates for every distinct item.

    The sketch has depth ceil(ln(1/delta)) rows of width ceil(e/eps) cells;
    each occurrence adds one to one cell per row, chosen by a seeded hash.
    An item's estimate is its smallest cell, never below its true count and,
    with probability 1-delta, at most eps*N above it.  The sketch table has
    depth*width rows whatever the input size, which bounds the broadcast.
    """
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = lambda: F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    cell = F.pmod(F.xxhash64(F.col("row"), F.col(col)), F.lit(width)).alias("cell")
    present = items.filter(F.col(col).isNotNull())
    # Each occurrence adds one to one cell per row; partial aggregation keeps
    # at most depth*width cells per task before the shuffle.
    sketch = present.select(col, rows()).select("row", cell).groupBy("row", "cell").agg(F.count(F.lit(1)).alias("cnt"))
    probes = present.select(col).distinct().select(col, rows()).select(col, "row", cell)
    return probes.join(F.broadcast(sketch), ["row", "cell"]).groupBy(col).agg(F.min("cnt").alias("est_n"))
