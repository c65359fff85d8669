"""Filters and grouped aggregates: sums, means, extremes, summaries, medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.sinks import save_result


def range_filter(df: DataFrame, col: str, gt=None, lt=None) -> DataFrame:
    """Rows with ``gt < col < lt`` (both bounds exclusive; None means open)."""
    cond = F.lit(True)
    if gt is not None:
        cond = cond & (F.col(col) > gt)
    if lt is not None:
        cond = cond & (F.col(col) < lt)
    return df.filter(cond)


def having_filter(totals: DataFrame, col: str, gt=None) -> DataFrame:
    """Groups whose aggregate is strictly above ``gt`` (None keeps all)."""
    return range_filter(totals, col, gt=gt)


def group_sum(df: DataFrame, keys: Sequence[str], value: str, total: str = "total", count: str | None = None) -> DataFrame:
    aggs = [F.sum(value).cast("bigint").alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def group_average(df: DataFrame, keys: Sequence[str], value: str, mean: str = "mean") -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(value).alias(mean))


def global_max_min(df: DataFrame, value: str) -> DataFrame:
    """Two rows ``(stat, v)``: ``max`` and ``min``; no rows for empty input."""
    return (
        df.agg(F.max(value).alias("max"), F.min(value).alias("min"))
        .unpivot([], ["max", "min"], "stat", "v")
        .filter(F.col("v").isNotNull())
    )


def filter_sum_filter(
    df: DataFrame, keys: Sequence[str], value: str, gt=100, lt=10000, total_gt=5000
) -> DataFrame:
    """WHERE gt < value < lt, GROUP BY keys with SUM, HAVING total > total_gt."""
    return (
        df.transform(lambda d: range_filter(d, value, gt, lt))
        .transform(lambda d: group_sum(d, keys, value))
        .transform(lambda d: having_filter(d, "total", total_gt))
    )


def summary_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, min, max, mean and population standard deviation per key."""
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.avg(value).alias("mean"),
        F.coalesce(F.stddev_pop(value), F.lit(0.0)).alias("sd"),
    )


def max_min_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.max(value).alias("hi"), F.min(value).alias("lo"), F.count(value).alias("n")
    )


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact ``(key, n, lo, hi, median)`` per key without holding a key's values.

    Values are counted per key and dealt out by ranges of (key, value), so a hot
    key is spread over many parts.  Adding up the parts' counts shows in which
    of them the middle ranks lie, and only those are ranked value by value.
    """
    rows = df.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(value).alias("v"))
    counts = rows.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    # The parts are stored with their number, so that a lost task can't change them.
    dealt = save_result(counts.repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("k")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("k", "part").agg(F.sum("c").alias("held"), F.min("v").alias("low"), F.max("v").alias("high"))
    parts = parts.select(
        "k", "part", "held",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(whole).alias("n"),
        F.min("low").over(whole).alias("lo"),
        F.max("high").over(whole).alias("hi"),
    )
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = parts.filter((F.col("before") < second) & (F.col("before") + F.col("held") >= first))
    running = Window.partitionBy("k", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.join(middle, ["k", "part"]).withColumn("upto", F.col("before") + F.sum("c").over(running))

    def at(rank):
        return F.max(F.when((F.col("upto") - F.col("c") < rank) & (rank <= F.col("upto")), F.col("v").cast("double")))

    return ranked.groupBy("k", "n", "lo", "hi").agg(((at(first) + at(second)) / 2).alias("median")).withColumnRenamed("k", key)
