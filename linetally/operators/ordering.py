"""Sorting, secondary sort, ranked top-N and top-N per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def multi_key_sort(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Global ascending sort; Spark range-partitions on all sort columns, so a
    hot first key is still spread over many tasks by the next columns."""
    return df.orderBy(*cols)


def sorted_group_values(df: DataFrame, keys: Sequence[str], value: str, out: str = "vs") -> DataFrame:
    """One row per key with all its values ascending, duplicates kept.

    Values are first counted per ``(key, value)`` with partial aggregation,
    so the shuffle carries distinct values with their multiplicity; the list
    is expanded only in the final row.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return counted.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_c").alias("c")))),
                lambda x: F.array_repeat(x["v"], x["c"].cast("int")),
            )
        ).alias(out)
    )


def render_list(c: Column | str, sep: str = ",") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.transform(col, lambda x: x.cast("string")), sep)


def top_n(df: DataFrame, value: str, n: int = 3, distinct: bool = True) -> DataFrame:
    """``(rnk, v)``: the n largest values numbered from 1, largest first.

    The cut happens before numbering (a take-ordered top-k that keeps n rows
    per task), and the numbering window then sees only those n rows.
    """
    vals = df.select(F.col(value).alias("v")).filter(F.col("v").isNotNull())
    if distinct:
        vals = vals.distinct()
    top = vals.orderBy(F.col("v").desc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("v").desc())).cast("bigint").alias("rnk"), "v")


def competition_top(df: DataFrame, order: str, n: int, rank: str = "rnk") -> DataFrame:
    """Rows whose competition rank by ``order`` descending is at most ``n``.

    The n-th largest value is found first with a bounded take-ordered step;
    every row at or above it is kept (ties at the cut included).  Only the at
    most ``n`` distinct values among them are ranked, however many rows tie.
    """
    cut = df.select(F.col(order).alias("_o")).orderBy(F.col("_o").desc()).limit(n).agg(F.min("_o").alias("_cut"))
    # The cut is a single row, so broadcasting it is bounded by construction.
    kept = df.join(F.broadcast(cut), F.col(order) >= F.col("_cut")).drop("_cut")
    better = Window.orderBy(F.col("_value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    values = kept.groupBy(F.col(order).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = values.select("_value", (F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1).cast("bigint").alias(rank))
    return kept.join(F.broadcast(ranks), F.col(order) == F.col("_value")).drop("_value")


def top_n_per_key(
    df: DataFrame, key: str, value: str, n: int = 3, distinct: bool = True, salt_buckets: int = 64
) -> DataFrame:
    """``(key, rnk, v)``: each key's n largest values, rank 1 the largest.

    Two-level top-N: values are first ranked inside ``(key, salt)`` groups,
    where the salt is a hash of the value, and only each group's best n go on
    to the per-key ranking.  A key holding a large share of all rows is thus
    spread over ``salt_buckets`` tasks.
    """
    vals = df.select(key, value).filter(F.col(value).isNotNull())
    if distinct:
        vals = vals.distinct()
    salt = F.pmod(F.xxhash64(F.col(value)), F.lit(salt_buckets))
    local = (
        vals.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(F.col(value).desc())))
        .filter(F.col("_r") <= n)
    )
    ranked = local.withColumn("rnk", F.row_number().over(Window.partitionBy(key).orderBy(F.col(value).desc())).cast("bigint"))
    return ranked.filter(F.col("rnk") <= n).select(key, "rnk", value)


def number_rows(df: DataFrame, group: Sequence[str], slice_of: Column, order: Sequence[Column | str], number: str) -> DataFrame:
    """``df`` with ``number``: each row's place in its group, from 0, by ``order``.

    A window over the group alone would sort a group of any size in one task.
    ``slice_of`` cuts groups into slices, such as a stretch of a file or of time,
    and has to rise with ``order``.  Each slice is sorted by itself and adds the
    rows that earlier slices of its group hold.  Rows with a null in ``group``
    or their slice are left out.
    """
    keys = [*group, "_slice"]
    cut = df.withColumn("_slice", slice_of)
    held = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_held"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select(*keys, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    placed = cut.withColumn("_place", place).join(before, keys)
    return placed.select(*df.columns, (F.col("_before") + F.col("_place")).alias(number))


def next_rows(df: DataFrame, group: Sequence[str], slice_of: Column, order: Sequence[str], following: str) -> DataFrame:
    """``df`` with ``following``: the next row of the group by ``order`` as a struct, null behind the last.

    Groups are cut into slices as in ``number_rows``.  The last row of a slice is
    followed by the first one of the next slice that its group has.
    """
    keys = [*group, "_slice"]
    row = F.struct(*order, *[c for c in df.columns if c not in [*group, *order]])
    cut = df.withColumn("_slice", slice_of).withColumn("_row", row)
    firsts = cut.groupBy(*keys).agg(F.min("_row").alias("_first"))
    onward = firsts.select(*keys, F.lead("_first").over(Window.partitionBy(*group).orderBy("_slice")).alias("_onward"))
    inside = F.lead("_row").over(Window.partitionBy(*keys).orderBy("_row"))
    placed = cut.withColumn("_inside", inside).join(onward, keys)
    return placed.select(*df.columns, F.coalesce("_inside", "_onward").alias(following))
