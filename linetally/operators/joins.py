"""Equi-joins on record keys and path joins over child-to-parent edges.

No join here forces a broadcast: Spark's adaptive execution measures each side
at run time and broadcasts only a side below the configured threshold, and
splits skewed partitions (a department or address that many lines share)
when both sides are large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Many-to-one join on equal keys; repeated dimension keys multiply rows."""
    return facts.join(dim, on, how)


def lookup_join(
    facts: DataFrame, dim: DataFrame, left_on: str, right_on: str, cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add ``cols`` of ``dim`` to every fact row; unmatched rows get nulls."""
    right = dim.select(F.col(right_on).alias("_lookup_key"), *cols)
    return facts.join(right, facts[left_on] == right["_lookup_key"], how).drop("_lookup_key")


def two_hop_join(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """``(grandchild, grandparent)``: one row per path of exactly two edges."""
    a = edges.select(F.col(child).alias("grandchild"), F.col(parent).alias("mid"))
    b = edges.select(F.col(child).alias("mid"), F.col(parent).alias("grandparent"))
    return a.join(b, "mid").select("grandchild", "grandparent")


def three_hop_join(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """``(descendant, ancestor)``: one row per path of exactly three edges.

    The two-edge paths are joined with the single edges on the middle person,
    so every triple of edge lines gives one row.
    """
    two = two_hop_join(edges, child, parent).select(F.col("grandchild").alias("descendant"), F.col("grandparent").alias("mid"))
    c = edges.select(F.col(child).alias("mid"), F.col(parent).alias("ancestor"))
    return two.join(c, "mid").select("descendant", "ancestor")


def unmatched(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows of ``left`` whose key appears nowhere in ``right`` (null keys included)."""
    keys = right.select(F.col(right_on).alias("_k")).filter(F.col("_k").isNotNull())
    return left.join(keys, left[left_on] == keys["_k"], "left_anti")
