"""Family-tree jobs over ``family_lines`` (``child<TAB>parent`` edges).

Names are kept whole and exact; repeated edges, self-loops and cycles are
allowed.  Path joins keep every path (rows repeat); closure, depth and
components work on distinct edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import graph, joins, records
from linetally.plans._common import output_dirs, publish, quarantine
from linetally.sources.tables import read_lines


def edges(spark: SparkSession, tables_dir: str, cols=("file", "offset", "value")) -> DataFrame:
    """Classified edge lines (``child``, ``parent``, ``reason``)."""
    return records.classify_edges(read_lines(spark, tables_dir, "family_lines").select(*cols))


def good_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.good(edges(spark, tables_dir, ("value",))).select("child", "parent")


def grandparent_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every two-edge path; writes ``grandchild<TAB>grandparent`` lines."""
    out, bad_dir = output_dirs(spark, "grandparent", out_dir)
    return publish_grandparents(read_lines(spark, tables_dir, "family_lines").select("file", "offset", "value"), out, bad_dir)


def publish_grandparents(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Every two-edge path of ``raw`` edge lines, as ``grandchild<TAB>grandparent``."""
    quarantine(records.rejected(records.classify_edges(raw)), bad_dir)
    good = records.good(records.classify_edges(raw.select("value"))).select("child", "parent")
    return publish(joins.two_hop_join(good), out, ["grandchild", "grandparent"])


def grandparent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.two_hop_join(good_edges(spark, tables_dir))


def great_grandparent_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.three_hop_join(good_edges(spark, tables_dir))


def grandchildren_per_grandparent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grandparent_pairs(spark, tables_dir).groupBy("grandparent").agg(
        F.count(F.lit(1)).alias("paths"), F.count_distinct("grandchild").alias("grandchildren")
    )


def ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.ancestor_closure(good_edges(spark, tables_dir))


def descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.descendant_counts(ancestor_closure(spark, tables_dir))


def generation_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.generation_depth(good_edges(spark, tables_dir))


def family_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(good_edges(spark, tables_dir))


def related_parents_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parents of a common child who are related; writes ``parent_a<TAB>parent_b<TAB>children<TAB>distance<TAB>ancestor``."""
    out, _ = output_dirs(spark, "related_parents", out_dir)
    found = graph.related_parents(good_edges(spark, tables_dir))
    return publish(found, out, found.columns)


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

_EDGES_SQL = r"""
SELECT f[1] AS child, f[2] AS parent FROM (
  SELECT *, CASE WHEN regexp_replace(value, '\t+$', '') = '' AND value <> '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM family_lines WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[\x00-\x20]*$'))
WHERE len(f) >= 2
"""

GRANDPARENT_SQL = f"""
SELECT a.child AS grandchild, b.parent AS grandparent FROM ({_EDGES_SQL}) a JOIN ({_EDGES_SQL}) b ON a.parent = b.child
"""

GREAT_GRANDPARENT_SQL = f"""
SELECT a.child AS descendant, c.parent AS ancestor
FROM ({_EDGES_SQL}) a JOIN ({_EDGES_SQL}) b ON a.parent = b.child JOIN ({_EDGES_SQL}) c ON b.parent = c.child
"""

GRANDCHILDREN_PER_GRANDPARENT_SQL = f"""
SELECT grandparent, count(*)::BIGINT AS paths, count(DISTINCT grandchild)::BIGINT AS grandchildren
FROM ({GRANDPARENT_SQL}) GROUP BY grandparent
"""

RELATED_PARENTS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT DISTINCT child, parent FROM ({_EDGES_SQL})),
walk AS (
  SELECT child AS person, parent AS ancestor, 1 AS steps FROM e
  UNION
  SELECT person, parent, steps + 1 FROM walk JOIN e ON ancestor = child WHERE steps < 40),
line AS MATERIALIZED (
  SELECT person, ancestor, min(steps) AS steps FROM (SELECT * FROM walk UNION ALL SELECT DISTINCT parent, parent, 0 FROM e) GROUP BY 1, 2),
couple AS (
  SELECT a.parent AS parent_a, b.parent AS parent_b, count(*)::BIGINT AS children
  FROM e a JOIN e b ON a.child = b.child AND a.parent < b.parent GROUP BY 1, 2)
SELECT parent_a, parent_b, any_value(children) AS children, min(x.steps + y.steps)::INTEGER AS distance,
       arg_min(x.ancestor, (x.steps + y.steps, x.ancestor)) AS ancestor
FROM couple JOIN line x ON x.person = parent_a JOIN line y ON y.person = parent_b AND y.ancestor = x.ancestor
GROUP BY parent_a, parent_b
"""
