"""Jobs over the delimited record feeds: scores, numbers, costs, pairs, prices.

Each feed is parsed by its classifier in ``operators.records``; jobs use the
``ok`` lines and quarantine the lines with a wrong field count or a bad number
(blank and null lines are skipped silently).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import aggregates, dedup, ordering, records, sketches
from linetally.plans._common import output_dirs, publish, quarantine
from linetally.sources.sinks import clustered_sink, text_sink
from linetally.sources.tables import read_lines
from linetally.sources.workspace import work_dir


ALL = ("file", "offset", "value")
VALUE = ("value",)


def _classified(spark: SparkSession, tables_dir: str, table: str, classify, cols) -> DataFrame:
    return classify(read_lines(spark, tables_dir, table).select(*cols))


def scores(spark, tables_dir, cols=ALL):
    return _classified(spark, tables_dir, "score_lines", records.classify_scores, cols)


def numbers(spark, tables_dir, cols=ALL):
    return _classified(spark, tables_dir, "number_lines", records.classify_numbers, cols)


def costs(spark, tables_dir, cols=ALL):
    return _classified(spark, tables_dir, "cost_lines", records.classify_costs, cols)


def pairs(spark, tables_dir, cols=ALL):
    return _classified(spark, tables_dir, "pair_lines", records.classify_keyed_ints, cols)


def prices(spark, tables_dir, cols=ALL):
    return _classified(
        spark, tables_dir, "price_lines", lambda d: records.classify_keyed_ints(d, "item", "price"), cols
    )


# ----------------------------------------------------------------- scores ---

def score_average_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score per name; writes ``name<TAB>mean``, a quarantine and a
    per-reason count of rejected lines (``<out>-report``)."""
    out, bad_dir = output_dirs(spark, "score_average", out_dir)
    return publish_score_average(read_lines(spark, tables_dir, "score_lines").select(*ALL), out, bad_dir)


def publish_score_average(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Mean score per name of ``raw`` lines, with quarantine and report."""
    lines = records.classify_scores(raw)
    bad = records.rejected(lines)
    quarantine(bad, bad_dir)
    report = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    text_sink(report, out.rstrip("/") + "-report", ["reason", "lines"])
    means = aggregates.group_average(records.good(lines), ["name"], "score")
    return publish(means, out, ["name", "mean"])


def score_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, mean)`` without writing files."""
    return aggregates.group_average(records.good(scores(spark, tables_dir, VALUE)), ["name"], "score")


def parse_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(file, offset, name, score, ok)`` for every non-blank line."""
    lines = scores(spark, tables_dir).filter(~F.col("reason").isin(records.NULL, records.BLANK))
    ok = F.col("reason") == records.OK
    return lines.select("file", "offset", "name", F.when(ok, F.col("score")).alias("score"), ok.alias("ok"))


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.summary_stats(records.good(scores(spark, tables_dir, VALUE)), ["name"], "score")


def approx_median_score_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_median_by(records.good(scores(spark, tables_dir, VALUE)), "name", "score")


# ---------------------------------------------------------------- numbers ---

def max_min_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Global max and min; writes ``MaxVal:<TAB>v`` and ``minVal:<TAB>v``."""
    out, bad_dir = output_dirs(spark, "max_min", out_dir)
    return publish_max_min(read_lines(spark, tables_dir, "number_lines").select(*ALL), out, bad_dir)


def publish_max_min(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Global extremes of ``raw`` number lines, labelled text and quarantine."""
    lines = records.classify_numbers(raw)
    quarantine(records.rejected(lines), bad_dir)
    result = aggregates.global_max_min(records.good(lines), "v")
    # Labels of the classic two-line output: "MaxVal:" for the maximum, "minVal:" for the minimum.
    label = F.when(F.col("stat") == "max", F.lit("MaxVal:")).otherwise(F.lit("minVal:"))
    return publish(result.orderBy(F.col("stat").desc()), out, [label, "v"])


def max_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(stat, v)`` global extremes without writing files."""
    return aggregates.global_max_min(records.good(numbers(spark, tables_dir, VALUE)), "v")


def max_min_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.max_min_per_group(records.good(numbers(spark, tables_dir, ("file", "value"))), ["file"], "v").select(
        "file", "hi", "lo", "n"
    )


def extreme_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good line holding the global maximum or minimum value."""
    good = records.good(numbers(spark, tables_dir)).select("file", "offset", "v")
    ext = aggregates.global_max_min(good, "v").withColumnRenamed("v", "x")
    # ``ext`` has at most two rows, so the broadcast is bounded by construction.
    return good.join(F.broadcast(ext), good["v"] == ext["x"]).select("stat", "file", "offset", "v")


# ------------------------------------------------------------------ costs ---

def top_costs_job(spark: SparkSession, tables_dir: str, n: int = 3, out_dir: str | None = None) -> DataFrame:
    """The n largest distinct costs, ranked; writes ``rnk<TAB>v``."""
    out, bad_dir = output_dirs(spark, "top_costs", out_dir)
    return publish_top_costs(read_lines(spark, tables_dir, "cost_lines").select(*ALL), out, bad_dir, n)


def publish_top_costs(raw: DataFrame, out: str, bad_dir: str, n: int = 3) -> DataFrame:
    """The n largest distinct costs of ``raw`` cost lines, ranked, as text."""
    lines = records.classify_costs(raw)
    quarantine(records.rejected(lines).filter(F.col("reason") == records.NUMBER), bad_dir)
    return publish(ordering.top_n(records.good(lines), "cost", n, distinct=True), out, ["rnk", "v"])


def top_costs(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """``(rnk, v)``: the n largest distinct costs, without writing files."""
    return ordering.top_n(records.good(costs(spark, tables_dir, VALUE)), "cost", n, distinct=True)


def top_costs_with_repeats(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ordering.top_n(records.good(costs(spark, tables_dir, VALUE)), "cost", n, distinct=False)


def wellformed_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_wellformed(
        read_lines(spark, tables_dir, "cost_lines").select("file", "offset", "value"), ",", 4
    )


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_quantiles(records.good(costs(spark, tables_dir, VALUE)), "cost", [0.5, 0.9, 0.99, 0.999])


# ------------------------------------------------------------------ pairs ---

def sorted_values_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All values of each key ascending; writes ``key<TAB>v1,v2,...`` by key."""
    out, bad_dir = output_dirs(spark, "sorted_values", out_dir)
    return publish_sorted_values(read_lines(spark, tables_dir, "pair_lines").select(*ALL), out, bad_dir)


def publish_sorted_values(raw: DataFrame, out: str, bad_dir: str) -> DataFrame:
    """Ascending values per key of ``raw`` pair lines, as ``key<TAB>v1,v2,...``."""
    lines = records.classify_keyed_ints(raw)
    quarantine(records.rejected(lines), bad_dir)
    result = ordering.sorted_group_values(records.good(lines), ["k"], "v").withColumnRenamed("k", "key")
    return publish(result.orderBy("key"), out, ["key", ordering.render_list("vs")])


def sorted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, vs)`` without writing files."""
    good = records.good(pairs(spark, tables_dir, VALUE))
    return ordering.sorted_group_values(good, ["k"], "v").withColumnRenamed("k", "key")


def parsed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(k, v)`` from pair lines with the generic positional parser, bad lines dropped."""
    lines = read_lines(spark, tables_dir, "pair_lines").select("value")
    return records.parse_delimited(lines, [("k", 0, "string"), ("v", 1, "bigint")], "\t", trim=True, on_error="drop")


def multi_key_sort_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.multi_key_sort(records.good(pairs(spark, tables_dir, VALUE)).select("k", "v"), ["k", "v"])


def median_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.exact_median(records.good(pairs(spark, tables_dir, VALUE)).select("k", "v"), "k", "v")


def top_values_per_key(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return ordering.top_n_per_key(records.good(pairs(spark, tables_dir, VALUE)), "k", "v", n)


def clustered_pairs_write(
    spark: SparkSession, tables_dir: str, num_files: int = 16, out_dir: str | None = None
) -> DataFrame:
    """Write ``k<TAB>v`` so each key is in one file, files sorted; read back."""
    out = out_dir or work_dir(spark, "clustered_pairs")
    good = records.good(pairs(spark, tables_dir, VALUE)).select("k", "v")
    clustered_sink(good, out, ["k"], ["v"], num_files)
    back = spark.read.text(out, lineSep="\n")
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(F.get(parts, 0).alias("k"), F.get(parts, 1).cast("bigint").alias("v"))


# ----------------------------------------------------------------- prices ---

def price_filter_sum_job(
    spark: SparkSession, tables_dir: str, gt: int = 100, lt: int = 10000, total_gt: int | None = 5000,
    out_dir: str | None = None,
) -> DataFrame:
    """100 < price < 10000, sum per item, keep sums above 5000; ``item<TAB>total``."""
    out, bad_dir = output_dirs(spark, "price_filter_sum", out_dir)
    raw = read_lines(spark, tables_dir, "price_lines").select(*ALL)
    return publish_price_filter_sum(raw, out, bad_dir, gt, lt, total_gt)


def publish_price_filter_sum(
    raw: DataFrame, out: str, bad_dir: str, gt: int = 100, lt: int = 10000, total_gt: int | None = 5000
) -> DataFrame:
    """The price filter-sum-filter chain over ``raw`` price lines, as text."""
    lines = records.classify_keyed_ints(raw, "item", "price")
    quarantine(records.rejected(lines), bad_dir)
    result = aggregates.filter_sum_filter(records.good(lines), ["item"], "price", gt, lt, total_gt)
    return publish(result, out, ["item", "total"])


def price_totals(spark: SparkSession, tables_dir: str, gt=100, lt=10000, total_gt=5000) -> DataFrame:
    return aggregates.filter_sum_filter(records.good(prices(spark, tables_dir, VALUE)), ["item"], "price", gt, lt, total_gt)


def group_sum_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.group_sum(records.good(prices(spark, tables_dir, VALUE)), ["item"], "price", "total", "n")


def price_sum_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_totals(spark, tables_dir, total_gt=None)


def items_over_total(spark: SparkSession, tables_dir: str, total_gt: int = 5000) -> DataFrame:
    """Items whose sum of all valid prices is strictly above ``total_gt``."""
    return aggregates.having_filter(group_sum_prices(spark, tables_dir), "total", total_gt)


def range_filter_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = records.good(prices(spark, tables_dir)).select("file", "offset", "item", "price")
    return aggregates.range_filter(good, "price", 100, 10000)


def top_items_by_total(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return ordering.competition_top(price_totals(spark, tables_dir), "total", n).select("rnk", "item", "total")


# ---------------------------------------------------------------- reports ---

def split_keys_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names, items and keys in several spellings, which split averages, sums and lists.

    Writes ``source<TAB>spelling<TAB>lines<TAB>usual``.
    """
    out, _ = output_dirs(spark, "split_keys", out_dir)
    feeds = {"score_lines": (scores, "name"), "price_lines": (prices, "item"), "pair_lines": (pairs, "k")}
    keys = [
        records.good(read(spark, tables_dir, VALUE)).select(F.lit(table).alias("source"), F.col(key).alias("spelling"))
        for table, (read, key) in feeds.items()
    ]
    found = dedup.split_keys(keys[0].union(keys[1]).union(keys[2]))
    return publish(found, out, found.columns)


def bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per table and reason (null, blank, fields, number, ok)."""
    from linetally.plans import family

    feeds = {
        "score_lines": scores,
        "number_lines": numbers,
        "cost_lines": costs,
        "pair_lines": pairs,
        "price_lines": prices,
        "family_lines": family.edges,
    }
    parts = [
        fn(spark, tables_dir, VALUE).groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("table_name"), "reason", "lines"
        )
        for name, fn in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

_BLANK = r"regexp_matches(value, '^[\x00-\x20]*$')"
_STRIP = r"regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

SCORE_LINES_SQL = rf"""
SELECT file, "offset", value, f[1] AS name,
  CASE WHEN len(f) >= 2 AND regexp_matches(f[2], {_DEC}) AND isfinite(TRY_CAST(f[2] AS DOUBLE))
       THEN TRY_CAST(f[2] AS DOUBLE) END AS score,
  CASE WHEN value IS NULL THEN 'null' WHEN {_BLANK} THEN 'blank' WHEN len(f) < 2 THEN 'fields'
       WHEN NOT (regexp_matches(f[2], {_DEC}) AND isfinite(TRY_CAST(f[2] AS DOUBLE))) THEN 'number'
       ELSE 'ok' END AS reason
FROM (SELECT *, regexp_extract_all(value, '[^ \t\n\r\f\x0B]+') AS f FROM score_lines)
"""

NUMBER_LINES_SQL = rf"""
SELECT file, "offset", value, CASE WHEN regexp_matches(s, {_INT}) THEN TRY_CAST(s AS BIGINT) END AS v,
  CASE WHEN value IS NULL THEN 'null' WHEN {_BLANK} THEN 'blank'
       WHEN NOT regexp_matches(s, {_INT}) OR TRY_CAST(s AS BIGINT) IS NULL THEN 'number' ELSE 'ok' END AS reason
FROM (SELECT *, {_STRIP} AS s FROM number_lines)
"""


def _split_sql(expr: str, sep: str) -> str:
    return (
        f"CASE WHEN regexp_replace({expr}, '({sep})+$', '') = '' AND {expr} <> '' THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({expr}, '({sep})+$', ''), '{sep}') END"
    )


COST_LINES_SQL = rf"""
SELECT file, "offset", value, TRY_CAST(c AS BIGINT) AS cost,
  CASE WHEN value IS NULL THEN 'null' WHEN {_BLANK} THEN 'blank' WHEN len(f) <> 4 THEN 'fields'
       WHEN NOT regexp_matches(c, {_INT}) OR TRY_CAST(c AS BIGINT) IS NULL THEN 'number' ELSE 'ok' END AS reason
FROM (SELECT *, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
      FROM (SELECT *, {_split_sql('value', ',')} AS f FROM cost_lines))
"""


def _keyed_sql(table: str, key: str, val: str) -> str:
    return rf"""
SELECT file, "offset", value, f[1] AS {key}, TRY_CAST(f[2] AS BIGINT) AS {val},
  CASE WHEN value IS NULL THEN 'null' WHEN {_BLANK} THEN 'blank' WHEN len(f) < 2 THEN 'fields'
       WHEN NOT regexp_matches(f[2], {_INT}) OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'number' ELSE 'ok' END AS reason
FROM (SELECT *, {_split_sql('s', chr(9))} AS f FROM (SELECT *, {_STRIP} AS s FROM {table}))
"""


PAIR_LINES_SQL = _keyed_sql("pair_lines", "k", "v")
PRICE_LINES_SQL = _keyed_sql("price_lines", "item", "price")

SCORE_AVERAGE_SQL = f"SELECT name, avg(score) AS mean FROM ({SCORE_LINES_SQL}) WHERE reason = 'ok' GROUP BY name"

PARSE_SCORE_LINES_SQL = f"""
SELECT file, "offset", name, CASE WHEN reason = 'ok' THEN score END AS score, reason = 'ok' AS ok
FROM ({SCORE_LINES_SQL}) WHERE reason NOT IN ('null', 'blank')
"""

SCORE_SUMMARY_SQL = f"""
SELECT name, count(*)::BIGINT AS n, min(score) AS lo, max(score) AS hi, avg(score) AS mean,
       coalesce(stddev_pop(score), 0.0) AS sd
FROM ({SCORE_LINES_SQL}) WHERE reason = 'ok' GROUP BY name
"""

MAX_MIN_SQL = f"""
SELECT * FROM (
  SELECT 'max' AS stat, max(v) AS v FROM ({NUMBER_LINES_SQL}) WHERE reason = 'ok'
  UNION ALL SELECT 'min', min(v) FROM ({NUMBER_LINES_SQL}) WHERE reason = 'ok') WHERE v IS NOT NULL
"""

MAX_MIN_PER_FILE_SQL = f"""
SELECT file, max(v) AS hi, min(v) AS lo, count(*)::BIGINT AS n FROM ({NUMBER_LINES_SQL}) WHERE reason = 'ok' GROUP BY file
"""

EXTREME_NUMBER_LINES_SQL = f"""
WITH g AS (SELECT * FROM ({NUMBER_LINES_SQL}) WHERE reason = 'ok')
SELECT 'max' AS stat, file, "offset", v FROM g WHERE v = (SELECT max(v) FROM g)
UNION ALL SELECT 'min', file, "offset", v FROM g WHERE v = (SELECT min(v) FROM g)
"""

TOP_COSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY v DESC)::BIGINT AS rnk, v FROM (
  SELECT DISTINCT cost AS v FROM ({COST_LINES_SQL}) WHERE reason = 'ok' ORDER BY v DESC LIMIT 3)
"""

TOP_COSTS_WITH_REPEATS_SQL = f"""
SELECT rnk, v FROM (SELECT row_number() OVER (ORDER BY cost DESC)::BIGINT AS rnk, cost AS v
                    FROM ({COST_LINES_SQL}) WHERE reason = 'ok') WHERE rnk <= 10
"""

WELLFORMED_COST_LINES_SQL = f"""
SELECT file, "offset", value FROM ({COST_LINES_SQL}) WHERE reason IN ('ok', 'number')
"""

SORTED_VALUES_SQL = f"""
SELECT k AS key, list(v ORDER BY v) AS vs FROM ({PAIR_LINES_SQL}) WHERE reason = 'ok' GROUP BY k
"""

MULTI_KEY_SORT_PAIRS_SQL = f"SELECT k, v FROM ({PAIR_LINES_SQL}) WHERE reason = 'ok' ORDER BY k, v"

CLUSTERED_PAIRS_SQL = MULTI_KEY_SORT_PAIRS_SQL

MEDIAN_VALUE_PER_KEY_SQL = f"""
SELECT k, count(*)::BIGINT AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v::DOUBLE, 0.5) AS median
FROM ({PAIR_LINES_SQL}) WHERE reason = 'ok' GROUP BY k
"""

TOP_VALUES_PER_KEY_SQL = f"""
SELECT k, rnk, v FROM (
  SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v DESC)::BIGINT AS rnk
  FROM (SELECT DISTINCT k, v FROM ({PAIR_LINES_SQL}) WHERE reason = 'ok')) WHERE rnk <= 3
"""

PRICE_SUM_IN_RANGE_SQL = f"""
SELECT item, sum(price)::BIGINT AS total FROM ({PRICE_LINES_SQL})
WHERE reason = 'ok' AND price > 100 AND price < 10000 GROUP BY item
"""

PRICE_FILTER_SUM_SQL = f"SELECT * FROM ({PRICE_SUM_IN_RANGE_SQL}) WHERE total > 5000"

GROUP_SUM_PRICES_SQL = f"""
SELECT item, sum(price)::BIGINT AS total, count(*)::BIGINT AS n FROM ({PRICE_LINES_SQL}) WHERE reason = 'ok' GROUP BY item
"""

RANGE_FILTER_PRICES_SQL = f"""
SELECT file, "offset", item, price FROM ({PRICE_LINES_SQL}) WHERE reason = 'ok' AND price > 100 AND price < 10000
"""

TOP_ITEMS_BY_TOTAL_SQL = f"""
SELECT * FROM (SELECT rank() OVER (ORDER BY total DESC)::BIGINT AS rnk, item, total FROM ({PRICE_FILTER_SUM_SQL}))
WHERE rnk <= 20
"""

ITEMS_OVER_TOTAL_SQL = f"SELECT * FROM ({GROUP_SUM_PRICES_SQL}) WHERE total > 5000"
