"""Search jobs: what visitors typed into the site search, answered from the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.logs import form_text, query_parameter
from linetally.functions.text import tokens
from linetally.operators import search
from linetally.plans import corpus, weblog
from linetally.plans._common import output_dirs, publish
from linetally.sources.sinks import save_table

SEARCH_PAGE = "/search?"


def searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query, searches, words)``: each distinct query of the access log with its distinct tokens in order.

    A query is the first ``q`` parameter of a GET or POST request for the search
    page.  Queries without a token, with a broken escape or with invalid UTF-8 are left out.
    """
    hits = weblog.url_hit_count(spark, tables_dir).filter(F.col("url").startswith(SEARCH_PAGE))
    typed = hits.select(form_text(query_parameter("url", "q")).alias("query"), "hits").filter(F.size(tokens("query")) > 0)
    counted = typed.groupBy("query").agg(F.sum("hits").cast("bigint").alias("searches"))
    return counted.withColumn("words", F.array_sort(F.array_distinct(tokens("query"))))


def one_line(c: str):
    """Text that fits into one field of a line: tabs and line ends are written as escapes."""
    return F.replace(F.replace(F.replace(F.col(c), F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def search_results_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10, index: DataFrame | None = None
) -> DataFrame:
    """Each query's ``n`` best documents, ranked from 1; a query that finds nothing has one row of rank 0.

    Writes ``query<TAB>searches<TAB>rnk<TAB>doc<TAB>score`` lines.  ``index`` is a
    stored ``(word, doc, tf)`` table, so that the corpus needn't be read again.
    """
    out, _ = output_dirs(spark, "search_results", out_dir)
    asked = save_table(searches(spark, tables_dir), "searches")
    tf = save_table(corpus.term_frequency(spark, tables_dir), "index") if index is None else index
    found = asked.join(search.rank_documents(asked, tf, n), "words", "left")
    rows = found.select("query", "searches", F.coalesce("rnk", F.lit(0)).cast("bigint").alias("rnk"), "doc", "score")
    return publish(rows, out, [one_line("query"), "searches", "rnk", "doc", "score"])


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.  It scores every match and
# knows only queries of well-formed escapes.

SEARCH_RESULTS_SQL = rf"""
WITH asked AS (
  SELECT url_decode(replace(regexp_extract(url, '[?&]q=([^&]*)', 1), '+', ' ')) AS query, sum(hits)::BIGINT AS searches
  FROM ({weblog.URL_HIT_COUNT_SQL}) WHERE url LIKE '/search?%' GROUP BY 1),
q AS (SELECT *, list_distinct(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS words FROM asked),
tf AS MATERIALIZED ({corpus.TERM_FREQUENCY_SQL}),
lens AS (SELECT doc, sum(tf) AS len FROM tf GROUP BY doc),
tot AS (SELECT count(*) AS n, avg(len) AS avg FROM lens),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (
  SELECT query, doc, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avg))) AS score
  FROM (SELECT query, unnest(words) AS word FROM q) JOIN tf USING (word) JOIN df USING (word) JOIN lens USING (doc), tot
  GROUP BY query, doc),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, doc) AS rnk FROM s)
SELECT query, searches, coalesce(rnk, 0)::BIGINT AS rnk, doc, score
FROM q LEFT JOIN (SELECT * FROM r WHERE rnk <= 10) USING (query) WHERE len(words) > 0
"""
