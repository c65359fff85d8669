"""Corpus jobs over ``doc_lines``: counts, indexes, totals and copies.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed, kept exactly.  A document is a file's base name unless a job says it
uses the full path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import dedup, ordering, search, sketches, text
from linetally.plans._common import output_dirs, publish
from linetally.sources.sinks import save_table
from linetally.sources.tables import read_lines, spread

TABLE = "doc_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_lines(spark, tables_dir, TABLE).select("file", "offset", "value"))


def publish_word_count(lines: DataFrame, out: str) -> DataFrame:
    """Count every token of ``lines``; write ``word<TAB>n`` lines sorted by word."""
    return publish(text.word_count(lines).orderBy("word"), out, ["word", "n"])


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token over all lines; write ``word<TAB>n`` lines sorted by word."""
    out, _ = output_dirs(spark, "word_count", out_dir)
    return publish_word_count(_lines(spark, tables_dir), out)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` without writing files."""
    return text.word_count(_lines(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc, tf)`` with the base name as document."""
    return text.term_frequency(text.with_document(_lines(spark, tables_dir)))


def publish_inverted_index(lines: DataFrame, out: str) -> DataFrame:
    """Index the tokens of ``lines`` by base-name document; write ``word<TAB>doc:tf;doc:tf``."""
    index = text.inverted_index(text.term_frequency(text.with_document(lines)))
    return publish(index, out, ["word", text.render_postings("postings")])


def inverted_index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index tokens by document; write ``word<TAB>doc:tf;doc:tf`` lines."""
    out, _ = output_dirs(spark, "inverted_index", out_dir)
    return publish_inverted_index(_lines(spark, tables_dir), out)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, postings)`` with base names as documents, without writing files."""
    return text.inverted_index(term_frequency(spark, tables_dir))


def inverted_index_full_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index where every full path is its own document."""
    tf = text.term_frequency(text.with_document(_lines(spark, tables_dir), full_path=True))
    return text.inverted_index(tf)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.document_frequency(term_frequency(spark, tables_dir))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.corpus_totals(_lines(spark, tables_dir))


def vocabulary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.vocabulary_per_file(_lines(spark, tables_dir))


def line_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.line_count_per_file(_lines(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file, offset, pos, word)`` for every token."""
    return text.tokenize(_lines(spark, tables_dir), keep=["file", "offset"], position=True)


def top_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Words whose competition rank by count is at most ``top``, ties kept."""
    return ordering.competition_top(word_count(spark, tables_dir), "n", top).select("rnk", "word", "n")


# Two frequent words of the corpus vocabulary, used as the default search.
DEFAULT_SEARCH_TERMS = ("tho", "fi")


def conjunctive_word_search(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS, index: DataFrame | None = None
) -> DataFrame:
    """Documents holding every term, scored by the summed term counts.

    ``index`` is a stored ``(word, doc, tf)`` table, such as a saved
    ``term_frequency``, for repeated searches without reading the corpus again.
    """
    return text.conjunctive_search(term_frequency(spark, tables_dir) if index is None else index, terms)


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with identical content and the smallest path of their group."""
    return dedup.duplicate_files(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: HLL estimate of distinct tokens and the exact token total."""
    toks = text.tokenize(_lines(spark, tables_dir))
    return toks.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", 14)).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates per token: never below the truth, bounded above."""
    return sketches.count_min_counts(text.tokenize(_lines(spark, tables_dir)), "word")


def document_keywords_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` words that set each document apart; writes ``doc<TAB>rnk<TAB>word<TAB>tf<TAB>weight``."""
    out, _ = output_dirs(spark, "document_keywords", out_dir)
    found = search.keywords(save_table(term_frequency(spark, tables_dir), "index"), n)
    return publish(found, out, found.columns)


def word_pairs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neighbouring words, counted and compared with chance; writes ``word<TAB>next_word<TAB>n<TAB>lift``."""
    out, _ = output_dirs(spark, "word_pairs", out_dir)
    found = text.with_lift(save_table(text.neighbours(_lines(spark, tables_dir)), "pairs"))
    return publish(found, out, found.columns)


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

_TOKENS_SQL = r"""
  SELECT file, "offset", regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks
  FROM doc_lines WHERE value IS NOT NULL
"""

WORD_COUNT_SQL = rf"""
SELECT w AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(toks) AS w FROM ({_TOKENS_SQL}))
GROUP BY w
"""

TERM_FREQUENCY_SQL = rf"""
SELECT w AS word, regexp_replace(file, '^.*/', '') AS doc, count(*)::BIGINT AS tf
FROM (SELECT file, unnest(toks) AS w FROM ({_TOKENS_SQL}))
GROUP BY 1, 2
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings
FROM ({TERM_FREQUENCY_SQL}) GROUP BY word
"""

INVERTED_INDEX_FULL_PATH_SQL = rf"""
SELECT word, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings FROM (
  SELECT w AS word, file AS doc, count(*)::BIGINT AS tf
  FROM (SELECT file, unnest(toks) AS w FROM ({_TOKENS_SQL})) GROUP BY 1, 2)
GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS df, sum(tf)::BIGINT AS n FROM ({TERM_FREQUENCY_SQL}) GROUP BY word
"""

DISTINCT_WORD_COUNT_SQL = rf"""
WITH t AS ({_TOKENS_SQL}), l AS (SELECT * FROM t WHERE len(toks) > 0)
SELECT (SELECT coalesce(sum(len(toks)), 0) FROM l)::BIGINT AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(toks) AS w FROM l))::BIGINT AS distinct_words,
       (SELECT count(*) FROM l)::BIGINT AS lines,
       (SELECT count(DISTINCT regexp_replace(file, '^.*/', '')) FROM l)::BIGINT AS docs
"""

VOCABULARY_PER_FILE_SQL = rf"""
WITH w AS (SELECT file, unnest(toks) AS w FROM ({_TOKENS_SQL})),
     s AS (SELECT file, count(*) AS tokens, count(DISTINCT w) AS distinct_words FROM w GROUP BY file),
     m AS (SELECT file, coalesce(max(length(value)), 0) AS max_line_chars FROM doc_lines GROUP BY file)
SELECT m.file, coalesce(s.tokens, 0)::BIGINT AS tokens, coalesce(s.distinct_words, 0)::BIGINT AS distinct_words,
       m.max_line_chars::BIGINT AS max_line_chars
FROM m LEFT JOIN s USING (file)
"""

LINE_COUNT_PER_FILE_SQL = r"""
SELECT file, regexp_replace(file, '^.*/', '') AS base_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE value IS NULL OR regexp_matches(value, '^[ \t\r\f]*$'))::BIGINT AS blank,
       sum(coalesce(octet_length(encode(value)), 0) + 1)::BIGINT AS bytes
FROM doc_lines GROUP BY file
"""

TOKENIZE_LINES_SQL = rf"""
SELECT file, "offset", CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
FROM ({_TOKENS_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT * FROM (SELECT rank() OVER (ORDER BY n DESC)::BIGINT AS rnk, word, n FROM ({WORD_COUNT_SQL}))
WHERE rnk <= 100
"""

CONJUNCTIVE_WORD_SEARCH_SQL = f"""
SELECT doc, sum(tf)::BIGINT AS score FROM ({TERM_FREQUENCY_SQL})
WHERE word IN ('tho', 'fi') GROUP BY doc HAVING count(*) = 2
"""

DUPLICATE_FILES_SQL = r"""
WITH c AS (
  SELECT file, string_agg(CASE WHEN value IS NULL THEN 'N' ELSE 'S' || value END, chr(10) ORDER BY "offset") AS body
  FROM doc_lines GROUP BY file),
g AS (SELECT file, min(file) OVER (PARTITION BY body) AS group_file,
             count(*) OVER (PARTITION BY body) AS k FROM c)
SELECT file, group_file FROM g WHERE k > 1
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH tf AS MATERIALIZED ({TERM_FREQUENCY_SQL}),
w AS (SELECT doc, word, tf, tf * ln((SELECT count(DISTINCT doc) FROM tf) / count(*) OVER (PARTITION BY word)) AS weight FROM tf)
SELECT doc, rnk, word, tf, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(weight, 9) DESC, word)::BIGINT AS rnk FROM w)
WHERE rnk <= 10
"""

WORD_PAIRS_SQL = f"""
WITH p AS (
  SELECT word, next_word, count(*) AS n FROM (
    SELECT unnest(toks[:-2]) AS word, unnest(toks[2:]) AS next_word FROM ({_TOKENS_SQL}) WHERE len(toks) > 1)
  GROUP BY 1, 2)
SELECT word, next_word, n, n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY next_word)) AS lift
FROM p
"""
