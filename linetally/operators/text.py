"""Corpus operators: tokenizing, counting, term frequencies and inverted indexes.

Counting always aggregates ``(word[, doc])`` pairs with Spark's partial
aggregation, so a very frequent token is pre-counted on every map task before
the shuffle and never piles up as raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import base_name, tokens

POSTING = "array<struct<doc:string,tf:bigint>>"


def tokenize(df: DataFrame, text: str = "value", keep: Sequence[str] = (), position: bool = False) -> DataFrame:
    """One row per token of ``text``: ``(*keep, word)`` or ``(*keep, pos, word)``.

    ``pos`` is the 1-based position of the token in its line.  Null, blank and
    separator-only lines give no rows.
    """
    toks = tokens(text)
    if position:
        return df.select(*keep, F.posexplode(toks).alias("pos", "word")).withColumn(
            "pos", (F.col("pos") + 1).cast("int")
        ).select(*keep, "pos", "word")
    return df.select(*keep, F.explode(toks).alias("word"))


def word_count(df: DataFrame, text: str = "value") -> DataFrame:
    """``(word, n)``: occurrences of every token across all lines."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def with_document(df: DataFrame, file: str = "file", full_path: bool = False) -> DataFrame:
    """Add ``doc``: the base name of ``file`` (or the full path)."""
    return df.withColumn("doc", F.col(file) if full_path else base_name(file))


def term_frequency(df: DataFrame, doc: str = "doc", text: str = "value") -> DataFrame:
    """``(word, doc, tf)``: occurrences of each token within each document."""
    return (
        tokenize(df, text, keep=[doc])
        .groupBy("word", doc)
        .agg(F.count(F.lit(1)).alias("tf"))
        .withColumnRenamed(doc, "doc")
        .select("word", "doc", "tf")
    )


def inverted_index(tf: DataFrame) -> DataFrame:
    """``(word, postings)`` from term frequencies, postings sorted by document.

    Each word's postings hold one ``(doc, tf)`` per document, so the array
    grows with the number of documents holding the word, not with raw token
    occurrences.
    """
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).cast(POSTING).alias("postings")
    )


def render_postings(postings: Column | str) -> Column:
    """Text form ``doc:tf;doc:tf`` of a postings array."""
    col = F.col(postings) if isinstance(postings, str) else postings
    return F.array_join(F.transform(col, lambda p: F.concat(p["doc"], F.lit(":"), p["tf"].cast("string"))), ";")


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(word, df, n)``: documents holding each word and its total occurrences."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("n"))


def corpus_totals(lines: DataFrame, text: str = "value", file: str = "file") -> DataFrame:
    """One row: tokens, distinct tokens, lines with a token, documents with a token."""
    per_line = lines.select(base_name(file).alias("doc"), F.size(tokens(text)).alias("k")).filter(F.col("k") > 0)
    line_stats = per_line.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("doc").alias("docs"),
    )
    distinct_words = tokenize(lines, text).select("word").distinct().agg(F.count(F.lit(1)).alias("distinct_words"))
    # Two one-row results combined without a join: stack them, then take each column's value.
    both = line_stats.unionByName(distinct_words, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("tokens", "distinct_words", "lines", "docs")])


def vocabulary_per_file(lines: DataFrame, text: str = "value", file: str = "file") -> DataFrame:
    """Per full path: tokens, distinct tokens and the longest line in characters."""
    per_word = tokenize(lines, text, keep=[file]).groupBy(file, "word").agg(F.count(F.lit(1)).alias("c"))
    words = per_word.groupBy(file).agg(
        F.sum("c").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    longest = lines.groupBy(file).agg(
        F.coalesce(F.max(F.char_length(text)), F.lit(0)).cast("bigint").alias("max_line_chars")
    )
    return longest.join(words, file, "left").select(
        F.col(file).alias("file"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        "max_line_chars",
    )


def line_count_per_file(lines: DataFrame, text: str = "value", file: str = "file") -> DataFrame:
    """Per full path: its base name, lines, blank lines and bytes with line ends."""
    v = F.col(text)
    return lines.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v.isNull() | v.rlike(r"^[ \t\r\f]*\z"), 1)).alias("blank"),
        F.sum(F.coalesce(F.octet_length(v), F.lit(0)) + 1).cast("bigint").alias("bytes"),
    ).select(F.col(file).alias("file"), base_name(file).alias("base_name"), "lines", "blank", "bytes")


def conjunctive_search(tf: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``(doc, score)`` for documents holding every term; score sums the tfs.

    The term list is a small query parameter, pushed as an IN filter on the
    term-frequency rows before grouping by document.
    """
    wanted = sorted(set(terms))
    if not wanted:
        return tf.sparkSession.createDataFrame([], "doc string, score bigint")
    return (
        tf.filter(F.col("word").isin(wanted))
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("hits"), F.sum("tf").alias("score"))
        .filter(F.col("hits") == len(wanted))
        .select("doc", F.col("score").cast("bigint").alias("score"))
    )


def neighbours(df: DataFrame, text: str = "value") -> DataFrame:
    """``(word, next_word, n)``: how often each token directly follows another on a line."""
    toks = df.select(tokens(text).alias("toks")).filter(F.size("toks") > 1)
    pairs = F.transform(F.slice("toks", F.lit(2), F.size("toks") - 1), lambda following, i: F.struct(F.get("toks", i).alias("word"), following.alias("next_word")))
    return toks.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def with_lift(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``lift``: how many times more often a pair occurs than chance would have it.

    Chance pairs words by how often each stands first and second.  ``pairs`` is
    read four times, so it should be a stored table.
    """
    total = pairs.agg(F.sum("n")).first()[0]
    first = pairs.groupBy("word").agg(F.sum("n").alias("_a"))
    second = pairs.groupBy("next_word").agg(F.sum("n").alias("_b"))
    lift = F.col("n").cast("double") * F.lit(total) / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.join(first, "word").join(second, "next_word").select("word", "next_word", "n", lift.alias("lift"))
