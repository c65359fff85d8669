"""Ranked retrieval: many queries against one corpus at once, and keywords per document.

Both start from a ``(word, doc, tf)`` table, as ``text.term_frequency`` gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.sinks import save_table

# Scores this close may be equal after rounding, so nothing is ruled out by less.
TOLERANCE = 1e-8


def relevance(tf: DataFrame, words: DataFrame) -> DataFrame:
    """``(word, doc, weight)``: what each of ``words`` adds to a document's score.

    The weight is Okapi BM25 with k1 = 1.2 and b = 0.75.  It grows with the
    word's count in the document, and less so in long ones and for common words.
    """
    lengths = tf.groupBy("doc").agg(F.sum("tf").alias("length"))
    docs, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    held = tf.join(words.select("word").distinct(), "word", "left_semi")
    common = held.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    share = F.col("tf") * 2.2 / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    return held.join(common, "word").join(lengths, "doc").select("word", "doc", (rarity * share).alias("weight"))


def rank_documents(queries: DataFrame, tf: DataFrame, n: int = 10) -> DataFrame:
    """``(words, rnk, doc, score)``: the ``n`` best documents for each distinct set of words.

    ``queries`` has ``words``, an array.  A score sums the weights of the query's
    words that the document holds.  Equal scores (to nine decimals) are ordered by ``doc``.

    A common word would match most documents for every query that has it.  So
    each query first gets a floor that at least ``n`` documents reach: the n-th
    largest weight of one of its words.  Then only those documents are scored that
    can reach the floor, given the largest weight of every other word.  Its words
    of least weight, which can't reach the floor together, needn't be searched at all.
    """
    sets = queries.select("words").distinct()
    terms = sets.select("words", F.explode(F.array_distinct("words")).alias("word"))
    weights = save_table(relevance(tf, terms), "weights")

    place = F.row_number().over(Window.partitionBy("word").orderBy(F.col("weight").desc()))
    best = weights.withColumn("place", place).filter(F.col("place") <= n).groupBy("word").agg(
        F.max("weight").alias("top"), F.coalesce(F.max(F.when(F.col("place") == n, F.col("weight"))), F.lit(0.0)).alias("nth")
    )
    query = Window.partitionBy("words")
    lightest = query.orderBy("top", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = terms.join(best, "word").select(
        "words", "word",
        (F.max("nth").over(query) - TOLERANCE).alias("floor"),
        (F.sum("top").over(query) - F.col("top")).alias("others"),
        F.sum("top").over(lightest).alias("together"),
    )
    able = weights.join(bounds.filter("together >= floor"), "word").filter(F.col("weight") + F.col("others") >= F.col("floor"))
    scored = able.select("words", "doc").distinct().select("words", "doc", F.explode(F.array_distinct("words")).alias("word"))
    scores = scored.join(weights, ["word", "doc"]).groupBy("words", "doc").agg(F.sum("weight").alias("score"))
    order = Window.partitionBy("words").orderBy(F.round("score", 9).desc(), "doc")
    return scores.withColumn("rnk", F.row_number().over(order).cast("bigint")).filter(F.col("rnk") <= n).select("words", "rnk", "doc", "score")


def keywords(tf: DataFrame, n: int = 10) -> DataFrame:
    """``(doc, rnk, word, tf, weight)``: the ``n`` words of each document with the largest tf * ln(N / df).

    Equal weights (to nine decimals) are ordered by word.  ``tf`` is read three
    times, so it should be a stored table.
    """
    docs = tf.select("doc").distinct().count()
    common = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weighed = tf.join(common, "word").withColumn("weight", F.col("tf") * F.log(F.lit(docs) / F.col("df")))
    order = Window.partitionBy("doc").orderBy(F.round("weight", 9).desc(), "word")
    return weighed.withColumn("rnk", F.row_number().over(order).cast("bigint")).filter(F.col("rnk") <= n).select("doc", "rnk", "word", "tf", "weight")
