"""Audit of how filters interact: what each one removes, in every order they could run in.

Five filters reject a document.  Which of them it fails is a mask of five bits, and
documents with one mask behave alike in every order, so only masks are counted.

1. Every document gets its mask.  The last filter rejects copies of a text.
2. Documents are counted for each part of the corpus and mask, with their labels.
3. A recursive query extends prefixes of filters by each unused letter.  It walks
   all masks through the prefixes and carries the bits applied so far, so each level
   of the recursion tells what that step does to a mask.
4. The counts turn these into documents, for each of the 120 orders and its steps.

The recursion knows 32 masks and 325 prefixes, however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.frames import read_table

WORD = r"[^\x20\x09-\x0D]+"
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")

# Every mask in every prefix of distinct letters: the bits applied before the last step, and that step's own bit.
STEPS_SQL = """
WITH RECURSIVE filters AS (SELECT letter, shiftleft(1, bit) AS bit FROM VALUES ('A', 0), ('B', 1), ('C', 2), ('D', 3), ('E', 4) AS t(letter, bit)),
steps AS (
  SELECT '' AS prefix, 0 AS applied, 0 AS own, CAST(id AS INT) AS mask FROM range(32)
  UNION ALL
  SELECT concat(prefix, letter), applied | own, bit, mask FROM steps JOIN filters ON (applied | own) & bit = 0
)
SELECT prefix, mask,
       mask & (applied | own) = 0 AS kept,
       mask & own <> 0 AND mask & applied = 0 AS removed,
       mask & own <> 0 AND mask & applied <> 0 AS redundant,
       mask = own AS unique_fails
FROM steps WHERE prefix <> ''
"""


def text_mask(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; null counts as empty.

    A: fewer than 50 words.  B: distinct words are less than 65 % of all.  C: capital
    letters A to Z are more than 5 % of all characters.  D: it holds one of #$%&*|.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 5 * F.length(whole),
        whole.rlike("[#$%&*|]"),
    ]
    return sum(F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: documents of each source and mask, and how many are labelled good or toxic.

    Of equal texts in the whole table, the one with the smallest id passes filter E, and
    exactly one if ids are missing or repeated.  Copies are counted together before
    they are compared, so a text that fills a third of the table is spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    marks = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(F.col("text")).alias("mask"), F.sha2(text, 256).alias("digest"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = marks.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = known.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    alike = alike.withColumn("originals", F.when(place == 1, 1).otherwise(0))
    split = F.array(
        F.struct("mask", F.col("originals").cast("long").alias("docs")),
        F.struct((F.col("mask") + COPY).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")),
    )
    cells = alike.select("part", "good", "toxic", F.inline(split))
    return cells.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic")
    )


def audit(counts: DataFrame) -> DataFrame:
    """One row for each part of ``counts``, order of the five filters and step.

    ``kept`` documents pass all filters up to this step, and ``removed`` ones fail
    this step's filter first.  ``redundant`` ones fail it too, but were removed
    before.  ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost``
    are labelled documents among the removed.  ``shapley`` adds up what the filter
    removes over all 120 orders.  Parts have all their rows, also where nothing is removed.
    """
    spark = counts.sparkSession
    steps = spark.sql(STEPS_SQL)

    def total(value: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(value)).otherwise(0)).cast("long")

    metrics = steps.join(counts, "mask").groupBy("part", "prefix").agg(
        *[total("docs", name).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")],
        total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"),
    )
    orders = steps.filter(F.length("prefix") == len(LETTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
    places = places.withColumn("prefix", F.left("filter_order", F.col("step")))
    same_filter = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    rows = places.join(metrics, "prefix").withColumn("shapley", F.sum("removed").over(same_filter))
    return rows.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def documents_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the corpus, source by source."""
    docs = read_table(spark, tables_dir, "documents")
    return audit(mask_counts(docs, read_table(spark, tables_dir, "labels")))
