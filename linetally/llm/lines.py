"""Removal of lines that many documents share, such as licences, menus and notices.

1. Every text is exploded into its lines.  A line's key is the line without white
   space at its ends and in lower case (A to Z).
2. The keys are hashed, and documents are counted for each hash.  Lines whose key
   is long enough and found in ``DOCUMENTS`` documents or more are common.
3. Common lines go, except in the document with the largest id that holds them.
   What is left of each text is put together again by position.

Only hashes and positions are shuffled for this.  A line that stands in a third
of all documents is counted within tasks first, and its places are looked up in
``SALTS`` groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, spare_names

LENGTH = 40
DOCUMENTS = 5
SALTS = 32
WHITE_SPACE = "\t\n\x0b\f\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # ``translate`` looks up each character by itself, and ``lower`` alone would change other letters too.
    is_ascii = F.octet_length(line) == F.char_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(F.translate(line, UPPER, UPPER.lower()))


def common_lines(docs: DataFrame, id_col: str, text_col: str, length: int, documents: int) -> DataFrame:
    """``(id, digest, drops)``: the positions, from 0, of the lines that each text loses.

    ``digest`` is a hash of the text, so that rows which share an id are told apart.
    """
    # Texts are hashed before they are split, or Spark would hash the whole text again for each line.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    rows = texts.select("id", "digest", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    # A key is as long as its trimmed line, so short lines need no key.
    long = rows.filter(F.length(F.btrim("line", F.lit(WHITE_SPACE))) >= length)
    keyed = long.select("id", "digest", "at", line_key(F.col("line")).alias("key"))
    # Two hashes of 64 bits make it certain enough that equal ones mean equal keys.
    hashed = keyed.select("id", "digest", "at", F.xxhash64("key").alias("x"), F.xxhash64(F.lit(1), "key").alias("y"))
    holders = hashed.select("x", "y", "id").distinct().groupBy("x", "y").agg(F.count(F.lit(1)).alias("held"), F.max("id").alias("keeper"))
    common = holders.filter(F.col("held") >= documents).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    places = hashed.withColumn("salt", F.pmod(F.xxhash64("id", "digest"), F.lit(SALTS)).cast("int"))
    dropped = places.join(common, ["x", "y", "salt"]).filter(~F.col("id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("id", "digest").agg(F.array_sort(F.collect_set("at")).alias("drops"))


def without(lines: Column, drops: Column) -> Column:
    """``lines`` without those at the positions ``drops``, which ascend."""
    before = F.concat(F.array(F.lit(-1)), drops)
    after = F.concat(drops, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, documents: int = DOCUMENTS
) -> DataFrame:
    """``docs`` with two more columns, ``n_lines`` and ``n_dropped``, and without common lines in its texts.

    A line is common if its key has at least ``length`` characters and stands in
    at least ``documents`` documents.  ``n_lines`` counts the lines before any went.
    Null and empty texts have one empty line and come back empty.  Rows that share
    an id count as one document, and so do all rows without an id.  An existing
    column ``n_lines`` or ``n_dropped`` is an error.
    """
    taken = {c.lower() for c in docs.columns} & {"n_lines", "n_dropped"}
    if taken:
        raise ValueError(f"the table already has a column {taken.pop()}")
    key, digest, drops, lines = spare_names(docs, "id", "digest", "drops", "lines")
    found = common_lines(docs, id_col, text_col, length, documents).toDF(key, digest, drops)
    marked = docs.join(found, F.col(id_col).eqNullSafe(F.col(key)) & (F.xxhash64(text_col) == F.col(digest)), "left")
    kept = F.when(F.col(drops).isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(F.array_join(without(F.col(lines), F.col(drops)), "\n"))
    # As a column, the lines are split once for each text and not once for each line that goes.
    return marked.withColumn(lines, lines_of(F.col(text_col))).select(
        *[kept.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(drops), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has and loses, with a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result over a view ``documents``.
LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
k AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM l),
c AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
m AS (SELECT k.*, c.key IS NOT NULL AND doc_id <> keeper AS dropped FROM k LEFT JOIN c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
