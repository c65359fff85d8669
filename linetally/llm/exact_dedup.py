"""Exact deduplication of documents in skew-safe steps.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  A null text counts as empty.  Three reductions find
the copy that stays, and each compares full texts, never digests alone:

1. every task keeps the first copy among the rows it has read;
2. the rows that are left meet by digest and salt, so one text that fills a
   third of the table is dealt to many tasks;
3. the first copies of each salt, at most ``SALTS`` for a text, meet by digest.

Spark plans the first step itself: it limits each window group to its first
row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, spare_names

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 32


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the normalised text."""
    return F.sha2(normalised(text), 256)


def _first_rows(rows: DataFrame, first: Column, key: str, salt: str, content: str) -> DataFrame:
    """The first row of each content, reduced by key and salt, and then by key."""
    (rank,) = spare_names(rows, "rank")
    for group in ([key, salt, content], [key, content]):
        rows = rows.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(first)))
        rows = rows.filter(F.col(rank) == 1).drop(rank)
    return rows


def _salt(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS))


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=text_digest) -> DataFrame:
    """The rows of ``docs`` that stay: of equal texts, the one with the smallest id.

    All columns are returned as they came.  Exactly one row of each text stays,
    also when whole rows or ids are repeated.  Rows without an id stay only if
    no copy has one.  An empty table gives an empty result.  ``digest`` only
    deals the rows out, so texts whose digests collide are still told apart.
    """
    content, key, salt = spare_names(docs, "content", "key", "salt")
    text = F.col(text_col)
    rows = docs.withColumns({content: normalised(text), key: digest(text), salt: _salt(id_col)})
    rows = _first_rows(rows, F.col(id_col).asc_nulls_last(), key, salt, content)
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=text_digest) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``keep_id`` is the id of the row that ``first_copies`` keeps.  Rows that
    repeat the kept id with the same text are the same document and are all
    marked as kept.  Only ids and digests are shuffled here.  That is exact
    because the full texts behind each digest have been compared: two
    different texts with one digest stop the job with an error.
    """
    keys = docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("text_sha256"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        digest(F.col(text_col)).alias("text_sha256"),
        normalised(F.col(text_col)).alias("content"),
        _salt(id_col).alias("salt"),
    )
    kept = _first_rows(rows, F.col("id").asc_nulls_last(), "text_sha256", "salt", "content")
    kept = kept.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("texts"))
    sizes = keys.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    collision = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256")))
    size = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(collision.cast("long"))
    return keys.join(kept.join(sizes, "text_sha256"), "text_sha256").select(
        F.col("id").alias(id_col),
        "keep_id",
        size.alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def documents_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document each document of the corpus repeats, and which ones stay."""
    return copy_groups(read_table(spark, tables_dir, "documents"))


# The same result over a view ``documents``.
COPY_GROUPS_SQL = """
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS content
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""
