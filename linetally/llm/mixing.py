"""Mixing of sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over
its share of the documents.  Every document draws its own number of copies
from a Poisson distribution with that mean.  The draw inverts the distribution
function at a uniform number hashed from the seed and the document's id, so a
rerun or a recomputed task repeats it exactly.  The copies are then dealt over
all partitions in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, spare_names

MAX_SOURCES = 10_000


def poisson_cdf(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... up to where doubles can't tell it from 1."""
    if rate <= 0:
        return [1.0]
    out, total, k = [], 0.0, 0
    while True:
        step = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        total += step
        out.append(total)
        if k > rate and step < 1e-18:
            return out
        k += 1


def source_sizes(docs: DataFrame, source_col: str = "source", max_sources: int = MAX_SOURCES) -> dict:
    """Documents per source.  More than ``max_sources`` sources are an error,
    which bounds all that is held for each source."""
    rows = docs.groupBy(F.col(source_col).alias("source")).count().limit(max_sources + 1).collect()
    if len(rows) > max_sources:
        raise ValueError(f"column {source_col} has more than {max_sources} values")
    return {r["source"]: r["count"] for r in rows}


def repetition_rates(sizes: dict, weights: dict | None = None, temperature: float = 0.7, epochs: float = 1.0) -> dict:
    """Mean copies of a document per source.

    ``weights`` gives each source's share of the mixture, in any unit.  A source
    it doesn't list has weight 0.  Without ``weights``, a source of ``n``
    documents weighs ``n ** temperature``, which lifts small sources.  The
    mixture has ``epochs`` times as many documents as the table, on average.
    """
    if weights is None:
        weights = {s: n**temperature for s, n in sizes.items()}
    total = sum(weights.get(s, 0) for s in sizes)
    if not total:
        return {s: 0.0 for s in sizes}
    rows = sum(sizes.values()) * epochs
    return {s: weights.get(s, 0) / total * rows / n for s, n in sizes.items()}


def replicate(
    docs: DataFrame, rates: dict, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` with each row repeated by its draw, and the copy's number from 1.

    All columns stay; the number is the last column, ``copy`` (with leading
    underscores if that name is taken).  Null is a source of its own.  Rows
    without an id draw by their text, and repeated rows draw alike.  Sources
    missing from ``rates`` give no rows.
    """
    spark = docs.sparkSession
    copy, name, cdf, order = spare_names(docs, "copy", "mixed_source", "cdf", "order")
    table = spark.createDataFrame([(s, poisson_cdf(r)) for s, r in rates.items()], f"{name} string, {cdf} array<double>")
    who = F.xxhash64(F.lit(seed), F.when(F.col(id_col).isNull(), F.col(text_col)).otherwise(F.col(id_col).cast("string")))
    uniform = F.shiftrightunsigned(who, 11) / F.lit(float(2**53))
    count = F.size(F.filter(F.col(cdf), lambda p: p <= uniform))
    drawn = (
        docs.join(F.broadcast(table), F.col(source_col).cast("string").eqNullSafe(F.col(name)))
        .withColumn(copy, count)
        .filter(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .withColumn(order, F.xxhash64(F.lit(seed), who, F.col(copy)))
    )
    return drawn.repartition(F.col(order)).sortWithinPartitions(order).select(*[F.col(f"`{c}`") for c in docs.columns], copy)


def mix_sources(docs: DataFrame, weights: dict | None = None, seed: int = 0, **rate_options) -> DataFrame:
    """``docs`` replicated to ``weights``; an empty table gives an empty mixture."""
    return replicate(docs, repetition_rates(source_sizes(docs), weights, **rate_options), seed)


def documents_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources mixed so that small ones weigh more than their size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
