"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm.frames import small_batches


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(9001, None, "en", "a", 0), (9002, "12 34", "en", "a", 5), (9003, "Lone text", None, None, None)], docs.schema)
    docs = docs.union(odd).union(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.names == docs.schema.names, name
        docs = kept
        if name == "near_copies":
            ids = [r.doc_id for r in docs.select("doc_id").collect()]
            assert len(ids) == len(set(ids)) and 9003 in ids and not {9001, 9002} & set(ids)


def test_unknown_languages_are_filled_in(spark, sf001):
    """Documents whose language was taken away for the test mostly get it back."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null and length(text) > 200")
    hidden = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    kept = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.when(~hidden, F.col("lang"))), sf001)
    pairs = docs.select("doc_id", F.col("lang").alias("own"), hidden.alias("hidden")).join(kept, "doc_id").collect()
    assert all(r.own == r.lang for r in pairs if not r.hidden)
    unknown = [r.own == r.lang for r in pairs if r.hidden]
    assert len(unknown) > 100 and sum(unknown) >= 0.95 * len(unknown)


def test_run(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "source", "token_ids"]
    assert found.filter("size(token_ids) = 0").count() == 0 and found.count() > 100


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_small_batches(spark):
    """Python workers get less at a time within it, and the setting returns after an error."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    @F.pandas_udf("long")
    def size(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    largest = spark.range(2000).coalesce(1).select(size(F.repeat(F.lit("x"), 1000)).alias("n")).agg(F.max("n"))
    assert largest.first()[0] == 2000
    with pytest.raises(KeyError), small_batches(spark, 100_000):
        assert largest.select("*").first()[0] < 300
        raise KeyError
    assert spark.conf.get(name) == before
