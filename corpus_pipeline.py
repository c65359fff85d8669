"""From raw documents to token ids, in five stages.

``run`` applies the stages to the table ``documents`` of a folder.  Each stage
is written as Parquet to the session's shared working folder before the next
one reads it, so a lost executor never costs more than the stage at hand.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linetally.llm import bpe, exact_dedup, language_id, mixing, simhash
from linetally.llm.frames import read_table, small_batches
from linetally.sources.workspace import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a language, which is filled in where it was unknown; texts without any letter go."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays."""
    return exact_dedup.first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component stays."""
    return simhash.first_of_components(docs, shingle=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id and source."""
    tokenizer = bpe.WordBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_documents(docs, tokenizer).select("doc_id", "source", "token_ids")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
