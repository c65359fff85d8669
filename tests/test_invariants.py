"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linetally.plans import corpus, family, records, weblog
from tests.compare import spark_rows


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got.append((spark_rows(corpus.word_count(spark, sf001)), spark_rows(records.sorted_values(spark, sf001)),
                        spark_rows(records.median_value_per_key(spark, sf001))))
        assert got[0] == got[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_term_frequencies_add_up(spark, sf001):
    wc = corpus.word_count(spark, sf001)
    tf = corpus.term_frequency(spark, sf001).groupBy("word").agg(F.sum("tf").alias("n"))
    assert spark_rows(tf.select("word", F.col("n").cast("bigint"))) == spark_rows(wc)
    df = corpus.document_frequency(spark, sf001)
    idx = corpus.inverted_index(spark, sf001).select("word", F.size("postings").cast("bigint").alias("df"))
    assert spark_rows(df.select("word", "df")) == spark_rows(idx)


def test_two_hop_count_is_in_times_out_degree(spark, sf001):
    edges = [(r.child, r.parent) for r in family.good_edges(spark, sf001).collect()]
    as_parent = Counter(p for _, p in edges)
    as_child = Counter(c for c, _ in edges)
    expected = sum(as_parent[n] * as_child[n] for n in as_parent)
    assert family.grandparent_pairs(spark, sf001).count() == expected


def test_hits_add_up(spark, sf001):
    hits = weblog.url_hit_count(spark, sf001).agg(F.sum("hits")).first()[0]
    assert hits == weblog.extract_requests(spark, sf001).count()
    per_day = weblog.url_hits_per_day(spark, sf001).groupBy("method", "url").agg(F.sum("hits").alias("d"))
    total = weblog.url_hit_count(spark, sf001)
    assert per_day.join(total, ["method", "url"]).filter(F.col("d") > F.col("hits")).count() == 0


def test_price_chain_law(spark, sf001):
    in_range = records.price_sum_in_range(spark, sf001).filter(F.col("total") > 5000)
    assert spark_rows(in_range) == spark_rows(records.price_totals(spark, sf001))
