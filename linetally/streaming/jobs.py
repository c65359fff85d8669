"""Streaming jobs over landing files.

Every ``start_*`` function takes a streaming DataFrame of landing rows and
the folders to use, and returns the started :class:`StreamingQuery` (or
queries).  Every ``read_*`` function returns the current result by folding
the job's :class:`UpdateLog`: each micro-batch appends only its own updates
under its batch number, so a replayed batch overwrites itself and a batch
costs as much as its updates, not as much as the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators import logs, records, text
from linetally.plans.weblog import PARSED_COLUMNS, utc_date
from linetally.sources.updates import UpdateLog, latest_per_key, sums_per_key
from linetally.sources.tables import LINE_SCHEMA


def line_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", schema: str = LINE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Landing files arriving in ``folder`` or its sub-folders (names matching
    ``pattern``) as a stream; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(df: DataFrame, checkpoint: str, handler, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _run_updates(agg: DataFrame, checkpoint: str, handler, trigger: dict | None) -> StreamingQuery:
    """Run a streaming aggregation in update mode: each micro-batch carries
    the keys whose running result changed, kept by Spark's state store."""
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Fold the update log into a snapshot after this many micro-batches.
COMPACT_EVERY = 50


def _append(log: UpdateLog, rows: DataFrame, batch_id: int) -> None:
    log.write(rows, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        log.compact(batch_id)


def _log_batches(log: UpdateLog):
    """foreachBatch handler: append the batch's rows to the update log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(log, batch, batch_id)

    return handle


def _quarantine_stream(bad: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Bad lines appended to parquet by the exactly-once file sink."""
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------ url hits --

URL_HITS = "method string, url string, hits bigint"


def url_hits_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, URL_HITS, latest_per_key(["method", "url"]))


def start_url_hits(lines: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running GET/POST hits per method and URL, kept in Spark's state store."""
    counts = logs.extract_requests(lines).groupBy("method", "url").agg(F.count(F.lit(1)).alias("hits"))
    return _run_updates(counts, checkpoint, _log_batches(log), trigger)


def read_url_hits(log: UpdateLog) -> DataFrame:
    return log.current()


# ------------------------------------------------------- word counts -----

WORD_COUNTS = "word string, n bigint"


def word_counts_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, WORD_COUNTS, sums_per_key(["word"], ["n"]))


def start_word_counts(lines: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per batch, the counts of its own tokens; they add up when the log is folded.

    Batches of a single file are many and small, so none of them touches what
    was counted before, as a state store would with each of its partitions.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(log, text.word_count(batch), batch_id)

    return _run(lines.select("value"), checkpoint, handle, trigger)


def read_word_counts(log: UpdateLog) -> DataFrame:
    return log.current()


# --------------------------------------------------------- max / min -----

EXTREMES = "hi bigint, lo bigint"


def extremes_log(spark: SparkSession, path: str) -> UpdateLog:
    fold = lambda rows: rows.agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    return UpdateLog(spark, path, EXTREMES, fold)


def start_max_min(
    lines: DataFrame, log: UpdateLog, checkpoint: str, quarantine: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Per batch, the extremes of its good lines; bad lines quarantined."""
    classified = records.classify_numbers(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(log, records.good(batch).agg(F.max("v").alias("hi"), F.min("v").alias("lo")), batch_id)

    return [
        _run(classified, checkpoint + "/agg", handle, trigger),
        _quarantine_stream(records.rejected(classified), quarantine, checkpoint + "/bad", trigger),
    ]


def read_max_min(log: UpdateLog) -> DataFrame:
    ext = log.current().select(F.col("hi").alias("max"), F.col("lo").alias("min"))
    return ext.unpivot([], ["max", "min"], "stat", "v").filter(F.col("v").isNotNull())


# ------------------------------------------------------------ top costs ---

TOP_COSTS = "v bigint"


def top_costs_log(spark: SparkSession, path: str, n: int = 3) -> UpdateLog:
    fold = lambda rows: rows.select("v").distinct().orderBy(F.col("v").desc()).limit(n)
    return UpdateLog(spark, path, TOP_COSTS, fold)


def start_top_costs(lines: DataFrame, log: UpdateLog, checkpoint: str, n: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Per batch, its n largest distinct costs (a bounded candidate list)."""
    classified = records.classify_costs(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = records.good(batch).select(F.col("cost").alias("v")).distinct().orderBy(F.col("v").desc()).limit(n)
        _append(log, top, batch_id)

    return _run(classified, checkpoint, handle, trigger)


def read_top_costs(log: UpdateLog) -> DataFrame:
    from pyspark.sql import Window

    top = log.current()
    return top.select(F.row_number().over(Window.orderBy(F.col("v").desc())).cast("bigint").alias("rnk"), "v")


# -------------------------------------------------------- score means -----

SCORE_SUMS = "name string, total double, n bigint"


def score_sums_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, SCORE_SUMS, latest_per_key(["name"]))


def start_score_average(
    lines: DataFrame, log: UpdateLog, checkpoint: str, quarantine: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running score sums and counts per name (state store); bad lines quarantined."""
    classified = records.classify_scores(lines)
    sums = records.good(classified).groupBy("name").agg(
        F.sum("score").alias("total"), F.count(F.lit(1)).alias("n")
    )
    return [
        _run_updates(sums, checkpoint + "/agg", _log_batches(log), trigger),
        _quarantine_stream(records.rejected(classified), quarantine, checkpoint + "/bad", trigger),
    ]


def read_score_average(log: UpdateLog) -> DataFrame:
    return log.current().select("name", (F.col("total") / F.col("n")).alias("mean"), "n")


# --------------------------------------------------- price filter-sum -----

PRICE_TOTALS = "item string, total bigint"


def price_totals_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, PRICE_TOTALS, latest_per_key(["item"]))


def start_price_filter_sum(lines: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals of in-range prices per item (state store)."""
    classified = records.classify_keyed_ints(lines, "item", "price")
    kept = records.good(classified).filter((F.col("price") > 100) & (F.col("price") < 10000))
    totals = kept.groupBy("item").agg(F.sum("price").cast("bigint").alias("total"))
    return _run_updates(totals, checkpoint, _log_batches(log), trigger)


def read_price_filter_sum(log: UpdateLog, total_gt: int = 5000) -> DataFrame:
    return log.current().filter(F.col("total") > total_gt)


# ------------------------------------------------------ hourly windows -----

HOURLY = "window_start timestamp, client string, requests bigint"


def hourly_log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, HOURLY, sums_per_key(["window_start", "client"], ["requests"]))


def start_hits_per_hour(lines: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per batch, request counts per (event hour, client); late lines simply
    add to their own hour when the log is folded."""
    parsed = logs.parse_access_log(lines).filter("ok")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "client").agg(
            F.count(F.lit(1)).alias("requests")
        )
        _append(log, per, batch_id)

    return _run(parsed.select("event_time", "client"), checkpoint, handle, trigger)


def read_hits_per_hour(log: UpdateLog) -> DataFrame:
    pairs = log.current()
    return pairs.groupBy("window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "requests", "clients")


def start_hits_per_hour_watermarked(
    lines: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly counts emitted once per window in append mode; lines older than
    the watermark are dropped by Spark's state store."""
    parsed = logs.parse_access_log(lines).filter("ok").select("event_time")
    counts = (
        parsed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------- log ingestion -----

WRITERS_PER_DATE = 8


def start_log_ingest(lines: DataFrame, out_dir: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parsed requests appended by event date; bad non-blank lines quarantined.

    Each batch overwrites only its own ``(event_date, batch)`` partitions, so
    replaying a batch rewrites the same files instead of adding copies.
    """
    parsed = logs.parse_access_log(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter("ok").select(*PARSED_COLUMNS).withColumn("event_date", utc_date("event_time"))
        # Dealt out by date first, so that a batch writes few files for each date and a busy date has several tasks.
        good = good.repartition("event_date", F.pmod(F.xxhash64("file", "offset"), F.lit(WRITERS_PER_DATE))).withColumn("batch", F.lit(batch_id))
        (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch").parquet(out_dir))
        blank = F.col("value").isNull() | F.col("value").rlike(r"^[\x00-\x20]*\z")
        bad = batch.filter(~F.col("ok") & ~blank).select("file", "offset", "value").withColumn("batch", F.lit(batch_id))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)

    return _run(parsed, checkpoint, handle, trigger)


INGESTED_COLUMNS = [
    "file", "offset", "client", "user", "event_time", "event_date", "method", "url", "protocol",
    "status", "bytes", "referer", "agent", "landed_at",
]


def read_log_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*INGESTED_COLUMNS)


# ---------------------------------------------------- first-seen urls -----

FIRST_SEEN = "method string, url string, first_landed timestamp, first_event timestamp, is_new boolean"


def first_seen_log(spark: SparkSession, path: str) -> UpdateLog:
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("method", "url").agg(
            F.min("first_landed").alias("first_landed"), F.min("first_event").alias("first_event"),
            F.every("is_new").alias("is_new"),
        )

    return UpdateLog(spark, path, FIRST_SEEN, fold)


def start_first_seen(lines: DataFrame, log: UpdateLog, alerts: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Earliest landing and event time per method and URL, kept in Spark's state store.

    Pairs that no earlier batch has seen are also written to ``alerts``, once.  The
    time of a batch, which a replay keeps, tells them: it is both the first and the
    last one at which they were seen.  No batch reads what was logged before.
    """
    req = logs.extract_requests(logs.parse_access_log(lines), keep=["landed_at", "event_time", "ok"])
    seen = req.withColumn("batch_time", F.current_timestamp()).groupBy("method", "url").agg(
        F.min("landed_at").alias("first_landed"),
        F.min(F.when(F.col("ok"), F.col("event_time"))).alias("first_event"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append(log, batch, batch_id)
        new_pairs = log.batch(batch_id).filter("is_new").drop("is_new")
        new_pairs.write.mode("overwrite").parquet(f"{alerts.rstrip('/')}/batch={batch_id}")

    return _run_updates(seen, checkpoint, handle, trigger)


def read_first_seen(log: UpdateLog) -> DataFrame:
    return log.current().drop("is_new")
