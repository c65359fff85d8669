"""Stored tables kept current by merges as new lines or files arrive.

Jobs that add whole files (word counts, price totals, value lists) keep
append-only update logs of per-merge partial results plus the merged paths
(:class:`FileMerges`), so a merge costs as much as its new files.  Jobs
that replace content per file or per date keep update logs of deliveries
(:class:`Deliveries`): folding keeps each unit's latest delivery.  The
latest-line tables log their good lines and fold to the last line per key.
The member join (:class:`MemberJoin`) logs members, addresses and joined rows,
and joins anew only the address numbers that a merge touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import dedup, joins, logs, records, text
from linetally.operators.ordering import sorted_group_values
from linetally.plans.weblog import utc_date
from linetally.sources.updates import UpdateLog, sums_per_key
from linetally.sources.tables import read_lines
from linetally.sources.workspace import work_dir

PATHS = "file string"
# Fold a merge log into a snapshot after this many merges.
COMPACT_EVERY = 50


class FileMerges:
    """A result kept current by merging batches of whole files.

    Two update logs: the partial result of every merge, and the file paths
    each merge took.  The path log is written last, so its batches are the
    committed merges; a merge that failed half-way is redone under the same
    batch number and overwrites its partial result.  A path offered again is
    skipped.  A merge costs as much as its new files, not the whole result.
    Lines are counted for each file before known paths are left out, so no line
    is shuffled, however long the list of paths grows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold):
        self.spark = spark
        self.result = UpdateLog(spark, f"{path.rstrip('/')}/result", schema, fold)
        self.paths = UpdateLog(spark, f"{path.rstrip('/')}/paths", PATHS, lambda rows: rows.select("file").distinct())

    def merge(self, lines: DataFrame, per_file: DataFrame, partial) -> None:
        """Add ``partial(new)``, where ``new`` are the rows ``per_file`` of those paths in ``lines`` not merged before."""
        batch = self.paths.next_batch()
        merged = self.paths.current()
        self.result.write(partial(per_file.join(merged, "file", "left_anti")), batch)
        self.paths.write(lines.select("file").distinct().join(merged, "file", "left_anti"), batch)
        if (batch + 1) % COMPACT_EVERY == 0:
            self.result.compact(batch)
            self.paths.compact(batch)

    def current(self) -> DataFrame:
        return self.result.current()


# ------------------------------------------------------- word counts ----

WORD_COUNTS = "word string, n bigint, files bigint"


def word_count_store(spark: SparkSession, path: str) -> FileMerges:
    return FileMerges(spark, path, WORD_COUNTS, sums_per_key(["word"], ["n", "files"]))


def _word_partial(new: DataFrame) -> DataFrame:
    return new.groupBy("word").agg(F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("files"))


def merge_word_counts(store: FileMerges, lines: DataFrame) -> None:
    """Add the token counts of files not merged before."""
    per_file = text.tokenize(lines, keep=["file"]).groupBy("word", "file").agg(F.count(F.lit(1)).alias("c"))
    store.merge(lines, per_file, _word_partial)


def word_count_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Word counts kept by merging file batches; a re-offered batch changes nothing."""
    store = word_count_store(spark, store_dir or work_dir(spark, "word_count_store"))
    lines = read_lines(spark, tables_dir, "doc_lines")
    merge_word_counts(store, lines)
    merge_word_counts(store, lines)
    return store.current()


# ------------------------------------------------------- price totals ---

PRICE_TOTALS = "item string, total bigint, n bigint"


def price_totals_store(spark: SparkSession, path: str) -> FileMerges:
    return FileMerges(spark, path, PRICE_TOTALS, sums_per_key(["item"], ["total", "n"]))


def _price_partial(new: DataFrame) -> DataFrame:
    return new.groupBy("item").agg(F.sum("total").cast("bigint").alias("total"), F.sum("n").cast("bigint").alias("n"))


def merge_price_totals(store: FileMerges, lines: DataFrame) -> None:
    good = records.good(records.classify_keyed_ints(lines.select("file", "offset", "value"), "item", "price"))
    per_file = good.groupBy("file", "item").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    store.merge(lines, per_file, _price_partial)


def price_totals_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    store = price_totals_store(spark, store_dir or work_dir(spark, "price_totals_store"))
    lines = read_lines(spark, tables_dir, "price_lines")
    merge_price_totals(store, lines)
    merge_price_totals(store, lines)
    return store.current()


# ----------------------------------------------------- sorted values ----

SORTED_VALUES = "key string, vs array<bigint>"


def _concat_lists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("vs"))).alias("vs"))


def sorted_values_store(spark: SparkSession, path: str) -> FileMerges:
    return FileMerges(spark, path, SORTED_VALUES, _concat_lists)


def _values_partial(new: DataFrame) -> DataFrame:
    repeated = F.explode(F.array_repeat("v", F.col("c").cast("int"))).alias("v")
    return sorted_group_values(new.select("key", repeated), ["key"], "v")


def merge_sorted_values(store: FileMerges, lines: DataFrame) -> None:
    good = records.good(records.classify_keyed_ints(lines.select("file", "offset", "value")))
    per_file = good.groupBy("file", F.col("k").alias("key"), "v").agg(F.count(F.lit(1)).alias("c"))
    store.merge(lines, per_file, _values_partial)


def sorted_values_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    store = sorted_values_store(spark, store_dir or work_dir(spark, "sorted_values_store"))
    lines = read_lines(spark, tables_dir, "pair_lines")
    merge_sorted_values(store, lines)
    merge_sorted_values(store, lines)
    return store.current()


# ------------------------------------------------ replaced deliveries ---

class Deliveries:
    """A result whose parts are replaced whole when their unit is delivered again.

    A unit is a file path or a landing date.  Two update logs: the rows of
    every delivery, and the units each delivery covered (written last, as the
    commit record).  Both carry the delivery's number.  Folding keeps, per unit,
    only the rows of its latest delivery, so a unit delivered again with
    less or no content replaces the old rows; delivering the same content
    again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, unit: str, unit_type: str):
        self.spark = spark
        self.unit = unit
        root = path.rstrip("/")
        self.rows = UpdateLog(spark, f"{root}/rows", f"{schema}, delivery bigint", self._keep_latest)
        self.units = UpdateLog(spark, f"{root}/units", f"{unit} {unit_type}, delivery bigint", self._last_deliveries)

    def _last_deliveries(self, units: DataFrame) -> DataFrame:
        return units.groupBy(self.unit).agg(F.max("delivery").alias("delivery"))

    def _keep_latest(self, rows: DataFrame) -> DataFrame:
        return rows.drop("batch").join(self.units.current(), [self.unit, "delivery"], "left_semi").select(*rows.drop("batch").columns)

    def deliver(self, rows: DataFrame, units: DataFrame) -> None:
        """Replace the rows of every unit in ``units`` with ``rows``."""
        batch = self.units.next_batch()
        number = F.lit(batch).cast("bigint")
        self.rows.write(rows.withColumn("delivery", number), batch)
        self.units.write(units.select(self.unit).distinct().withColumn("delivery", number), batch)
        if (batch + 1) % COMPACT_EVERY == 0:
            self.rows.compact(batch)
            self.units.compact(batch)

    def current(self) -> DataFrame:
        return self.rows.current().drop("delivery")


POSTINGS = "word string, doc string, tf bigint"


def postings_store(spark: SparkSession, path: str) -> Deliveries:
    return Deliveries(spark, path, POSTINGS, "doc", "string")


def upsert_postings(store: Deliveries, lines: DataFrame) -> None:
    """Replace the postings of every path in ``lines`` with its new content."""
    batch = lines.select("file", "value")
    tf = text.term_frequency(text.with_document(batch, full_path=True)).select("word", "doc", "tf")
    store.deliver(tf, batch.select(F.col("file").alias("doc")))


def inverted_index_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    store = postings_store(spark, store_dir or work_dir(spark, "inverted_index_store"))
    lines = read_lines(spark, tables_dir, "doc_lines")
    upsert_postings(store, lines)
    upsert_postings(store, lines)
    return store.current()


# ---------------------------------------------------- daily url hits ----

DAILY_HITS = "method string, url string, day date, hits bigint, last_landed timestamp"


def daily_hits_store(spark: SparkSession, path: str) -> Deliveries:
    return Deliveries(spark, path, DAILY_HITS, "day", "date")


def daily_counts(log: DataFrame) -> DataFrame:
    """``(day, method, url, hits, last_landed)`` per UTC landing date, in one pass."""
    req = logs.extract_requests(log, keep=["landed_at"])
    return req.groupBy(utc_date("landed_at").alias("day"), "method", "url").agg(
        F.count(F.lit(1)).alias("hits"), F.max("landed_at").alias("last_landed")
    )


def merge_url_hits(store: Deliveries, log: DataFrame) -> None:
    """Replace the stored counts of every landing date in ``log``; a rerun of a date is a no-op.

    ``log`` holds all lines of one or more dates.
    """
    dates = log.select(utc_date("landed_at").alias("day")).distinct()
    store.deliver(daily_counts(log), dates)


def url_hits_daily_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold the log's landing dates into the stored hit table; dates may repeat.

    Counts are kept per date, so any number of dates merge in one pass over
    their lines.
    """
    store = daily_hits_store(spark, store_dir or work_dir(spark, "url_hits_daily_store"))
    merge_url_hits(store, read_lines(spark, tables_dir, "access_log").select("value", "landed_at"))
    return store.current().groupBy("method", "url").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.max("last_landed").alias("last_landed")
    )


# ------------------------------------------------ latest-wins tables ----

def _latest_line(key: str, cols: list[str]):
    """Fold: per key, ``cols`` of the line with the largest (file, offset),
    and ``lines`` the number of logged lines of the key."""

    def fold(rows: DataFrame) -> DataFrame:
        last = dedup.latest_by_key(rows, key, ["file", "offset"], [*cols, "file", "offset"], "_n")
        total = rows.groupBy(key).agg(F.sum("lines").cast("bigint").alias("lines"))
        return last.join(total, key).select(key, *cols, "lines", "file", "offset")

    return fold


ADDRESS_BOOK = "address_no bigint, address_name string, lines bigint, file string, offset bigint"


def address_book_store(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, ADDRESS_BOOK, _latest_line("address_no", ["address_name"]))


def _log_lines(log: UpdateLog, good: DataFrame, bad: DataFrame, quarantine_dir: str | None, batch: int | None) -> None:
    """Log a batch's good lines and quarantine its bad ones.

    A batch that is offered again under its number replaces itself.
    """
    batch = log.next_batch() if batch is None else batch
    if quarantine_dir:
        bad.select("file", "offset", "value", "reason").write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch}")
    log.write(good.withColumn("lines", F.lit(1).cast("bigint")), batch)
    if (batch + 1) % COMPACT_EVERY == 0:
        log.compact(batch)


def upsert_addresses(log: UpdateLog, lines: DataFrame, quarantine_dir: str | None = None, batch: int | None = None) -> None:
    """Append a batch of address lines; the last line of a number wins when read.

    With a ``batch`` number, the same batch can be offered again after a failure.
    """
    classified = records.classify_addressing(lines.select("file", "offset", "value"))
    bad = classified.filter((F.col("reason") != records.OK) & ~F.col("reason").isin(records.NULL, records.BLANK))
    bad = bad.unionByName(classified.filter(F.col("kind") == "member"))
    _log_lines(log, records.addresses(classified), bad, quarantine_dir, batch)


def address_book_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current name per address number: the last line by (file, offset) wins."""
    root = store_dir or work_dir(spark, "address_book")
    log = address_book_store(spark, root)
    upsert_addresses(log, read_lines(spark, tables_dir, "address_lines"), root.rstrip("/") + "-quarantine")
    return log.current().select("address_no", "address_name", F.col("lines").alias("versions"))


WORKER_TABLE = "worker_no string, worker_name string, dept_no bigint, lines bigint, file string, offset bigint"


def worker_table_store(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, WORKER_TABLE, _latest_line("worker_no", ["worker_name", "dept_no"]))


def upsert_workers(log: UpdateLog, lines: DataFrame, quarantine_dir: str | None = None, batch: int | None = None) -> None:
    """Append a batch of worker lines; the last good line per worker wins when read.

    With a ``batch`` number, the same batch can be offered again after a failure.
    """
    staff = records.classify_staff(lines.select("file", "offset", "value"))
    bad = staff.filter((F.col("kind") != "worker") & ~F.col("reason").isin(records.NULL, records.BLANK))
    _log_lines(log, records.workers(staff), bad, quarantine_dir, batch)


def worker_table_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Worker table keyed by worker number: the last good line wins."""
    root = store_dir or work_dir(spark, "worker_table")
    log = worker_table_store(spark, root)
    upsert_workers(log, read_lines(spark, tables_dir, "worker_lines"), root.rstrip("/") + "-quarantine")
    return log.current().select("worker_no", "worker_name", "dept_no", "lines")


# --------------------------------------- member-address join, any order --

class MemberJoin:
    """Members with their address names, kept current as lines arrive in any order.

    Three update logs hold all members, all addresses, and the joined rows.  A
    merge joins only the address numbers that its lines touch and logs their
    rows anew; of each number, the newest batch counts.  A member that arrived
    before its address thus gets the name when the address comes.
    """

    def __init__(self, spark: SparkSession, path: str):
        root, member = path.rstrip("/"), "member_no string, member_name string, address_no bigint"
        self.members = UpdateLog(spark, f"{root}/members", member, lambda rows: rows)
        self.addresses = UpdateLog(spark, f"{root}/addresses", "address_no bigint, address_name string", lambda rows: rows)
        self.joined = UpdateLog(spark, f"{root}/joined", f"{member}, address_name string", self._newest)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("address_no").agg(F.max("batch").alias("batch"))
        return rows.join(newest, ["address_no", "batch"], "left_semi")

    def merge(self, lines: DataFrame, batch: int | None = None) -> None:
        """Add a batch of address lines, member lines or both.

        Batch numbers rise from merge to merge.  A number that was merged
        before is skipped, so a batch can be offered again after a failure.
        """
        following = self.joined.next_batch()
        if batch is not None and batch < following:
            return
        batch = following if batch is None else batch
        routed = records.classify_addressing(lines.select("file", "offset", "value"))
        self.members.write(records.members(routed), batch)
        self.addresses.write(records.addresses(routed), batch)
        members, addresses = self.members.read(), self.addresses.read()
        new = F.col("batch") == batch
        touched = members.filter(new).select("address_no").union(addresses.filter(new).select("address_no")).distinct()
        redo, names = (x.drop("batch").join(touched, "address_no", "left_semi") for x in (members, addresses))
        # Written last, the joined rows mark the batch as merged.
        self.joined.write(joins.lookup_join(redo, names, "address_no", "address_no", ["address_name"]), batch)
        if (batch + 1) % COMPACT_EVERY == 0:
            for log in (self.members, self.addresses, self.joined):
                log.compact(batch)

    def current(self) -> DataFrame:
        return self.joined.current().select("member_no", "member_name", "address_no", "address_name")


def member_address_join_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Member lines first, address lines later: names are filled when they come."""
    table = MemberJoin(spark, store_dir or work_dir(spark, "member_join_store"))
    table.merge(read_lines(spark, tables_dir, "member_lines"), 0)
    table.merge(read_lines(spark, tables_dir, "address_lines"), 1)
    return table.current().select("member_no", "member_name", "address_name")


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

ADDRESS_BOOK_SQL = r"""
WITH a AS (
  SELECT file, "offset", f[2] AS name, TRY_CAST(f[1] AS BIGINT) AS num FROM (
    SELECT *, CASE WHEN regexp_replace(value, '\t+$', '') = '' AND value <> '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
    FROM address_lines WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[\x00-\x20]*$'))
  WHERE len(f) = 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT num AS address_no, arg_max(name, (file, "offset")) AS address_name, count(*)::BIGINT AS versions
FROM a GROUP BY num
"""

WORKER_TABLE_SQL = r"""
WITH w AS (
  SELECT file, "offset", f[1] AS worker_no, f[2] AS worker_name, TRY_CAST(f[8] AS BIGINT) AS dept_no FROM (
    SELECT *, CASE WHEN regexp_replace(value, '\t+$', '') = '' AND value <> '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
    FROM worker_lines WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[\x00-\x20]*$'))
  WHERE len(f) >= 8 AND regexp_matches(f[8], '^[+-]?[0-9]+$') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL)
SELECT worker_no, arg_max(worker_name, (file, "offset")) AS worker_name, arg_max(dept_no, (file, "offset")) AS dept_no,
       count(*)::BIGINT AS lines
FROM w GROUP BY worker_no
"""

WORD_COUNT_MERGE_SQL = r"""
SELECT w AS word, count(*)::BIGINT AS n, count(DISTINCT file)::BIGINT AS files
FROM (SELECT file, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS w FROM doc_lines WHERE value IS NOT NULL)
GROUP BY w
"""

INVERTED_INDEX_UPSERT_SQL = r"""
SELECT w AS word, file AS doc, count(*)::BIGINT AS tf
FROM (SELECT file, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS w FROM doc_lines WHERE value IS NOT NULL)
GROUP BY 1, 2
"""

URL_HITS_DAILY_MERGE_SQL = r"""
SELECT regexp_extract(value, '(?:^|[\s"])(GET|POST)\s+(\S+)\s+HTTP/\d', 1) AS method,
       regexp_extract(value, '(?:^|[\s"])(GET|POST)\s+(\S+)\s+HTTP/\d', 2) AS url,
       count(*)::BIGINT AS hits, max(landed_at) AT TIME ZONE 'UTC' AS last_landed
FROM access_log WHERE regexp_matches(value, '(?:^|[\s"])(GET|POST)\s+(\S+)\s+HTTP/\d') GROUP BY 1, 2
"""
