"""Access-log operators: request extraction, hit counts, parsing, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.ordering import next_rows
from linetally.operators.records import seal
from linetally.functions.logs import (
    ACCESS_LINE_PATTERN,
    ACCESS_TIME_FORMAT,
    REQUEST_PATTERN,
    client_of,
)
from linetally.sources.sinks import save_table


def extract_requests(df: DataFrame, line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, method, url)`` for lines holding a GET or POST request.

    The pattern runs over the whole line once to find the first request; the
    method and URL are then taken from that short match.
    """
    found = seal(df.select(*keep, F.regexp_extract(line, REQUEST_PATTERN, 0).alias("_req")))
    return found.filter(F.col("_req") != "").select(
        *keep,
        F.regexp_extract("_req", REQUEST_PATTERN, 1).alias("method"),
        F.regexp_extract("_req", REQUEST_PATTERN, 2).alias("url"),
    )


def url_hit_count(df: DataFrame, line: str = "value") -> DataFrame:
    """``(method, url, hits)``: requests per method and URL."""
    return extract_requests(df, line).groupBy("method", "url").agg(F.count(F.lit(1)).alias("hits"))


_SEP = "\u0001"
_GROUPS = 11


def parse_access_log(df: DataFrame, line: str = "value") -> DataFrame:
    """Parse combined-format lines; adds ``ok`` and the typed fields.

    One trailing CR is removed first.  A line is good when the whole line
    matches the layout and its time stamp is a real date and time; the stamp
    is converted to UTC through its own offset.  The pattern runs twice per
    line: once to test it and once to rewrite the line into its groups joined
    by U+0001, which are then split apart.  The rare line that itself holds
    U+0001 takes one extraction per group instead.
    """
    a = df.select("*", F.regexp_replace(F.col(line), r"\r\z", "").alias("_v"))
    b = a.select("*", F.col("_v").rlike(ACCESS_LINE_PATTERN).alias("_m"))
    joined = F.regexp_replace("_v", ACCESS_LINE_PATTERN, _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    one_pass = F.split(joined, _SEP, -1)
    per_group = F.array(*[F.regexp_extract("_v", ACCESS_LINE_PATTERN, i) for i in range(1, _GROUPS + 1)])
    c = b.select(
        "*",
        F.when(F.col("_m") & ~F.col("_v").contains(_SEP), one_pass)
        .when(F.col("_m"), per_group).alias("_g"),
    )
    g = lambda i: F.get(F.col("_g"), i - 1)
    dash_null = lambda c: F.when(c != "-", c)
    quoted = lambda c: F.when((c != "") & (c != '"-"'), F.regexp_extract(c, r'(?s)^"(.*)"\z', 1))
    d = c.select(
        *df.columns,
        g(1).alias("client"),
        dash_null(g(3)).alias("user"),
        F.try_to_timestamp(g(4), F.lit(ACCESS_TIME_FORMAT)).alias("event_time"),
        g(5).alias("method"),
        g(6).alias("url"),
        g(7).alias("protocol"),
        g(8).cast("int").alias("status"),
        dash_null(g(9)).try_cast("bigint").alias("bytes"),
        quoted(g(10)).alias("referer"),
        quoted(g(11)).alias("agent"),
    )
    return seal(d.withColumn("ok", F.col("event_time").isNotNull()))


def hits_per_client(df: DataFrame, line: str = "value") -> DataFrame:
    """``(client, lines, requests)`` per client text of the line."""
    c = client_of(line)
    return (
        df.filter(F.col(line).isNotNull())
        .select(c.alias("client"), F.regexp_extract(line, REQUEST_PATTERN, 1).alias("m"))
        .filter(F.col("client") != "")
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("m") != "", 1)).alias("requests"))
    )


def late_lines(parsed: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Good lines that landed more than ``lateness_seconds`` after their stamp."""
    diff = F.unix_micros("landed_at") - F.unix_micros("event_time")
    return parsed.filter(F.col("ok") & (diff > F.lit(lateness_seconds * 1_000_000))).select(
        "file", "offset", "event_time", "landed_at", F.floor(diff / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def sessions(
    events: DataFrame, key: str = "client", ts: str = "event_time", gap_seconds: int = 1800, chunk_seconds: int = 60
) -> DataFrame:
    """``(key, session_start, session_end, requests)``: runs of events of one
    key with no gap longer than ``gap_seconds``.

    Events are cut into ``chunk_seconds`` chunks per key, and gaps are found
    inside each chunk with a window, so a key holding a large share of all
    events is sorted in many small pieces.  A small per-chunk summary (first
    and last time, sessions started) then stitches sessions across chunks
    with a window per key over its chunks, whose number is bounded by the
    time span, not by the data.
    """
    from pyspark.sql import Window

    us = F.unix_micros(F.col(ts))
    gap = gap_seconds * 1_000_000
    e = events.select(F.col(key).alias("k"), us.alias("t")).filter(F.col("k").isNotNull() & F.col("t").isNotNull())
    e = e.withColumn("chunk", F.floor(F.col("t") / (chunk_seconds * 1_000_000)))
    w = Window.partitionBy("k", "chunk").orderBy("t")
    prev = F.lag("t").over(w)
    starts = F.when(prev.isNull() | (F.col("t") - prev > gap), 1).otherwise(0)
    e = e.withColumn("_start", starts).withColumn(
        "local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chunks = e.groupBy("k", "chunk").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("local").alias("n_local")
    )
    wc = Window.partitionBy("k").orderBy("chunk")
    prev_last = F.lag("last_t").over(wc)
    chunks = chunks.withColumn(
        "cont", F.when(prev_last.isNotNull() & (F.col("first_t") - prev_last <= gap), 1).otherwise(0)
    )
    chunks = chunks.withColumn(
        "before",
        F.coalesce(F.sum(F.col("n_local") - F.col("cont")).over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    labelled = e.join(chunks.select("k", "chunk", "before", "cont"), ["k", "chunk"]).withColumn(
        "session", F.col("before") + F.col("local") - F.col("cont")
    )
    return labelled.groupBy("k", "session").agg(
        F.timestamp_micros(F.min("t")).alias("session_start"),
        F.timestamp_micros(F.max("t")).alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
    ).select(F.col("k").alias(key), "session_start", "session_end", "requests")


def page_moves(requests: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 60) -> DataFrame:
    """``(from_url, to_url, moves, clients)``: pages that clients request right after each other.

    ``requests`` has ``client``, ``event_time``, ``file``, ``offset`` and ``url``.
    A client's next request counts if it comes within ``gap_seconds``.  Clients are
    followed in slices of time, so a crawler is spread over many tasks.
    """
    at = requests.select("client", F.unix_micros("event_time").alias("at"), "file", "offset", "url")
    seen = next_rows(at, ["client"], F.floor(F.col("at") / (slice_seconds * 1_000_000)), ["at", "file", "offset"], "next")
    moves = seen.filter(F.col("next.at") - F.col("at") <= gap_seconds * 1_000_000)
    # Counted per client first, so a very common move doesn't gather its clients in one task.
    per_client = moves.groupBy(F.col("url").alias("from_url"), F.col("next.url").alias("to_url"), "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("from_url", "to_url").agg(F.sum("n").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("clients"))


def broken_links(requests: DataFrame) -> DataFrame:
    """``(referer, url, misses, last_missing, last_ok)``: links that led to a missing page.

    ``last_ok`` is when the page last answered with a status from 200 to 399,
    from wherever it was requested.  It may be later than ``last_missing``.
    """
    missing = F.when(F.col("status") == 404, F.col("referer"))
    works = F.col("status").between(200, 399)
    # One pass over the log gives both sides of the join.
    seen = requests.groupBy("url", missing.alias("referer")).agg(
        F.count(F.lit(1)).alias("misses"),
        F.max("event_time").alias("last_missing"),
        F.max(F.when(works, F.col("event_time"))).alias("last_ok"),
    )
    seen = save_table(seen, "links")
    answered = seen.filter("last_ok is not null").select("url", "last_ok")
    misses = seen.filter("referer is not null").drop("last_ok")
    return misses.join(answered, "url", "left").select("referer", "url", "misses", "last_missing", "last_ok")


def outages(requests: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """``(method, url, started, ended, failures, clients)``: unbroken runs of requests that a server error answered.

    ``requests`` has ``method``, ``url``, ``event_time``, ``client`` and ``status``.
    Of requests in the same second, the failed ones count as the last.  ``ended``
    is when the page next answered, null if it never did.  It tells the outages
    of a page apart, so failures are grouped by it.  Pages are followed in slices
    of time, so a busy one is spread over many tasks.
    """
    page = ["method", "url"]
    failed = F.when(F.col("status").between(500, 599), F.col("client"))
    seen = requests.groupBy(*page, F.unix_seconds("event_time").alias("at"), failed.alias("client")).agg(F.count(F.lit(1)).alias("n"))
    cut = seen.withColumn("slice", F.floor(F.col("at") / slice_seconds)).withColumn("answered", F.when(F.col("client").isNull(), F.col("at")))
    # From the latest to the earliest, all that came before in a window is later in time.
    slices = Window.partitionBy(*page).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    onward = cut.groupBy(*page, "slice").agg(F.min("answered").alias("first")).select(*page, "slice", F.min("first").over(slices).alias("onward"))
    inside = Window.partitionBy(*page, "slice").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    failures = cut.withColumn("inside", F.min("answered").over(inside)).filter("client is not null").join(onward, [*page, "slice"])
    # Counted per client first, so a long outage doesn't gather its requests in one task.
    per_client = failures.groupBy(*page, F.coalesce("inside", "onward").alias("ended"), "client").agg(F.min("at").alias("started"), F.sum("n").alias("n"))
    found = per_client.groupBy(*page, "ended").agg(F.min("started").alias("started"), F.sum("n").alias("failures"), F.count(F.lit(1)).alias("clients"))
    return found.select(*page, F.timestamp_seconds("started").alias("started"), F.timestamp_seconds("ended").alias("ended"), "failures", "clients")
