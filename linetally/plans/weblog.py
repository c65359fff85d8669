"""Access-log jobs: request counts, parsing, clients, lateness, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.logs import client_of
from linetally.operators import dedup, logs, ordering, sketches
from linetally.plans._common import output_dirs, publish, quarantine
from linetally.sources.tables import read_lines, spread
from linetally.sources.workspace import work_dir

TABLE = "access_log"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_lines(spark, tables_dir, TABLE))


def url_hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.url_hit_count(_log(spark, tables_dir))


def url_hit_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """GET and POST hits per method and URL; writes ``METHOD url<TAB>hits``."""
    out, _ = output_dirs(spark, "url_hit_count", out_dir)
    return publish_url_hit_count(_log(spark, tables_dir), out)


def publish_url_hit_count(lines: DataFrame, out: str) -> DataFrame:
    """GET and POST hits of ``lines``; ``METHOD url<TAB>hits`` sorted by method, url."""
    hits = logs.url_hit_count(lines).orderBy("method", "url")
    return publish(hits, out, [F.concat_ws(" ", "method", "url"), "hits"])


def extract_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.extract_requests(_log(spark, tables_dir), keep=["file", "offset"])


PARSED_COLUMNS = [
    "file", "offset", "client", "user", "event_time", "method", "url", "protocol",
    "status", "bytes", "referer", "agent", "landed_at",
]


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with ``ok`` and the parsed fields (null when not good)."""
    return logs.parse_access_log(_log(spark, tables_dir).select("file", "offset", "value", "landed_at"))


def parse_access_log(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed request records of the good lines; other lines with content are quarantined.

    The quarantine goes to ``quarantine_dir`` or a new working folder.
    """
    parsed = parsed_log(spark, tables_dir)
    bad = parsed.filter(~F.col("ok") & F.col("value").isNotNull() & ~F.col("value").rlike(r"^[\x00-\x20]*\z"))
    quarantine(bad.select("file", "offset", "value"), quarantine_dir or work_dir(spark, "access_log-quarantine"))
    return parsed.filter("ok").select(*PARSED_COLUMNS)


def hits_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.hits_per_client(_log(spark, tables_dir))


def top_urls(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ordering.competition_top(url_hit_count(spark, tables_dir), "hits", n).select("rnk", "method", "url", "hits")


def url_hits_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed_log(spark, tables_dir).filter(F.col("ok") & F.col("method").isin("GET", "POST"))
    return (
        p.groupBy(utc_date("event_time").alias("event_date"), "method", "url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def utc_date(ts: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_log_lines(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    return logs.late_lines(parsed_log(spark, tables_dir), lateness_seconds)


def url_hit_count_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit counts with later copies of re-delivered files left out."""
    log = _log(spark, tables_dir).select("file", "offset", "value")
    # Hits are counted per file first, so that no raw line is shuffled.
    per_file = logs.extract_requests(log, keep=["file"]).groupBy("file", "method", "url").agg(F.count(F.lit(1)).alias("hits"))
    kept = dedup.drop_copied_files(log, per_file)
    return kept.groupBy("method", "url").agg(F.sum("hits").cast("bigint").alias("hits"))


def approx_distinct_clients_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).select("value")
    req = logs.extract_requests(log.withColumn("client", client_of("value")), keep=["client"])
    return sketches.approx_distinct_by(req, ["method", "url"], "client", "clients").select(
        "method", "url", "hits", "clients"
    )


def approx_top_urls(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    req = logs.extract_requests(_log(spark, tables_dir))
    return sketches.heavy_hitters(req, ["method", "url"], share)


def page_moves_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Which page visitors request next; writes ``from_url<TAB>to_url<TAB>moves<TAB>clients``.

    Only GET and POST requests count, and later copies of a file are left out.
    """
    out, _ = output_dirs(spark, "page_moves", out_dir)
    found = logs.page_moves(_original_requests(spark, tables_dir, "offset", "client", "event_time", "url"), gap_seconds)
    return publish(found, out, found.columns)


def _original_requests(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """``file`` and ``cols`` of the good GET and POST requests, without later copies of a file."""
    requests = parsed_log(spark, tables_dir).filter(F.col("ok") & F.col("method").isin("GET", "POST"))
    return dedup.drop_copied_files(_log(spark, tables_dir), requests.select("file", *cols))


def outages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When pages answered with server errors, until when, and how many clients met them.

    Writes ``method<TAB>url<TAB>started<TAB>ended<TAB>failures<TAB>clients``.  Only
    GET and POST requests count, and later copies of a file are left out.
    """
    out, _ = output_dirs(spark, "outages", out_dir)
    found = logs.outages(_original_requests(spark, tables_dir, "method", "url", "event_time", "client", "status"))
    return publish(found, out, found.columns)


def broken_links_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links to missing pages; writes ``referer<TAB>url<TAB>misses<TAB>last_missing<TAB>last_ok``."""
    out, _ = output_dirs(spark, "broken_links", out_dir)
    found = logs.broken_links(parsed_log(spark, tables_dir).filter("ok and method = 'GET'"))
    return publish(found, out, found.columns)


# ------------------------------------------------------------------------
# DuckDB SQL stating the same results over the landing tables, used by the
# tests as an independent check of the Spark plans.

_REQ = r"""'(?:^|[\s"])(GET|POST)\s+(\S+)\s+HTTP/\d'"""

EXTRACT_REQUESTS_SQL = rf"""
SELECT file, "offset", regexp_extract(value, {_REQ}, 1) AS method, regexp_extract(value, {_REQ}, 2) AS url
FROM access_log WHERE regexp_matches(value, {_REQ})
"""

URL_HIT_COUNT_SQL = f"""
SELECT method, url, count(*)::BIGINT AS hits FROM ({EXTRACT_REQUESTS_SQL}) GROUP BY method, url
"""

TOP_URLS_SQL = f"""
SELECT * FROM (SELECT rank() OVER (ORDER BY hits DESC)::BIGINT AS rnk, method, url, hits FROM ({URL_HIT_COUNT_SQL}))
WHERE rnk <= 10
"""

HITS_PER_CLIENT_SQL = rf"""
SELECT split_part(value, ' ', 1) AS client, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_matches(value, {_REQ}))::BIGINT AS requests
FROM access_log WHERE value IS NOT NULL AND split_part(value, ' ', 1) <> '' GROUP BY 1
"""

URL_HIT_COUNT_DEDUP_SQL = rf"""
WITH c AS (
  SELECT file, string_agg(CASE WHEN value IS NULL THEN 'N' ELSE 'S' || value END, chr(10) ORDER BY "offset") AS body
  FROM access_log GROUP BY file),
keep AS (SELECT file FROM (SELECT file, min(file) OVER (PARTITION BY body) AS g FROM c) WHERE file = g)
SELECT regexp_extract(value, {_REQ}, 1) AS method, regexp_extract(value, {_REQ}, 2) AS url, count(*)::BIGINT AS hits
FROM access_log WHERE file IN (SELECT file FROM keep) AND regexp_matches(value, {_REQ}) GROUP BY 1, 2
"""

_LINE = r"""'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([A-Za-z]+) (\S+) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-)(?: ("[^"]*"))?(?: ("[^"]*"))?$'"""

PARSE_ACCESS_LOG_SQL = rf"""
WITH v AS (SELECT file, "offset", landed_at, regexp_replace(value, '\r$', '') AS s FROM access_log),
p AS (SELECT *, regexp_extract(s, {_LINE}, ['client', 'ident', 'usr', 'ts', 'method', 'url', 'protocol', 'status', 'bytes', 'referer', 'agent']) AS g
      FROM v WHERE regexp_matches(s, {_LINE}))
SELECT file, "offset", g.client, CASE WHEN g.usr <> '-' THEN g.usr END AS "user",
       (try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS event_time,
       g.method, g.url, g.protocol, g.status::INTEGER AS status,
       TRY_CAST(CASE WHEN g.bytes <> '-' THEN g.bytes END AS BIGINT) AS bytes,
       CASE WHEN g.referer NOT IN ('', '"-"') THEN g.referer[2:-2] END AS referer,
       CASE WHEN g.agent NOT IN ('', '"-"') THEN g.agent[2:-2] END AS agent,
       landed_at AT TIME ZONE 'UTC' AS landed_at
FROM p WHERE try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

URL_HITS_PER_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, method, url, count(*)::BIGINT AS hits
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE method IN ('GET', 'POST') GROUP BY 1, 2, 3
"""

LATE_LOG_LINES_SQL = f"""
SELECT file, "offset", event_time, landed_at, (epoch_us(landed_at) - epoch_us(event_time)) // 1000000 AS delay_seconds
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE epoch_us(landed_at) - epoch_us(event_time) > 3600000000
"""


def status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC event date and status class (``2xx``, ``4xx``, ...),
    with the share of the day's requests, for error-rate reports."""
    p = parsed_log(spark, tables_dir).filter("ok")
    per = p.groupBy(utc_date("event_time").alias("event_date"), F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    day_total = F.sum("requests").over(Window.partitionBy("event_date"))
    return per.select("event_date", "status_class", "requests", (F.col("requests") / day_total).alias("share"))


def bytes_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, total and mean response bytes per method and URL; ``-`` bytes are not counted."""
    p = parsed_log(spark, tables_dir).filter("ok")
    return p.groupBy("method", "url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.avg("bytes").alias("mean_bytes"),
    )


STATUS_PER_DAY_SQL = f"""
WITH per AS (SELECT CAST(event_time AS DATE) AS event_date, (status // 100)::VARCHAR || 'xx' AS status_class,
                    count(*)::BIGINT AS requests FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY 1, 2)
SELECT event_date, status_class, requests, requests / sum(requests) OVER (PARTITION BY event_date) AS share FROM per
"""

BYTES_PER_URL_SQL = f"""
SELECT method, url, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS total_bytes, avg(bytes) AS mean_bytes
FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY 1, 2
"""


def sessions_per_client(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Client sessions of good log lines split by gaps above 30 minutes."""
    return logs.sessions(parsed_log(spark, tables_dir).filter("ok"), "client", "event_time", gap_seconds)


SESSIONS_PER_CLIENT_SQL = f"""
WITH e AS (SELECT client, event_time FROM ({PARSE_ACCESS_LOG_SQL})),
f AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY client ORDER BY event_time) IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY client ORDER BY event_time)) > 1800000000
                     THEN 1 ELSE 0 END AS s FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY client ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS requests
FROM g GROUP BY client, sid
"""

PAGE_MOVES_SQL = f"""
WITH c AS (
  SELECT file, string_agg(CASE WHEN value IS NULL THEN 'N' ELSE 'S' || value END, chr(10) ORDER BY "offset") AS body
  FROM access_log GROUP BY file),
keep AS (SELECT min(file) AS file FROM c GROUP BY body),
r AS (
  SELECT client, url, event_time, lead(url) OVER w AS next_url, lead(event_time) OVER w AS next_time
  FROM ({PARSE_ACCESS_LOG_SQL}) SEMI JOIN keep USING (file) WHERE method IN ('GET', 'POST')
  WINDOW w AS (PARTITION BY client ORDER BY event_time, file, "offset"))
SELECT url AS from_url, next_url AS to_url, count(*)::BIGINT AS moves, count(DISTINCT client)::BIGINT AS clients
FROM r WHERE next_time - event_time <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""

BROKEN_LINKS_SQL = f"""
WITH g AS MATERIALIZED (SELECT * FROM ({PARSE_ACCESS_LOG_SQL}) WHERE method = 'GET'),
ok AS (SELECT url, max(event_time) AS last_ok FROM g WHERE status BETWEEN 200 AND 399 GROUP BY url)
SELECT referer, url, count(*)::BIGINT AS misses, max(event_time) AS last_missing, any_value(last_ok) AS last_ok
FROM g LEFT JOIN ok USING (url) WHERE status = 404 AND referer IS NOT NULL GROUP BY referer, url
"""

OUTAGES_SQL = f"""
WITH c AS (
  SELECT file, string_agg(CASE WHEN value IS NULL THEN 'N' ELSE 'S' || value END, chr(10) ORDER BY "offset") AS body
  FROM access_log GROUP BY file),
keep AS (SELECT min(file) AS file FROM c GROUP BY body),
r AS (SELECT *, status BETWEEN 500 AND 599 AS failed FROM ({PARSE_ACCESS_LOG_SQL}) SEMI JOIN keep USING (file) WHERE method IN ('GET', 'POST')),
s AS MATERIALIZED (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (
    PARTITION BY method, url ORDER BY event_time, failed ROWS UNBOUNDED PRECEDING) AS answers FROM r)
SELECT f.method, f.url, min(f.event_time) AS started, min(a.event_time) AS ended, count(*)::BIGINT AS failures, count(DISTINCT f.client)::BIGINT AS clients
FROM s f LEFT JOIN (SELECT * FROM s WHERE NOT failed) a ON a.method = f.method AND a.url = f.url AND a.answers = f.answers + 1
WHERE f.failed GROUP BY f.method, f.url, f.answers
"""
