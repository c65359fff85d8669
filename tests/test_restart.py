"""Streams and merges survive stops, restarts and repeated batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import text
from linetally.plans import incremental
from linetally.sources.updates import UpdateLog
from linetally.streaming import jobs
from tests.fixtures import landing_rows

ACCESS = [
    '10.0.0.1 - - [01/Jan/2024:00:10:01 +0000] "GET /a HTTP/1.0" 200 1',
    '10.0.0.2 - - [01/Jan/2024:00:20:02 +0000] "GET /b HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:01:30:03 +0000] "POST /a HTTP/1.0" 200 1',
    "junk line",
]


def _drop_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.mark.parametrize("compact_every", [50, 1])
def test_url_hits_stream_restart(spark, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", compact_every)
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    schema = "file string, offset bigint, value string"
    store = jobs.url_hits_log(spark, os.path.join(scratch, "table"))
    ckpt = os.path.join(scratch, "ckpt")
    _drop_file(spark, src, "f1", landing_rows({"a.log": ACCESS}), schema)
    jobs.start_url_hits(jobs.line_stream(spark, src, "*.parquet", schema), store, ckpt).awaitTermination()
    first = {(r.method, r.url): r.hits for r in jobs.read_url_hits(store).collect()}
    assert first == {("GET", "/a"): 1, ("GET", "/b"): 1, ("POST", "/a"): 1}
    # A second file lands while the query is stopped; the restart reads only it.
    _drop_file(spark, src, "f2", landing_rows({"b.log": ACCESS[:2]}), schema)
    jobs.start_url_hits(jobs.line_stream(spark, src, "*.parquet", schema), store, ckpt).awaitTermination()
    final = {(r.method, r.url): r.hits for r in jobs.read_url_hits(store).collect()}
    assert final == {("GET", "/a"): 2, ("GET", "/b"): 2, ("POST", "/a"): 1}
    # Restarting with nothing new changes nothing.
    jobs.start_url_hits(jobs.line_stream(spark, src, "*.parquet", schema), store, ckpt).awaitTermination()
    assert {(r.method, r.url): r.hits for r in jobs.read_url_hits(store).collect()} == final


def test_word_counts_stream_restart(spark, scratch):
    """Each batch holds one file's own counts, so its cost doesn't depend on what came before."""
    src, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    os.makedirs(src)
    schema = "file string, offset bigint, value string"
    log = jobs.word_counts_log(spark, os.path.join(scratch, "table"))
    for name, line in [("f1", "a b a"), ("f2", "a c"), ("f3", "a c")]:
        _drop_file(spark, src, name, [(name, 0, line), (name, 9, None)], schema)
        # The second start finds nothing new and changes nothing.
        for _ in range(2):
            jobs.start_word_counts(jobs.line_stream(spark, src, "*.parquet", schema, files_per_batch=1), log, ckpt).awaitTermination()
    assert [{r.word: r.n for r in log.batch(i).collect()} for i in range(3)] == [{"a": 2, "b": 1}, {"a": 1, "c": 1}, {"a": 1, "c": 1}]
    assert {r.word: r.n for r in jobs.read_word_counts(log).collect()} == {"a": 4, "b": 1, "c": 2}
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_replayed_batch_overwrites_itself(spark, scratch):
    log = UpdateLog(spark, os.path.join(scratch, "log"), "word string, n bigint")
    log.write(spark.createDataFrame([("a", 1)], "word string, n bigint"), 0)
    log.write(spark.createDataFrame([("a", 3), ("b", 1)], "word string, n bigint"), 1)
    log.write(spark.createDataFrame([("a", 3), ("b", 1)], "word string, n bigint"), 1)
    assert sorted((r.word, r.n) for r in log.latest(["word"]).collect()) == [("a", 3), ("b", 1)]
    assert sorted((r.word, r.n) for r in log.totals(["word"], ["n"]).collect()) == [("a", 4), ("b", 1)]


def test_compaction_keeps_results(spark, scratch):
    from linetally.sources.updates import latest_per_key, sums_per_key

    schema = "word string, n bigint"
    latest = UpdateLog(spark, os.path.join(scratch, "latest"), schema, latest_per_key(["word"]))
    summed = UpdateLog(spark, os.path.join(scratch, "summed"), schema, sums_per_key(["word"], ["n"]))
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 1)], [("a", 7), ("c", 2)]]
    for b, rows in enumerate(batches):
        for log in (latest, summed):
            log.write(spark.createDataFrame(rows, schema), b)
            if b in (1, 2):
                log.compact(b)
    assert sorted(tuple(r) for r in latest.current().collect()) == [("a", 7), ("b", 2), ("c", 2)]
    assert sorted(tuple(r) for r in summed.current().collect()) == [("a", 13), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("compact_every", [50, 1])
def test_repeated_address_and_worker_batches_change_nothing(spark, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", compact_every)
    schema = "file string, offset bigint, value string"
    batches = [["1\tOslo", "2\tLima", "x"], ["1\tBergen"]]
    lines = [spark.createDataFrame(landing_rows({f"{i}.txt": b}), schema) for i, b in enumerate(batches)]
    log, bad = incremental.address_book_store(spark, os.path.join(scratch, "book")), os.path.join(scratch, "bad")
    for i in (0, 0, 1, 1, 0):
        incremental.upsert_addresses(log, lines[i], bad, batch=i)
    assert sorted((r.address_no, r.address_name, r.lines) for r in log.current().collect()) == [(1, "Bergen", 2), (2, "Lima", 1)]
    assert [r.value for r in spark.read.parquet(bad).collect()] == ["x"]

    worker = spark.createDataFrame(landing_rows({"w.txt": ["7\tann\ta\tb\tc\td\te\t10"]}), schema)
    log = incremental.worker_table_store(spark, os.path.join(scratch, "workers"))
    for _ in range(2):
        incremental.upsert_workers(log, worker, batch=0)
    assert [(r.worker_no, r.dept_no, r.lines) for r in log.current().collect()] == [("7", 10, 1)]


def test_deliveries_survive_compaction(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", 2)
    schema = "file string, offset bigint, value string"
    store = incremental.postings_store(spark, os.path.join(scratch, "postings"))
    for files in ({"a": ["red fox"], "b": ["red"]}, {"a": ["blue"]}, {"b": [None]}, {"c": ["fox"]}, {"c": ["fox fox"]}):
        incremental.upsert_postings(store, spark.createDataFrame(landing_rows(files), schema))
    assert sorted(tuple(r) for r in store.current().collect()) == [("blue", "a", 1), ("fox", "c", 2)]


def test_hourly_windows_take_late_lines(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    schema = "file string, offset bigint, value string, landed_at timestamp"
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 3, 0)
    rows = [(f, o, v, t0) for f, o, v in landing_rows({"a.log": ACCESS})]
    store = jobs.hourly_log(spark, os.path.join(scratch, "table"))
    ckpt = os.path.join(scratch, "ckpt")
    _drop_file(spark, src, "f1", rows[2:], schema)
    jobs.start_hits_per_hour(jobs.line_stream(spark, src, "*.parquet", schema), store, ckpt).awaitTermination()
    _drop_file(spark, src, "f2", rows[:2], schema)  # earlier hour, arriving late
    jobs.start_hits_per_hour(jobs.line_stream(spark, src, "*.parquet", schema), store, ckpt).awaitTermination()
    got = {str(r.window_start): (r.requests, r.clients) for r in jobs.read_hits_per_hour(store).collect()}
    assert got == {"2024-01-01 00:00:00": (2, 2), "2024-01-01 01:00:00": (1, 1)}


def test_word_count_merge_in_batches(spark, scratch):
    files = {"x/a.txt": ["red fox", "fox"], "y/a.txt": ["red"], "b.txt": ["blue red", None]}
    lines = spark.createDataFrame(landing_rows(files), "file string, offset bigint, value string")
    store = incremental.word_count_store(spark, os.path.join(scratch, "wc"))
    incremental.merge_word_counts(store, lines.filter(F.col("file") == "x/a.txt"))
    incremental.merge_word_counts(store, lines)             # x/a.txt offered again: ignored
    incremental.merge_word_counts(store, lines.filter(F.col("file") == "b.txt"))
    got = {r.word: (r.n, r.files) for r in store.current().collect()}
    want = {r.word: r.n for r in text.word_count(lines).collect()}
    assert {w: n for w, (n, _) in got.items()} == want
    assert got["red"] == (3, 3) and got["fox"] == (2, 1)


def test_landing_dates_merge_in_any_order_and_again(spark, scratch):
    # Made-up requests; the third date has a line without any.
    rows = [("GET /a HTTP/1.0", "2024-01-01"), ("GET /a HTTP/1.0", "2024-01-02"), ("none", "2024-01-03")]
    log = spark.createDataFrame(rows, "value string, at string").select("value", F.to_timestamp("at").alias("landed_at"))
    store = incremental.daily_hits_store(spark, os.path.join(scratch, "hits"))
    late = log.filter("landed_at >= '2024-01-02'")
    for part in (late, log.filter("landed_at < '2024-01-02'"), late):
        incremental.merge_url_hits(store, part)
    assert [r.hits for r in store.current().collect()] == [1, 1]
    assert store.units.current().count() == 3


@pytest.mark.parametrize("compact_every", [50, 1])
def test_member_join_fills_late_addresses(spark, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", compact_every)
    schema = "file string, offset bigint, value string"
    members = spark.createDataFrame(landing_rows({"m.txt": ["m1\tann\t1", "m2\tbob\t2", "m3\tcy\t3"]}), schema)
    addr1 = spark.createDataFrame(landing_rows({"a1.txt": ["1\tOslo"]}), schema)
    addr2 = spark.createDataFrame(landing_rows({"a2.txt": ["2\tLima", "1\tBergen"]}), schema)
    table = incremental.MemberJoin(spark, os.path.join(scratch, "mj"))
    table.merge(members, 0)
    assert {r.address_name for r in table.current().collect()} == {None}
    table.merge(addr1, 1)
    # Only the one touched address number is written again.
    assert [r.member_no for r in spark.read.parquet(f"{table.joined.path}/batch=1").collect()] == ["m1"]
    table.merge(addr2)
    for batch, lines in enumerate([members, addr1, addr2]):
        table.merge(lines, batch)
    got = sorted((r.member_no, r.address_name or "") for r in table.current().collect())
    assert got == [("m1", "Bergen"), ("m1", "Oslo"), ("m2", "Lima"), ("m3", "")]


def test_watermarked_hours_drop_old_lines(spark, scratch):
    import datetime as dt

    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    schema = "file string, offset bigint, value string, landed_at timestamp"
    stamp = lambda h, m: f"[01/Jan/2024:{h:02d}:{m:02d}:00 +0000]"
    line = lambda h, m: f'10.0.0.1 - - {stamp(h, m)} "GET /a HTTP/1.0" 200 1'
    t0 = dt.datetime(2024, 1, 1, 12, 0)
    first = [(f, o, v, t0) for f, o, v in landing_rows({"a.log": [line(5, 1), line(5, 2), line(9, 0), line(10, 30)]})]
    late = [(f, o, v, t0) for f, o, v in landing_rows({"b.log": [line(5, 3), line(9, 30)]})]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _drop_file(spark, src, "f1", first, schema)
    jobs.start_hits_per_hour_watermarked(jobs.line_stream(spark, src, "*.parquet", schema), out, ckpt, "2 hours").awaitTermination()
    _drop_file(spark, src, "f2", late, schema)
    jobs.start_hits_per_hour_watermarked(jobs.line_stream(spark, src, "*.parquet", schema), out, ckpt, "2 hours").awaitTermination()
    got = {str(r.window_start): r.requests for r in spark.read.parquet(out).collect()}
    # The watermark is 08:30 after the first file: the 05:00 window is final
    # with two lines and the late 05:03 line is dropped; 09:30 is still open.
    assert got == {"2024-01-01 05:00:00": 2}


def test_watermarked_hours_match_exact_counts(spark, sf001):
    from linetally.plans import streams, weblog
    from tests.compare import duckdb_rows

    got = {r.window_start: r.requests for r in streams.hits_per_hour_watermarked(spark, sf001).collect()}
    sql = f"SELECT date_trunc('hour', event_time), count(*) FROM ({weblog.PARSE_ACCESS_LOG_SQL}) GROUP BY 1"
    exact = dict(duckdb_rows(sf001, sql).elements())
    assert got and all(got[w] == exact[w] for w in got)


def test_log_ingest_restart_has_no_duplicates(spark, scratch):
    import datetime as dt

    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    schema = "file string, offset bigint, value string, landed_at timestamp"
    t0 = dt.datetime(2024, 1, 2)
    rows = [(f, o, v, t0) for f, o, v in landing_rows({"a.log": ACCESS})]
    out, bad, ckpt = (os.path.join(scratch, d) for d in ("out", "bad", "ckpt"))
    _drop_file(spark, src, "f1", rows[:2], schema)
    jobs.start_log_ingest(jobs.line_stream(spark, src, "*.parquet", schema), out, bad, ckpt).awaitTermination()
    _drop_file(spark, src, "f2", rows[2:], schema)
    for _ in range(2):
        jobs.start_log_ingest(jobs.line_stream(spark, src, "*.parquet", schema), out, bad, ckpt).awaitTermination()
    got = jobs.read_log_ingest(spark, out).collect()
    assert sorted(r.offset for r in got) == sorted(o for _, o, v, _ in rows[:3])
    assert {str(r.event_date) for r in got} == {"2024-01-01"}
    assert [r.value for r in spark.read.parquet(bad).collect()] == ["junk line"]


def test_interrupted_merge_is_redone_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", 1)
    files = {"a.txt": ["red fox"], "b.txt": ["red"]}
    lines = spark.createDataFrame(landing_rows(files), "file string, offset bigint, value string")
    store = incremental.word_count_store(spark, os.path.join(scratch, "wc"))
    # A merge that stopped after writing its counts but before recording its paths.
    store.result.write(spark.createDataFrame([("red", 9, 9)], incremental.WORD_COUNTS), 0)
    incremental.merge_word_counts(store, lines.filter(F.col("file") == "a.txt"))
    incremental.merge_word_counts(store, lines)
    incremental.merge_word_counts(store, lines)
    got = {r.word: (r.n, r.files) for r in store.current().collect()}
    assert got == {"red": (2, 2), "fox": (1, 1)}


def test_redelivered_file_replaces_postings(spark, scratch):
    schema = "file string, offset bigint, value string"
    store = incremental.postings_store(spark, os.path.join(scratch, "idx"))
    first = spark.createDataFrame(landing_rows({"a.txt": ["red fox"], "b.txt": ["blue"]}), schema)
    again = spark.createDataFrame(landing_rows({"a.txt": ["red red"]}), schema)
    empty = spark.createDataFrame(landing_rows({"b.txt": [None]}), schema)
    incremental.upsert_postings(store, first)
    incremental.upsert_postings(store, again)
    incremental.upsert_postings(store, empty)
    incremental.upsert_postings(store, again)
    got = sorted(tuple(r) for r in store.current().collect())
    assert got == [("red", "a.txt", 2)]


def test_new_pages_are_announced_once(spark, scratch):
    """Over three runs, also when a page comes back, and when a later file holds an earlier request."""
    src, alerts = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    os.makedirs(src)
    schema = "file string, offset bigint, value string, landed_at timestamp"
    log = jobs.first_seen_log(spark, os.path.join(scratch, "table"))
    early = '10.0.0.9 - - [01/Jan/2024:00:00:00 +0000] "GET /b HTTP/1.1" 200 1'
    late = '10.0.0.9 - - [02/Jan/2024:00:00:00 +0000] "GET /c HTTP/1.1" 200 1'
    announced = []
    for i, lines in enumerate([ACCESS, [ACCESS[0], early], [late, ACCESS[1]]]):
        landed = dt.datetime(2024, 1, 3 + i, tzinfo=dt.timezone.utc)
        _drop_file(spark, src, f"f{i}", [(*r, landed) for r in landing_rows({f"{i}.log": lines})], schema)
        jobs.start_first_seen(jobs.line_stream(spark, src, "*.parquet", schema), log, alerts, os.path.join(scratch, "ckpt")).awaitTermination()
        announced.append(sorted((r.method, r.url) for r in spark.read.option("recursiveFileLookup", "true").parquet(alerts).collect()))
    assert announced[0] == announced[1] == [("GET", "/a"), ("GET", "/b"), ("POST", "/a")]
    assert announced[2] == sorted([*announced[0], ("GET", "/c")])
    seen = {(r.method, r.url): (r.first_landed.day, r.first_event) for r in jobs.read_first_seen(log).select(
        "method", "url", "first_landed", F.date_format("first_event", "dd HH:mm:ss").alias("first_event")).collect()}
    assert seen["GET", "/b"] == (3, "01 00:00:00") and seen["GET", "/c"] == (5, "02 00:00:00") and len(seen) == 4


def test_file_merges_count_before_they_join(spark, scratch):
    """Prices and value lists merged in two batches that share a file, without shuffling lines by file."""
    one = landing_rows({"a": ["x\t5", "x\t5", "y\t-1", "bad"], "b": ["x\t7"]})
    both = one + landing_rows({"c": ["x\t5", "z\t9"], "empty": [None]})
    schema = "file string, offset bigint, value string"
    prices = incremental.price_totals_store(spark, os.path.join(scratch, "prices"))
    values = incremental.sorted_values_store(spark, os.path.join(scratch, "values"))
    for rows in (one, both, both):
        lines = spark.createDataFrame(rows, schema)
        incremental.merge_price_totals(prices, lines)
        incremental.merge_sorted_values(values, lines)
    assert {tuple(r) for r in prices.current().collect()} == {("x", 22, 4), ("y", -1, 1), ("z", 9, 1)}
    assert {r.key: r.vs for r in values.current().collect()} == {"x": [5, 5, 5, 7], "y": [-1], "z": [9]}
    assert {r.file for r in values.paths.current().collect()} == {"a", "b", "c", "empty"}
