"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a ``LENGTH``-byte string that also starts elsewhere, in
another document or the same one, is removed.  A suffix array over all bytes
would hold each text hundreds of times, so only suffixes at anchors are sorted.

Each window of ``LENGTH`` bytes has one anchor: the place in it where the hash
of the next ``GRAM`` bytes is smallest.  Equal windows have their anchors at the
same place, so repeats can only occur among windows whose anchors start with
equal bytes.  Neighbouring windows mostly share an anchor and form a run.

1. Runs are counted by their full content.  Most repeats are settled here.
2. For runs that share an anchor's bytes but differ around it, the bytes before
   and behind the anchor are sorted deep-shallow.  Multikey quicksort orders them
   to a shallow depth, and blind tries order the groups that still agree.
   The common prefixes of neighbours tell which windows are equal.
3. Classes of more than ``CLASS_LIMIT`` such runs, as around a passage that
   a third of all documents quote, don't go to one task.  Spark counts their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linetally.llm.frames import read_table, saved

LENGTH = 400
GRAM = 64
SIDE = LENGTH - GRAM  # bytes on either side of the anchor's that its windows can reach
PIECE = 1 << 22
SHALLOW = 32
CLASS_LIMIT = 5000
# A byte that never occurs in UTF-8 stands for what lies beyond a document.
BEYOND = b"\xff"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position, built by doubling."""
    hashes, size = data.astype(np.uint64), 1
    while size < GRAM:
        hashes = hashes[:-size] * FACTORS[0] + (hashes[size:] ^ (hashes[size:] >> np.uint64(31))) * FACTORS[1]
        size *= 2
    return (hashes ^ (hashes >> np.uint64(29))) * FACTORS[0]


def runs(data: bytes, piece: int = PIECE) -> Iterator[tuple[int, int, int, int, int]]:
    """``(start, size, before, key, span)`` of the windows of ``data``.

    A run has ``size`` windows from ``start`` on.  Its anchor lies ``before``
    bytes behind the first one's start and has the hash ``key``; ``span`` is the
    hash of all bytes of the run.  Long texts are worked on in pieces of
    ``piece`` windows, which don't show in the runs.
    """

    def described(start: int, size: int, at: int, key: int) -> tuple[int, int, int, int, int]:
        return start, size, at - start, key, xxh3_64_intdigest(data[start : start + size + LENGTH - 1], at - start) - (1 << 63)

    last = None
    for low in range(0, len(data) - LENGTH + 1, piece):
        part = data[low : low + piece + LENGTH - 1]
        hashes = gram_hashes(np.frombuffer(part, np.uint8))
        windows = len(part) - LENGTH + 1
        # The upper bits of the hash decide; of equal ones, the first place.
        places = np.arange(len(hashes), dtype=np.uint64)
        least, size = hashes >> np.uint64(23) << np.uint64(23) | places, 1
        while 2 * size <= SIDE + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:windows], least[SIDE + 1 - size :][:windows])
        anchor = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        sizes = np.diff(starts, append=windows)
        keys = hashes[anchor[starts]].view(np.int64)
        for start, size, at, key in zip((low + starts).tolist(), sizes.tolist(), (low + anchor[starts]).tolist(), keys.tolist(), strict=True):
            if last and last[2] == at:
                # The run began in the piece before.
                start, size = last[0], last[1] + size
            elif last:
                yield described(*last)
            last = start, size, at, key
    if last:
        yield described(*last)


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of equal leading bytes of two strings of one length."""
    apart = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (apart.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of ``strings`` and each one's common prefix with the one before it.

    Inner nodes know only where their strings first differ, and a leaf holds
    all equal strings.  A string first follows the branches blindly to some
    leaf.  Its common prefix with that leaf tells where it belongs.
    """
    root = [len(strings[0]), [0]]
    for i, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node[1], dict):
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        shared = common_prefix(s, other)
        if shared == len(s):
            node[1].append(i)
            continue
        node = root
        while node[0] < shared:
            node = node[1][s[node[0]]]
        if node[0] == shared:
            node[1][s[shared]] = [len(s), [i]]
        else:
            # The node moves down and a new branch takes its place.
            node[:] = [shared, {other[shared]: [*node], s[shared]: [len(s), [i]]}]
    order, prefixes, ahead = [], [], [(root, 0)]
    while ahead:
        (depth, below), shared = ahead.pop()
        if isinstance(below, dict):
            children = [below[b] for b in sorted(below)]
            ahead += [(c, depth) for c in reversed(children[1:])] + [(children[0], shared)]
        else:
            order += below
            prefixes += [shared] + [depth] * (len(below) - 1)
    return order, prefixes


def deep_shallow_order(classes: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``strings`` by class and content, and common prefixes with the string before.

    The prefix is -1 where a class begins.  All strings have one length, a multiple of 8.
    """
    words = np.frombuffer(b"".join(strings), ">u8").reshape(len(strings), -1).astype(np.uint64)
    order = np.argsort(classes, kind="stable")
    prefix = np.where(np.diff(classes[order], prepend=-1) != 0, -1, len(strings[0]))
    for column in range(SHALLOW // 8):
        # Sort the strings that agree so far by their next eight bytes.
        groups = np.cumsum(prefix < len(strings[0]))
        order = order[np.lexsort((words[order, column], groups))]
        value = words[order, column]
        new = np.flatnonzero((prefix == len(strings[0])) & (np.diff(value, prepend=value[:1]) != 0))
        apart = value[new] ^ value[new - 1]
        prefix[new] = 8 * column + sum((apart < np.uint64(1 << 8 * k)).astype(int) for k in range(1, 8))
    starts = np.flatnonzero(prefix < len(strings[0]))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True):
        if stop - start > 1:
            members = order[start:stop]
            inner, shared = blind_trie_order([strings[m] for m in members.tolist()])
            order[start:stop] = members[inner]
            prefix[start + 1 : stop] = shared[1:]
    return order, prefix


def equal_windows(classes: np.ndarray, contexts: list[bytes]) -> np.ndarray:
    """For each context and offset, whether another one of its class has an equal window.

    A context has ``SIDE`` bytes before the anchor's and as many behind them.
    The window at offset ``o`` starts ``o`` bytes before the anchor.
    """
    behind = deep_shallow_order(classes, [c[-SIDE:] for c in contexts])
    before = deep_shallow_order(classes, [c[:SIDE][::-1] for c in contexts])
    found = np.zeros((len(contexts), SIDE + 1), bool)
    group = np.empty((2, len(contexts)), np.int64)
    for offset in range(SIDE + 1):
        for g, (order, prefix), depth in zip(group, (before, behind), (offset, SIDE - offset), strict=True):
            g[order] = np.cumsum(prefix < depth)
        both = group[0] * (len(contexts) + 1) + group[1]
        order = np.argsort(both)
        same = np.diff(both[order]) == 0
        found[order[1:][same], offset] = True
        found[order[:-1][same], offset] = True
    return found


def whole_classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut anew so that no key is split."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(batch["key"], batch["key"].iloc[-1]))
        if last:
            yield batch.iloc[:last]
        rest = batch.iloc[last:]
    if rest is not None:
        yield rest


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(a, b, low, high)``: the windows from ``low`` to before ``high`` of document (a, b) occur elsewhere.

    ``docs`` has ``id``, ``text`` and the two halves ``a``, ``b`` of a digest of both.
    """
    columns = "a long, b long, start long, size int, before int, key long, span long"

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(a, b, *r) for a, b, t in zip(batch["a"], batch["b"], batch["text"], strict=True) for r in runs((t or "").encode(), PIECE)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    found = saved(docs.select("a", "b", "text").mapInPandas(list_runs, columns), "passage-runs")
    found = found.withColumn("rank", F.xxhash64("a", "b", "start"))

    spans = found.groupBy("key", "span").agg(F.count(F.lit(1)).alias("times"), F.min("rank").alias("first"))
    classes = spans.groupBy("key").agg(F.count(F.lit(1)).alias("spans"), F.sum("times").alias("runs")).filter("runs > 1")
    # A run that has no equal is the first of its kind, so all that repeat or may do so are here.
    marked = found.join(spans.join(classes, "key"), ["key", "span"]).withColumn("stands", F.col("rank") == F.col("first"))
    marked = saved(marked.filter("times > 1 or stands").drop("span", "rank", "first", "runs"), "passage-candidates")
    whole = marked.filter("times > 1").select("a", "b", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))

    # Of equal runs, one stands for all when the others of its class look for partners.
    open_runs = marked.filter("spans > 1 and stands")
    fields = ["start", "size", "before", "key", "times", "spans"]
    lists = open_runs.groupBy("a", "b").agg(F.collect_list(F.struct(*fields)).alias("runs"))

    def cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text, listed in zip(batch["a"], batch["b"], batch["text"], batch["runs"], strict=True):
                data = text.encode()
                for r in listed:
                    at = r["start"] + r["before"]
                    before = data[max(at - SIDE, 0) : at].rjust(SIDE, BEYOND)
                    rows.append((a, b, *(r[f] for f in fields), before + data[at : at + LENGTH].ljust(LENGTH, BEYOND)))
            yield pd.DataFrame(rows, columns=["a", "b", *fields, "context"])

    schema = "a long, b long, start long, size int, before int, key long, times long, spans long, context binary"
    # All columns of ``docs`` are kept, so that Spark can use one shuffle of the texts for this and the final join.
    contexts = docs.join(lists, ["a", "b"]).select("id", "text", "a", "b", "runs").mapInPandas(cut_contexts, schema)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_classes(batches):
            equal = equal_windows(pd.factorize(batch["key"])[0], batch["context"].tolist())
            rows = []
            for i, r in enumerate(batch.itertuples()):
                if r.times == 1:
                    # The run's windows start ever closer to the anchor.
                    own = equal[i, r.before - r.size + 1 : r.before + 1][::-1]
                    edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
                    rows += [(r.a, r.b, r.start + x, r.start + y) for x, y in zip(edges[::2], edges[1::2], strict=True)]
            yield pd.DataFrame(rows, columns=["a", "b", "low", "high"])

    small = contexts.filter(F.col("spans") <= CLASS_LIMIT).repartition("key").sortWithinPartitions("key")
    sorted_out = small.mapInPandas(compare, "a long, b long, low long, high long")

    offsets = F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    each = contexts.filter(F.col("spans") > CLASS_LIMIT).select("a", "b", "start", "before", "times", "context", offsets.alias("n"))
    window = F.substring("context", F.lit(SIDE + 1) - F.col("before") + F.col("n"), F.lit(LENGTH))
    each = each.select("a", "b", "times", (F.col("start") + F.col("n")).alias("low"), F.xxhash64(window).alias("x"), F.xxhash64(F.lit(1), window).alias("y"))
    again = each.groupBy("x", "y").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1")
    counted = each.filter("times = 1").join(again, ["x", "y"]).select("a", "b", "low", (F.col("low") + 1).alias("high"))
    return whole.union(sorted_out).union(counted)


def removed_spans(lows: np.ndarray, highs: np.ndarray) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the windows that start in the given ranges."""
    out: list[list[int]] = []
    for low, high in sorted(zip(lows.tolist(), highs.tolist(), strict=True)):
        end = high + LENGTH - 1
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([low, end])
    return [(a, b) for a, b in out]


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every row of ``docs``.

    ``spans`` lists the removed byte ranges, end exclusive, and ``kept`` holds
    the remaining bytes.  They may cut a character of several bytes, so they are
    no string.  Null counts as empty.  Repeated rows are each other's repeats.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    named = named.withColumns({"a": F.xxhash64("id", "text"), "b": F.xxhash64(F.lit(1), "text", "id")})
    ranges = repeated_windows(named).groupBy("a", "b").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))

    @F.pandas_udf("n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, low, high in zip(texts, lows, highs, strict=True):
            data = text.encode()
            spans = removed_spans(low, high) if low is not None else []
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept = b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(data), [{"start": x, "end": y} for x, y in spans], kept))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    joined = named.join(ranges, ["a", "b"], "left")
    return joined.select(F.col("id").alias(id_col), cut("text", "lows", "highs").alias("found")).select(id_col, "found.*")


def documents_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left."""
    found = cut_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
