"""Personal data in documents, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  These
are the protected entities.  A word near one of them can reveal it even when
the entity itself is gone, as a rare surname reveals its owner's number.  How
strongly it does is estimated from the whole corpus: the pointwise mutual
information of word and entity, as a share of all the information that the
entity carries.  At 1, the word occurs nowhere else.  Words above a first
threshold are generalised, and above a second one removed, wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, saved, stored

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# This one is matched at given places.  There, ``regex`` would first search all of the text for a dot.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = regex.compile(r"[0-9]")
# A match never starts inside a run of digits, and saying so keeps long runs cheap.
ADDRESS = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = regex.compile(r"[^0-9]+")
TERM = r"[\p{L}\p{N}]{4,}"
TERMS = regex.compile(TERM)
REACH = 60
SLOTS = 1 << 23
TERM_SLOTS = 1 << 18


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the addresses, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def private_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all protected entities, in order; kinds count from 0.

    Matches of one kind don't overlap.  One that fails its kind's test is
    dropped, and the search goes on behind it.
    """
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def covered(spans: list[tuple[int, int, int]]) -> list[int]:
    """Starts and ends of the stretches that entities cover, in turn."""
    edges: list[int] = []
    for start, _, end in spans:
        if edges and start <= edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    return edges


def terms_outside(text: str, edges: list[int], low: int, high: int) -> Iterator[tuple[str, int, int]]:
    """``(term, start, end)`` for each word from ``low`` to ``high`` that overlaps no entity."""
    for m in TERMS.finditer(text, low, high):
        start, end = m.span()
        at = bisect_right(edges, start)
        if at % 2 == 0 and (at == len(edges) or edges[at] >= end):
            yield m[0], start, end


def nearby_terms(text: str, spans: list[tuple[int, int, int]], reach: int = REACH) -> Iterator[tuple]:
    """``(entity, window, term, start)`` for each word within ``reach`` characters of an entity.

    ``window`` is the text around the entity, so that copies can count once.
    Words that overlap an entity are left out.
    """
    edges = covered(spans)
    for start, kind, end in spans:
        low, high = max(start - reach, 0), min(end + reach, len(text))
        while 0 < low < start and text[low - 1].isalnum():
            low += 1
        while end < high < len(text) and text[high].isalnum():
            high -= 1
        entity = f"{KINDS[kind]}:{text[start:end].lower()}"
        for term, at, _ in terms_outside(text, edges, low, high):
            yield entity, text[low:high], term, at


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its entities and the words near them.

    Null and empty texts have none.  Rows with equal texts have the same ``copy``.
    """
    near = "entities array<string>, windows array<string>, terms array<string>, term_starts array<int>"

    @F.pandas_udf(f"starts array<int>, kinds array<int>, ends array<int>, {near}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = private_spans(text or "")
            around = [*nearby_terms(text, spans)] if spans else []
            rows.append([[s[i] for s in spans] for i in range(3)] + [[t[i] for t in around] for i in range(4)])
        return pd.DataFrame(rows, columns=["starts", "kinds", "ends", "entities", "windows", "terms", "term_starts"])

    found = docs.select(F.col(id_col).alias("id"), F.md5(F.col(text_col)).alias("copy"), find(F.col(text_col)).alias("found"))
    return stored(found.select("id", "copy", "found.*").withColumn("windows", F.transform("windows", lambda w: F.xxhash64(w))))


def different_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text``: each text of ``docs`` once.

    Slots of a bitmap are set for hashes that occur more than once.  Texts whose
    slot is free have no copy and stay where they are; only the others are
    shuffled and compared.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("hash")).filter(F.col("text").isNotNull())
    repeated = texts.groupBy("hash").count().filter("count > 1").select((F.pmod("hash", F.lit(SLOTS)) + 1).alias("slot"))
    parts = repeated.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    taken = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for r in parts.collect():
        taken[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    taken = taken.ravel()

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        slots = hashes.to_numpy() % SLOTS
        return pd.Series((taken[slots >> 3] >> (slots & 7) & 1).astype(bool))

    marked = texts.select("text", may_repeat("hash").alias("again"))
    return marked.filter(~F.col("again")).select("text").union(marked.filter("again").select("text").distinct())


def word_counts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(term, times)`` over ``texts``, in lower case, for at least each ``term`` of ``wanted``.

    Other words only matter for the total.  Most of them are counted together in a
    row without a term, so they aren't shuffled.  A hash decides which, as the list
    of hash slots stays short however long ``wanted`` gets.
    """
    slot = F.pmod(F.xxhash64("term"), F.lit(TERM_SLOTS))
    slots = wanted.select(slot.alias("slot")).distinct()
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).select(F.lower("term").alias("term"))
    marked = words.join(F.broadcast(slots), slot == F.col("slot"), "left")
    return marked.groupBy(F.when(F.col("slot").isNotNull(), F.col("term")).alias("term")).agg(F.count(F.lit(1)).alias("times"))


def disclosures(docs: DataFrame, near: DataFrame, text_col: str = "text", support: int = 3) -> DataFrame:
    """``(entity, term, disclosure)`` for words seen near an entity in at least ``support`` different texts.

    Words are compared in lower case.  All counts are of places in the different
    texts of ``docs``, so copies of a document change nothing.
    """
    near = near.select("entity", F.lower("term").alias("term"), "window", "copy", "start")
    places = F.count_distinct("copy", "start")
    joint = near.groupBy("entity", "term").agg(places.alias("together"), F.count_distinct("window").alias("windows"))
    joint = stored(joint.filter(F.col("windows") >= support).drop("windows"))
    if joint.isEmpty():
        return joint.select("entity", "term", F.lit(0.0).alias("disclosure"))
    counts = stored(word_counts(different_texts(docs, text_col), joint))
    total = counts.agg(F.sum("times").alias("total"))
    alone = near.groupBy("entity").agg(places.alias("beside"))
    rows = joint.join(counts, "term").join(alone, "entity").join(F.broadcast(total), F.lit(True))
    carried = F.log(F.col("total") / F.col("beside"))
    lost = F.log(F.greatest(F.col("times") / F.col("together"), F.lit(1.0)))
    return rows.select("entity", "term", (1 - lost / carried).alias("disclosure"))


def occurrences(docs: DataFrame, telling: DataFrame, text_col: str = "text") -> DataFrame:
    """``(copy, extra)``: all places of the words in ``telling`` in each different text, outside entities.

    ``telling`` has each ``term`` once, in lower case, and whether it is ``gone`` from the text.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The words of a whole batch would take a gigabyte.
            for low in range(0, len(batch), 256):
                rows = []
                for copy, text in batch.iloc[low : low + 256].itertuples(index=False):
                    words = [*terms_outside(text, covered(private_spans(text)), 0, len(text))]
                    if words:
                        rows.append((copy, *zip(*words, strict=True)))
                yield pd.DataFrame(rows, columns=["copy", "terms", "starts", "ends"])

    texts = docs.filter(F.col(text_col).isNotNull()).select(F.md5(F.col(text_col)).alias("copy"), F.col(text_col).alias("text"))
    found = texts.mapInPandas(find, "copy string, terms array<string>, starts array<int>, ends array<int>")
    words = found.select("copy", F.inline(F.arrays_zip("terms", "starts", "ends"))).toDF("copy", "term", "start", "end")
    span = F.struct(
        "start",
        F.when(F.col("gone"), 5).otherwise(4).alias("rank"),
        F.when(F.col("gone"), "removed").otherwise("term").alias("kind"),
        "end",
    )
    # As a set, the places of equal texts are one.
    return words.withColumn("term", F.lower("term")).join(telling, "term").groupBy("copy").agg(F.collect_set(span).alias("extra"))


def find_private(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = 0.8, remove_at: float = 0.95, support: int = 3
) -> DataFrame:
    """``(id, spans)`` for every row of ``docs``.

    ``spans`` lists ``(start, rank, kind, end)`` in code points, by start and
    then kind: the entities, and all words that give one away, be it in another
    document, of kind ``term`` (to be generalised) or ``removed``.  Repeated rows each get their own result.
    """
    rows = scan(docs, id_col, text_col)
    near = rows.select("copy", F.inline(F.arrays_zip("entities", "windows", "terms", "term_starts"))).toDF("copy", "entity", "window", "term", "start")
    highest = disclosures(docs, near, text_col, support).groupBy("term").agg(F.max("disclosure").alias("highest"))
    telling = highest.filter(F.col("highest") >= generalise_at).select("term", (F.col("highest") >= remove_at).alias("gone"))
    # Saved, its true size is known, and a short list goes to the words instead of the words to it.
    extra = occurrences(docs, saved(telling, "telling-terms"), text_col)
    names = F.array(*[F.lit(k) for k in KINDS])
    base = F.transform(
        F.arrays_zip("starts", "kinds", "ends"),
        lambda s: F.struct(s["starts"].alias("start"), s["kinds"].alias("rank"), F.get(names, s["kinds"]).alias("kind"), s["ends"].alias("end")),
    )
    rows = rows.select("copy", "id", base.alias("base")).join(extra, "copy", "left")
    both = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "extra")))
    return rows.select(F.col("id").alias(id_col), both.alias("spans"))


def sanitise(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of ``found`` taken out of the text.

    An entity or a generalised word leaves its kind in angle brackets, a
    removed word leaves nothing.  Spans that overlap become the first one.
    Ids must be unique; documents without an id keep their text.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, kinds: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, *spans in zip(texts, starts, kinds, ends, strict=True):
            if text is not None and spans[0] is not None:
                parts, done = [], 0
                for start, kind, end in zip(*spans, strict=True):
                    if start >= done:
                        parts += [text[done:start], "" if kind == "removed" else f"<{kind}>"]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = found.select(F.col(id_col).alias("found_id"), F.col("spans").alias("found_spans"))
    joined = docs.join(spans, F.col(id_col) == F.col("found_id"), "left")
    fields = [F.col(f"found_spans.{f}") for f in ("start", "kind", "end")]
    return joined.withColumn(text_col, cut(F.col(text_col), *fields)).select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities, and all spans."""
    found = find_private(read_table(spark, tables_dir, "documents"))
    entities = F.filter("spans", lambda s: s["rank"] < len(KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(entities), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
