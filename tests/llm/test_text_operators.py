"""Operators on single texts: tokens, language, quality, private data, secrets, pages and mixtures."""

from __future__ import annotations

import math
import os
import random
import re
import time
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm import bpe, html_text, language_id, mixing, pii, quality, secrets

ODD_TEXTS = [
    None, "", " \t\n", "Hello, World's 123 don't!!", "ΑΣ ΟΔΟΣ İstanbul ǅ ß", "été  x y\x1cz\x85w", "中文字符 テスト 한국어",
    "😀👍🏽 a😀b", "<|endoftext|> and <|startoftext|>x<|endoftext|>", "aaaa" * 300, "abc" * 5000, "﻿start ​zero", "'s 'll I'VE 'D ''t",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_match_the_tokenizers_library(spark, tokenizer_file, sf0001):
    known, own = Tokenizer.from_file(tokenizer_file), bpe.WordBpe.load(tokenizer_file)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"))
    found = bpe.decode_documents(bpe.encode_documents(docs, own), own).collect()
    assert len(found) > 100
    for row in found:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_ascii_text_is_split_like_any_other():
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices([*map(chr, range(128)), *"  ''sStTreveLl9"], k=40))
        assert bpe.WordBpe._plain_words(text) == bpe.WORDS.findall(text.lower())


def test_digests_take_one_python_step(spark, tokenizer_file):
    own = bpe.WordBpe.load(tokenizer_file)
    texts = [*ODD_TEXTS, "twice", "twice"]
    docs = spark.createDataFrame([(i % 10, t) for i, t in enumerate(texts)], "doc_id long, text string")
    encoded = bpe.encode_documents(docs, own)
    digests = bpe.round_trip_digests(encoded.select("doc_id", "token_ids"), own).drop("token_ids")
    assert digests._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    ids = [np.array(r.token_ids, "<i4") for r in encoded.collect()]
    expected = [(i % 10, len(x), sha256(x.tobytes()).hexdigest(), sha256(own.decode(x).encode()).hexdigest()) for i, x in enumerate(ids)]
    assert sorted(map(tuple, digests.collect())) == sorted(expected)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.predict(docs, language_id.fit(docs)).filter(language_id.is_held_out(F.col("doc_id"))).collect()
    assert len(found) > 150
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_rows(spark):
    rows = [(i, t, "en") for i, t in enumerate(["the cat and the dog", "and then the end"] * 20)]
    rows += [(i + 40, t, "de") for i, t in enumerate(["der Hund und die Katze", "und dann das Ende"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    odd = spark.createDataFrame([(None, "x1", 5), ("", "x2", 5), ("123 !?", "x3", 5), ("Der Hund", "x4", 5)], "text string, score string, found int")
    found = language_id.predict(odd, model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "de"]
    assert [r.score for r in found] == ["x1", "x2", "x3", "x4"]
    assert [r.score for r in language_id.keep_identified(odd, model).collect()] == ["x4"]
    untrained = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(odd, untrained).collect()} == {"und"}


def test_many_languages_with_few_documents():
    """Each made-up language has letters of its own and one or two documents."""

    def text(language: int, seed: int) -> str:
        letters = [chr(0x4E00 + 12 * language + k) for k in range(12)]
        return " ".join("".join(letters[(seed + i * k) % 12] for k in range(1, 5)) for i in range(1, 30))

    labels = [f"l{i:03}" for i in range(300)] + [f"l{i:03}" for i in range(0, 300, 2)]
    model = language_id.train([language_id.gram_set(text(int(x[1:]), i)) for i, x in enumerate(labels)], labels)
    assert model.predict([text(i, 5) for i in range(300)])["language"].tolist() == labels[:300]


def slow_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rule_statistics(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    for text in [*ODD_TEXTS, "a b c a b c", "a b c b c a b c", "x\nx\n\n\n x\nx", *texts]:
        assert quality.rule_statistics(text)[:5] == slow_statistics(text), text


def test_quality_follows_the_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.judge(docs, labels).join(labels, "doc_id").filter("n_words >= 50").collect()
    good, bad = [r.kept for r in found if r.quality == 1], [r.kept for r in found if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_quality_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality long")
    docs = spark.createDataFrame([(1, None), (2, " ".join(map(str, range(80)))), (2, "x " * 80), (None, "")], "doc_id long, text string")
    found = quality.judge(docs, labels).collect()
    assert Counter((r.doc_id, r.base_failed, r.kept) for r in found) == Counter([(1, True, False), (2, False, True), (2, True, False), (None, True, False)])
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_quality_learns_from_every_label(spark):
    """Two of 12,000 made-up documents are full of symbols, and only their labels say that this is bad."""
    words = "array_join(transform(sequence(1, 60), x -> concat(IF(id IN (5000, 11999), '#$', ''), x * 97 + id)), ' ')"
    docs = spark.range(12000).selectExpr("id AS doc_id", f"{words} AS text")
    labels = spark.range(12000).selectExpr("id AS doc_id", "IF(id IN (5000, 11999), 0, 1) AS quality")
    dropped = quality.judge(docs, labels).filter("not kept").collect()
    assert sorted(r.doc_id for r in dropped) == [5000, 11999]


# The addresses and numbers below are made up for these tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PRIVATE = [
    "write to a.b+c@mail.example.com, or x@y, @z.de, a@b.c@d.e", "é 1.2.3.4 and 256.1.1.1, 1.2.3.4.5.6.7.8 or 001.02.3.004", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (212) 555-0187 now, +12, +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "1" * 5000, "a" * 5000 + "@" + "b" * 5000, "@" * 3000, "+1" + "(" * 3000, "0000000000000000 10.0.0.1",
]


def slow_private(text: str) -> list[tuple[int, int, int]]:
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {
                "email": lambda text: True,
                "ip": lambda text: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in text.split(".")),
                "card": lambda text: 14 <= len(digits) <= 19 and luhn,
                "phone": lambda text: 10 <= len(digits) <= 15,
            }
            if fits[kind](m[0]):
                out.append((m.start(), rank, m.end()))
    return sorted(out)


def test_private_spans():
    for text in [*PRIVATE, *filter(None, ODD_TEXTS)]:
        assert pii.private_spans(text) == slow_private(text), text[:50]


def test_terms_near_entities_leave_entities_out():
    text = "ring Quill at +378282246310005 or mail quill.feather@example.com, Quill"
    found = [(entity.split(":")[0], term) for entity, _, term, *_ in pii.nearby_terms(text, pii.private_spans(text))]
    words = ["ring", "Quill", "mail", "Quill"]
    assert Counter(found) == Counter((kind, w) for kind in ("card", "phone", "email") for w in words)


def test_long_texts_full_of_entities_take_linear_time():
    """Each of these took minutes when the work grew with the square of the text."""
    start = time.monotonic()
    many = " ".join(f"user{i}@example.com word{i}" for i in range(20_000))
    assert sum(1 for _ in pii.nearby_terms(many, pii.private_spans(many))) > 20_000
    assert pii.private_spans("a@" * 500_000) == []
    assert time.monotonic() - start < 30


def test_words_that_reveal_an_entity(spark):
    """A surname that occurs only beside one number goes; ordinary words stay."""
    rows = [(i, f"Report {i * 7919}: please ring Quillfeather at +1 212 555 0187 about order {i}") for i in range(8)]
    rows += [(100 + i, "please ring about the order and the report at noon " * 5) for i in range(40)]
    rows += [(200, None), (201, ""), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_private(docs)
    by_id = {r.doc_id: r for r in pii.sanitise(docs.filter("doc_id < 200"), found.filter("doc_id < 200")).collect()}
    assert "Quillfeather" not in by_id[3].text and "+1 212" not in by_id[3].text and "<phone>" in by_id[3].text
    assert "please ring" in by_id[3].text and by_id[100].text == rows[8][1]
    assert Counter(r.doc_id for r in found.collect()) == Counter(r[0] for r in rows)


def test_each_text_once(spark):
    texts = [f"text {i % 700}" for i in range(1000)] + ["", "", None, None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert Counter(r.text for r in pii.different_texts(docs).collect()) == Counter({*texts} - {None})


def test_words_away_from_entities_are_counted_without_a_name(spark):
    texts = [*(f"Straße word{i} WORD{i} an ox" for i in range(500)), "", "---"]
    wanted = spark.createDataFrame([("e1", "straße"), ("e2", "straße"), ("e2", "word7"), ("e3", "absent")], "entity string, term string")
    found = pii.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), wanted).collect()
    times = {r.term: r.times for r in found}
    assert times["straße"] == 500 and times["word7"] == 2 and "absent" not in times
    assert sum(times.values()) == 1500 and len(found) == len(times) < 10
    assert pii.word_counts(spark.createDataFrame([("",)], "text string"), wanted).count() == 0


def test_copies_of_documents_hide_no_telling_word(spark):
    rows = [(i, f"Report {i * 7919}: please ring Quillfeather at +1 212 555 0187 about order {i}") for i in range(8)]
    rows += [(100 + i, f"please ring about order {i} and the report at noon " * 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = {r.doc_id: r.spans for r in pii.find_private(docs).collect()}
    copied = pii.find_private(docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))).collect()
    assert "removed" in {s.kind for s in once[3]} and len(copied) == 4800
    assert all(r.spans == once[r.doc_id] for r in copied)


def test_telling_words_go_wherever_they_stand(spark):
    rows = [(i, f"Report {i * 7919}: please ring Quillfeather at +1 212 555 0187 about order {i}. " + "and so on " * 20 + "Yours, QUILLFEATHER") for i in range(8)]
    rows += [(100 + i, f"please ring about order {i} and the report at noon " * 20) for i in range(40)]
    rows += [(200, "Nobody but Quillfeather knows."), (201, "Nobody but Quillfeather knows."), (202, "quillfeather@example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_private(docs)
    texts = {r.doc_id: r.text for r in pii.sanitise(docs, found).collect()}
    assert not any("quillfeather" in t.lower() for t in texts.values())
    assert texts[200] == texts[201] and texts[200].startswith("Nobody but ") and texts[202] == "<email>"


def reviews(spark, rows=1500):
    """Lines of reviewed findings made up for these tests: hashed keys, passwords of letters only, checksums, placeholders and sentences."""
    lines = ["", "secret\tx", "unsure\tabc\tabc", "secret\tmissing\tfrom this passage", None]
    for i in range(rows):
        digest = sha256(str(i).encode())
        key = digest.hexdigest()[: 20 + i % 40] if i % 2 else b64encode(digest.digest()).decode()[: 20 + i % 23]
        letters = re.sub("[^a-z]", "", b64encode(digest.digest()).decode())[: 5 + i // 5 % 6] + "qx"
        form = ("{} = '{}'", "{}={}", '{{"{}": "{}"}}', "--{} {}", '{}: "{}"')[i // 7 % 5]
        name = ("token", "api_key", "password", "client_secret")[i % 4] if i % 5 < 3 else ("commit", "sha1", "order", "etag")[i % 4]
        value = letters if i % 5 == 2 else key
        if i % 25 == 0:
            value = "changeme"
        if i % 25 == 1:
            form, name, value = "the {}: {} them", "password", ("always", "please", "nobody", "written")[i // 25 % 4]
        lines.append(f"{'secret' if i % 5 < 3 and i % 25 > 1 else 'harmless'}\t{value}\tsome words {form.format(name, value)} and more of them")
    return secrets.judged_passages(spark.createDataFrame([(x,) for x in lines], "value string"))


def test_forms_of_secrets(spark):
    """The keys and passwords are made up for this test."""
    key, code = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "Zm9vYmFyYmF6cXV4MTIzNDU2Nzg5MA=="
    texts = {
        f"API_KEY={key}": key, f"run --token={key} now": key, f"SERVICE_2_ACCESS_TOKEN={key}": key, f'SERVICE_2_ACCESS_TOKEN = "{key}"': key,
        "password = 'hunterxq'": "hunterxq", f'\u00e9\U0001f600\n\nsecret="{code}"': code, f"https://a.example.org/p?token={key}&page=2": key,
        "the password: please ask": None, f"commit {key}": None, "monkey = bananas": None, "see order_record_17 and 4111111111111111": None,
        "password = 'changeme'": None, "": None,
    }
    docs = spark.createDataFrame([(t, "src/main") for t in texts] + [(None, None), (f"API_KEY={key}", "x")], "text string, source string")
    judged = reviews(spark)
    found = secrets.find_secrets(docs, judged, id_col="text").filter("is_secret").collect()
    assert {r.text: r.candidate for r in found} == {t: k for t, k in texts.items() if k} and len(found) == 8
    assert all(r.text[r.start : r.start + r.length] == r.candidate for r in found)
    assert secrets.find_secrets(docs.limit(0), judged, id_col="text").count() == 0


def test_verdicts(spark):
    """Disagreeing reviewers; the findings are made up."""
    lines = ["secret\ta1\tp a1", "secret\ta1\tp a1", "harmless\ta1\tp a1", "secret\tb\tp b", "harmless\tb\tp b", "Secret\tc\tp c", "harmless\td\\ne\tp\td\\ne"]
    found = secrets.judged_passages(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert {tuple(r) for r in found} == {("p a1", "a1", True), ("p\td\ne", "d\ne", False)}


def test_secrets_in_unseen_passages(spark, sf001):
    """A fifth of the reviewed passages is kept from learning; its secrets are found, and little else."""
    judged = secrets.judged_passages(spark.read.parquet(f"{sf001}/finding_lines.parquet"))
    unseen = F.crc32(F.col("passage").cast("binary")) % 5 == 2
    held_out = judged.filter(unseen)
    rows = secrets.find_secrets(held_out, judged.filter(~unseen), id_col="passage", text_col="passage", path_col=None).filter("is_secret").collect()
    found = {(r.passage, r.start, r.length) for r in rows}
    want = {(r.passage, r.passage.index(r.finding), len(r.finding)) for r in held_out.filter("is_secret").collect()}
    assert len(want) > 100 and len(found & want) >= 0.9 * max(len(want), len(found))


def test_secret_scan_of_long_texts_takes_linear_time():
    """Texts made to lead the pattern astray, through the same pattern in Spark's regular expressions."""
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    texts = ["a&" * 150_000, "a1b2" * 80_000, "-----BEGIN A-----" * 20_000, "key:" * 80_000, "a=b-" * 80_000, "x." * 150_000, "://a:" * 60_000]
    docs = session.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, source string").coalesce(1)
    began = time.monotonic()
    secrets.candidates(docs).count()
    assert time.monotonic() - began < 60


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><script>if (a < b) "<p>no</p>"</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article class="post"><h1>A   title &amp; more</h1><p>First <b>bold</b> part<br>second&nbsp;line <a href="x">with a link</a>.<p>Unclosed.
<aside>Related: <p>other</p></aside><!-- <p>hidden</p> --><p>On.</p><form><input><p>Your mail</p></form></article>
<div id="comments"><p>A long comment by a reader that has many words in it, none of them part of the article.</p></div>
<footer>&copy; 2020</footer>"""


def test_main_text_of_a_page(spark):
    want = "A title & more\nFirst bold part\nsecond line with a link.\nUnclosed.\nOn."
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>" * 2000 + "<article>1 < 2 &am"), (5, PAGE[: PAGE.index("Unclosed")])], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {1: want, 2: "", 3: "", 4: "1 < 2 &am", 5: want.rpartition("\nUnclosed")[0]}


def test_page_without_an_article_element():
    long = "Plain prose with enough words to be the main text of this page, as any reader would agree at once. " * 3
    page = f"<body><ul><li><a>Home</a><li><a>News</a><li><a>Contact us</a></ul><p>{long}</p><p>{long}</p><div class='footer'>Imprint</div>"
    assert html_text.main_text(page, html_text.train()) == f"{long.strip()}\n{long.strip()}"


def test_short_blocks_without_an_article_element():
    tree, menu = html_text.train(), "<ul><li><a>Home</a><li><a>News</a><li><a>Contact us</a></ul>"
    prose = "Plain prose with enough words to be the main text of this page, as any reader would agree."
    want = ["How to bake", prose, "What you need", "Flour", "Two fresh eggs", "A little salt", "Steps", prose, "Enjoy your meal!"]
    page = "<h1>{}</h1><p>{}</p><h2>{}</h2><ul><li>{}<li>{}<li>{}</ul><h2>{}</h2><p>{}</p><p>{}</p>".format(*want)
    assert html_text.main_text(f"<body>{menu}<div>{page}</div>{menu}", tree).split("\n") == want
    for text in ("这是一个没有空格的段落，它是这个页面的正文。", "これは空白のない段落で、このページの本文です。", "นี่คือย่อหน้าที่ไม่มีช่องว่างและเป็นเนื้อหาหลัก"):
        assert html_text.main_text(f"<body>{menu}<p>{text}</p>{menu}", tree) == text


def test_short_blocks_after_links_in_an_article():
    page = "<article><ul><li><a>Butter</a><li>Salt<li><a>Fine flour</a><li>Two eggs</ul></article>"
    assert html_text.main_text(page, html_text.train()) == "Butter\nSalt\nFine flour\nTwo eggs"


def test_wrappers_around_the_whole_page():
    tree, text = html_text.train(), "This article has a good number of words in its only paragraph. " * 3
    comments = "<div id='comments'><p>" + "A reader writes a long comment about it. " * 20 + "</p></div>"
    menu = "<nav><a>Home</a></nav>"
    for start, end in (("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<form><div class='no-comments'>", "</div></form>")):
        for article in (f"<article><p>{text}</p><aside>Related</aside></article>", f"<div><p>{text}</p></div>"):
            assert html_text.main_text(f"<body>{start}{menu}{article}{end}<footer>Imprint</footer>", tree) == text.strip()
    assert html_text.main_text(f"<div class='has-sidebar'><article><p>{text}</p></article></div>{comments}", tree) == text.strip()
    for article in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
        related = "<div class='related'><article><p>Another article that readers of this one have liked.</p></article></div>"
        assert html_text.main_text(menu + article + related + comments, tree) == text.strip()


def test_scripts_and_stray_quotes_inside_a_paragraph():
    tree = html_text.train()
    page = """<article><p>One para<script>track("<p>")</script>graph with <a href="x"">a link</a> inside.<p>It's 5" wide.</article>"""
    assert html_text.main_text(page, tree) == "One paragraph with a link inside.\nIt's 5\" wide."
    assert html_text.main_text("<article><p>Cut off <a href='x", tree) == "Cut off"


def test_broken_markup_takes_linear_time():
    start, tree = time.monotonic(), html_text.train()
    for page in ("<a " * 300_000, "<a b='\"" * 200_001, "<span>" * 100_000 + "</b>" * 100_000, "<div " * 100_000 + "</div>"):
        assert html_text.main_text(page, tree) == ""
    assert time.monotonic() - start < 30


def test_page_whose_head_never_ends():
    body = "This article has a good number of words in its only paragraph. " * 5
    page = f"<html><head><title>Shop</title><meta charset=utf-8><body><article><p>{body}</article>"
    assert html_text.main_text(page, html_text.train()) == body.strip()


def test_poisson_distribution():
    for rate in (0.3, 2.5, 900.0):
        cdf = mixing.poisson_cdf(rate)
        mean = sum(1 - p for p in cdf)
        assert math.isclose(mean, rate, rel_tol=1e-9) and cdf == sorted(cdf)


def test_mixture_meets_its_weights(spark):
    rows = [(i, "t", "big" if i % 10 else "small", i) for i in range(20_000)] + [(None, f"no id {i}", None, i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1, None: 2})
    assert mixed.columns == ["doc_id", "text", "source", "copy", "_copy"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[s] / 20_500 - share) < 0.03 for s, share in (("big", 0.25), ("small", 0.25), (None, 0.5)))
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 1, None: 2})
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, again.collect()))
    assert {r.source for r in mixing.mix_sources(docs, {"big": 1}).select("source").distinct().collect()} == {"big"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="more than 1 values"):
        mixing.source_sizes(docs, max_sources=1)
