"""Main text of web pages, from flat blocks and a small decision tree.

A page is cut into text blocks at every tag that starts a new line.  Each block
is described by its number of words and the share of them inside links, the
same for the blocks before and after it, and the elements it stands in.  A
decision tree trained on a small labelled table of blocks tells the article
from what surrounds it.
"""

from __future__ import annotations

import html
from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table

# Comments, declarations, elements whose content is never text, and single tags.
# A comment, element, tag or quoted value that never ends runs to the end of the page.
MARKUP = regex.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+""",
    regex.IGNORECASE | regex.DOTALL,
)
NAMES = regex.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", regex.IGNORECASE)
WORD_IN_NAME = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = regex.compile(r"\s+")
# In scripts without spaces between words, each character counts as a word.
WORDS = regex.compile(r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]|[^\s\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+")

# Elements that stand inside a line and don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements around a page's article, and words in class names or ids of such elements.
SURROUNDING = set("nav header footer aside form button select menu dialog textarea".split())
SURROUNDING_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer header login masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = {"article", "main"}

# Labelled blocks: words and link share of the block, of the one before and of
# the one after; whether it stands in an article and in a surrounding element;
# whether it is main text.
BLOCKS = pd.DataFrame(
    [
        (120, 0.00, 8, 0.0, 95, 0.00, 1, 0, 1),
        (95, 0.02, 120, 0.0, 60, 0.00, 1, 0, 1),
        (8, 0.00, 6, 1.0, 120, 0.00, 1, 0, 1),
        (1, 0.00, 95, 0.0, 40, 0.00, 1, 0, 1),
        (2, 0.00, 1, 0.0, 9, 0.00, 1, 0, 1),
        (5, 1.00, 80, 0.0, 70, 0.00, 1, 0, 1),
        (40, 0.10, 1, 0.0, 12, 0.00, 1, 0, 1),
        (70, 0.00, 0, 0.0, 0, 0.00, 1, 0, 1),
        (1, 0.00, 9, 0.0, 1, 0.00, 1, 0, 1),
        (1, 0.00, 2, 0.0, 6, 1.00, 1, 0, 1),
        (3, 0.00, 40, 0.0, 2, 0.00, 1, 0, 1),
        (2, 1.00, 1, 1.0, 1, 1.00, 1, 0, 1),
        (9, 0.00, 1, 1.0, 2, 0.00, 1, 0, 1),
        (1, 0.00, 0, 0.0, 0, 0.00, 1, 0, 1),
        (6, 0.00, 6, 0.2, 1, 0.00, 1, 0, 1),
        (3, 0.00, 1, 1.0, 2, 0.00, 1, 0, 1),
        (2, 0.00, 2, 1.0, 0, 0.00, 1, 0, 1),
        (5, 0.00, 3, 1.0, 2, 1.00, 1, 0, 1),
        (80, 0.00, 7, 0.0, 66, 0.00, 0, 0, 1),
        (66, 0.05, 80, 0.0, 30, 0.00, 0, 0, 1),
        (30, 0.00, 66, 0.0, 90, 0.00, 0, 0, 1),
        (14, 0.00, 45, 0.0, 52, 0.10, 0, 0, 1),
        (7, 0.00, 3, 1.0, 80, 0.00, 0, 0, 1),
        (3, 0.00, 45, 0.0, 80, 0.00, 0, 0, 1),
        (5, 0.00, 2, 1.0, 70, 0.00, 0, 0, 1),
        (2, 0.00, 0, 0.0, 90, 0.00, 0, 0, 1),
        (3, 0.00, 2, 1.0, 18, 0.00, 0, 0, 1),
        (1, 0.00, 1, 1.0, 25, 0.00, 0, 0, 1),
        (3, 0.00, 18, 0.0, 1, 1.00, 0, 0, 1),
        (9, 0.00, 2, 1.0, 1, 1.00, 0, 0, 1),
        (40, 0.00, 1, 1.0, 2, 0.00, 0, 0, 1),
        (25, 0.00, 3, 1.0, 0, 0.00, 0, 0, 1),
        (1, 0.00, 25, 0.0, 2, 1.00, 0, 0, 1),
        (4, 0.00, 60, 0.0, 5, 0.00, 0, 0, 1),
        (5, 0.00, 4, 0.0, 3, 0.00, 0, 0, 1),
        (3, 0.00, 5, 0.0, 1, 0.00, 0, 0, 1),
        (1, 0.00, 3, 0.0, 40, 0.00, 0, 0, 1),
        (6, 0.00, 30, 0.0, 0, 0.00, 0, 0, 1),
        (4, 0.00, 50, 0.0, 2, 1.00, 0, 0, 1),
        (1, 1.00, 0, 0.0, 1, 1.00, 0, 1, 0),
        (1, 1.00, 1, 1.0, 8, 0.00, 0, 1, 0),
        (8, 0.00, 1, 1.0, 12, 0.00, 0, 1, 0),
        (45, 0.00, 120, 0.0, 50, 0.00, 0, 1, 0),
        (50, 0.00, 45, 0.0, 3, 0.50, 1, 1, 0),
        (25, 0.00, 90, 0.0, 80, 0.00, 1, 1, 0),
        (12, 0.30, 60, 0.0, 0, 0.00, 0, 1, 0),
        (2, 1.00, 2, 1.0, 2, 1.00, 0, 0, 0),
        (4, 1.00, 3, 1.0, 60, 0.00, 0, 0, 0),
        (18, 0.90, 4, 1.0, 22, 0.80, 0, 0, 0),
        (3, 0.00, 2, 1.0, 2, 1.00, 0, 0, 0),
        (5, 0.00, 2, 1.0, 0, 0.00, 0, 0, 0),
        (1, 1.00, 0, 0.0, 1, 1.00, 0, 0, 0),
        (1, 1.00, 1, 1.0, 2, 1.00, 0, 0, 0),
        (2, 1.00, 1, 1.0, 57, 0.00, 0, 0, 0),
        (60, 0.00, 57, 0.0, 60, 0.00, 1, 1, 0),
    ],
    columns="words links words_before links_before words_after links_after in_article in_surrounding main".split(),
)


def surrounds(name: str, attrs: str) -> bool:
    """Whether an element holds a menu, a notice, an advert or the like."""
    if name in SURROUNDING:
        return True
    if name in ARTICLE or name in ("html", "body"):
        return False
    values = (v for m in NAMES.finditer(attrs) for v in m.groups() if v)
    return any(w.lower() in SURROUNDING_WORDS for v in values for w in WORD_IN_NAME.findall(v))


def count_words(text: str) -> int:
    return len(text.split()) if text.isascii() else len(WORDS.findall(text))


def inside_surrounding(blocks: list[tuple[int, bool, int]], parents: list[int]) -> list[bool]:
    """Whether each block, ``(length, in article, innermost element)``, stands in a surrounding element.

    ``parents`` has the next surrounding element around each one; number 0 is
    the page.  An element that holds most of the text and an article, if the page has
    any, with hardly any free text beside it, wraps the page and doesn't count.  Nor do those around an article
    if all articles stand in some and have more text than is free.
    """
    direct, articles = [0] * len(parents), [0] * len(parents)
    for length, article, element in blocks:
        direct[element] += length
        articles[element] += article
    held = direct[:]
    for i in range(len(parents) - 1, 0, -1):
        held[parents[i]] += held[i]
        articles[parents[i]] += articles[i]
    free, depth = direct[0], [0] * len(parents)
    for i in range(1, len(parents)):
        wraps = depth[parents[i]] == 0 and 2 * held[i] > held[0] and 10 * free < held[i] and (articles[i] > 0 or articles[0] == 0)
        free += direct[i] * wraps
        depth[i] = depth[parents[i]] + (not wraps)
    least = min((depth[e] for _, article, e in blocks if article), default=0)
    if least and sum(n for n, article, e in blocks if article and depth[e] == least) <= free:
        least = 0
    return [depth[e] > least * article for _, article, e in blocks]


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """``(text, words, link share, in article, in surrounding)`` of each block with text."""
    blocks, parts = [], []
    linked = articles = around = 0
    parents = [0]  # of the surrounding elements; ``around`` is the innermost open one
    opened: list[tuple[str, int, int]] = []
    names: Counter[str] = Counter()  # of the elements in ``opened``
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            words = count_words(text)
            blocks.append((text, words, min(linked / words, 1.0), articles > 0, around))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += count_words(text) if in_link else 0

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not m["end"]
        if name not in INLINE:
            close_block()
        if m["end"]:
            # An end tag closes its element and all that is still open inside it.
            last = None
            while names[name] and last != name:
                last, article, surrounding = opened.pop()
                names[last] -= 1
                articles, around = articles - article, parents[around] if surrounding else around
        elif name not in VOID and not m["attrs"].endswith("/"):
            article, surrounding = int(name in ARTICLE), int(surrounds(name, m["attrs"]))
            # Only elements that matter are kept, so unclosed paragraphs don't pile up.
            if article or surrounding or name in ("div", "section", "ul", "ol", "table", "span"):
                if surrounding and name in INLINE:
                    close_block()
                opened.append((name, article, surrounding))
                names[name] += 1
                articles += article
                if surrounding:
                    parents.append(around)
                    around = len(parents) - 1
    add(page[at:])
    close_block()
    inside = inside_surrounding([(len(b[0]), *b[3:]) for b in blocks], parents)
    return [(*b[:4], i) for b, i in zip(blocks, inside, strict=True)]


class DecisionTree:
    """A binary tree of threshold splits with the least Gini impurity."""

    def __init__(self, rows: np.ndarray, target: np.ndarray):
        self.column, self.answer = None, bool(target.mean() >= 0.5)
        best = len(target) * target.mean() * (1 - target.mean())
        for c in range(rows.shape[1]):
            values = np.unique(rows[:, c])
            for cut in (values[1:] + values[:-1]) / 2:
                below = rows[:, c] <= cut
                impurity = sum(len(t) * t.mean() * (1 - t.mean()) for t in (target[below], target[~below]))
                if impurity < best - 1e-9:
                    best, self.column, self.cut = impurity, c, cut
        if self.column is not None:
            below = rows[:, self.column] <= self.cut
            self.low, self.high = DecisionTree(rows[below], target[below]), DecisionTree(rows[~below], target[~below])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.answer)
        below = rows[:, self.column] <= self.cut
        out = np.empty(len(rows), bool)
        out[below], out[~below] = self.low.predict(rows[below]), self.high.predict(rows[~below])
        return out


def train(labelled: pd.DataFrame = BLOCKS) -> DecisionTree:
    """A tree for blocks described as in ``labelled``, whose last column is the answer."""
    values = labelled.to_numpy(float)
    return DecisionTree(values[:, :-1], values[:, -1])


def main_text(page: str | None, tree: DecisionTree) -> str:
    """The article's blocks in page order, one per line; empty for null or if there are none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = np.array([b[1:3] for b in blocks], float)
    edge = np.zeros((1, 2))
    inside = np.array([b[3:] for b in blocks], float)
    rows = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), inside])
    return "\n".join(b[0] for b, keep in zip(blocks, tree.predict(rows), strict=True) if keep)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text", labelled: pd.DataFrame = BLOCKS) -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, which is replaced if it exists."""
    tree = train(labelled)

    @F.pandas_udf("string")
    def texts(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(v, tree) for v in values], dtype=object)

    return pages.withColumn(text_col, texts(F.col(html_col)))


def pages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
