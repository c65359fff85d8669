"""Quality rules for documents, with an isolation forest on their statistics.

Fixed rules fail texts that are very short or mostly repeat themselves.  For
the others, an isolation forest looks at the same statistics as shares: word
length, symbols, repeated lines, repeated words and upper-case letters.  A
document that random splits separate after few steps is unlike the rest.  The
path length below which a document goes is calibrated from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, spare_names, stored

MIN_WORDS = 50
MAX_REPEATED = 0.5
WINDOW = 3
SYMBOL_BYTES = b"#*$%&|<>"
UPPER = regex.compile(r"\p{Lu}")

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
# Differences that matter in characters per word, symbols, repeated lines and
# repeated words per word, and the share of upper-case letters.
STEPS = np.array([2, 0.1, 0.05, 0.6, 0.1])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur more than once in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    groups = ids[:n]
    for k in range(1, window):
        # Number the windows of k words anew, so that the next product can't overflow.
        _, groups = np.unique(groups * len(numbers) + ids[k : k + n], return_inverse=True)
    repeated = np.bincount(groups)[groups] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def rule_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``RULES`` for one text; all are 0 for null and blank texts.

    Words end at ASCII white space.  Characters are code points.  A line counts
    as repeated if it has a word and equals an earlier line.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * len(RULES)
    joined = b"".join(words)
    continued = len(joined.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(joined) - len(joined.translate(None, SYMBOL_BYTES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    upper = sum(1 for _ in UPPER.finditer(text))
    return len(words), continued, symbols, len(lines) - len(set(lines)), repeated_words(words), upper


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the statistics as one struct column, its last."""

    @F.pandas_udf(", ".join(f"{c} long" for c in RULES))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rule_statistics(t) for t in texts], columns=RULES)

    (name,) = spare_names(docs, "rules")
    return docs.withColumn(name, statistics(F.col(text_col)))


def features(rules: pd.DataFrame) -> np.ndarray:
    """The forest's inputs, one row per document, free of the text's length.

    Each is counted in whole steps of ``STEPS``.  Ordinary texts fall on the
    same few values then, so the forest doesn't single them out for small
    differences.
    """
    words = np.maximum(rules["n_words"].to_numpy(float), 1)
    chars = np.maximum(rules["word_chars"].to_numpy(float), 1)
    shares = [
        chars / words,
        rules["n_symbols"] / words,
        rules["n_dup_lines"] / words,
        rules["n_repeat_words"] / words,
        rules["n_upper"] / chars,
    ]
    return np.round(np.column_stack(shares) / STEPS)


class IsolationForest:
    """Trees of random splits, held as arrays over all trees' nodes.

    The trees grow by one level at a time.  For that, ``grow`` is told how many
    documents reach each of the newest nodes and in which ranges they lie there.
    """

    def __init__(self, trees: int = 200, levels: int = 8, seed: int = 0):
        self.rng = np.random.default_rng(seed)
        self.roots = range(trees)
        self.levels, self.level = levels, 0
        self.column, self.split, self.depth = np.zeros(0, int), np.zeros(0), np.zeros(0)
        self.child = np.zeros((0, 2), int)
        self._add(trees)

    def _add(self, nodes: int) -> np.ndarray:
        """Numbers of new nodes, which don't split their rows yet."""
        self.newest = len(self.column)
        new = np.arange(self.newest, self.newest + nodes)
        self.column = np.append(self.column, np.zeros(nodes, int))
        self.split = np.append(self.split, np.full(nodes, np.inf))
        self.depth = np.append(self.depth, np.full(nodes, float(self.level)))
        self.child = np.vstack([self.child, np.column_stack([new, new])])
        return new

    @staticmethod
    def _expected(n: np.ndarray) -> np.ndarray:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        many = np.maximum(n, 3)
        return np.where(n < 2, 0.0, np.where(n == 2, 1.0, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many))

    def grow(self, node: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Split the newest nodes, which ``times`` documents between ``low`` and ``high`` reach."""
        self.depth[node] = self.level + self._expected(times)
        if not self.level:
            self.usual = float(self._expected(times[0]))
        self.level += 1
        varied = high > low
        open_ = varied.any(axis=1) & (self.level <= self.levels)
        node, varied, low, high = node[open_], varied[open_], low[open_], high[open_]
        column = np.argmax(varied * (1 - self.rng.random(varied.shape)), axis=1)
        each = np.arange(len(node))
        self.column[node] = column
        self.split[node] = self.rng.uniform(low[each, column], high[each, column])
        self.child[node] = self._add(2 * len(node)).reshape(-1, 2)

    def leaves(self, root: int, rows: np.ndarray) -> np.ndarray:
        """The node of one tree in which each row ends."""
        node, each = np.full(len(rows), root), np.arange(len(rows))
        for _ in range(self.level):
            node = self.child[node, (rows[each, self.column[node]] > self.split[node]).astype(int)]
        return node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 per row, to four decimals; the higher, the shorter its paths."""
        rows, back = np.unique(rows, axis=0, return_inverse=True)
        total = sum(self.depth[self.leaves(root, rows)] for root in self.roots)
        return np.round(2.0 ** (-total / len(self.roots) / max(self.usual, 1e-9)), 4)[back]


def grow_forest(passed: DataFrame, trees: int) -> IsolationForest | None:
    """A forest grown on all rows of ``passed``; None if there are none.

    Documents with equal features are counted together first.  Each level of
    the trees then takes one aggregation, whose result has a row per new node.
    """
    inputs = [f"f{i}" for i in range(len(STEPS))]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(features(batch), columns=inputs)

    kinds = passed.mapInPandas(describe, ", ".join(f"{c} double" for c in inputs))
    kinds = stored(kinds.groupBy(*inputs).agg(F.count(F.lit(1)).alias("times")))
    lows, highs = [f"low{i}" for i in range(len(STEPS))], [f"high{i}" for i in range(len(STEPS))]
    forest = IsolationForest(trees)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, times = batch[inputs].to_numpy(), batch["times"].to_numpy()
            for root in forest.roots:
                node = forest.leaves(root, rows)
                order = np.argsort(node)
                order = order[np.searchsorted(node[order], forest.newest) :]
                starts = np.flatnonzero(np.diff(node[order], prepend=-1))
                if len(starts):
                    found = pd.DataFrame({"node": node[order][starts], "times": np.add.reduceat(times[order], starts)})
                    found[lows] = np.minimum.reduceat(rows[order], starts)
                    found[highs] = np.maximum.reduceat(rows[order], starts)
                    yield found

    schema = "node long, times long, " + ", ".join(f"{c} double" for c in lows + highs)
    while forest.level <= forest.levels:
        parts = kinds.mapInPandas(measure, schema).groupBy("node")
        sums = parts.agg(F.sum("times").alias("times"), *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs])
        nodes = sums.toPandas().sort_values("node")
        if nodes.empty:
            break
        forest.grow(nodes["node"].to_numpy(), nodes["times"].to_numpy(), nodes[lows].to_numpy(), nodes[highs].to_numpy())
    return forest if forest.level else None


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, care: float = 20.0) -> float:
    """The score above which documents go.

    ``good`` and ``bad`` count the labelled rows with each of the ascending ``scores``.
    A share of good rows lost weighs ``care`` times as much as the same share
    of bad rows left.  Among equally good cuts, the one in the widest gap wins.
    Without labelled rows of both kinds, or if no cut helps, nothing goes.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    above = lambda n: 1 - np.cumsum(n) / n.sum()
    gain = np.round(above(bad) - care * above(good), 9)
    if gain.max() <= 0:
        return 1.0
    gap = np.diff(scores, append=scores[-1])
    best = max(np.flatnonzero(gain == gain.max()), key=lambda i: gap[i])
    return float(scores[best] + gap[best] / 2)


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", trees: int = 200
) -> DataFrame:
    """``(id, statistics..., base_failed, score, kept)`` for every row of ``docs``.

    ``labels`` gives some ids a quality of 1 (good) or 0.  The forest grows on
    all documents that pass the fixed rules, and its threshold is set on all
    labelled ones among them.  Every document is scored.  Without documents
    that pass the fixed rules, the forest says nothing.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rules = stored(with_statistics(ids, "text").select("id", "rules.*"))
    passed = rules.filter(~base_failed())
    forest = grow_forest(passed, trees)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=forest.scores(features(batch)) if forest else 0.0)

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", score double")

    cut = 1.0
    if forest:
        marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("good")).dropna()
        # Scores have four decimals, so there are at most 10,001 of them to compare.
        known = scored(passed.join(marks, "id")).groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        known = known.toPandas().sort_values("score")
        cut = calibrate(known["score"].to_numpy(), known["good"].to_numpy(), known["bad"].to_numpy())
    return (
        scored(rules).withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") <= cut))
        .select(F.col("id").alias(id_col), *RULES, "base_failed", "kept", "score")
    )


def base_failed():
    """Fewer than 50 words, or more than half of them in repeated windows."""
    few = F.col("n_words") < MIN_WORDS
    return few | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to train on."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
