"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams of one to three
letters that occur in both (a blended-spectrum presence kernel).  A bounded
sample of labelled documents trains the classifier: some of them serve as
Nystroem landmarks, and kernel ridge regression fits one score per language
against all others.  Whole batches of documents are then scored by matrix
products.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linetally.llm.frames import read_table, spare_names

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
PIECE = 1 << 20
BATCH = 256
SLOT_BITS = 20


def gram_codes(text: str) -> list[np.ndarray]:
    """Codes of the lowered text's single characters, pairs and triples.

    A code holds up to three code points of 21 bits each, so equal codes are
    equal n-grams.
    """
    one = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    two = one[:-1] | one[1:] << 21
    return [one, two, two[:-1] | one[2:] << 42]


def gram_set(text: str) -> np.ndarray:
    parts = [np.unique(np.concatenate(gram_codes(text[i : i + PIECE + 2]))) for i in range(0, len(text), PIECE)]
    return np.unique(np.concatenate(parts)) if parts else np.array([], np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # sorted codes of the n-grams that the kernel looks at
    coefs: np.ndarray  # per n-gram and language
    offset: np.ndarray  # per language

    def __post_init__(self):
        # Each n-gram gets a slot of its own: the first odd factor that spreads them without a clash.
        self.factor = np.uint64(0x9E3779B97F4A7C15)
        self.bits = max(SLOT_BITS, len(self.grams).bit_length() + 4)
        self.slots = np.zeros(1 << self.bits, np.int32)
        at = self._slot(self.grams)
        self.slots[at] = np.arange(len(self.grams))
        lost = self.slots[at] != np.arange(len(self.grams))
        self.grams, self.coefs = self.grams[~lost], self.coefs[~lost]
        self.slots[self._slot(self.grams)] = np.arange(len(self.grams))

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * self.factor) >> np.uint64(64 - self.bits)

    def presence(self, text: str, row: np.ndarray) -> None:
        """Set ``row`` to 1 for each n-gram that ``text`` has."""
        for start in range(0, len(text), PIECE):
            for codes in gram_codes(text[start : start + PIECE + 2]):
                found = self.slots[self._slot(codes)]
                row[found[self.grams[found] == codes]] = 1

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``language`` and ``score`` of each text."""
        out = []
        for start in range(0, len(texts), BATCH):
            part = texts[start : start + BATCH]
            known = np.array([bool(t) and LETTER.search(t) is not None for t in part]) & bool(self.languages)
            x = np.zeros((len(part), len(self.grams)), np.float32)
            for i in np.flatnonzero(known):
                self.presence(part[i], x[i])
            if not self.languages:
                out += [(UNDETERMINED, 0.0)] * len(part)
                continue
            norm = np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
            scores = x @ self.coefs / norm + self.offset
            best = scores.argmax(axis=1)
            top = np.clip(scores[np.arange(len(part)), best], 0, 1)
            out += [(self.languages[b], float(s)) if k else (UNDETERMINED, 0.0) for b, s, k in zip(best, top, known, strict=True)]
        return pd.DataFrame(out, columns=["language", "score"])


def train(sets: list[np.ndarray], labels: list[str], landmarks: int = 256, ridge: float = 1e-3, min_texts: int = 3) -> LanguageModel:
    """Fit on n-gram sets and their languages.

    The first ``landmarks`` sets serve as landmarks, or more if there are many
    languages: up to ``min_texts`` of each always do.  The kernel looks at n-grams
    of at least ``min_texts`` landmarks of one language, or of all that it has.
    As it is linear in the presence of n-grams, the landmarks and their weights
    are multiplied once into one weight per n-gram and language.
    """
    languages = sorted(set(labels))
    seen: Counter[str] = Counter()
    first, rest = [], []
    for i, label in enumerate(labels):
        (first if i < landmarks or seen[label] < min_texts else rest).append(i)
        seen[label] += 1
    sets, labels = [sets[i] for i in first + rest], [labels[i] for i in first + rest]
    marks = sets[: len(first)]
    own: dict[str, list[np.ndarray]] = {}
    for grams, label in zip(marks, labels, strict=False):
        own.setdefault(label, []).append(grams)
    kept = [np.array([], np.int64)]
    for members in own.values():
        grams, counts = np.unique(np.concatenate(members), return_counts=True)
        kept.append(grams[counts >= min(min_texts, len(members))])
    grams = np.unique(np.concatenate(kept)).astype(np.int64)
    if not languages or not len(grams):
        return LanguageModel([], np.array([], np.int64), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))

    def presence(part: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(part), len(grams)), np.float32)
        for row, codes in zip(x, part, strict=True):
            row[np.searchsorted(grams, np.intersect1d(grams, codes, assume_unique=True))] = 1
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    z = presence(marks)
    kernel = np.vstack([presence(sets[i : i + BATCH]) @ z.T for i in range(0, len(sets), BATCH)]).astype(np.float64)
    size, axes = np.linalg.eigh(kernel[: len(marks)])
    good = size > 1e-6 * size.max()
    to_features = axes[:, good] / np.sqrt(size[good])
    features = kernel @ to_features
    targets = (np.array(labels)[:, None] == np.array(languages)).astype(np.float64)
    centre, offset = features.mean(axis=0), targets.mean(axis=0)
    a, y = features - centre, targets - offset
    weights = np.linalg.solve(a.T @ a + ridge * len(sets) * np.eye(a.shape[1]), a.T @ y)
    coefs = z.T @ (to_features @ weights).astype(np.float32)
    return LanguageModel(languages, grams, coefs, (offset - centre @ weights).astype(np.float32))


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 300, max_rows: int = 3000, **options,
) -> LanguageModel:
    """Train on up to ``per_language`` documents of each language, ``max_rows`` in all.

    Of more than ``max_rows`` languages, the largest take part.  The sample
    takes labelled documents outside the held-out quarter, in the order of a
    hash of their id.  Only their n-gram sets reach the driver.
    """
    usable = F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~is_held_out(F.col(id_col))
    order = F.xxhash64(F.col("id"))
    ids = docs.filter(usable).select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"))
    # Ranking takes about twice the rows it needs of each language, however large the language is.
    sizes = ids.groupBy("label").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "label").limit(max_rows)
    share = F.pmod(order, F.lit(1 << 30)) / F.lit(1 << 30)
    likely = ids.join(F.broadcast(sizes), "label").filter(share < 2 * per_language / F.col("size"))
    ranked = likely.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(order, "id")))
    chosen = ranked.filter(F.col("rank") <= per_language).select("id", "label", "rank").orderBy("rank", order, "label").limit(max_rows)

    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_set(t) for t in texts], dtype=object)

    texts = docs.filter(usable).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("rank", "id", "label", grams("text").alias("grams")).collect()
    rows.sort(key=lambda r: (r["rank"], r["label"], r["id"]))
    return train([np.array(r["grams"], np.int64) for r in rows], [r["label"] for r in rows], **options)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) as its last columns.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned from no document.  If ``docs`` has
    columns of these names, the new ones get leading underscores.
    """

    @F.pandas_udf("language string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    found, language, score = spare_names(docs, "found", "lang_pred", "score")
    return docs.withColumn(found, classify(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col(f"{found}.language").alias(language), F.col(f"{found}.score").alias(score)
    )


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language, which fills a null in ``lang_col``.

    Other columns stay as they are, and so do languages that are already known.
    """
    found = predict(docs, model, text_col)
    language = F.col(found.columns[-2])
    known = [F.coalesce(F.col(f"`{c}`"), language).alias(c) if c == lang_col else F.col(f"`{c}`") for c in docs.columns]
    return found.filter(language != UNDETERMINED).select(*known)


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the quarter that training never sees marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = predict(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
