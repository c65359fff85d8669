"""Byte-pair encoding and decoding of documents with a given word vocabulary.

The tokenizer file is the JSON of a BPE model whose words end in a suffix
(``</w>``): text is composed (NFC), letters are lowered, and words are split
at white space and from digits and punctuation.  Strings of special tokens
that occur in a text become those tokens.

Words a task hasn't met before are encoded together.  Their symbols lie in one
flat numpy array.  Each round finds every word's lowest-ranked pair by binary
search over the sorted pair keys, and merges it in all words at once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.frames import read_table, spare_names

# Contractions, letters, one digit at a time, and runs of anything else but white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same in lower-case ASCII text, where ``re`` takes half the time.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
SUFFIX = "</w>"
NO_RANK = np.iinfo(np.int64).max
SLICE_CHARS = 100_000
KNOWN_WORDS = 50_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes of Latin-1 stand for themselves.  The others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@dataclass
class WordBpe:
    tokens: list[str]
    specials: dict[str, int]
    inner: np.ndarray  # id of each byte within a word
    final: np.ndarray  # id of each byte at a word's end
    pairs: np.ndarray  # sorted keys of the pairs that merge
    ranks: np.ndarray  # rank of each of these pairs
    merged: np.ndarray  # by rank, the id that the pair becomes
    known: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    @classmethod
    def load(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocab = content["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        by_id = {i: t for t, i in (vocab | specials).items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        letters = byte_characters()
        return cls(
            tokens=[by_id.get(i, "") for i in range(max(by_id) + 1)],
            specials=specials,
            inner=np.array([vocab[c] for c in letters], np.int64),
            final=np.array([vocab[c + SUFFIX] for c in letters], np.int64),
            pairs=keys[order],
            ranks=order,
            merged=np.array([vocab[a + b] for a, b in merges], np.int64),
        )

    def words(self, text: str) -> list[str]:
        """The normalised words of ``text``; special tokens stay as they are."""
        if any(s in text for s in self.specials):
            parts = regex.split("(" + "|".join(map(regex.escape, self.specials)) + ")", text)
            return [w for p in parts for w in ([p] if p in self.specials else self._plain_words(p))]
        return self._plain_words(text)

    @staticmethod
    def _plain_words(text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        # Each letter is lowered by itself, so a final sigma isn't special.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, four bytes each; all words are merged in the same rounds."""
        data = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        flat = np.frombuffer(b"".join(data), np.uint8)
        owner = np.repeat(np.arange(len(words)), sizes)
        ids = self.inner[flat]
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[flat[last]]
        rank = np.full(len(ids), NO_RANK)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self._pair_ranks(ids[inside], ids[inside + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            low = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            going = low != NO_RANK
            if not going.all():
                done.append((owner[~going], ids[~going]))
                ids, owner, rank, low = ids[going], owner[going], rank[going], low[going]
            at = np.flatnonzero(rank == low)
            # Of pairs that overlap, as in "aaa", the first, third and so on merge.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, owner, rank = ids[stay], owner[stay], rank[stay]
            new = at - np.arange(len(at))
            new = np.concatenate([new, new[new > 0] - 1])
            rank[new] = NO_RANK
            new = new[new + 1 < len(ids)]
            new = new[owner[new] == owner[new + 1]]
            rank[new] = self._pair_ranks(ids[new], ids[new + 1])
        if not done:
            return []
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        # Cutting one string of bytes is far cheaper than making an array for each word.
        joined = ids[order].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [joined[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a null text is empty."""
        start = 0
        while start < len(texts):
            # Slices of bounded size keep the split words small in memory.
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= SLICE_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            split = [self.words(t or "") for t in texts[start:stop]]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = list(set().union(*split) - self.known.keys() - self.specials.keys())
            self.known.update((s, np.uint32(i).tobytes()) for s, i in self.specials.items())
            self.known.update(zip(new, self.encode_words(new), strict=True))
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
            start = stop

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, joined by spaces, as this model has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, bpe: WordBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole text, an empty list for null or blank text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, "<u4"), *bpe.encode(texts.to_pylist())]
        return pa.ListArray.from_arrays(np.cumsum([len(ids) for ids in found], dtype=np.int32), np.concatenate(found).view("<i4"))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_documents(docs: DataFrame, bpe: WordBpe, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for; null ids give null."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else bpe.decode(x) for x in ids], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, bpe: WordBpe, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of the ids and of the decoded text.

    They show whether two runs or versions encode alike without keeping the ids.
    """

    kind = pa.struct({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})

    # An Arrow function like the encoder, so that Spark runs both in one Python step when the ids themselves aren't kept.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(ids: pa.Array) -> pa.Array:
        rows = [(len(x), sha256(x.tobytes()).hexdigest(), sha256(bpe.decode(x).encode()).hexdigest()) for x in ids.to_pandas()]
        return pa.array(rows, kind)

    (found,) = spare_names(docs, "found")
    return docs.withColumn(found, digests(F.col(ids_col))).select(*[F.col(f"`{c}`") for c in docs.columns], f"{found}.*")


def documents_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    bpe = WordBpe.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, bpe).select("doc_id", "token_ids")
    return round_trip_digests(encoded, bpe).drop("token_ids")
