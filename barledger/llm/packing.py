"""Packing tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_SHARD = 10_000
WEIGHTS = (1.0, 1.0, 1.0)
LETTERS_PER_TOKEN = 4
ROWS_AT_ONCE = 1000
CACHED_WORDS = 300_000
CACHED_PARTS = 500_000
TOKENIZER_FILE = "word_bpe_49k.json"

# Letters, then ASCII marks without the apostrophe, which can start a token with the letters after it.
_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
# Lower-case Latin letters, which no normal form changes.
_LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u017f]+")

# The letters that stand for bytes in byte-level vocabularies: printable Latin-1
# characters for themselves, the others from U+0100 on in order.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordCache(dict):
    """Token ids of white-space separated words, as little-endian bytes.

    The tokenizer splits at white space, and between letters and the marks
    after them, so a text's ids are those of its parts in order. Words recur, so
    most are looked up. The cache is emptied when full, which bounds its memory.
    """

    def __init__(self, tokenizer, words: int = CACHED_WORDS, parts: int = CACHED_PARTS):
        super().__init__({"": b""})
        self.tokenizer, self.max_words, self.max_parts, self.parts = tokenizer, words, parts, {"": b""}
        self.model = tokenizer.model
        # Byte-level models can be asked for a lower-case word directly, which skips the
        # normalizer. Whether this tokenizer is such a one, and whether it lower-cases,
        # is tried out on some words.
        tried = ["a", "word", "straße", "niño", "français", "ÿþ", "zzzqqqxxx"]
        self.direct = all(self._letters(w) == self._whole(w) for w in tried)
        self.lowers = all(self._whole(w.upper()) == self._whole(w.upper().lower()) for w in tried)

    def _whole(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _letters(self, part: str) -> list[int]:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(part)]

    def _encode(self, part: str) -> bytes:
        # Only Latin capitals are lowered here: elsewhere the tokenizer's rules can differ from Python's.
        lower = part.lower() if self.lowers else part
        latin = _LATIN.fullmatch(lower)
        key = lower if latin else part
        ids = self.parts.get(key)
        if ids is None:
            if len(self.parts) >= self.max_parts:
                self.parts.clear()
            ids = self._letters(key) if latin and self.direct else self._whole(part)
            ids = struct.pack(f"<{len(ids)}I", *ids)
            if len(part) < 100:
                self.parts[key] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        found = _WORD_AND_MARKS.fullmatch(word)
        # A few letters, such as the dotted capital I, end in a combining mark once normalized; marks join it.
        if found and (word.isascii() or unicodedata.normalize("NFC", found[1]).lower()[-1].isalpha()):
            letters, marks = found.groups()
            ids = self._encode(letters)
            if marks:
                ids += self._encode(marks)
        else:
            ids = self._encode(word)
        if len(word) < 100:
            if len(self) >= self.max_words:
                self.clear()
                self[""] = b""
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        for space in "\n\t\r\f\v":
            text = text.replace(space, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


_CACHES: dict[int, WordCache] = {}


def _cache(definition: str) -> WordCache:
    """The worker process's cache for a tokenizer; tasks that follow reuse it."""
    key = zlib.crc32(definition.encode())
    if key not in _CACHES:
        from tokenizers import Tokenizer

        _CACHES.clear()
        _CACHES[key] = WordCache(Tokenizer.from_str(definition))
    return _CACHES[key]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                 max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Tokenizes every text, ends it with ``end_id`` and cuts it where it exceeds ``max_tokens``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` and, unless ``with_ids`` is off, ``ids`` (unsigned 32-bit little-endian). A null text counts as
    empty and is one piece of one id.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")
    step = 4 * max_tokens
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    columns = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _cache(definition.value)
        for pdf in batches:
            for at in range(0, len(pdf), ROWS_AT_ONCE):
                yield pieces(words, pdf.iloc[at:at + ROWS_AT_ONCE])

    def pieces(words: WordCache, pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc, text in zip(pdf["doc_id"], pdf["text"]):
            ids = words.ids(text or "") + end
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at:at + step]
                row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                rows.append((*row, part) if with_ids else row)
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        cut, schema)


def best_fit(lengths: np.ndarray, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
             max_attention: float | None = None, weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
             score: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Places pieces into bins; returns each piece's bin and offset.

    A bin has three capacities: tokens, pieces and attention cost (the sum of
    squared lengths). Pieces go longest first into an open bin that has room in
    all three: the one with the smallest weighted norm of what would be left
    (``norm``), or the largest weighted dot product of piece and room (``dot``).
    """
    documents = max_documents or max_tokens
    attention = max_attention or float(max_tokens) ** 2
    capacity = np.array([max_tokens, documents, attention], np.float64)
    weight = np.asarray(weights, np.float64)
    n = len(lengths)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    room = np.empty((3, n + 1))  # relative to capacity
    filled = np.zeros(n + 1, np.int64)
    names = np.empty(n + 1, np.int64)
    open_bins = made = 0
    order = np.argsort(-lengths, kind="stable")
    least = np.array([lengths.min() if n else 0, 1, (lengths.min() ** 2) if n else 0]) / capacity - 1e-12
    for i in order:
        size = int(lengths[i])
        need = np.array([size, 1, float(size) ** 2]) / capacity
        at = -1
        if open_bins:
            left = room[:, :open_bins] - need[:, None]
            fits = (left >= -1e-12).all(axis=0)
            if score == "dot":
                value = np.where(fits, (weight * need) @ room[:, :open_bins], -np.inf)
                at = int(value.argmax())
            else:
                value = np.where(fits, weight @ (left * left), np.inf)
                at = int(value.argmin())
            if not fits[at]:
                at = -1
        if at < 0:
            at = open_bins
            room[:, at], filled[at], names[at] = 1.0, 0, made
            open_bins, made = open_bins + 1, made + 1
        bins[i], offsets[i] = names[at], filled[at]
        filled[at] += size
        room[:, at] -= need
        if (room[:, at] < least).any():  # full: nothing else fits
            open_bins -= 1
            room[:, at], filled[at], names[at] = room[:, open_bins], filled[open_bins], names[open_bins]
    return bins, offsets


def pack(pieces: DataFrame, expected_pieces: int, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: float | None = None, weights: tuple[float, float, float] = WEIGHTS,
         score: str = "norm", pieces_per_shard: int = PIECES_PER_SHARD) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, without gaps or overlaps.

    Pieces are dealt by a hash of their content into shards of about
    ``pieces_per_shard`` (``expected_pieces`` sets how many), and every shard is packed
    on its own. A shard this size fills all but its last few sequences, so
    sharding costs well under one sequence in a thousand. All three
    capacities count when a sequence is chosen. By default only tokens bind: the
    limits on pieces and attention cost are those a full sequence can't exceed.
    """
    shards = max(1, -(-expected_pieces // pieces_per_shard))
    columns = [c for c in pieces.columns if c != "_shard"]
    kinds = dict(pieces.dtypes)
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "length"), F.lit(shards))

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, offsets = best_fit(pdf["length"].to_numpy(), max_tokens, max_documents, max_attention, weights, score)
        out = pdf[columns].astype({"doc_id": "Int64"})
        return out.assign(sequence_id=pdf["_shard"].to_numpy() * (1 << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", sequence_id long, offset long"
    return pieces.withColumn("_shard", shard).groupBy("_shard").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                   max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False, **limits) -> DataFrame:
    """Tokenizes and packs whole documents; only those over ``max_tokens`` are cut.

    Returns one row per piece (see ``token_pieces``) with its sequence and the
    offset in it; the ids themselves only with ``with_ids``. Repeated rows are
    packed as often as they occur; an empty table gives an empty result; other
    columns are ignored. ``limits`` are those of ``pack``.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer_path, max_tokens, with_ids=with_ids)
    # Long texts are many pieces: count one per document and one more for every full piece of text.
    documents, letters = docs.agg(F.count("*"), F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()
    return pack(pieces, documents + letters // (LETTERS_PER_TOKEN * max_tokens), max_tokens, **limits)
