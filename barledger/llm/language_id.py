"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound from its
letters' vectors, each permuted by its place; a text's profile bundles its
n-grams. A language's prototype bundles the profiles of its documents, and a
text has the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.sampling import bounded_sample

DIMENSIONS = 512
TRAIN_PER_LANGUAGE = 4000
UNDETERMINED = "und"
# Code points share this many letter vectors; letters of one script rarely meet in a slot.
LETTER_SLOTS = 97
CHARS_AT_ONCE = 1 << 18
NGRAM_VECTORS = 1 << 15


@cache
def _letter_slots() -> np.ndarray:
    """Slot of every code point, from 1; 0 where it is no letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, 1 + points % LETTER_SLOTS, 0).astype(np.int32)


class Profiler:
    """Makes profiles of texts: sums of word-internal letter trigrams, word ends included."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        rng = np.random.default_rng(seed)
        letters = rng.choice(np.array([-1, 1], np.int8), (LETTER_SLOTS + 1, dimensions))
        # A letter's vector is permuted by rotation: twice in first place, once in second.
        self.places = (np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters)
        self._forget()

    def _forget(self) -> None:
        self.index = np.full((LETTER_SLOTS + 1) ** 3, -1, np.int32)
        self.vectors = np.empty((NGRAM_VECTORS, self.places[0].shape[1]), np.float32)
        self.used = 0

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One profile per text; zero for a text without letters."""
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        padded = [f" {t.lower()} " for t in texts]
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
        points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
        slots = _letter_slots()[points]
        inner = np.flatnonzero(slots[1:-1]) + 1
        side = LETTER_SLOTS + 1
        grams = (slots[inner - 1] * side + slots[inner]) * side + slots[inner + 1]
        owner = owner[inner]
        for at in range(0, len(grams), CHARS_AT_ONCE):
            self._add(grams[at:at + CHARS_AT_ONCE], owner[at:at + CHARS_AT_ONCE], out)
        return out

    def _add(self, grams: np.ndarray, owner: np.ndarray, out: np.ndarray) -> None:
        fresh = np.unique(grams[self.index[grams] < 0])
        if self.used + len(fresh) > NGRAM_VECTORS:
            if self.used:
                self._forget()
                self._add(grams, owner, out)
            else:
                half = len(grams) // 2
                self._add(grams[:half], owner[:half], out)
                self._add(grams[half:], owner[half:], out)
            return
        if len(fresh):
            rest, third = np.divmod(fresh, LETTER_SLOTS + 1)
            first, second = np.divmod(rest, LETTER_SLOTS + 1)
            self.vectors[self.used:self.used + len(fresh)] = (
                self.places[0][first] * self.places[1][second] * self.places[2][third])
            self.index[fresh] = np.arange(self.used, self.used + len(fresh))
            self.used += len(fresh)
        low, high = owner[0], owner[-1] + 1
        for start in range(low, high, 64):
            stop = min(high, start + 64)
            a, b = np.searchsorted(owner, [start, stop])
            cells = (owner[a:b] - start).astype(np.int64) * self.used + self.index[grams[a:b]]
            counts = np.bincount(cells, minlength=(stop - start) * self.used).astype(np.float32)
            out[start:stop] += counts.reshape(stop - start, self.used) @ self.vectors[:self.used]


@dataclass
class LanguageModel:
    """Languages and their prototypes, scaled to length 1."""

    languages: list[str]
    prototypes: np.ndarray
    dimensions: int = DIMENSIONS

    def predict(self, profiler: Profiler, texts: list[str]) -> tuple[list[str], np.ndarray]:
        profiles = profiler.profiles(texts)
        lengths = np.linalg.norm(profiles, axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = profiles @ self.prototypes.T / np.maximum(lengths, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        lettered = [any(map(str.isalpha, t)) for t in texts]
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                np.where(lettered, np.clip(cosines.max(axis=1), 0.0, 1.0), 0.0))


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded total length."""
    out, size = [], 0
    for t in texts:
        t = t or ""
        out.append(t)
        size += len(t)
        if size >= 4 * CHARS_AT_ONCE:
            yield out
            out, size = [], 0
    if out:
        yield out


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = TRAIN_PER_LANGUAGE, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Prototypes of every language in ``lang_col``, from about ``per_language`` documents each.

    Rows without text or language teach nothing. Tasks bundle their own rows, so
    only one vector per task and language is shuffled.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = bounded_sample(rows, lang_col, id_col, per_language).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(dimensions), {}
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                for part in _slices(texts):
                    profiles = profiler.profiles(part)
                    lengths = np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
                    sums[lang] = sums.get(lang, 0) + (profiles / lengths).sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": total})

    parts = chosen.mapInPandas(bundle, "lang string, place int, value double")
    table = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    table = table.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(np.float64).reshape(-1, dimensions)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LanguageModel(list(table.index), vectors.astype(np.float32), dimensions)


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (cosine to its prototype, 0 to 1) for a text column.

    Null texts and texts without a letter are ``und`` with score 0. Of equally
    near languages the first by name is taken.
    """
    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler(model.dimensions)
        for texts in batches:
            names, scores = [], []
            for part in _slices(texts):
                n, s = model.predict(profiler, part)
                names += n
                scores.append(s)
            yield pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else np.zeros(0)})
    return languages(text)


def keep_determined(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_score: float = 0.0) -> DataFrame:
    """``docs`` without those that have no language: no letters, or no prototype nearer than ``min_score``.

    A model that knows no language can't tell; then only texts without letters go.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = language_column(F.col(text_col), model)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
