"""Toxicity scores from a small bidirectional gated recurrent network.

The network reads windows of words. A word's input joins an embedding of the
word with one of its characters (hashed n-grams with word ends), so that unseen
forms of a known stem are recognised. Attention pools a window's states into one
score, and a text scores as its worst window. Training is plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.decontaminate import words_of
from barledger.llm.sampling import bounded_sample

WINDOW = 32
STRIDE = 16
HIDDEN = 8
EMBEDDING = 8
SLOTS = 1 << 16
TRAIN_PER_CLASS = 1500
EPOCHS = 6
WORDS_AT_ONCE = 1 << 18


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


@dataclass
class WordInputs:
    """Slots of distinct words and of their character n-grams (``owner`` says whose).

    ``share`` weighs a word's n-grams. ``known`` is 0 where the word's own embedding is hidden.
    """

    word: np.ndarray
    gram: np.ndarray
    owner: np.ndarray
    share: np.ndarray
    known: np.ndarray


def word_inputs(words: list[bytes]) -> WordInputs:
    """Hashes words and their three- and four-byte sequences, with a mark at either end."""
    data = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8).astype(np.uint64)
    ends = data == 10
    owners = np.cumsum(ends) - 1
    slots, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in (3, 4):
        if len(data) < size:
            continue
        n = len(data) - size + 1
        inner = ~np.any([ends[k:k + n] for k in range(1, size - 1)], axis=0)
        code = np.zeros(n, np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + data[k:k + n] + np.uint64(1)
        slots.append((code[inner] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        owner.append(owners[1:1 + n][inner] - ends[1:1 + n][inner])
    grams, owner = np.concatenate(slots).astype(np.int64), np.concatenate(owner)
    whole = np.zeros(len(words), np.uint64)
    inside = ~ends
    place = np.arange(len(data)) - np.flatnonzero(ends)[owners]
    mixed = (data + np.uint64(1)) * (np.uint64(0xBF58476D1CE4E5B9) * place.astype(np.uint64) + np.uint64(1))
    np.add.at(whole, owners[inside], mixed[inside] ^ (mixed[inside] >> np.uint64(29)))
    word = ((whole * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    counts = np.bincount(owner, minlength=len(words))
    return WordInputs(word, grams, owner, (1 / np.sqrt(np.maximum(counts, 1))).astype(np.float32),
                      np.ones(len(words), np.float32))


class GatedNetwork:
    """Parameters, forward pass and gradients."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        weights = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "words": 0.1 * weights(SLOTS, EMBEDDING) * SLOTS ** 0.5, "grams": 0.1 * weights(SLOTS, EMBEDDING) * SLOTS ** 0.5,
            "inputs": weights(2 * EMBEDDING, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
            "left": weights(HIDDEN, 3 * HIDDEN), "right": weights(HIDDEN, 3 * HIDDEN),
            "attend": weights(2 * HIDDEN, HIDDEN), "focus": weights(HIDDEN, 1),
            "out": weights(2 * HIDDEN, 1), "offset": np.zeros(1, np.float32)}
        self.squares = {k: np.zeros_like(v) for k, v in self.p.items()}

    def features(self, words: WordInputs) -> np.ndarray:
        grams = self.p["grams"]
        spelled = np.stack([np.bincount(words.owner, grams[words.gram, d], len(words.word)) for d in range(EMBEDDING)], 1)
        return np.concatenate([self.p["words"][words.word] * words.known[:, None],
                               spelled.astype(np.float32) * words.share[:, None]], axis=1)

    def _run(self, table, ids, recurrent, keep):
        """States of one direction; ``keep`` stores what the gradient needs."""
        state = np.zeros((len(ids), HIDDEN), np.float32)
        states, kept = [], []
        for t in range(ids.shape[1]):
            given, own = table[ids[:, t]], state @ recurrent
            gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if keep:
                kept.append((state, update, reset, new, own[:, 2 * HIDDEN:]))
            state = new + update * (state - new)
            states.append(state)
        return np.stack(states, axis=1), kept

    def forward(self, features, ids, keep=False):
        """Logit of every window; ``ids`` index ``features`` with a last, all-zero row for padding."""
        table = features @ self.p["inputs"] + self.p["bias"]
        left, kept_left = self._run(table[:, :3 * HIDDEN], ids, self.p["left"], keep)
        right, kept_right = self._run(table[:, 3 * HIDDEN:], ids[:, ::-1], self.p["right"], keep)
        states = np.concatenate([left, right[:, ::-1]], axis=2)
        hidden = np.tanh(states @ self.p["attend"])
        focus = (hidden @ self.p["focus"])[..., 0]
        focus = np.where(ids == len(features) - 1, -1e9, focus)
        focus = np.exp(focus - focus.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", focus, states)
        logit = (pooled @ self.p["out"])[:, 0] + self.p["offset"][0]
        return (logit, (states, hidden, focus, pooled, kept_left, kept_right)) if keep else logit

    def _back(self, slope, kept, recurrent):
        """Gradients of one direction with respect to its inputs and recurrent weights."""
        inputs, weights, carry = np.empty((*slope.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent), 0
        for t in range(slope.shape[1] - 1, -1, -1):
            state, update, reset, new, own = kept[t]
            g = slope[:, t] + carry
            g_new = g * (1 - update) * (1 - new * new)
            g_update = g * (state - new) * update * (1 - update)
            g_reset = g_new * own * reset * (1 - reset)
            g_own = np.concatenate([g_update, g_reset, g_new * reset], axis=1)
            inputs[:, t] = np.concatenate([g_update, g_reset, g_new], axis=1)
            weights += state.T @ g_own
            carry = g * update + g_own @ recurrent.T
        return inputs, weights

    def gradients(self, words: WordInputs, ids: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> dict:
        features = np.concatenate([self.features(words), np.zeros((1, 2 * EMBEDDING), np.float32)])
        logit, (states, hidden, focus, pooled, kept_left, kept_right) = self.forward(features, ids, keep=True)
        error = ((_sigmoid(logit) - truth) * weight / weight.sum()).astype(np.float32)
        grad = {"out": pooled.T @ error[:, None], "offset": error.sum(keepdims=True)}
        g_pooled = error[:, None] * self.p["out"][:, 0]
        g_focus = np.einsum("bh,bth->bt", g_pooled, states)
        g_focus = focus * (g_focus - (focus * g_focus).sum(axis=1, keepdims=True))
        g_hidden = g_focus[..., None] * self.p["focus"][:, 0] * (1 - hidden * hidden)
        grad["focus"] = np.einsum("bth,bt->h", hidden, g_focus)[:, None]
        grad["attend"] = np.einsum("bts,bth->sh", states, g_hidden)
        g_states = focus[..., None] * g_pooled[:, None] + g_hidden @ self.p["attend"].T
        g_left, grad["left"] = self._back(g_states[..., :HIDDEN], kept_left, self.p["left"])
        g_right, grad["right"] = self._back(g_states[:, ::-1, HIDDEN:], kept_right, self.p["right"])
        g_given = np.concatenate([g_left, g_right[:, ::-1]], axis=2).reshape(-1, 6 * HIDDEN)
        g_table = np.zeros((len(features), 6 * HIDDEN), np.float32)
        np.add.at(g_table, ids.ravel(), g_given)
        grad["bias"], grad["inputs"] = g_table.sum(axis=0), features.T @ g_table
        g_features = (g_table @ self.p["inputs"].T)[:-1]
        grad["words"], grad["grams"] = np.zeros_like(self.p["words"]), np.zeros_like(self.p["grams"])
        np.add.at(grad["words"], words.word, g_features[:, :EMBEDDING] * words.known[:, None])
        np.add.at(grad["grams"], words.gram, (g_features[:, EMBEDDING:] * words.share[:, None])[words.owner])
        return grad

    def step(self, grad: dict, rate: float = 0.08) -> None:
        """One Adagrad step."""
        for name, g in grad.items():
            self.squares[name] += g * g
            self.p[name] -= rate * g / (np.sqrt(self.squares[name]) + 1e-6)


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined words of all texts' overlapping windows (-1: padding), and each one's text."""
    amounts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), amounts)
    start = STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(amounts) - amounts, amounts))
    places = start[:, None] + np.arange(WINDOW)
    begin = np.cumsum(lengths) - lengths
    return np.where(places < lengths[text, None], places + begin[text, None], -1), text


def _coded(texts: list[list[bytes]]) -> tuple[WordInputs, np.ndarray, np.ndarray]:
    """Distinct words of some texts, their windows as word numbers, and each window's text."""
    coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    places, text = _windows(np.array([len(t) for t in texts], np.int64))
    distinct = coded.dictionary.to_pylist()
    codes = np.append(coded.indices.to_numpy(), len(distinct))  # place -1 is the padding word
    return word_inputs(distinct), codes[places], text


def score_texts(network: GatedNetwork, texts: list[str | None]) -> np.ndarray:
    """Score of every text: the highest probability over its windows, 0 for a text without words."""
    scores = np.zeros(len(texts))

    def flush(rows, words):
        inputs, ids, text = _coded(words)
        if len(ids):
            features = np.concatenate([network.features(inputs), np.zeros((1, 2 * EMBEDDING), np.float32)])
            for at in range(0, len(ids), 4096):
                p = _sigmoid(network.forward(features, ids[at:at + 4096]).astype(np.float64))
                np.maximum.at(scores, np.asarray(rows)[text[at:at + 4096]], p)

    rows, words, size = [], [], 0
    for i, text in enumerate(texts):
        found = words_of(text)
        rows.append(i)
        words.append(found)
        size += len(found)
        if size >= WORDS_AT_ONCE:
            flush(rows, words)
            rows, words, size = [], [], 0
    if rows:
        flush(rows, words)
    return scores


def fit_network(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> GatedNetwork:
    """Learns from labelled texts, of which only some windows may be toxic.

    Every window of a clean text is clean. A toxic text is taught by its most
    suspicious window: at first the one with the word part that is most typical of
    toxic texts, later the one the network itself scores highest. Half of
    the word embeddings are hidden in each step, so that spelling alone has to do. At the end
    the offset is set so that 0.5 lies between the classes of the taught texts.
    """
    rng = np.random.default_rng(seed)
    network = GatedNetwork(seed)
    inputs, ids, text = _coded([words_of(t) for t in texts])
    if not len(ids) or len(set(labels)) < 2:
        network.p["out"][:] = 0
        network.p["offset"][:] = -4 if not labels.any() else 4
        return network
    toxic = labels[text] == 1
    seen = [np.zeros(SLOTS), np.zeros(SLOTS)]  # texts of each class with a slot
    distinct = np.arange(len(inputs.word))
    order = np.argsort(inputs.owner, kind="stable")
    gram, edges = inputs.gram[order], np.searchsorted(inputs.owner[order], np.append(distinct, len(distinct)))
    for t, own in pd.Series(range(len(ids))).groupby(text):
        words = np.unique(ids[own])
        words = words[words < len(distinct)]
        seen[int(labels[t])][np.unique(np.concatenate([gram[edges[w]:edges[w + 1]] for w in words]))] += 1
    rate = [(s + 0.5) / ((labels == k).sum() + 1) for k, s in enumerate(seen)]
    typical = np.log(rate[1] / rate[0])
    suspicion = np.zeros(len(distinct) + 1)
    suspicion[-1] = -np.inf
    np.maximum.at(suspicion, inputs.owner, typical[inputs.gram])
    scores = suspicion[ids].max(axis=1)
    for epoch in range(epochs):
        if epoch >= 3:
            features = np.concatenate([network.features(inputs), np.zeros((1, 2 * EMBEDDING), np.float32)])
            scores = np.concatenate([network.forward(features, ids[a:a + 4096]) for a in range(0, len(ids), 4096)])
        ranked = np.lexsort((-scores, text))
        first = ranked[np.concatenate(([True], text[ranked][1:] != text[ranked][:-1]))]
        others = rng.choice(np.flatnonzero(~toxic), min((~toxic).sum(), 2 * len(first)), replace=False)
        chosen = rng.permutation(np.concatenate([first, others]))
        for batch in np.array_split(chosen, max(1, len(chosen) // 128)):
            used, local = np.unique(ids[batch], return_inverse=True)
            used = used[used < len(distinct)]
            parts = np.concatenate([np.arange(edges[w], edges[w + 1]) for w in used])
            sizes = edges[used + 1] - edges[used]
            some = WordInputs(inputs.word[used], gram[parts], np.repeat(np.arange(len(used)), sizes), inputs.share[used],
                              rng.integers(0, 2, len(used)).astype(np.float32))
            truth = toxic[batch].astype(np.float32)
            network.step(network.gradients(some, local.reshape(len(batch), -1), truth, 1 + truth))
    logit = lambda p: np.log(np.clip(p, 1e-7, 1 - 1e-7) / (1 - np.clip(p, 1e-7, 1 - 1e-7)))
    worst = logit(score_texts(network, texts))
    cuts = np.sort(worst)
    cuts = (cuts[1:] + cuts[:-1]) / 2
    wrong = np.array([((worst > c) != (labels == 1)).sum() for c in cuts])
    best = np.flatnonzero(wrong == wrong.min())
    network.p["offset"] -= np.float32(cuts[best[np.argmax(np.diff(np.sort(worst))[best])]])
    return network


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", per_class: int = TRAIN_PER_CLASS) -> GatedNetwork:
    """Fits the network to about ``per_class`` labelled texts of each class, read by the driver.

    Without labelled texts, or texts with words, every text scores close to 0.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isin(0, 1)), label_col, id_col, per_class)
    rows = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("_text")).join(
        F.broadcast(chosen.select(id_col, F.col(label_col).alias("_label"))), id_col).select(id_col, "_text", "_label")
    table = rows.toPandas().sort_values([id_col, "_text"], ignore_index=True)
    return fit_network(table["_text"].tolist(), table["_label"].to_numpy(np.int64))


def toxicity_column(text: Column, network: GatedNetwork) -> Column:
    """Toxicity of each whole text, 0 to 1; null texts and texts without words score 0, equal texts alike."""
    network.squares = {}

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(network, texts.tolist()))
    return toxicity(text)
