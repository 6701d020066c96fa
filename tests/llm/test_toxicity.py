"""Texts are made up for the tests; the mild insults in them stand for toxic language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from barledger.llm.toxicity import (EMBEDDING, WINDOW, GatedNetwork, fit_network, score_texts, toxicity_column,
                                    train_toxicity_model, word_inputs)


def made_up_texts(n, seed):
    """Random words; every third text has one form of a stem that marks it as toxic."""
    rng = np.random.default_rng(seed)
    syllables = ["ta", "lo", "mi", "ren", "su", "ka", "po"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.integers(5, 150))]
        if i % 3 == 0:
            words[rng.integers(len(words))] = "grobx" + word()
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, np.array(labels)


def test_gradients_match_finite_differences():
    network = GatedNetwork(1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    words = word_inputs([b"abc", b"de", b"x", b"idiot", "café".encode()])
    ids = np.random.default_rng(0).integers(0, 6, (4, 7))
    ids[:, 0] = 0
    truth, weight = np.array([0.0, 1, 1, 0]), np.array([1.0, 2, 2, 1])

    def loss():
        features = np.concatenate([network.features(words), np.zeros((1, 2 * EMBEDDING))])
        p = 1 / (1 + np.exp(-network.forward(features, ids)))
        return -(weight * (truth * np.log(p) + (1 - truth) * np.log(1 - p))).sum() / weight.sum()
    for name, slope in network.gradients(words, ids, truth, weight).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle = network.p[name][at]
        around = []
        for value in (middle + 1e-4, middle - 1e-4):
            network.p[name][at] = value
            around.append(loss())
        network.p[name][at] = middle
        assert np.isclose(slope[at], (around[0] - around[1]) / 2e-4, rtol=1e-2, atol=1e-5), name


def test_learns_a_stem_and_finds_unseen_forms_anywhere():
    network = fit_network(*made_up_texts(600, 1))
    texts, labels = made_up_texts(300, 2)
    assert ((score_texts(network, texts) >= 0.5) == labels).mean() > 0.95
    clean = "ta lo mi ren " * 5 * WINDOW
    low, high = score_texts(network, [clean, clean + "grobxkapo"])
    assert low < 0.5 <= high


def test_odd_rows(spark, make_docs, odd_rows):
    texts, labels = made_up_texts(60, 3)
    labelled = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(900, None)], "doc_id long, toxic int")
    network = train_toxicity_model(make_docs(list(enumerate(texts)) + [(900, "no label")]), labelled)
    rows = make_docs(odd_rows).select("doc_id", toxicity_column(F.col("text"), network).alias("s")).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.s <= 1 for r in rows)
    assert all(r.s == 0 for r in rows if r.doc_id in (1, 2, 3))
    nothing = train_toxicity_model(make_docs([]), labelled)
    assert make_docs([(1, "text")]).select(toxicity_column(F.col("text"), nothing).alias("s")).first().s < 0.5
