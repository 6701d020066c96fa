from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barledger.llm.jobs import quality_scores
from barledger.llm.quality import text_quality
from barledger.llm.sampling import fold


def plain_model(texts, order=4):
    """Interpolated modified Kneser-Ney probabilities, straight from the definition."""
    counts = {order: Counter()}
    padded = ["   " + " ".join(t.lower().split()) for t in texts if t and t.split()]
    for t in padded:
        counts[order].update(t[i:i + order] for i in range(len(t) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    drops, total, off = {}, defaultdict(int), defaultdict(float)
    for k, table in counts.items():
        n = Counter(table.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else 0
        drops[k] = [max(0.05, j - (j + 1) * y * n[j + 1] / n[j]) if n[j] and n[j + 1] else 0.5 for j in (1, 2, 3)]
        for g, c in table.items():
            total[g[:-1]] += c
            off[g[:-1]] += drops[k][min(c, 3) - 1]

    def p(gram):
        if not gram:
            return 1 / 65536
        h = gram[:-1]
        if h not in total:
            return p(gram[1:])
        c = counts[len(gram)][gram]
        own = (c - drops[len(gram)][min(c, 3) - 1]) / total[h] if c else 0
        return own + off[h] / total[h] * p(gram[1:])
    return p


def plain_perplexity(p, text):
    t = "   " + " ".join(text.lower().split())
    grams = [t[i:i + 4] for i in range(len(t) - 3)]
    return math.exp(-sum(math.log(p(g)) for g in grams) / len(grams))


def test_perplexity_matches_the_definition(spark, make_docs):
    texts = ["the cat sat on the mat", "the dog sat on the log and the cat", "a cat and a dog", "the the  the\nTHE end"]
    other = ["the bat sat", "xyz qqq", "é", "the cat"]
    docs = make_docs([(i, t, "en") for i, t in enumerate(texts + other)])
    trusted = spark.createDataFrame([(i,) for i in range(len(texts))], "doc_id long")
    p = plain_model(texts)
    found = {r.doc_id: r.perplexity for r in text_quality(docs, trusted).collect()}
    for i, t in enumerate(texts + other):
        assert found[i] == pytest.approx(plain_perplexity(p, t), rel=1e-9)


def test_odd_rows(spark, make_docs, odd_rows):
    trusted = spark.createDataFrame([(4,), (4,), (None,)], "doc_id long")
    rows = text_quality(make_docs(odd_rows), trusted).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(r[0]) for r in odd_rows)
    assert all(r.perplexity is None and not r.kept for r in rows if r.doc_id in (1, 2, 3))
    assert all(r.kept for r in rows if r.doc_id in (4, 5))
    assert text_quality(make_docs([]), trusted).collect() == []
    assert all(r.kept for r in text_quality(make_docs([(1, "text")]), trusted.limit(0)).collect())


def test_held_out_documents_are_told_apart(spark, data_root):
    """Of documents the model hasn't counted, over 95 % of the good ones stay and over 70 % of the bad ones go."""
    folder = str(data_root / "sf0.1")
    labels, held = spark.read.parquet(f"{folder}/labels.parquet"), fold("doc_id") == 0
    found = text_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where((F.col("quality") == 1) & ~held))
    shares = {r.quality: r.kept for r in found.join(labels.where(held), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.3


def test_every_trusted_document_is_counted(spark, make_docs, tmp_path):
    texts = ["the cat sat on the mat", "a dog and a log", "some other words", "the end of it", "my own house", "new red shoes",
             "birds fly south", "rain all day"]
    make_docs(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    p = plain_model(texts)
    for r in quality_scores(spark, str(tmp_path)).collect():
        assert r.perplexity == pytest.approx(plain_perplexity(p, texts[r.doc_id]), rel=1e-9)
