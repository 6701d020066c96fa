"""All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from barledger.llm.boosting import BoostedTrees
from barledger.llm.pii import CandidateModel, features, luhn, pii_column, strict_spans, train_candidate_model
from barledger.llm.spans import overlap_test
from tests.llm.test_simhash import column_rows

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    """The patterns as stated, failing matches dropped afterwards."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [(EMAIL, "email", lambda m: True),
             (IP, "ip", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (CARD, "card", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (PHONE, "phone", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((kind, m.start(), m.end()) for pattern, kind, holds in tests
                  for m in re.finditer(pattern, text) if holds(m))


def test_strict_spans_match_the_plain_patterns(spark, sf001, odd_rows):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    made_up = ["a@b.c@d.e.f, x@y z@ @q.r .a@b-c.d-", "1.2.3.4.5 999.1.1.1 1.256.3.4 0001.02.3.4 12.1.2.3.4.5.6",
               "4111 1111-1111 1111 5 4111111111111111", "+1 (555) 010-9999 +12 ++49 30 1234567 (+", "é a.b@c.de"]
    for text in [*texts, *made_up, *[(t or "")[:3000] for _, t in odd_rows]]:  # the plain patterns are slow on long words
        assert sorted(s[:3] for s in strict_spans(text)) == plain_spans(text)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.5) & (x[:, 3] < 0.4)).astype(float)
    trees = BoostedTrees().fit(x[:3000], y[:3000])
    assert ((trees.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_model_selects_what_looks_like_personal_data(spark, make_docs, sf001):
    model = train_candidate_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert model.trees and model.threshold >= 0.5
    docs = make_docs([(1, "in 1999 and 2004, 100,000 of them"), (2, "mail me: joe.doe@example.com")])
    rows = {r.doc_id: r.s for r in docs.select("doc_id", pii_column(F.col("text"), model).alias("s")).collect()}
    assert rows[1] == [] and [s.kind for s in rows[2]] == ["email"]


def test_loose_numbers_and_addresses_are_reported(spark, make_docs, sf001):
    model = train_candidate_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    personal = ["609-555-0132", "(609) 555-0132", "0171/5550132", "030 5550132", "020 7946 0958", "01 23 45 67 89",
                "jane (at) example (dot) com", "jane.doe[at]mail.example.org", "jane [at] example.com", "4111.1111.1111.1111"]
    other = ["2023-07-14", "14.07.2023", "$ 1.250.000", "12 500 000", "1299.50", "1805396481774514", "noon (at) work"]
    texts = [f"then we saw {x} there" for x in personal + other]
    found = make_docs(list(enumerate(texts))).select("doc_id", pii_column(F.col("text"), model).alias("s")).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.s] for r in found}
    assert [spans[i] for i in range(len(texts))] == [[x] for x in personal] + [[] for _ in other]


def test_odd_rows_and_nothing_to_learn_from(make_docs, odd_rows):
    model = train_candidate_model(make_docs(odd_rows))
    assert model == CandidateModel(None, 1.0)
    found = make_docs(odd_rows).select("doc_id", F.size(pii_column(F.col("text"), model)).alias("n"))
    assert column_rows(found, "doc_id", "n") == sorted([(r[0], 0) for r in odd_rows], key=str)


def test_overlap_test_matches_comparing_all_spans():
    rng = random.Random(5)
    for _ in range(200):
        spans = [("x", s, s + rng.randint(1, 9), None) for s in rng.choices(range(60), k=rng.randint(0, 8))]
        overlaps = overlap_test(spans)
        for start in range(60):
            end = start + rng.randint(1, 6)
            assert overlaps(start, end) == any(s < end and start < e for _, s, e, _ in spans)


def test_a_log_of_several_megabytes_keeps_all_its_spans(make_docs):
    rng, width = np.random.default_rng(1), len(features("1", "number", 0, 1))
    x = rng.random((200, width))
    model = CandidateModel(BoostedTrees().fit(x, (x[:, 0] > 0.5).astype(float)), 2.0)
    line = "call +49 30 12345678 or 030 555 1234, mail jane@example.com\n"
    found = make_docs([(1, line * 40_000)]).select(F.size(pii_column(F.col("text"), model)).alias("n")).first()
    assert found.n == 80_000
