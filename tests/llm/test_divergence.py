from __future__ import annotations

import re
from collections import Counter, defaultdict

from barledger.llm.divergence import source_divergence, terms_of

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, min_docs=3, top=200):
    """All shares of all terms, with Python's whole numbers."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(lowered(text))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, d in held[lang].items() if d >= min_docs]
        whole = sum((c for (other, _), c in groups.items() if other == lang), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept}
        own, typical = shares(counts), shares(whole)
        pairs = []
        for (other_lang, other), c in groups.items():
            if other_lang == lang and other != source:
                q = shares(c)
                pairs.append((other, sum((own[t] - q[t]) ** 2 // q[t] for t in kept)))
        terms = [(t, (own[t] - typical[t]) ** 2 // typical[t]) for t in kept if counts[t] and own[t] > typical[t]]
        for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:limit], 1)]
    return sorted(out)


def make(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")


def test_terms():
    assert terms_of("The cat's CAT, été2Été".encode()) == {b"the": 1, b"cat": 2, b"s": 1, "été".encode(): 1,
                                                         "Été".encode(): 1}


def test_matches_brute_force_on_odd_rows(spark):
    rows = [("a b c a", "en", "s1"), ("A b!", "en", "s2"), ("a b d", "en", "s2"), ("a a a z", "en", None),
            ("a b d c", "en", "s4"), ("d " * 5000 + "c", "en", "s1"), ("d c", "en", "s3"), (None, "en", "s5"), ("", "de", "s1"),
            ("only once", "de", "s2"), ("x y", None, None), ("x y", None, None), ("x \x00y x", None, "s1"),
            ("ß é ß", "fr", "s1"), ("ß é", "fr", "s1"), ("ß é zz", "fr", "s1")]
    assert sorted(map(tuple, source_divergence(make(spark, rows)).collect())) == brute_force(rows)
    limited = source_divergence(make(spark, rows), min_docs=1, top_terms=2)
    assert sorted(map(tuple, limited.collect())) == brute_force(rows, 1, 2)


def test_empty_table(spark):
    assert source_divergence(make(spark, [])).collect() == []


def test_matches_brute_force_on_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence(docs).collect())) == brute_force(rows)
