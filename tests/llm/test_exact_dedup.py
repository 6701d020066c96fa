from __future__ import annotations

import hashlib
from collections import defaultdict

from barledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, text_groups
from tests.llm.test_simhash import column_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    out = []
    for doc, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc, keep, len(ids), doc == keep))
    return sorted(out, key=str)


def test_matches_brute_force_on_odd_rows(make_docs, odd_rows):
    # Same length and same first characters, but another ending.
    rows = odd_rows + [(20, "a" * 300 + "b"), (21, "a" * 300 + "c"), (22, "a" * 300 + "b")]
    got = column_rows(exact_duplicates(make_docs(rows)), "doc_id", "keep_id", "group_size", "kept")
    assert got == brute_force(rows)


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).collect() == []


def test_drop_keeps_one_of_each_text_and_all_columns(make_docs):
    docs = make_docs([(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")])
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5]


def test_matches_brute_force_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert column_rows(exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept") == brute_force(rows)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_row_has_one_result_where_ids_repeat_or_are_missing(make_docs):
    rows = [(1, "a"), (2, "a"), (1, "b"), (3, None), (4, ""), (None, "a"), (None, "long text")]
    got = column_rows(text_groups(make_docs(rows)), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == sorted([(1, 2, 3, False, sha("a")), (2, 2, 3, True, sha("a")), (None, 2, 3, False, sha("a")),
                          (1, 1, 1, True, sha("b")), (3, 4, 2, False, sha("")), (4, 4, 2, True, sha("")),
                          (None, None, 1, True, sha("long text"))], key=str)


def test_drop_keeps_other_texts_of_a_dropped_id(make_docs):
    left = drop_exact_duplicates(make_docs([(1, "a"), (2, "a"), (1, "b")]))
    assert column_rows(left, "doc_id", "text") == [(1, "b"), (2, "a")]
