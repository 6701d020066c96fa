from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barledger.llm.components import connected_components
from barledger.llm.simhash import GrayIndex, block_masks, drop_near_duplicates, fingerprint, near_duplicates, near_links


def column_rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes):
    """Smallest node reachable over fingerprints at most four bits apart."""
    parent = {n: n for n, _ in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for i, (a, fa) in enumerate(nodes):
        for b, fb in nodes[:i]:
            if (fa ^ fb).bit_count() <= 4:
                a_, b_ = root(a), root(b)
                parent[max(a_, b_)] = min(a_, b_)
    return {n: root(n) for n in parent}


def test_fingerprints_match_plain_version(odd_rows):
    for _, text in [*odd_rows, (0, "A b C d E f\tg\x0bh")]:
        assert fingerprint(text) == plain_fingerprint(text)


def flipped(rng, fp, bits):
    for b in rng.sample(range(64), bits):
        fp ^= 1 << b
    return fp


@pytest.fixture(scope="module")
def family():
    """Fingerprints in chains and clusters, with lone ones between."""
    rng = random.Random(3)
    fps = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for _ in range(6):
        fp = rng.getrandbits(64)
        for _ in range(60):
            fp = flipped(rng, fp, rng.randint(1, 6)) if rng.random() < 0.4 else fp
            fps.add(flipped(rng, fp, rng.randint(0, 4)))
    fps = sorted(fps)
    rng.shuffle(fps)
    return list(enumerate(fps))


def test_close_fingerprints_share_a_block_mask():
    rng = random.Random(1)
    masks = block_masks(4)
    for _ in range(500):
        fp = rng.getrandbits(64)
        near = flipped(rng, fp, 4)
        assert any((fp ^ near) & m == 0 for m in masks)


def test_tree_search_finds_all_classes(family):
    fps = np.array([fp for _, fp in family], np.uint64)
    order = np.argsort(fps)
    want = plain_components([(i, int(fps[o])) for i, o in enumerate(order)])
    assert GrayIndex(fps[order]).classes(4).tolist() == [want[i] for i in range(len(fps))]


def test_links_connect_exactly_the_plain_components(spark, family):
    fps = spark.createDataFrame([(fp - (1 << 64) if fp >> 63 else fp, n) for n, fp in family], "fp long, node long")
    got = dict(column_rows(connected_components(near_links(fps)), "node", "component"))
    assert {n: got.get(n, n) for n, _ in family} == plain_components(family)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (400, 400)], "a long, b long")
    got = dict(column_rows(connected_components(links), "node", "component"))
    assert got == {**{i: 0 for i in range(1, 201)}, 500: 400}


def test_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
    want = plain_components(rows)
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {doc: (fp, want[doc]) for doc, fp in rows}


def test_odd_rows_and_empty_table(make_docs, odd_rows):
    found = {(r.doc_id, r.component_id) for r in near_duplicates(make_docs(odd_rows)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, 4), (10, 4)} <= found
    assert near_duplicates(make_docs([])).collect() == []
    docs = make_docs(odd_rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {1, 4, None} <= {r.doc_id for r in left.collect()}
    assert not {2, 3, 5, 10} & {r.doc_id for r in left.collect()}


def test_repeated_and_missing_ids_keep_texts_apart(make_docs):
    copy, other = "the quick brown fox jumps over the dog", "nine small boats left the harbour at dawn"
    docs = make_docs([(5, copy), (1, copy.upper()), (5, other), (None, other), (7, other)])
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).where("fp <> 0").collect()}
    assert found == {(5, 1), (1, 1), (5, 5), (None, 5), (7, 5)}
    left = column_rows(drop_near_duplicates(docs), "doc_id", "text")
    assert left == sorted([(1, copy.upper()), (5, other), (None, other)], key=str)


def test_links_run_through_rows_without_an_id(make_docs, monkeypatch):
    # Made-up fingerprints in a chain: the ends are linked only over the row in the middle.
    prints = {"a": 0b1111, "b": 0b11111111, "c": 0b111111111111}
    monkeypatch.setattr("barledger.llm.simhash.fingerprint_column", lambda text, words: F.coalesce(
        *[F.when(text == t, F.lit(fp)) for t, fp in prints.items()]).cast("long"))
    found = near_duplicates(make_docs([(3, "a"), (None, "b"), (2, "c")]))
    assert column_rows(found, "doc_id", "component_id") == [(2, 2), (3, 2), (None, 2)]
