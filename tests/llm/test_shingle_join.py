from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa

from barledger.llm.shingle_join import _prefixes, choose_prefix, shingle_set, similar_documents, word_hashes


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(rows, percent=85, size=4):
    """Compares every two sets that share a shingle."""
    sets = sorted({shingles(t, size) for _, t in rows} - {frozenset()}, key=sorted)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i
    having = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            having[x].append(i)
    for i, s in enumerate(sets):
        shared = defaultdict(int)
        for x in s:
            for j in having[x]:
                shared[j] += j < i
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n) and n:
                root[find(i)] = find(j)
    place = {s: i for i, s in enumerate(sets)}
    least = {}
    for doc, text in rows:
        if shingles(text, size) and doc is not None:
            r = find(place[shingles(text, size)])
            least[r] = min(doc, least.get(r, doc))
    return sorted(((doc, len(s), least.get(find(place[s])) if s else doc)
                   for doc, s in ((d, shingles(t, size)) for d, t in rows)), key=str)


def result(found):
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    return sorted(map(tuple, found.collect()), key=str)


def family(rng, base, n, edits, vocabulary):
    for _ in range(n):
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(0, edits + 1)):
            words[at] = rng.choice(vocabulary)
        yield " ".join(words)


def test_word_hashes_depend_on_the_word_alone():
    a, b = word_hashes(b"one two\tTHREE one"), word_hashes(b"  three \n" + b"x" * 300_000 + b" one " + b"y " * 200_000)
    assert len(a) == 4 and len(b) == 200_003
    assert a[0] == a[3] == b[2] and a[2] == b[0] and len(set(a[:3])) == 3
    assert len(shingle_set(b"a b c")) == 1 and len(shingle_set(b"a b c a b c a b c")) == 3 and len(shingle_set(b" ")) == 0


def test_prefix_grows_where_one_more_token_saves_candidates():
    rare, often = [(2, t) for t in range(20)], [(30, t) for t in range(20, 24)]
    # 100 tokens, so a prefix of 16: the rare ones suffice, and a longer prefix costs little.
    prefix, longer, matches = choose_prefix(100, [(0, rare + often)], False)
    assert prefix == list(range(16)) and matches > 1 and longer == list(range(15 + matches))
    assert choose_prefix(100, [(16, often)], False)[0] == []
    assert choose_prefix(100, [(3, often)], False) is None
    # Common tokens come last, whatever part of the range they are from.
    assert choose_prefix(20, [(0, [(500, 1)]), (3, [(400, 2)])], True)[0] == [2]


def test_prefixes_hold_the_counts_of_one_document_at_a_time():
    rows, size = 1000, 400
    pairs = pa.StructArray.from_arrays([pa.array(np.full(rows * size, 3)), pa.array(np.arange(rows * size))], ["docs", "token"])
    shared = pa.ListArray.from_arrays(pa.array(np.arange(0, rows * size + 1, size, dtype=np.int32)), pairs)
    sizes = pa.array(np.full(rows, size))
    batch = pa.RecordBatch.from_pydict({"node": pa.array(np.arange(rows)), "n": sizes, "seen": sizes, "shared": shared,
                                        "rest": pa.nulls(rows, shared.type)})
    tracemalloc.start()
    (found,) = _prefixes(85, False)(iter([batch.slice(1)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    first = found.to_pylist()[0]
    assert found.num_rows == rows - 1 and first["node"] == 1 and first["most"] == size
    assert first["prefix"] == list(range(size, size + 61)) and first["longer"][:61] == first["prefix"]
    assert peak < 5_000_000


def test_matches_brute_force_on_odd_rows(make_docs, odd_rows):
    rows = odd_rows + [(30, "A b c d e"), (None, "a b c d E"), (31, "a b c"), (32, "A  b\tc"), (33, "a b")]
    assert result(similar_documents(make_docs(rows))) == brute_force(rows)


def test_matches_brute_force_on_families_and_shared_passages(make_docs):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    text = lambda n: list(rng.choice(vocabulary, n))
    passage = " ".join(text(60))
    rows = []
    for size, copies, edits in ((200, 120, 8), (60, 60, 3), (400, 50, 25), (30, 40, 1)):
        rows += family(rng, text(size), copies, edits, vocabulary)
    rows += [f"{passage} {' '.join(text(rng.integers(1, 80)))}" for _ in range(150)]
    rows += [" ".join(text(rng.integers(1, 300))) for _ in range(150)]
    rows = list(enumerate(rng.permutation(rows).tolist()))
    expected = brute_force(rows)
    assert len({c for *_, c in expected}) < len(rows) - 100
    assert result(similar_documents(make_docs(rows))) == expected


def test_other_thresholds_and_empty_table(make_docs):
    rows = [(1, "a b c d"), (2, "a b c e"), (3, "a b c d f"), (4, "x y")]
    assert result(similar_documents(make_docs(rows), words=1, percent=60)) == brute_force(rows, 60, 1)
    assert result(similar_documents(make_docs([]))) == []


def test_matches_brute_force_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert result(similar_documents(docs)) == brute_force(rows)
