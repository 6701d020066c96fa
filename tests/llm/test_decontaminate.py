from __future__ import annotations

import re

from barledger.llm.decontaminate import drop_contaminated, find_contamination
from tests.llm.test_simhash import column_rows

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                owners = windows.get(tuple(words[i:i + n]))
                if owners:
                    hit |= set(range(i, i + n))
                    found |= owners
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), names, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def test_documents_match_brute_force(spark, sf001):
    docs, bench = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in bench.collect()])
    assert any(r[4] for r in want)
    assert column_rows(find_contamination(docs, bench), *COLUMNS) == want
    assert column_rows(find_contamination(docs, bench, block_words=300), *COLUMNS) == want


def test_odd_rows_match_brute_force(spark, make_docs, odd_rows):
    items = [(1, "one two three"), (1, "one two three"), (2, None), (3, "..."), (4, "Word"), (None, "marks"),
             (5, "a b c d e f g h i j k l m n o"), (11, "odd marks here")]
    rows = odd_rows + [(30, "A-b c d e f g h i j k l m, n"), (31, "b c d e f g h i j k l m x"), (32, "l m n o a b c"),
                       (33, "two three"), (34, "one"), (35, "two three one two three one two " * 3)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert column_rows(find_contamination(make_docs(rows), bench), *COLUMNS) == brute_force(rows, items)
    assert find_contamination(make_docs([]), bench).collect() == []
    none = find_contamination(make_docs(rows), bench.limit(0)).collect()
    assert len(none) == len(rows) and not any(r.contaminated for r in none)


def test_proximity_match_is_reported_apart(spark, make_docs):
    bench = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string")
    found = find_contamination(make_docs([(1, "alpha beta gamma new delta epsilon"), (2, "alpha x y z beta gamma")]),
                               bench, slop=1)
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].near_items == ["1"] and rows[1].n_hit == 0 and not rows[1].contaminated
    assert rows[2].near_items == []


def test_drop_contaminated_keeps_clean_documents(spark, make_docs):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = make_docs([(1, "so alpha beta gamma"), (2, "clean text"), (3, None)])
    left = drop_contaminated(docs, bench)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]


def test_drop_contaminated_judges_texts_with_one_id_apart(spark, make_docs):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    left = drop_contaminated(make_docs([(1, "so alpha beta gamma"), (1, "clean"), (None, "alpha beta gamma"), (None, "x")]), bench)
    assert column_rows(left, "doc_id", "text") == [(1, "clean"), (None, "x")]
