from __future__ import annotations

import re

from barledger.llm.licenses import BASE_PHRASES, licence_notices, signature_rules
from tests.llm.test_decontaminate import plain_words
from tests.llm.test_simhash import column_rows


def brute_force(rows):
    out = []
    for doc, text in rows:
        words = plain_words(text)
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        out.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in places}))))
    return sorted(out, key=str)


COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def test_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert any(r[2] for r in want)
    assert column_rows(licence_notices(docs), *COLUMNS) == want


def test_odd_rows_match_brute_force(make_docs, odd_rows):
    rows = odd_rows + [(20, "CC-BY cc by cc by. All rights reserved"), (21, "é all  rights\nreserved é"),
                       (22, "ccc by all rights reservedly cc bye"), (23, "all rights reserved " * 2000)]
    found = licence_notices(make_docs(rows))
    assert column_rows(found, *COLUMNS) == brute_force(rows)
    assert all(0 <= r.score <= 1 for r in found.collect())
    assert licence_notices(make_docs([])).collect() == []


def test_rules_find_labels_and_suppress_contained_ones(make_docs):
    texts = {
        1: ("Licensed under the Apache License, Version 2.0.", {"apache-2.0", "apache"}),
        2: ("the Apache License, Version 2.0", {"apache-2.0"}),
        3: ("GNU General Public License version 3 or any later", {"gpl-3-or-later", "gpl"}),
        4: ("under the GNU Lesser General Public License v2.1", {"lgpl-2.1", "gpl"}),
        5: ("Permission is hereby granted, free of charge, to any person obtaining a copy", {"mit"}),
        6: ("plain words about an apache and a gnu", set()),
        7: ("SPDX-License-Identifier: MPL-2.0; some other text; Creative Commons Zero 1.0", {"mpl-2.0", "cc0-1.0"}),
    }
    found = licence_notices(make_docs([(k, t) for k, (t, _) in texts.items()])).collect()
    assert {r.doc_id: set(filter(None, r.labels.split(","))) for r in found} == {k: v for k, (_, v) in texts.items()}
    assert len(signature_rules()) > 300


def example(pattern, i):
    """Words that a rule matches, with the i-th of the alternatives at every choice."""
    pick = lambda options: options[i % len(options)]
    text = pattern.replace("[0-9]{3}", "999")
    text = re.sub(r"\[(\w+)\](\??)", lambda m: pick([*m[1], ""] if m[2] else [*m[1]]), text)
    text = re.sub(r"(\w)\?", lambda m: pick([m[1], ""]), text)
    return re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: pick(m[1].split("|") + [""] * len(m[2])), text)


def test_every_alternative_of_every_rule_is_tried_and_found(make_docs):
    texts = {}
    for key, pattern, label, _ in signature_rules():
        for i in range(6):
            text = example(pattern, i)
            assert re.fullmatch(pattern, text), (pattern, text)
            assert key in text.split(), (key, text)
            texts[" ".join(text.split())] = label
    found = licence_notices(make_docs(list(enumerate(texts)))).collect()
    assert [list(texts)[r.doc_id] for r in found if not r.labels] == []


def test_short_forms_and_names_without_a_version(make_docs):
    texts = {
        "Unauthorized copying of this file, via any medium, is strictly prohibited": "proprietary",
        "released under GPLv3": "gpl", "LGPLv3 or later": "lgpl", "(AGPLv3)": "agpl", "LGPLv2.1+": "lgpl", "GPL2": "gpl",
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
    }
    found = licence_notices(make_docs(list(enumerate(texts)))).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in found} == texts


def test_a_text_with_very_many_notices(make_docs):
    text = "Released under the MIT License. " * 40_000 + "Apache License, Version 2.0"
    found = licence_notices(make_docs([(1, text)])).first()
    assert found.n_words == 5 * 40_000 + 5 and found.labels == "apache-2.0,mit"
