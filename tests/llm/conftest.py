"""Odd rows that every corpus operator must cope with."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _text string, fp int, length int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (id, text) or (id, text, lang), with extra columns whose names clash."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, "x", None, 7) for r in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated and very long texts, and a row without an id. Made up for the tests."""
    return [(1, None), (2, ""), (3, "   \n "), (4, "one two three"), (5, "one two three"), (5, "one two three"),
            (6, "é́ ß 中文 " * 3), (7, "word " * 60_000), (8, "x" * 200_000), (None, "one two three"),
            (9, "\x00\x1f odd \x7f marks   here"), (10, "One two three")]
