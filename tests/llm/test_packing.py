from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from barledger.llm.packing import TOKENIZER_FILE, best_fit, pack, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def check_round_trip(rows, pieces, tokenizer, max_tokens=2048):
    """Pieces put together are the tokenized documents, and sequences have no gap or overlap."""
    want = defaultdict(int)
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), max_tokens)):
            part = ids[at:at + max_tokens]
            want[doc, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        got[p.doc_id, p.piece, p.start, p.length, p.ids_crc32] += 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert got == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= max_tokens
    return len(sequences)


def test_documents_round_trip_in_few_sequences(spark, sf001, tokenizer):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    pieces = pack_documents(docs).collect()
    used = check_round_trip([tuple(r) for r in docs.collect()], pieces, tokenizer)
    assert used <= -(-sum(p.length for p in pieces) // 2048) + 2


def test_odd_rows_round_trip(make_docs, odd_rows, tokenizer):
    rows = odd_rows + [(40, "It's 5 o'clock: x² ½ é don't stop'll we re"), (41, "Σίσυφος ΣΑΣ İstanbul"),
                       (42, "Été ÉTÉ, É. İ. \u0958, ŒUVRE-Œuvre")]
    check_round_trip(rows, pack_documents(make_docs(rows)).collect(), tokenizer)
    assert pack_documents(make_docs([])).collect() == []


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    bins, offsets = best_fit(lengths, 100, max_documents=3, max_attention=6000, weights=(1, 0.5, 0.5), score=score)
    for b in set(bins):
        own = lengths[bins == b]
        # A piece whose own cost exceeds the limit stands alone.
        assert own.sum() <= 100 and len(own) <= 3 and (len(own) == 1 or (own.astype(float) ** 2).sum() <= 6000)
        assert sorted(offsets[bins == b]) == sorted(np.cumsum(own[np.argsort(offsets[bins == b])]) - own[np.argsort(offsets[bins == b])])


def test_attention_decides_between_sequences_with_equal_token_room(spark):
    lengths = [80, 76, 50, 26, 20, 1]
    pieces = spark.createDataFrame([(i, 0, i, n) for i, n in enumerate(lengths)], "doc_id long, piece int, ids_crc32 long, length long")
    place = {r.length: r.sequence_id for r in pack(pieces, len(lengths), max_tokens=128).collect()}
    assert place[80] == place[26] == place[20] and place[76] == place[50] == place[1] != place[80]
