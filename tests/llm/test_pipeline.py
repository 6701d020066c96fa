from __future__ import annotations

import corpus_pipeline


def test_run_packs_each_text_once_where_ids_repeat_or_are_missing(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = docs.where("lang = 'en'").orderBy("doc_id").first()
    # Made-up rows: another text under a known id, a text without an id, an exact copy, and no text.
    extra = [(found.doc_id, "Nine small boats left the harbour before dawn and came back with the evening tide."),
             (None, "Every spring the gardener counts the pear trees and writes their number on the wall."),
             (10**9, found.text), (10**9 + 1, None)]
    more = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in extra], docs.schema)
    docs.unionByName(more).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [p.doc_id for p in pieces if p.piece == 0]
    assert ids.count(None) == 1 and ids.count(found.doc_id) == 1
    assert 10**9 + 1 not in ids
    assert all(p.length <= 2048 for p in pieces)
