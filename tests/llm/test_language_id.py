from __future__ import annotations

from pyspark.sql import functions as F

from barledger.llm.jobs import languages
from barledger.llm.language_id import keep_determined, language_column, train_language_model


def test_held_out_accuracy(spark, data_root):
    """At least 99 % of the documents that taught nothing get their labelled language."""
    folder = str(data_root / "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 1500 and right / total > 0.99


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
                      (4, "no label", None)])
    model = train_language_model(docs)
    assert model.languages == ["de", "en"]
    found = make_docs(odd_rows).select("doc_id", language_column(F.col("text"), model).alias("f")).select("doc_id", "f.*")
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len({r[0] for r in odd_rows})
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (1, 2, 3))
    assert all(0 <= r.score <= 1 for r in rows.values())
    left = keep_determined(make_docs(odd_rows), model)
    assert not {1, 2, 3} & {r.doc_id for r in left.collect()}
    assert {4, 5, 7, 10} <= {r.doc_id for r in left.collect()}


def test_nothing_to_learn_from(make_docs):
    docs = make_docs([(1, "some text")])
    model = train_language_model(docs)
    assert docs.select(language_column(F.col("text"), model).alias("f")).first().f.lang_pred == "und"
    assert docs.limit(0).select(language_column(F.col("text"), model).alias("f")).collect() == []


def test_unlabelled_documents_with_letters_stay(make_docs):
    docs = make_docs([(1, "some text"), (2, "12 + 3"), (3, None), (4, "中文"), (5, "")])
    assert {r.doc_id for r in keep_determined(docs, train_language_model(docs)).collect()} == {1, 4}
