"""Held-out accuracy on the given documents, and texts without a language."""

import pytest
from pyspark.sql import functions as F

from panelreach.llm.language import document_languages, fit, identify
from panelreach.llm.samples import labelled_sample

SCHEMA = "doc_id long, text string, lang string"


def test_accuracy_on_documents_that_were_not_learnt_from(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).where("held_out").join(known, "doc_id")
    right = got.where("lang_pred <> 'und'").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(k, t, lang) for k, (t, lang) in enumerate([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de")] * 4)]
    odd = [(90, None, "en"), (91, "", "en"), (92, "12 + 3!", None), (93, "the dog", None), (94, "die Katze " * 100_000, None), (None, "the dog", "en")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit(labelled_sample(docs, "lang", 300, 2000))
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[k] for k in (90, 91, 92)] == [("und", 0.0)] * 3
    assert [got[k][0] for k in (93, 94, None)] == ["en", "de", "en"]


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit(labelled_sample(docs, "lang", 300, 2000))
    assert [r.lang_pred for r in identify(docs, model).collect()] == ["und"] * len(rows)
