"""Held-out accuracy on the test tables, and odd rows."""

import os

from kassa.llm import language


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    got = language.document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out and n_chars > 100").toPandas()
    assert len(got) > 200
    assert (got.lang == got.lang_pred).mean() > 0.97
    sure = got[got.accepted]
    assert len(sure) > 0.9 * len(got) and (sure.lang == sure.lang_pred).mean() > 0.98


def test_odd_rows(spark):
    rows = [(1, "der und die " * 30, "de", 0), (2, "the and of it " * 30, "en", 0), (3, None, "en", 0), (4, "12 !", None, 0), (None, "The and of it the and of it.", None, 0), (5, "", "xx", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in language.identified(docs, language.dictionaries(docs)).collect()}
    assert {k: r.lang_pred for k, r in got.items()} == {1: "de", 2: "en", 3: "und", 4: "und", None: "en", 5: "und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    none = docs.limit(0)
    assert language.identified(none, language.dictionaries(none)).collect() == []


def test_copies_do_not_thin_out_a_dictionary(spark):
    rows = spark.range(20_600).selectExpr("'xx' as lang", "if(id < 20000, 'copied', concat('text ', id)) as text")
    contents = language.dictionaries(rows)
    assert len(set(contents["xx"].decode().split("\n"))) == 200
