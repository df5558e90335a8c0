"""The pipeline's stages over the test tables and over odd rows."""

import os
from collections import Counter

import corpus_pipeline as cp
from kassa.llm.tables import stored


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    before, columns = docs.count(), docs.columns
    seen = []
    for name, stage in cp.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "test")
        assert docs.columns == columns
        seen.append(docs.count())
    assert before > seen[0] > seen[1] == seen[2] > 0
    assert docs.where("text like '%@mail_.example.com%'").isEmpty()
    tokens = cp.tokenize(spark, docs, sf_dir)
    assert tokens.count() == seen[3] and tokens.where("size(ids) <> n_tokens or n_tokens = 0").isEmpty()


def test_odd_rows_pass_every_stage(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for rows in ([], [(1, None, None, None, None), (1, None, None, None, None), (None, "a b c " * 60, None, None, 3), (2, "", "en", "s", 0)]):
        for _, stage in cp.STAGES:
            assert stage(spark, spark.createDataFrame(rows, schema), "unused").count() <= len(rows)


def test_mix_tells_rows_apart_that_share_an_id(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long, times int, `of` int, replaced int, row int"
    rows = [(i // 2 if i % 5 else None, f"word {i} " * 10, "en", "ab"[i % 2], 9, i, 1, 2, 3) for i in range(40)]
    docs = spark.createDataFrame(rows, columns)
    got = cp.mix_sources(spark, docs, "unused")
    assert got.columns == docs.columns
    counts = Counter(tuple(r) for r in got.collect())
    assert set(counts) <= set(rows) and max(counts.values()) <= 2 and 55 <= sum(counts.values()) <= 65  # one and a half times all words
    assert any(r[0] is None for r in counts)
    assert {tuple(r) for r in cp.replace_personal_data(spark, docs, "unused").collect()} == {(*r[:4], len(r[1]), *r[5:]) for r in rows}
