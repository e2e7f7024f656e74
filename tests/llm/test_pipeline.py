"""The corpus pipeline on the small test tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_columns_and_take_effect(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), f"test-{name}")
        counts.append(docs.count())
        assert name == "shards" or docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5]


def test_stages_on_rows_with_nulls_repeats_and_other_columns(spark):
    # made-up rows; the last two share an id
    rows = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (3, "some few words", "en", None, None), (None, "no id here", None, "a", "x"),
            (5, "twice the same row", "en", "a", "x"), (5, "twice the same row", "en", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    kept = corpus_pipeline.keep_texts_in_a_language(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 5]
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.keep_one_of_each_group(spark, kept, "").collect()) == [0, 3, 5]
    assert corpus_pipeline.mix_by_source(spark, kept, "").columns == docs.columns
    assert corpus_pipeline.assign_shards(spark, kept, "").count() == 4
    assert corpus_pipeline.keep_texts_in_a_language(spark, docs.limit(0), "").count() == 0


def test_documents_keep_columns_named_like_those_of_the_stages(spark):
    # made-up rows; those with one id differ
    rows = [(i, f"text of number {i}", "en", "a", f"r{i}", i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, replica string, shuffle_key int")
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert mixed and all(r.replica == f"r{r.doc_id}" and r.shuffle_key == r.doc_id for r in mixed)
    other = docs.limit(1).selectExpr("doc_id", "'another text' AS text", "lang", "source", "replica", "shuffle_key")
    for both in (docs.union(other), other.union(docs)):
        kept = corpus_pipeline.keep_one_of_each_group(spark, both, "").where("doc_id = 0").collect()
        assert [r.text for r in kept] == ["another text"]
