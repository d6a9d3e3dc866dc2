"""The stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(1, 1)]])
def test_without_usable_labels_all_documents_stay(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some text", None), (2, "more of it", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 2


def test_without_named_languages_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None), (2, "more of it", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 2


def test_cuts_take_whole_characters_and_nothing_else(spark, tmp_path):
    # Made-up texts: the repeated string starts and ends inside a character, and U+FFFD stands outside it.
    passage = " ".join(map(str, range(100)))
    rows = [(1, f"\ufffd \u00e9{passage}\u00e9!"), (2, f"b \u00a9{passage}\u00e8?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_strings(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in left} == {1: "\ufffd !", 2: "b ?"}
