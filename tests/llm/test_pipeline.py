"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_get_a_language_and_letterless_ones_go(spark):
    texts = ["the of and that with this from", "der und das nicht eine sich auch"]
    rows = [*zip(texts, ["en", "de"], strict=True), *((text, None) for text in [*texts, None, "", "12 34"])]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    named = corpus_pipeline.identify_language(spark, docs, "").select("doc_id", "lang").collect()
    assert sorted(map(tuple, named)) == [(0, "en"), (1, "de"), (2, "en"), (3, "de")]
    unlabelled = corpus_pipeline.identify_language(spark, docs.where("lang is null"), "").collect()
    assert sorted(row["doc_id"] for row in unlabelled) == [2, 3]
