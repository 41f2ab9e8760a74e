"""Tests that each corpus pipeline stage is applied and passes only the retained rows downstream."""

from collections import Counter

import pytest

import corpus_pipeline
from placelink.llm import queries
from placelink.runtime import create_local_dataframe, materialize
from tests.llm.corpus import write_corpus, generate_text
from tests.support import collect_sorted_rows

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int"


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    high_quality_rows = [(i, generate_text(i, 1800), "ab"[i % 2]) for i in range(28)]
    low_quality_rows = [
        (100 + i, generate_text(100 + i, 90).upper().replace(" ", "!! "), "a")
        for i in range(10)
    ]
    duplicate_rows = [
        (200, high_quality_rows[0][1].replace(" ", "  ", 3), "b"),
        (201, f"{high_quality_rows[1][1]} Extra.", "a"),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _, _ in high_quality_rows[5:] + low_quality_rows[3:]
    ]
    docs = create_local_dataframe(
        spark, high_quality_rows + low_quality_rows + duplicate_rows, DOCUMENTS
    )
    corpus_dir = write_corpus(
        tmp_path, documents=docs, labels=create_local_dataframe(spark, labels, LABELS)
    )

    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "n_tokens", "token_ids"
    )
    assert all(
        doc_id < 100 and len(token_ids) == 4 * n_tokens > 0
        for doc_id, n_tokens, token_ids in encoded
    )
    assert Counter("ab"[doc_id % 2] for doc_id, _, _ in encoded) == {"a": 20, "b": 8}


@pytest.mark.parametrize("rows", [100, 0], ids=["odd documents", "no documents"])
def test_filter_stages_preserve_schema_and_return_subset_of_input(
    spark, odd_docs, data_dir, rows
):
    *filter_stages, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    docs = odd_docs.limit(rows)
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir / "sf0.001"))
        assert filtered_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(filtered_df)
        ) <= set(collect_sorted_rows(docs))
        docs = filtered_df
    assert collect_sorted_rows(
        encode(spark, docs, data_dir / "sf0.001"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert docs.isEmpty() == (rows == 0)


def test_quality_filter_matches_classifier_predictions(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    filtered_df = corpus_pipeline.keep_good_quality(
        spark, queries.read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        queries.quality_scores(spark, corpus_dir).filter("predicted = 1"), "doc_id"
    )
