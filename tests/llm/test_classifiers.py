"""Tests that the quality and toxicity classifiers are accurate on held-out labels and score on text alone."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelink.llm import queries
from placelink.llm.quality import (
    VOTE_TEMPERATURE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from placelink.llm.toxicity import fit_toxicity_model, score_toxicity
from placelink.llm.training import sample_training_data
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_corpus,
    create_documents_df,
    generate_text,
)
from tests.support import executed_plan, collect_sorted_rows

TASKS = [
    (queries.QUALITY_TASK, queries.quality_scores),
    (queries.TOXICITY_TASK, queries.toxicity_scores),
]
OPERATORS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]
TASK_NAMES = ["quality", "toxicity"]


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(("task", "query"), TASKS, ids=TASK_NAMES)
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, task, query):
    true_labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir / "sf0.1", "labels"),
            "doc_id",
            task.column,
        )
    )
    correct_by_class = {0: [], 1: []}
    for doc_id, held_out, score, predicted in collect_sorted_rows(
        query(spark, data_dir / "sf0.1")
    ):
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % task.folds == task.held_out_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= task.threshold)
        if held_out and doc_id in true_labels:
            correct_by_class[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    minority, majority = sorted(correct_by_class.values(), key=len)
    assert np.mean(minority) >= 0.85 and np.mean(majority) >= 0.99


@pytest.mark.parametrize(("task", "query"), TASKS, ids=TASK_NAMES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, data_dir, tmp_path, task, query
):
    input_dir = data_dir / "sf0.01"
    label = F.col(task.column)
    flipped_label = F.when(task.is_held_out(), 1 - label).otherwise(label)
    labels = queries.read_table(spark, input_dir, "labels").withColumn(
        task.column, flipped_label
    )
    docs = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    modified_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert collect_sorted_rows(query(spark, modified_dir)) == collect_sorted_rows(
        query(spark, input_dir)
    )


@pytest.mark.parametrize(("fit", "score"), OPERATORS, ids=TASK_NAMES)
def test_handles_edge_case_documents_and_labels(spark, odd_docs, fit, score):
    labels = create_labels_df(
        spark,
        [
            (1, 0),
            (4, 1),
            (4, 0),
            (5, None),
            (8, 1),
            (9, 0),
            (10, 1),
            (10, 1),
            (77, 0),
            (None, 1),
        ],
    )
    result = score(odd_docs, fit(odd_docs, labels))
    scored = collect_sorted_rows(result, "text", "score", "row")
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 and passthrough == "mine" for _, value, passthrough in scored
    )
    assert len({(text or "", value) for text, value, _ in scored}) == len(
        {text or "" for text, _, _ in scored}
    )
    assert "Exchange" not in executed_plan(result)

    untrained_model = fit(odd_docs.limit(0), labels.limit(0))
    assert set(collect_sorted_rows(score(odd_docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert score(odd_docs.limit(0), untrained_model).isEmpty()


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = create_documents_df(spark, map(str, range(100)))
    labels = create_labels_df(spark, [(n, n % 2) for n in range(100)])
    sample = collect_sorted_rows(
        sample_training_data(docs, labels, 10, "doc_id", "text")
    )
    assert len(sample) == 10
    assert sample == collect_sorted_rows(
        sample_training_data(
            docs.union(docs), labels.repartition(5), 10, "doc_id", "text"
        )
    )


def test_knn_vote_weights_by_similarity_and_includes_ties():
    examples = np.array([[1, 0], [0.96, 0.28], [0.96, -0.28], [0.8, 0.6]])
    model = QualityModel(np.empty(0), np.empty(0), examples, np.array([0, 1, 1, 1]))
    tied_weight = 2 * np.exp(-0.04 / VOTE_TEMPERATURE)
    assert model.vote(np.array([[1.0, 0], [0, 0]]), neighbours=2) == pytest.approx(
        [tied_weight / (1 + tied_weight), 0.75]
    )


def test_learns_toxic_terms_from_labels_and_detects_them_at_end_of_text(spark):
    # Pseudo-words stand in for real toxic terms.
    texts = [
        (
            f"{generate_text(n, 30)} xquarzy {generate_text(-n, 30)} whyckx"
            if n % 4 == 0
            else generate_text(n, 60)
        )
        for n in range(200)
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, texts),
        create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    unseen_docs = create_documents_df(
        spark,
        [
            generate_text(999, 400),
            generate_text(999, 400)
            + " XQUARZY! Go away, you whyckx, and stay away." * 9,
        ],
    )
    [(_, clean_score), (_, toxic_score)] = collect_sorted_rows(
        score_toxicity(unseen_docs, model), "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.9
