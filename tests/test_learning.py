"""Tests for the machine learning jobs, evaluated on held-out review labels."""

import numpy as np
import pytest

from placelink.learning.failure_patterns import cluster_failures
from placelink.learning.match_model import MatchModel
from placelink.operators.diagnostics import unmatched_diagnostics
from placelink.operators.dimension import unify
from placelink.operators.prepare import prepare_lists
from placelink.queries import learning
from placelink.runtime import create_local_dataframe, materialize
from tests.support import day, offset_latitude, run_sql, create_tagged_stores_df


@pytest.fixture(scope="module")
def verdicts(folder):
    return run_sql("FROM ${reviewed_pairs}", folder).to_pandas()


def f1(predicted, actual):
    return 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())


def test_model_beats_base_rate_and_reaches_rule_based_f1(spark, folder, verdicts):
    predictions = learning.learn_match_probability(spark, str(folder)).toPandas()
    held_out = predictions.merge(
        verdicts[verdicts.held_out], on=["gi_id", "th_id", "is_same"], validate="1:1"
    )
    assert len(predictions) == len(held_out) == verdicts.held_out.sum() >= 200
    base_rate = verdicts[~verdicts.held_out].is_same.mean()
    assert (
        np.mean((held_out.probability - held_out.is_same) ** 2)
        < np.mean((base_rate - held_out.is_same) ** 2) / 2
    )
    assert f1(held_out.predicted, held_out.is_same) >= f1(
        held_out.match_score > 80, held_out.is_same
    )


def test_model_matches_have_high_precision_and_near_rule_based_recall(
    spark, folder, verdicts
):
    def get_held_out_labels(matches):
        ids = matches.rename(
            columns={"gi_original_id": "gi_id", "th_original_id": "th_id"}
        )[["gi_id", "th_id"]]
        return verdicts[verdicts.held_out].merge(ids.drop_duplicates()).is_same

    matches = learning.learned_store_matches(spark, str(folder)).toPandas()
    assert (
        matches.gi_node_key.is_unique
        and matches.distance_meters.max() < 500
        and matches.probability.min() >= 0.5
    )
    assert get_held_out_labels(matches).mean() >= 0.85
    assert (
        get_held_out_labels(matches).sum()
        >= 0.95
        * get_held_out_labels(run_sql("FROM ${best_matches}", folder).to_pandas()).sum()
    )


@pytest.mark.parametrize(
    ("labels", "answer"), [([], 0.5), ([True, True], 1), ([False], 0)]
)
def test_saved_model_predicts_base_rate_when_a_class_is_missing(
    spark, warehouse, labels, answer
):
    schema = (
        "left_name string, right_name string, distance_meters double, is_same boolean"
    )
    table = warehouse.table("models", "match_model")
    MatchModel.fit(
        create_local_dataframe(
            spark, [("Cave", "Caves", 5.0, label) for label in labels], schema
        )
    ).save(table, "train")
    missing_names_df = create_local_dataframe(spark, [(None, "", 0.0, None)], schema)
    assert MatchModel.load(table).score(missing_names_df).first().probability == answer


def test_synthetic_failure_causes_form_separate_clusters(spark):
    causes = [
        ("Épée Dorée", "sarl epee doree", 10, "accents_case_or_legal_form"),
        ("Tabac Vieux Moulin", "Vieux Moulin Tabac", 10, "words_reordered"),
        ("Fromagerie", "Fromagerie", 900, "far_apart"),
    ]
    gi, th = [], []
    for i, (gi_name, th_name, meters, _) in enumerate(causes * 8):
        latitude = 40.00011 + i / 4
        gi.append((i, gi_name, latitude, 3.00011))
        th.append(
            (i, th_name, offset_latitude(latitude, 0 if i == 0 else meters), 3.00011)
        )
    prepared = prepare_lists(create_tagged_stores_df(spark, gi, th), day(1))
    diagnostics_df = unmatched_diagnostics(materialize(unify(prepared)), prepared)
    stores = cluster_failures(diagnostics_df, patterns=3).collect()
    assert len(stores) == 48 and {row.pattern_id for row in stores} == {1, 2, 3}
    for gi_name, th_name, _, feature in causes:
        [(pattern, size)] = {
            (row.pattern, row.pattern_stores)
            for row in stores
            if row.unmatched_name in (gi_name, th_name)
        }
        assert feature in pattern and size == 16


def test_each_diagnosed_store_belongs_to_exactly_one_cluster(spark, made_up_folder):
    stores = learning.failure_pattern_clusters(spark, str(made_up_folder)).toPandas()
    diagnosed = run_sql(
        "SELECT DISTINCT store_id FROM ${nearest_candidates}", made_up_folder
    )
    assert sorted(stores.store_id) == sorted(diagnosed["store_id"].to_pylist())
    cluster_sizes = stores.groupby("pattern_id").pattern_stores
    assert (
        list(cluster_sizes.size())
        == list(cluster_sizes.max())
        == sorted(cluster_sizes.min(), reverse=True)
    )
