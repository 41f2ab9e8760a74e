"""Test matching, the store dimension and diagnostics on two small sources with hand-computed results."""

from functools import partial
from hashlib import md5
from random import Random

import pytest

from placelink.config import MatchConfig
from placelink.operators import diagnostics, pairing
from placelink.operators.dimension import unify
from placelink.operators.joins import Tiles
from placelink.operators.matching import select_best_match, find_best_matches
from placelink.operators.prepare import prepare_lists, prepare_source
from placelink.queries.inputs import Inputs
from placelink.runtime import materialize
from tests.support import (
    day,
    executed_plan,
    offset_latitude,
    collect_sorted_rows,
    create_tagged_stores_df,
)

GI = [
    (1, "MARCHE CENTRAL", 48.8566, 2.3522),
    (2, "Boulangerie Martin", 45.7640, 4.8357),
    (3, "Super K", 43.2965, 5.3698),
    (4, "Trop Loin", 47.2184, -1.5536),
    (5, "Fruits", 50.6292, 3.0573),
    (6, "Meridien", 45.1, -0.0001),
    (7, "Seul", 44.0, 1.0),
    (8, "Zero", 0.0, 2.0),
    (9, "Vide", 48.0, None),
    (10, "Seul", 44.0001, 1.0),
]
TH = [
    (101, "SARL Marche Central!", 48.8567, 2.3522),
    (102, "Boulangerie Martins", 45.7646, 4.8357),
    (103, "Super K", 43.2954, 5.3698),
    (104, "Trop Loin", 47.2284, -1.5536),
    (105, "Cave", 50.6293, 3.0573),
    (106, "Meridien", 45.1, 0.0001),
]


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_lists(create_tagged_stores_df(spark, GI, TH), day(1))


@pytest.fixture(scope="module")
def dimension(prepared):
    return materialize(unify(prepared))


def test_preparation_drops_invalid_rows_and_deduplicates_by_highest_id(prepared):
    assert collect_sorted_rows(prepared.gi, "original_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (10,),
    ]
    assert (
        prepared.gi.filter("original_id = 1").first().generated_id
        == md5(b"1u09tvw0").hexdigest()
    )


def test_dimension_has_one_row_per_store_with_match_confidence(dimension):
    assert collect_sorted_rows(
        dimension,
        "gi_original_id",
        "th_original_id",
        "match_score",
        "data_quality_flag",
    ) == [
        (1, 101, 100, "PERFECT_MATCH"),
        (2, 102, 95, "HIGH_CONFIDENCE"),
        (3, 103, 85, "MEDIUM_CONFIDENCE"),
        *((gi_id, None, 0, "MISSING_IN_TH") for gi_id in (4, 5, 6, 10)),
        *((None, th_id, 0, "MISSING_IN_GI") for th_id in (104, 105, 106)),
    ]


@pytest.mark.parametrize(
    ("config", "matched"),
    [
        (MatchConfig(across_cells=True), [1, 2, 3, 6]),
        (MatchConfig(threshold=90), [1, 2]),
        (MatchConfig(threshold=100), []),
    ],
)
def test_config_controls_which_stores_match(prepared, config, matched):
    assert collect_sorted_rows(
        find_best_matches(prepared, config), "left_original_id"
    ) == list(zip(matched))


def test_diagnostics_report_failure_reasons_in_review_order(dimension, prepared):
    diagnostics_df = diagnostics.sort_for_review(
        diagnostics.unmatched_diagnostics(dimension, prepared)
    )
    rows = diagnostics_df.select(
        "potential_match_score", "distance_meters", "failure_reason", "suggestion"
    ).collect()
    assert rows[::2] == rows[1::2]
    assert rows[::2] == [
        (100, 16, "BOTH_NAME_AND_DISTANCE_INSUFFICIENT", "MANUAL_REVIEW_RECOMMENDED"),
        (60, 1112, "GOOD_NAME_BUT_TOO_FAR", "VERIFY_COORDINATES"),
        (0, 11, "CLOSE_BUT_DIFFERENT_NAME", "LIKELY_DIFFERENT_STORE"),
    ]


def test_store_without_candidates_is_reported_as_isolated(dimension, prepared):
    assert collect_sorted_rows(
        diagnostics.find_isolated_stores(dimension, prepared), "store_name"
    ) == [("Seul",)]


@pytest.mark.parametrize(
    ("config", "first_word"),
    [
        (MatchConfig(), ""),
        (MatchConfig(), "Boulangerie "),
        (MatchConfig(threshold=45), ""),
    ],
    ids=["tiers only", "shared first word", "name alone"],
)
def test_candidate_pruning_in_dense_cell_preserves_best_matches(
    spark, config, first_word, monkeypatch
):
    monkeypatch.setattr(pairing, "Tiles", partial(Tiles, max_pairs=400))
    rng = Random(6)

    def generate_dense_rows():
        names = [
            first_word
            + "".join(rng.choices("ABCD", k=rng.randrange(6 + len(first_word))))
            for _ in range(149)
        ]
        names.append(None)
        ids = [rng.choice([None, 7, i, i]) for i in range(150)]
        return [
            (key, name, offset_latitude(47.912, rng.choice([0, 0, 70, 140])), 0.1219)
            for key, name in zip(ids, names)
        ]

    prepared = prepare_lists(
        create_tagged_stores_df(spark, generate_dense_rows(), generate_dense_rows()),
        day(1),
    )
    all_pairs_df = pairing.score_pairs(pairing.block_join(*prepared), config)
    expected_df = select_best_match(
        pairing.filter_threshold(all_pairs_df, config.threshold)
    )
    assert collect_sorted_rows(
        find_best_matches(prepared, config), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert (
        pairing.find_best_match_candidates(*prepared, config).count()
        < all_pairs_df.count() / 15
    )


def test_preparation_pushes_down_filters_and_shuffles_once(spark, data_dir):
    plan = executed_plan(
        prepare_source(Inputs(spark, data_dir / "sf0.001").stores, day(1))
    )
    assert (
        "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), Not(EqualTo(latitude,0.0))"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("across_cells", [False, True])
def test_matching_uses_equi_join_and_evaluates_python_udf_once(prepared, across_cells):
    plan = executed_plan(
        find_best_matches(prepared, MatchConfig(across_cells=across_cells))
    )
    assert plan.count("EvalPython") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
