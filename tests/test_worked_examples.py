"""Test reports and analyses on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest

from placelink.config import MatchConfig
from placelink.learning.agreement import fit_agreement_weights
from placelink.learning.thresholds import tune_thresholds, calibrate_scores
from placelink.operators import (
    coverage,
    feed,
    history,
    positions,
    resolution,
    reviews,
    runs,
    tuning,
)
from placelink.operators.dimension import unify
from placelink.operators.prepare import prepare_lists, prepare_source
from placelink.runtime import create_local_dataframe, materialize
from placelink.schemas import MATCH_REVIEWS, STORE_FEED
from tests.support import (
    day,
    offset_latitude,
    collect_sorted_rows,
    create_tagged_stores_df,
)

REVIEWED_PAIRS_SCHEMA = "held_out boolean, is_same boolean, name_similarity int, distance_meters double, match_score double"


def position_at_offset(meters):
    """Return the coordinates ``meters`` north of a reference point in Paris."""
    return offset_latitude(48.8566, meters), 2.3522


@pytest.fixture(scope="module")
def stores(spark):
    """Return a bakery with name matches at 10 m (exact) and 120 m (fuzzy), a cross-cell pair and unmatched stores."""
    gi_rows = [
        (1, "Fournil", *position_at_offset(0)),
        (0, "FOURNIL!", *position_at_offset(5)),
        (2, "Meridien", 45.1, -0.0001),
    ]
    th_rows = [
        (11, "Fournil", *position_at_offset(10)),
        (12, "Fournils", *position_at_offset(120)),
        (13, "Meridien", 45.1, 0.0001),
    ]
    return create_tagged_stores_df(
        spark,
        [*gi_rows, (3, "Cave", 44.0, 1.0), (4, "Nulle part", None, None)],
        th_rows,
    )


@pytest.fixture(scope="module")
def prepared(stores):
    return prepare_lists(stores, day(1))


@pytest.fixture(scope="module")
def dimension(prepared):
    return materialize(unify(prepared))


def test_run_log_summary(spark):
    log_rows = [(1, "SUCCESS", 10, 100)] * 2 + [
        (2, "FAILED", 99, 0),
        (3, "SUCCESS", 15, 120),
        (8, "SUCCESS", None, 110),
    ]
    schema = "run_started_at timestamp_ntz, status string, execution_duration_seconds long, rows_affected long"
    log_df = create_local_dataframe(
        spark,
        [
            (day(day_number).replace(tzinfo=None), *rest)
            for day_number, *rest in log_rows
        ],
        schema,
    )
    log_df = log_df.selectExpr(
        "*", "'d' AS database_name", "'t' AS target_name", "'m' AS model_name"
    )
    assert [row[3:] for row in collect_sorted_rows(runs.summarize_run_log(log_df))] == [
        (date(2024, 4, 1), 3, 1, 12.5, 15, 0),
        (date(2024, 4, 8), 1, 0, None, None, 1),
    ]


def test_unfinished_runs(spark):
    statuses = {
        "failed": "FAILED",
        "unregistered": "SUCCESS",
        "complete": "SUCCESS",
        "unaudited": "SUCCESS",
    }
    log_rows = [
        ("d", run_id, status, day(day_number))
        for day_number, (run_id, status) in enumerate(statuses.items(), 1)
    ]
    actions = [
        ("complete", "WRITTEN"),
        ("complete", "FAILED"),
        ("unaudited", "WRITTEN"),
        ("unlogged", "WRITTEN"),
    ]
    unfinished_df = runs.find_unfinished_runs(
        create_local_dataframe(
            spark,
            log_rows,
            "database_name string, invocation_id string, status string, created_at timestamp",
        ),
        create_local_dataframe(
            spark,
            [("d", *action, day(3)) for action in [*actions, (None, "ROLLED_BACK")]],
            "database_name string, invocation_id string, action string, event_at timestamp",
        ),
    )
    assert collect_sorted_rows(
        unfinished_df, "invocation_id", "problem", "superseded"
    ) == [
        ("failed", "RUN_FAILED", True),
        ("unaudited", "NOT_AUDITED", False),
        ("unlogged", "NOT_LOGGED", False),
        ("unregistered", "NOT_REGISTERED", True),
    ]


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return one store's feed: its second update is duplicated and arrives first, and a later row has no timestamp."""
    rows = [
        *[(1, 1, "GI", 7, "Cave!", *position_at_offset(500), day(3))] * 2,
        (2, 1, "GI", 7, "CAVE", *position_at_offset(0), day(1)),
        (3, 2, "GI", 7, "Caveau", None, None, None),
        (4, 2, "gi", 7, "Invalid", *position_at_offset(0), day(4)),
    ]
    return create_local_dataframe(spark, rows, STORE_FEED)


def test_store_edits(deliveries):
    assert collect_sorted_rows(
        feed.detect_store_edits(deliveries).drop("source", "id")
    ) == [
        (1, 2, False, pytest.approx(500), True, True),
        (2, 3, True, None, None, True),
    ]


def test_feed_latency(deliveries):
    latency_df = feed.compute_feed_latency(deliveries, {1: day(4), 2: day(5)})
    assert collect_sorted_rows(latency_df) == [
        ("GI", 1, 2, 0, 1, 48, 72),
        ("GI", 2, 1, 1, 0, None, None),
    ]


def test_deliveries_as_of_join(spark, deliveries):
    versions = [
        ("old", 7, None, day(1), day(3)),
        ("new", 7, None, day(3), None),
        ("other", None, 7, day(1), None),
    ]
    schema = "store_name string, gi_original_id long, th_original_id long, valid_from timestamp, valid_to timestamp"
    history_df = create_local_dataframe(spark, versions, schema).selectExpr(
        "*", "'id' AS store_id", "'status' AS record_status"
    )
    joined_df = history.join_deliveries_as_of(deliveries, history_df)
    assert collect_sorted_rows(joined_df, "delivery_id", "store_name") == [
        (1, "new"),
        (2, "old"),
        (3, None),
    ]


def test_stable_store_keys(spark):
    entries = [
        ("TH_b", None, 5, 1),
        ("a_b", 1, 5, 2),
        ("GI_c", 1, None, 3),
        ("GI_d", 5, None, 1),
        ("UNKNOWN", 1, 9, 1),
    ]
    schema = "store_id string, gi_original_id long, th_original_id long, valid_from timestamp"
    keys_df = history.assign_stable_store_keys(
        create_local_dataframe(
            spark, [(*entry, day(n)) for *entry, n in entries], schema
        )
    )
    assert collect_sorted_rows(keys_df, "store_id", "stable_key", "family_size") == [
        ("GI_c", "TH_b", 3),
        ("GI_d", "GI_d", 1),
        ("TH_b", "TH_b", 3),
        ("a_b", "TH_b", 3),
    ]


def test_store_id_crosswalk(stores, dimension):
    crosswalk_df = resolution.build_store_id_crosswalk(stores, dimension).filter(
        "id IN (0, 1, 4, 11)"
    )
    [(bakery_id,)] = collect_sorted_rows(
        dimension.filter("gi_original_id = 1"), "store_id"
    )
    assert collect_sorted_rows(crosswalk_df) == [
        ("GI", 0, bakery_id, False),
        ("GI", 1, bakery_id, True),
        ("GI", 4, None, False),
        ("TH", 11, bakery_id, True),
    ]


def test_link_new_source(spark, dimension):
    new_source_df = create_tagged_stores_df(
        spark,
        [
            (21, "SARL Fournil", *position_at_offset(30)),
            (22, "Tabac", *position_at_offset(0)),
        ],
        [],
    )
    linked_df = resolution.link_new_source(
        materialize(prepare_source(new_source_df, day(1))), dimension
    )
    [(bakery_id,)] = collect_sorted_rows(
        dimension.filter("gi_original_id = 1"), "store_id"
    )
    assert collect_sorted_rows(
        linked_df,
        "original_id",
        "link_status",
        "store_id",
        "match_score",
        "distance_meters",
    ) == [
        (21, "LINKED", bakery_id, 100, pytest.approx(30)),
        (22, "NEW_STORE", None, None, None),
    ]


@pytest.mark.parametrize(
    ("verdicts", "expected"),
    [
        ([], [(1, 11, "RULE")]),
        (
            [(1, 11, True), (1, 11, False), (3, 13, True), (3, 13, None)],
            [(1, 12, "RULE"), (3, 13, "REVIEW")],
        ),
    ],
    ids=["no reviews", "a rejection and a confirmation"],
)
def test_apply_review_verdicts(spark, prepared, verdicts, expected):
    reviews_df = create_local_dataframe(
        spark,
        [(n, *verdict, day(1 + n)) for n, verdict in enumerate(verdicts)],
        MATCH_REVIEWS,
    )
    matches_df = reviews.apply_review_verdicts(prepared, reviews_df)
    assert (
        collect_sorted_rows(
            matches_df, "gi_original_id", "th_original_id", "decided_by"
        )
        == expected
    )


def test_threshold_sweep(prepared):
    # FOURNIL and FOURNILS have a similarity of 97.
    sweep_df = tuning.sweep_thresholds(
        prepared, similarities=(96, 97), meters=(12, 150)
    )
    assert collect_sorted_rows(sweep_df) == [
        (96, 12, 1, 1, 1),
        (96, 150, 3, 2, 3),
        (97, 12, 1, 1, 1),
        (97, 150, 2, 2, 2),
    ]


def test_cross_cell_matching_impact(prepared):
    impact_df = tuning.compute_rule_change_impact(
        prepared, MatchConfig(across_cells=True)
    )
    assert collect_sorted_rows(impact_df, "effect", "old_score", "new_score") == [
        ("GAINED", None, 100)
    ]


def test_match_summary(spark, dimension):
    candidates = [(1, 100.0), (2, 10.0), (1, 50.0), (1, 49.8), (1, None)]
    diagnostics_df = create_local_dataframe(
        spark, candidates, "candidate_rank int, potential_match_score double"
    )
    assert collect_sorted_rows(coverage.match_summary(dimension, diagnostics_df)) == [
        (5, 1, 2, 2, 0.2, 100, 4, 0.25)
    ]


def test_relocate_placeholder_stores(spark):
    placeholder_rows = [(i, f"Kiosque {i}", 47.9, 0.1) for i in range(20)]
    gi_rows = [
        (1, "Kiosque 3", 45.0, 4.0),
        (2, "Kiosque 4", 45.0, 5.0),
        (3, "Kiosque 4", 45.0, 6.0),
    ]
    relocations_df = positions.propose_relocations(
        prepare_lists(create_tagged_stores_df(spark, gi_rows, placeholder_rows), day(1))
    )
    assert collect_sorted_rows(relocations_df) == [
        ("TH", 3, "Kiosque 3", 47.9, 0.1, 1, 45.0, 4.0)
    ]


def test_tune_match_thresholds(spark):
    training_pairs = [
        (True, 95, 10.0),
        (True, 82, 60.0),
        (False, 81, 10.0),
        (False, 99, 75.0),
        (True, None, 1.0),
    ]
    pairs = [
        *((False, *pair, None) for pair in training_pairs),
        (True, True, 90, 70.0, None),
        (True, False, 90, 5.0, None),
    ]
    assert collect_sorted_rows(
        tune_thresholds(create_local_dataframe(spark, pairs, REVIEWED_PAIRS_SCHEMA))
    ) == [(81, 75, 0.8, pytest.approx(2 / 3))]


def test_calibrate_match_scores(spark):
    labels_by_score = {
        30.0: [False, False],
        85.0: [True],
        95.0: [True, False, True],
        100.0: [True],
    }
    pairs = [
        (False, is_same, None, None, score)
        for score, labels in labels_by_score.items()
        for is_same in labels
    ]
    calibrated_df = calibrate_scores(
        create_local_dataframe(
            spark, [*pairs, (True, False, None, None, 100.0)], REVIEWED_PAIRS_SCHEMA
        )
    )
    assert collect_sorted_rows(calibrated_df) == [
        (30, 2, 0, 0),
        (85, 1, 1, 0.75),
        (95, 3, 2, 0.75),
        (100, 1, 1, 1),
    ]


def test_fit_agreement_weights(spark):
    schema = "left_name_hash string, right_name_hash string, name_similarity int, distance_meters double"
    pairs_df = create_local_dataframe(
        spark,
        [("a", "a", 100, 5.0), *[("a", "b", 40, 900.0)] * 3, (None, "b", None, 5.0)],
        schema,
    )
    agree_posterior = 0.049 / (0.049 + 0.00225)
    disagree_posterior = 0.00025 / (0.00025 + 0.441)
    assert fit_agreement_weights(
        pairs_df, iterations=1
    ).first().match_share == pytest.approx(
        (agree_posterior + 3 * disagree_posterior) / 4
    )
    fitted_rows = collect_sorted_rows(
        fit_agreement_weights(pairs_df).filter("feature = 'name'").drop("feature")
    )
    expected = [(1, 1, 0, 0.25), (2, 0, 0, 0.25), (3, 0, 0, 0.25), (4, 0, 1, 0.25)]
    assert fitted_rows == [pytest.approx(row) for row in expected]
