"""Tests for column functions: name cleaning, geospatial helpers, similarity and match rules."""

import math
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig, ScoreTier
from placelink.functions import geo, names, rules
from placelink.functions.outline import passes_similarity_prefilter, with_name_signature
from placelink.functions.similarity import jaro_winkler, name_similarity
from placelink.operators.pairing import prefix_side_columns
from placelink.runtime import create_local_dataframe


def evaluate(spark, column, rows, schema):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


def test_clean_name_removes_symbols_and_uppercase_stop_words(spark):
    cases = {
        "SARL Marche Central!": "MARCHE CENTRAL",
        "LE FOURNIL": "FOURNIL",
        "Le Fournil": "LE FOURNIL",
        "Café Saint-Michel": "CAF SAINTMICHEL",
        "BAR DE LA TOUR": "BAR   TOUR",
        "S.A.S.  Dupont\t_fils": "DUPONTFILS",
        "SASU SALON": "SALON",
        "Магазин ٣": "",
        None: None,
    }
    assert evaluate(spark, names.clean_name("name"), zip(cases), "name string") == list(
        cases.values()
    )


def test_normalize_name_ignores_accents_case_and_spacing(spark):
    spellings = [
        "Café Saint-Michel",
        "CAFE\N{COMBINING ACUTE ACCENT} de  saint\N{NO-BREAK SPACE}michel sarl",
    ]
    assert (
        evaluate(spark, names.normalize_name("name"), zip(spellings), "name string")
        == ["CAFE SAINT MICHEL"] * 2
    )


def test_geohash_matches_published_values_and_includes_upper_bounds(spark):
    cases = {
        (57.64911, 10.40744): "u4pruyd",
        (42.6, -5.6): "ezs42e4",
        (90.0, 180.0): "z" * 7,
        (-90.0, -180.0): "0" * 7,
    }
    assert evaluate(
        spark, geo.geohash(7), cases, "latitude double, longitude double"
    ) == list(cases.values())


def test_position_status_reports_first_failed_check(spark):
    cases = {
        (90.0, -180.0): "USABLE",
        (None, 0.0): "MISSING",
        (999.0, -0.0): "ZERO",
        (math.nan, 1.0): "OUT_OF_RANGE",
        (1.0, -math.inf): "OUT_OF_RANGE",
    }
    actual = evaluate(
        spark, geo.position_status(), cases, "latitude double, longitude double"
    )
    assert actual == list(cases.values())


def test_haversine_handles_antimeridian_and_propagates_nulls(spark):
    pairs = [
        (48.8566, 2.3522, 48.8576, 2.3522),
        (10.0, 179.999, 10.0, -179.999),
        (1.0, None, 1.0, 1.0),
    ]
    meters = evaluate(
        spark,
        geo.haversine_meters(*"abcd"),
        pairs,
        "a double, b double, c double, d double",
    )
    assert meters == [
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(219.012, abs=1e-3),
        None,
    ]


def test_name_similarity_of_known_pairs(spark):
    cases = {
        ("MARTHA", "MARHTA"): 96,
        ("DWAYNE", "DUANE"): 84,
        ("DIXON", "DICKSONX"): 81,
        ("ABCVWXYZ", "CABVWXYZ"): 95,
        ("ABCDEFGH", "ABZZZZZZ"): 50,
        ("LARGE PLATE STANDARD", "HOT WIDGET PROMO"): 55,
        ("", ""): 0,
        ("A", None): None,
    }
    assert evaluate(
        spark, name_similarity("a", "b"), cases, "a string, b string"
    ) == list(cases.values())


NAME_STRATEGY = st.text("ABC 1", max_size=12) | st.text(
    "ABCDEFGH ", min_size=60, max_size=70
)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.tuples(NAME_STRATEGY, NAME_STRATEGY), min_size=1, max_size=30))
def test_jaro_winkler_matches_duckdb(pairs):
    left, right = map(list, zip(*pairs))
    sql = "SELECT floor(100 * jaro_winkler_similarity(unnest(?), unnest(?)) + 1e-9)"
    expected = [value for (value,) in duckdb.execute(sql, [left, right]).fetchall()]
    assert jaro_winkler(pa.array(left), pa.array(right)).to_pylist() == expected


def test_similarity_prefilter_prunes_pairs_without_false_negatives(spark):
    rng = Random(1)
    letters = "AAEEEIOULNRRSTBCDGMPVZ  19"

    def random_name(length):
        return "".join(rng.choices(letters, k=length))

    def add_typos(name):
        typo_rate = rng.random()
        return "".join(
            random_name(rng.randrange(3)) if rng.random() < typo_rate else letter
            for letter in name
        )

    originals = [
        random_name(rng.choice([0, 1, 2, 5, 10, 15, 20, 90])) for _ in range(5000)
    ]
    left_df, right_df = (
        prefix_side_columns(
            with_name_signature(
                create_local_dataframe(
                    spark, enumerate(spellings), "pair int, name_cleaned string"
                )
            ),
            side,
            ["pair"],
        )
        for side, spellings in (
            ("left", originals),
            ("right", map(add_typos, originals)),
        )
    )
    pairs_df = left_df.join(right_df, "pair").withColumn(
        "actual", name_similarity("left_name_cleaned", "right_name_cleaned")
    )
    for min_similarity in (71, 81, 91, 100):
        pruned_stats = (
            pairs_df.filter(~passes_similarity_prefilter(min_similarity))
            .agg(F.count("*"), F.max("actual"))
            .first()
        )
        assert pruned_stats[0] > 500 and pruned_stats[1] < min_similarity


def test_score_and_labels_at_threshold_boundaries(spark):
    similarities = [
        threshold + offset
        for threshold in (50, 60, 70, 80, 90)
        for offset in (-1, 0, 1)
    ]
    distances = [
        threshold + offset
        for threshold in (50, 100, 150, 200, 500)
        for offset in (-0.01, 0.0, 0.01)
    ]
    rows = [
        ("a", right_name, similarity, distance)
        for right_name, similarity, distance in product("ab", similarities, distances)
    ]
    schema = "left_name_cleaned string, right_name_cleaned string, name_similarity int, distance_meters double"
    scored_df = create_local_dataframe(spark, rows, schema).withColumn(
        "match_score", rules.match_score(DEFAULT_CONFIG)
    )
    labelled_df = scored_df.select(
        "*",
        rules.first_matching_label(rules.FAILURE_REASONS),
        rules.first_matching_label(rules.SUGGESTIONS),
    )
    for (
        left_name,
        right_name,
        similarity,
        distance,
        score,
        reason,
        suggestion,
    ) in labelled_df.collect():
        tier_scores = [
            100 * (left_name == right_name and distance < 50),
            95 * (similarity > 90 and distance < 100),
            85 * (similarity > 80 and distance < 150),
        ]
        assert score == (max(tier_scores) or similarity * 6 / 10)
        assert (reason == "GOOD_NAME_BUT_TOO_FAR") == (
            similarity >= 80 and distance >= 150
        )
        assert (reason == "CLOSE_BUT_DIFFERENT_NAME") == (
            similarity < 80 and distance < 150
        )
        assert (reason == "NAME_VERY_DIFFERENT") == (
            similarity < 60 and distance >= 150
        )
        assert (suggestion == "MANUAL_REVIEW_RECOMMENDED") == any(tier_scores)
        assert (suggestion == "CHECK_NAME_VARIATIONS") == (
            not any(tier_scores) and similarity >= 70 and distance < 200
        )
        assert (suggestion == "VERIFY_COORDINATES") == (distance > 500)
        assert (suggestion == "LIKELY_DIFFERENT_STORE") == (
            not any(tier_scores) and similarity < 50 and distance <= 500
        )


def test_match_config_derives_distance_and_similarity_bounds():
    assert (DEFAULT_CONFIG.reach_meters(80), DEFAULT_CONFIG.least_similarity()) == (
        150,
        81,
    )
    assert (
        DEFAULT_CONFIG.reach_meters(90),
        MatchConfig(threshold=90).least_similarity(),
    ) == (100, 91)
    assert (
        DEFAULT_CONFIG.reach_meters(30),
        MatchConfig(threshold=30).least_similarity(),
    ) == (math.inf, 50)
    stricter_bounds = [
        (config.threshold, config.least_similarity())
        for config in DEFAULT_CONFIG.stricter_rules()
    ]
    assert stricter_bounds == [(95, None), (85, 91)]
    with pytest.raises(ValueError, match="across cells"):
        MatchConfig(threshold=30, across_cells=True)


def test_match_config_parses_settings_dict():
    raw_settings = {"stop_words": ["GMBH"], "tiers": [{"score": 90, "max_meters": 30}]}
    assert MatchConfig.from_settings(raw_settings) == MatchConfig(
        stop_words=("GMBH",), tiers=(ScoreTier(90, 30),)
    )
    assert MatchConfig.from_settings({}) == DEFAULT_CONFIG
