"""Test distance joins and nearest-neighbour searches against brute-force results."""

import math
from itertools import product
from random import Random

import pytest

from placelink.operators.nearest import find_nearest_pairs, find_isolated_probes
from placelink.operators.pairing import radius_join
from placelink.operators.ranking import top_k_per_group
from placelink.runtime import create_local_dataframe
from tests.support import great_circle_meters, collect_sorted_rows, random_positions


def create_places_df(spark, positions, group="a"):
    rows = [(place_id, *position, group) for place_id, position in enumerate(positions)]
    return create_local_dataframe(
        spark, rows, "id int, latitude double, longitude double, layer string"
    )


def random_cluster(rng, latitude, count):
    return [
        (latitude + rng.uniform(0, 0.004), 2 + rng.uniform(0, 0.004))
        for _ in range(count)
    ]


def collect_nearest_pairs(pairs_df, k):
    return collect_sorted_rows(
        top_k_per_group(pairs_df, ["left_id"], ["distance_meters", "right_id"], k),
        "left_id",
        "right_id",
    )


def brute_force_nearest_pairs(probes, candidates, k, max_meters):
    pairs = []
    for probe_id, probe in enumerate(probes):
        ranked = sorted(
            (great_circle_meters(probe, candidate), candidate_id)
            for candidate_id, candidate in enumerate(candidates)
        )
        pairs += [
            (probe_id, candidate_id)
            for meters, candidate_id in ranked[:k]
            if meters < max_meters
        ]
    return sorted(pairs)


@pytest.mark.parametrize(("max_meters", "degrees"), [(150, 0.002), (5000, 0.08)])
def test_radius_join_returns_each_pair_within_radius_once(spark, max_meters, degrees):
    left, right = (random_positions(Random(seed), 30, degrees) for seed in (1, 2))
    all_pairs = product(range(len(left)), range(len(right)))
    expected = [
        (i, j)
        for i, j in all_pairs
        if great_circle_meters(left[i], right[j]) < max_meters
    ]
    assert (
        collect_sorted_rows(
            radius_join(
                create_places_df(spark, left),
                create_places_df(spark, right),
                max_meters,
            ),
            "left_id",
            "right_id",
        )
        == expected
    )


@pytest.mark.parametrize(("k", "max_meters"), [(3, 5000), (1, math.inf)])
def test_nearest_pairs_match_brute_force_worldwide(spark, k, max_meters):
    rng = Random(3)
    probes = [*random_positions(rng, 150, 0.5), *[(48.0, 2.0)] * 20, (-60.0, -60.0)]
    candidates = [*random_positions(rng, 200, 0.5), *[(48.001, 2.0)] * 50]
    pairs_df = find_nearest_pairs(
        create_places_df(spark, probes),
        create_places_df(spark, candidates),
        "layer",
        k,
        max_meters,
        ["id"],
    )
    assert collect_nearest_pairs(pairs_df, k) == brute_force_nearest_pairs(
        probes, candidates, k, max_meters
    )


@pytest.mark.parametrize(
    "gap_degrees", [0, 0.02], ids=["mingled", "two kilometres apart"]
)
def test_splitting_dense_grid_cells_preserves_nearest_neighbours(spark, gap_degrees):
    rng = Random(4)
    probes = [*random_cluster(rng, 48, 150), *random_positions(rng, 5, 0.05)]
    candidates = [
        *random_cluster(rng, 48 + gap_degrees, 150),
        *[(48.03, 2.0)] * 100,
        *random_positions(rng, 5, 0.05),
    ]
    pairs_df = find_nearest_pairs(
        create_places_df(spark, probes),
        create_places_df(spark, candidates),
        "layer",
        3,
        5000,
        ["id"],
        tile_rows=20,
    )
    assert collect_nearest_pairs(pairs_df, 3) == brute_force_nearest_pairs(
        probes, candidates, 3, 5000
    )


def test_isolated_probes_report_nearest_distance_or_null(spark):
    near = (48.0, 2.01)
    far = (-33.0, 151.0)
    candidate = (48.0, 2.0)
    probes_df = create_places_df(spark, [near, far, far]).union(
        create_places_df(spark, [near], group="b")
    )
    isolated_df = find_isolated_probes(
        probes_df, create_places_df(spark, [candidate] * 3), "layer", 5000
    )
    expected_meters = pytest.approx(great_circle_meters(far, candidate))
    assert collect_sorted_rows(isolated_df, "layer", "id", "nearest_meters") == [
        ("a", 1, expected_meters),
        ("a", 2, expected_meters),
        ("b", 0, None),
    ]
