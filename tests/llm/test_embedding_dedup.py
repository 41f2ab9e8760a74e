"""Tests that lattice hashing finds exactly the same pairs as a brute-force comparison."""

import math
from unittest.mock import Mock

import numpy as np
import pytest

from placelink.llm import embedding_dedup, queries
from placelink.llm.embedding_dedup import find_embedding_groups
from placelink.llm.lattice import ROOTS, LatticeHash, nearest_e8_points
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import connected_components
from tests.support import collect_sorted_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    components = connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(components)
    ]


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    nearest = nearest_e8_points(points)
    assert (
        len(ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (nearest % 1 == nearest[:, :1] % 1).all()
    )
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_lattice_hash_has_high_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, dimensions)))
    left_cells, right_cells = (
        LatticeHash().cells(side, 0.95)
        for side in (vectors, random_vectors_at_cosine(rng, vectors, 0.95))
    )
    assert (left_cells[..., None] == right_cells[..., None, :]).any(
        axis=(1, 2, 3)
    ).mean() >= 0.995


@pytest.mark.parametrize("part_rows", [1024, 32], ids=["whole cells", "split cells"])
def test_dense_cluster_duplicates_and_chains_match_brute_force(spark, part_rows):
    rng = np.random.default_rng(2)
    seeds = normalize_vectors(rng.normal(size=(60, 64)))
    neighbours = random_vectors_at_cosine(rng, seeds, 0.97)
    cluster = random_vectors_at_cosine(
        rng, normalize_vectors(np.ones((150, 64))), 0.985
    )
    parts = [
        seeds,
        neighbours,
        random_vectors_at_cosine(rng, neighbours, 0.97),
        random_vectors_at_cosine(rng, seeds, 0.9499),
        cluster,
        cluster[:20],
        2 * neighbours[:9],
    ]
    vectors = rng.permutation(np.concatenate(parts))
    df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert collect_sorted_rows(
        find_embedding_groups(df, part_rows=part_rows)
    ) == brute_force_dedup(vectors)


def test_dense_cluster_avoids_redundant_comparisons_across_cells(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup,
        "deal_into_tiles",
        tiling_spy := Mock(wraps=embedding_dedup.deal_into_tiles),
    )
    cluster = random_vectors_at_cosine(
        np.random.default_rng(3), normalize_vectors(np.ones((300, 64))), 0.995
    )
    df = create_local_dataframe(
        spark, enumerate(cluster.tolist()), "vec_id long, embedding array<double>"
    )
    assert (
        collect_sorted_rows(find_embedding_groups(df), "n_links", "component_id")
        == [(299, 0)] * 300
    )
    assert tiling_spy.call_args.args[0].filter("NOT is_passive").count() < 2 * len(
        cluster
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir / "sf0.001", "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, data_dir / "sf0.001")
    ) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        *[(22, [1.0, 1.0, 0.0])] * 2,
    ]
    df = create_local_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    df = df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS n_links")
    assert collect_sorted_rows(find_embedding_groups(df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
        (None, 2, 20, False),
    ]
    assert find_embedding_groups(df.limit(0)).isEmpty()
