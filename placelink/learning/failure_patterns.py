"""Clustering of unmatched stores by how they differ from their best candidate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.names import normalize_name, jaccard, trigrams, words
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import create_local_dataframe, materialize

# SQL predicates that compare a store with its candidate. ``own`` and ``other`` are their normalized
# names, with accents, case and legal forms removed.
TRAITS = {
    "name_missing": "least(trim(ifnull(unmatched_name, '')), trim(ifnull(closest_candidate_name, ''))) = ''",
    "name_erased_by_cleaning": """own = '' AND trim(unmatched_name) != ''
        OR other = '' AND trim(closest_candidate_name) != ''""",
    "same_name": "own != '' AND unmatched_name_hash = closest_candidate_name_hash",
    "accents_case_or_legal_form": "own != '' AND own = other AND unmatched_name_hash != closest_candidate_name_hash",
    "words_reordered": "own != other AND own_words = other_words",
    "name_cut_or_extended": "least(own, other) != '' AND contains(own, other) != contains(other, own)",
    "misspelt": "levenshtein(own_letters, other_letters, 2) > 0 AND least(own, other) != ''",
    "numbers_differ": "own != other AND own_letters = other_letters",
    "names_unrelated": "name_overlap < 0.2 AND least(own, other) != ''",
    "same_spot": "distance_meters < 1",
    "across_cell_border": "distance_meters < 150 AND unmatched_geohash_1200m != closest_geohash_1200m",
    "just_too_far": "distance_meters BETWEEN 150 AND 500",
    "far_apart": "distance_meters > 500",
    "coarse_position": """round(unmatched_lat, 3) = unmatched_lat AND round(unmatched_lon, 3) = unmatched_lon
        OR round(closest_candidate_lat, 3) = closest_candidate_lat
        AND round(closest_candidate_lon, 3) = closest_candidate_lon""",
}

# Unrelated names can reach this similarity by chance. If no candidate exceeds it, fall back to the nearest one.
_BASELINE_SIMILARITY = 70

_OUTPUT_COLUMNS = (
    "store_id",
    "source",
    "unmatched_name",
    "closest_candidate_name",
    "distance_meters",
    "failure_reason",
)


def cluster_failures(diagnostics: DataFrame, patterns: int = 20) -> DataFrame:
    """Return each diagnosed store with its ``traits`` and assigned failure pattern.

    Stores are grouped by their combination of ``TRAITS``, and similar combinations are clustered. Each is
    weighted by the square root of its store count so that frequent failures do not mask rare ones. ``pattern``
    lists the traits shared by most stores in the cluster; ``pattern_id`` 1 is the largest cluster.
    """
    candidate_order = [
        F.greatest("name_similarity_score", F.lit(_BASELINE_SIMILARITY)).desc(),
        "candidate_rank",
    ]
    stores = materialize(
        _with_signature(first_row_per_group(diagnostics, ["store_id"], candidate_order))
    )
    # There are at most 2 ** len(TRAITS) signatures, which bounds the size of both the collect and the broadcast.
    histogram = sorted(stores.groupBy("signature").count().collect())
    signatures, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    has_trait = signatures[:, None] >> np.arange(len(TRAITS)) & 1

    pattern_rows = []
    clusters = sorted(
        _ward_cluster(has_trait, np.sqrt(counts), patterns),
        key=lambda members: -counts[members].sum(),
    )
    for pattern_id, members in enumerate(clusters, start=1):
        size = counts[members].sum()
        pattern = _format_traits(2 * counts[members] @ has_trait[members] > size)
        pattern_rows += [
            (
                signatures[member],
                pattern_id,
                pattern,
                size,
                _format_traits(has_trait[member]),
            )
            for member in members
        ]
    schema = "signature int, pattern_id int, pattern string, pattern_stores long, traits string"
    return stores.join(
        F.broadcast(create_local_dataframe(stores.sparkSession, pattern_rows, schema)),
        "signature",
    ).select(
        "pattern_id",
        "pattern",
        "pattern_stores",
        *_OUTPUT_COLUMNS,
        "name_overlap",
        "traits",
    )


def _with_signature(pairs: DataFrame) -> DataFrame:
    """Encode each pair's ``TRAITS`` as a ``signature`` bitmask."""
    name_columns = {"own": "unmatched_name", "other": "closest_candidate_name"}
    pairs = pairs.withColumns(
        {
            side: F.coalesce(normalize_name(column), F.lit(""))
            for side, column in name_columns.items()
        }
    )
    pairs = pairs.withColumns(
        {
            **{f"{side}_words": F.sort_array(words(side)) for side in name_columns},
            **{
                f"{side}_letters": F.trim(F.regexp_replace(side, r"\d+", ""))
                for side in name_columns
            },
            "name_overlap": F.coalesce(
                jaccard(trigrams("own"), trigrams("other")),
                F.expr("double(own = other)"),
            ),
        }
    )
    bit_exprs = (
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(TRAITS.values())
    )
    return pairs.selectExpr(
        *_OUTPUT_COLUMNS, "name_overlap", f"{' + '.join(bit_exprs)} AS signature"
    )


def _ward_cluster(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[list[int]]:
    """Cluster points by minimum-variance linkage (Ward 1963) and return each cluster's point indices."""
    clusters = [[index] for index in range(len(points))]
    while len(clusters) > num_clusters:
        cluster_weights = np.array([weights[members].sum() for members in clusters])
        centroids = np.array(
            [
                np.average(points[members], axis=0, weights=weights[members])
                for members in clusters
            ]
        )
        i, j = np.triu_indices(len(clusters), 1)
        costs = ((centroids[i] - centroids[j]) ** 2).sum(axis=1) / (
            1 / cluster_weights[i] + 1 / cluster_weights[j]
        )
        best_pair = costs.argmin()
        clusters[i[best_pair]] += clusters.pop(j[best_pair])
    return clusters


def _format_traits(trait_mask: np.ndarray) -> str:
    return (
        ", ".join(name for name, is_set in zip(TRAITS, trait_mask) if is_set)
        or "no_telling_trait"
    )
