"""Select the best match for each store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.operators.pairing import (
    PAIRING_COLUMNS,
    block_join,
    find_best_match_candidates,
    score_pairs,
)
from placelink.operators.prepare import Prepared
from placelink.operators.ranking import first_row_per_group, nulls_last


def generate_candidate_pairs(
    prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every GI/TH store pair in the same cell with its distance and score, regardless of similarity.

    Intended for analysing the match rule. Matching uses ``find_best_match_candidates``, which returns far fewer rows.
    """
    gi, th = (stores.select("original_id", *PAIRING_COLUMNS) for stores in prepared)
    return score_pairs(block_join(gi, th), config)


def pair_order(*tie_breaks: str) -> list[Column]:
    """Return the best-first sort order for pairs: score descending, then distance and ``tie_breaks`` ascending."""
    return [
        F.desc_nulls_last("match_score"),
        *nulls_last("distance_meters", *tie_breaks),
    ]


def match_order() -> list[Column]:
    """Return the ``pair_order`` for prepared stores, with tie-breakers that make it deterministic."""
    return pair_order(
        "right_generated_id",
        "right_name_hash",
        "left_name_hash",
        "right_geohash_1200m",
        "left_geohash_1200m",
    )


def select_best_match(pairs: DataFrame) -> DataFrame:
    """Select the best pair for each left key. Multiple left stores may match the same right store."""
    return first_row_per_group(pairs, ["left_generated_id"], match_order())


def find_best_matches(
    prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the best accepted pair for each GI store that has one, with GI on the left."""
    return select_best_match(
        find_best_match_candidates(prepared.gi, prepared.th, config)
    )


def find_best_counterparts(
    stores: DataFrame,
    known_stores: DataFrame,
    key_columns: Sequence[str],
    known_id: str,
    config: MatchConfig,
    on: Sequence[str] = (),
) -> DataFrame:
    """Find the best match for each store in ``known_stores``.

    Returns the ``key_columns`` of each store with an accepted pair, and the ``known_id``, ``match_score``
    and ``distance_meters`` of its best pair. Ties are broken by the smallest ``known_id``.
    """
    left = stores.select(*dict.fromkeys([*key_columns, *on, *PAIRING_COLUMNS]))
    right = known_stores.select(known_id, *on, *PAIRING_COLUMNS)
    pairs = find_best_match_candidates(
        left, right, config, on, tie_breaks=[known_id]
    ).selectExpr(
        *(
            column if column in on else f"left_{column} AS {column}"
            for column in key_columns
        ),
        f"right_{known_id} AS {known_id}",
        "match_score",
        "distance_meters",
    )
    return first_row_per_group(pairs, key_columns, pair_order(known_id))


def rename_sides_to_sources(pairs: DataFrame) -> DataFrame:
    """Rename the ``left_`` and ``right_`` column prefixes of GI-to-TH pairs to ``gi_`` and ``th_``."""
    source_by_side = {"left": "gi", "right": "th"}
    name_parts = (column.partition("_") for column in pairs.columns)
    return pairs.toDF(
        *(
            source_by_side.get(prefix, prefix) + separator + suffix
            for prefix, separator, suffix in name_parts
        )
    )
