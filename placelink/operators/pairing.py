"""Generate pairs of nearby stores and compute their distances and match scores.

Each pair contains the columns of both stores, prefixed with ``left_`` and ``right_``.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from placelink.config import DEFAULT_CONFIG, STOP_WORDS, MatchConfig
from placelink.functions import grid
from placelink.functions.geo import METERS_PER_DEGREE, haversine_meters
from placelink.functions.outline import (
    passes_similarity_prefilter,
    with_name_signature,
    drop_name_signatures,
)
from placelink.functions.packing import (
    restore_derived_columns,
    slimmed,
    unpack_hashes,
    with_cleaned_names,
)
from placelink.functions.rules import match_score
from placelink.functions.similarity import name_similarity
from placelink.operators.crowds import DenseMatchSearch
from placelink.operators.joins import Tiles, lookup_join
from placelink.runtime import materialize

# Columns required to pair stores and compute their distance and score.
PAIRING_COLUMNS = (
    "name_cleaned",
    "name_hash",
    "geohash_1200m",
    "latitude",
    "longitude",
)

# Columns that break ties between prepared stores that match equally well.
TIE_BREAKS = ("generated_id", "name_hash", "geohash_1200m")

# With cubes four search radii wide, a store is replicated to 3.4 cubes on average. Wider cubes replicate
# fewer rows but compare more pairs, a trade-off that pays off up to about the width of a cell.
_CUBE_RADII, _MIN_CUBE_METERS = 4, 1200


def prefix_side_columns(
    stores: DataFrame, side: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prefix every column name with ``side``, except those in ``exclude``."""
    return stores.toDF(
        *(
            column if column in exclude else f"{side}_{column}"
            for column in stores.columns
        )
    )


def materialize_compact(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Materialize stores or pairs, writing only the values that cannot be derived on read."""
    return restore_derived_columns(
        materialize(slimmed(rows, config.stop_words)), config.stop_words
    ).select(*rows.columns)


def block_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs in the same geohash cell, with their distance."""
    return with_distance(_block_by_cell(left, right).join().drop("_block"))


def outer_cell_join(
    left: DataFrame, right: DataFrame, config: MatchConfig, touching: Column | None
) -> DataFrame:
    """Full outer join stores by ``cell``, returning candidate pairs with their distance, plus unmatched stores.

    Each cell is processed by one task, so no cell may be skewed. Each store gets a ``row`` id that is valid within
    that task, and an ``is_touched`` flag for whether it satisfies ``touching``. At least one store per pair does.
    """
    marker_columns = {
        "row": F.monotonically_increasing_id(),
        "is_touched": F.lit(True) if touching is None else touching,
    }
    partitioned = (
        slimmed(stores, config.stop_words).repartition("geohash_1200m")
        for stores in (left, right)
    )
    left, right = (
        prefix_side_columns(
            with_name_signature(
                with_cleaned_names(stores, config.stop_words)
            ).withColumns(marker_columns),
            side,
        )
        for side, stores in zip(("left", "right"), partitioned)
    )
    max_meters = config.reach_meters(config.threshold)
    min_similarity = config.least_similarity()
    is_touched = F.expr("left_is_touched OR right_is_touched")
    join_condition = (
        F.expr("left_geohash_1200m = right_geohash_1200m")
        & is_touched
        & _is_within_latitude_range(max_meters)
        & passes_similarity_prefilter(min_similarity or 0)
        & (
            haversine_meters(
                "left_latitude", "left_longitude", "right_latitude", "right_longitude"
            )
            < max_meters
        )
    )
    pairs = with_distance(
        unpack_hashes(
            drop_name_signatures(
                left.join(right, join_condition, "full").where(is_touched)
            )
        )
    )
    return pairs.selectExpr(
        "*", "coalesce(left_geohash_1200m, right_geohash_1200m, '') AS cell"
    )


def radius_join(left: DataFrame, right: DataFrame, max_meters: float) -> DataFrame:
    """Return all pairs less than ``max_meters`` apart, anywhere on the globe, with their distance."""
    return _join_within_distance(_block_by_cube(left, right, max_meters), max_meters)


def find_similar_pairs(
    left: DataFrame, right: DataFrame, max_meters: float, min_similarity: int
) -> DataFrame:
    """Return the ``radius_join`` pairs whose ``name_similarity`` is strictly above ``min_similarity``."""
    blocks = _block_by_cube(
        with_name_signature(left), with_name_signature(right), max_meters
    )
    nearby_pairs = drop_name_signatures(
        _join_within_distance(
            blocks, max_meters, passes_similarity_prefilter(min_similarity + 1)
        )
    )
    return with_name_similarity(nearby_pairs).where(
        F.col("name_similarity") > min_similarity
    )


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add the haversine distance of each pair as ``distance_meters``."""
    distance = haversine_meters(
        "left_latitude", "left_longitude", "right_latitude", "right_longitude"
    )
    return pairs.withColumn("distance_meters", distance)


def with_name_similarity(pairs: DataFrame) -> DataFrame:
    """Add ``name_similarity``. This runs outside the JVM, so filter the pairs first."""
    return pairs.withColumn(
        "name_similarity", name_similarity("left_name_cleaned", "right_name_cleaned")
    )


def score_pairs(pairs: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``name_similarity`` and ``match_score`` to pairs that already have ``distance_meters``."""
    return with_name_similarity(pairs).withColumn("match_score", match_score(config))


def filter_threshold(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that score strictly above the threshold."""
    return pairs.where(F.col("match_score") > threshold)


def find_accepted_pairs(
    left: DataFrame,
    right: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    on: Sequence[str] = (),
    touching: Column | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return the pairs accepted by the match rule. Distant or clearly dissimilar pairs are dropped in the join.

    Args:
        left, right: Materialized DataFrames with at least the ``PAIRING_COLUMNS``.
        config: The match rule, including whether both stores must be in the same cell.
        on: Additional join keys that must be equal for both stores.
        touching: A predicate that at least one of the two stores must satisfy. It becomes part
            of the join key, so two stores that both fail it are never compared.
        where: A predicate on the pair, applied before names are compared.
    """
    return _score_and_filter_blocks(
        _block_by_rule(left, right, config, on, touching), config, where
    )


def find_best_match_candidates(
    left: DataFrame,
    right: DataFrame,
    config: MatchConfig = DEFAULT_CONFIG,
    on: Sequence[str] = (),
    touching: Column | None = None,
    tie_breaks: Sequence[str] = TIE_BREAKS,
) -> DataFrame:
    """Return a subset of ``find_accepted_pairs`` that includes the best pair for each left store.

    The best pair is determined by score, distance and the right store's ``tie_breaks``. In blocks that
    are dense on both sides, stores with an exact name match are resolved by an equi-join. The rest
    are compared tile by tile, emitting only a few pairs per store and tile.
    """
    results = []
    blocks = _block_by_rule(left, right, config, on, touching)
    for stricter_config in config.stricter_rules():
        if stricter_config.least_similarity() is None and blocks.is_crowded():
            results.append(
                materialize(
                    find_accepted_pairs(left, right, stricter_config, on, touching)
                )
            )
            matched_left = (
                results[-1]
                .select(*prefix_side_columns(left, "left", on).columns)
                .toDF(*left.columns)
                .distinct()
            )
            left = materialize(
                lookup_join(left, matched_left, left.columns, "left_anti")
            )
            blocks = _block_by_rule(left, right, config, on, touching)
    if blocks.is_crowded():
        dense_blocks, blocks = blocks.crowded_and_other()
        results.append(_match_dense_blocks(dense_blocks, config, tie_breaks))
    return reduce(
        DataFrame.unionByName, results, _score_and_filter_blocks(blocks, config)
    )


def _match_dense_blocks(
    dense_blocks: Tiles, config: MatchConfig, tie_breaks: Sequence[str]
) -> DataFrame:
    schema = drop_name_signatures(
        dense_blocks.join().drop("_block", "_name", "_touching")
    ).schema
    tiers = list(map(astuple, config.tiers))
    right_tie_breaks = [f"right_{column}" for column in tie_breaks]
    search = DenseMatchSearch(
        tiers,
        config.fallback_percent,
        config.threshold,
        right_tie_breaks,
        to_arrow_schema(schema),
    )
    pairs = dense_blocks.cogroup().applyInArrow(
        lambda left, right: search.contenders(left, right), schema
    )
    return filter_threshold(score_pairs(with_distance(pairs), config), config.threshold)


def _block_by_cell(left: DataFrame, right: DataFrame, on: Sequence[str] = ()) -> Tiles:
    return _build_block_tiles(
        *(
            stores.selectExpr("*", "geohash_1200m AS _block")
            for stores in (left, right)
        ),
        on,
    )


def _block_by_cube(
    left: DataFrame, right: DataFrame, max_meters: float, on: Sequence[str] = ()
) -> Tiles:
    cube_size = max(_CUBE_RADII * max_meters, _MIN_CUBE_METERS)
    left = grid.explode_nearby_cubes(
        grid.with_cartesian_coords(left), max_meters, cube_size
    ).selectExpr(*left.columns, "cube AS _block")
    right = grid.with_cartesian_coords(right).select(
        *right.columns, grid.cube_key(cube_size).alias("_block")
    )
    return _build_block_tiles(left, right, on)


def _build_block_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Tiles:
    join_keys = ["_block", *on]
    return Tiles(
        prefix_side_columns(left, "left", join_keys),
        prefix_side_columns(right, "right", join_keys),
        join_keys,
    )


def _block_by_rule(
    left: DataFrame,
    right: DataFrame,
    config: MatchConfig,
    on: Sequence[str],
    touching: Column | None,
) -> Tiles:
    """Block both sides on every key that must be equal for a pair to be accepted."""
    if config.least_similarity() is None:
        left, right = (
            stores.withColumn("_name", F.col("name_cleaned"))
            for stores in (left, right)
        )
        on = [*on, "_name"]
    else:
        left, right = with_name_signature(left), with_name_signature(right)
    if touching is not None:
        # Left rows that satisfy the predicate join all right rows; the rest only join right rows that satisfy it.
        left = left.withColumn("_touching", F.coalesce(touching, F.lit(False)))
        matching_left_flags = F.when(touching, F.lit([True, False])).otherwise(
            F.lit([True])
        )
        right = right.withColumn("_touching", F.explode(matching_left_flags))
        on = [*on, "_touching"]
    if config.across_cells:
        return _block_by_cube(left, right, config.reach_meters(config.threshold), on)
    return _block_by_cell(left, right, on)


def _score_and_filter_blocks(
    blocks: Tiles, config: MatchConfig, where: Column | None = None
) -> DataFrame:
    prefilters = [] if where is None else [where]
    if (min_similarity := config.least_similarity()) is not None:
        prefilters.append(passes_similarity_prefilter(min_similarity))
    max_meters = config.reach_meters(config.threshold)
    nearby_pairs = drop_name_signatures(
        _join_within_distance(
            blocks, max_meters, *prefilters, stop_words=config.stop_words
        )
    )
    return filter_threshold(
        score_pairs(nearby_pairs.drop("_name", "_touching"), config), config.threshold
    )


def _join_within_distance(
    blocks: Tiles,
    max_meters: float,
    *prefilters: Column,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Join the blocks and filter by distance. The latitude check and ``prefilters`` run before any trigonometry."""
    compact_pairs = blocks.mapped(partial(slimmed, stop_words=stop_words)).join()
    joined = (
        restore_derived_columns(compact_pairs, stop_words)
        .select(*blocks.join().columns)
        .drop("_block")
    )
    pairs = joined.where(
        reduce(operator.and_, prefilters, _is_within_latitude_range(max_meters))
    )
    return with_distance(pairs).where(F.col("distance_meters") < max_meters)


def _is_within_latitude_range(max_meters: float) -> Column:
    max_degrees = (
        180
        if math.isinf(max_meters)
        else (max_meters + grid.TOLERANCE_METERS) / METERS_PER_DEGREE
    )
    return F.expr(f"abs(left_latitude - right_latitude) <= {max_degrees}D")
