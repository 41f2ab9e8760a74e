"""Queries for each step from the two source store lists to the store dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.config import MatchConfig
from placelink.functions.geo import position_status
from placelink.operators import matching, prepare
from placelink.operators.dimension import unify
from placelink.plans.build import build_layers, build_table
from placelink.plans.loading import Mode, LoadStep, load_stores
from placelink.plans.views import MATCHED_VIEW, register_matched_view
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.sources.warehouse import DIMENSION


def clean_store_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized name and name hash used to match each source row.

    Shows why two spellings are or are not treated as the same name. Duplicate rows are kept.
    """
    return prepare.hash_names(
        prepare.clean_names(Inputs(spark, folder).stores.select("source", "id", "name"))
    )


def geohash_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source row's position status and, for valid coordinates, its two geohashes.

    Only rows with valid coordinates are matched, using the coarser geohash as the blocking key.
    """
    geohashed_df = prepare.with_geohashes(Inputs(spark, folder).stores).withColumn(
        "position_status", position_status()
    )
    return geohashed_df.select(
        "source",
        "id",
        "latitude",
        "longitude",
        "position_status",
        "geohash_1200m",
        "geohash_150m",
    )


def prepare_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the prepared tables, with one cleaned, keyed row per source, name and cell.

    These tables are the input to all matching. Deduplication keeps the row with the highest id.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    load_stores(
        warehouse,
        inputs.stores,
        EXPORTED_AT,
        Mode.FULL_REFRESH,
        stop_after=LoadStep.PREPARE,
    )
    return warehouse.read_prepared().together()


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance and name similarity of every GI/TH store pair in the same geohash cell.

    Includes the pairs that matching prunes, to support analysis of the rule's decision boundary.
    """
    return matching.rename_sides_to_sources(
        matching.generate_candidate_pairs(Inputs(spark, folder).prepared)
    ).selectExpr(
        "gi_geohash_1200m AS geohash_1200m",
        "gi_name_hash",
        "th_name_hash",
        "gi_original_id",
        "th_original_id",
        "distance_meters",
        "name_similarity",
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring TH store for each GI store that has a match.

    Ties are broken by shortest distance. Multiple GI stores may match the same TH store.
    """
    return matching.rename_sides_to_sources(
        matching.find_best_matches(Inputs(spark, folder).prepared)
    ).select(
        "gi_generated_id",
        "th_generated_id",
        "gi_original_id",
        "th_original_id",
        "gi_name",
        "th_name",
        "distance_meters",
        "name_similarity",
        "match_score",
    )


def unify_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dimension, with one row per matched or single-source store.

    This is the library's main output. The build also writes the prepared tables and an audit log row.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    load_stores(warehouse, inputs.stores, EXPORTED_AT, Mode.FULL_REFRESH)
    return warehouse.dimension.read()


def unify_across_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension with matching across geohash cell boundaries enabled.

    The default rule never compares stores in different cells, however close they are.
    """
    return unify(Inputs(spark, folder).prepared, MatchConfig(across_cells=True))


def matched_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id, name and coordinates of the stores present in both sources.

    Downstream teams consume this list as a view over the dimension table.
    """
    register_matched_view(Inputs(spark, folder).first_load().dimension.read())
    return spark.table(MATCHED_VIEW)


def build_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate every layer, and return each table's row count and check results.

    Equivalent to a scheduled run. Failed checks are counted but do not abort the build.
    """
    inputs = Inputs(spark, folder)
    return build_layers(
        inputs.empty_warehouse(), inputs.stores, EXPORTED_AT, full_refresh=True
    )


def build_selected_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trial dimension with a match threshold of 90 from another warehouse's prepared tables.

    Lets a developer test a rule change without rebuilding or modifying the shared tables.
    """
    inputs = Inputs(spark, folder)
    return build_table(
        inputs.empty_warehouse(),
        DIMENSION,
        inputs.first_load(),
        EXPORTED_AT,
        MatchConfig(threshold=90),
    )
