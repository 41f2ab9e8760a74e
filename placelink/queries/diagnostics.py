"""Diagnostic queries for unmatched stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.config import GI, TH
from placelink.operators import diagnostics, positions, tuning
from placelink.operators.name_search import find_similar_names
from placelink.operators.prepare import filter_source, prepare_source
from placelink.plans.views import DIAGNOSTICS_VIEW, register_diagnostics_view
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.runtime import materialize


def nearest_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each unmatched store's three nearest candidates in the other source within five kilometres.

    A true match, if one exists, is probably among them. Each candidate includes its potential match score.
    """
    inputs = Inputs(spark, folder)
    return diagnostics.rank_candidates(inputs.unmatched(), inputs.prepared).selectExpr(
        "left_store_id AS store_id",
        "candidate_rank",
        "left_record_status AS source",
        "right_original_id AS candidate_id",
        "right_name AS candidate_name",
        "distance_meters",
        "name_similarity",
        "match_score AS potential_match_score",
    )


def unmatched_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failure reason and recommended action for each unmatched store's nearest candidates.

    Exposed to data stewards as a view over the warehouse tables, with the most promising candidates first.
    """
    warehouse = Inputs(spark, folder).first_load()
    register_diagnostics_view(warehouse.dimension.read(), warehouse.read_prepared())
    return spark.table(DIAGNOSTICS_VIEW)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all diagnosed candidates, numbered by review priority.

    The numbers are consecutive, so a team can split the work by range.
    """
    return diagnostics.build_review_queue(Inputs(spark, folder).diagnostics())


def failure_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count unmatched stores by the failure reason of their nearest candidate.

    Shows which fix would have the most impact.
    """
    return diagnostics.compute_failure_distribution(Inputs(spark, folder).diagnostics())


def isolated_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched stores with no candidate within five kilometres, and the distance to the nearest one.

    These stores are absent from the diagnostics. They indicate bad coordinates or a coverage gap in one source.
    """
    inputs = Inputs(spark, folder)
    return diagnostics.find_isolated_stores(inputs.unmatched(), inputs.prepared)


def disturbing_name_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each word prevents nearby stores from matching.

    A word that is often the only difference between two names is a stop word candidate.
    """
    return tuning.count_mismatched_name_words(Inputs(spark, folder).diagnostics())


def coordinate_pileups(spark: SparkSession, folder: str) -> DataFrame:
    """Find coordinates shared by at least three stores, and classify them as malls or geocoder placeholders.

    At placeholder coordinates, proximity is not evidence of a match.
    """
    return positions.find_shared_positions(
        prepare_source(Inputs(spark, folder).stores, EXPORTED_AT)
    )


def relocate_placeholder_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Propose coordinates from the other source for uniquely named stores at a geocoder placeholder.

    These stores cannot match at their current coordinates. The corrections are meant to be sent back to the source.
    """
    return positions.propose_relocations(Inputs(spark, folder).prepared)


def swapped_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Find TH rows that would match a GI store if their latitude and longitude were swapped.

    Detects a common data entry error and shows the store that each row should have matched.
    """
    inputs = Inputs(spark, folder)
    prepared_gi = materialize(
        prepare_source(filter_source(inputs.stores, GI), EXPORTED_AT)
    )
    return positions.find_swapped_coordinates(
        filter_source(inputs.stores, TH), prepared_gi
    )


def approx_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find name-only matches for stores excluded from matching because of their coordinates.

    The search is approximate and may miss a few of the best candidates, but the reported similarities are exact.
    """
    return find_similar_names(Inputs(spark, folder).stores)
