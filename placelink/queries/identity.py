"""Entity resolution queries that link listings, ids and additional sources to the same store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.operators import resolution
from placelink.operators.matching import find_best_matches
from placelink.operators.prepare import prepare_source, tag_source
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.runtime import materialize
from placelink.sources.landed import filter_parsed_rows, standardize_landed


def shared_th_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find TH stores matched to more than one GI store.

    Either GI contains duplicates of the store, or all but one of the matches are false positives.
    """
    return resolution.find_shared_th_matches(
        find_best_matches(Inputs(spark, folder).prepared)
    )


def one_to_one_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match stores one-to-one, falling back to a store's next best candidate on conflict.

    Use this when each store in either source must have at most one match.
    """
    return resolution.match_one_to_one(Inputs(spark, folder).prepared)


def linked_store_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores transitively within and across both sources, with one canonical name per cluster.

    Also groups near-duplicates within a source, which remain separate rows in the dimension.
    """
    return resolution.cluster_linked_stores(Inputs(spark, folder).prepared)


def store_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map every source id, including those dropped by deduplication, to its store ids.

    Allows data keyed by source ids to be joined to the dimension.
    """
    inputs = Inputs(spark, folder)
    return resolution.build_store_id_crosswalk(
        inputs.stores, materialize(inputs.dimension())
    )


def link_new_source(spark: SparkSession, folder: str) -> DataFrame:
    """Link each store in the landed third source to the dimension, or mark it as new.

    Shows what a new source would add before it is onboarded.
    """
    inputs = Inputs(spark, folder)
    parsed = filter_parsed_rows(
        materialize(standardize_landed(inputs.table("landed_stores")))
    )
    prepared = materialize(prepare_source(tag_source(parsed, "LANDED"), EXPORTED_AT))
    return resolution.link_new_source(prepared, materialize(inputs.dimension()))
