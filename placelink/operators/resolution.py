"""Entity resolution: clustering, one-to-one matching, id crosswalks and linking additional sources."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, MATCHED, TH, MatchConfig
from placelink.functions.keys import node_key
from placelink.operators.feed import STORE_KEY
from placelink.operators.graph import greedy_assignment, with_components
from placelink.operators.joins import Tiles, lookup_join
from placelink.operators.matching import (
    find_best_counterparts,
    rename_sides_to_sources,
    pair_order,
)
from placelink.operators.pairing import PAIRING_COLUMNS, find_accepted_pairs
from placelink.operators.positions import POSITION_COLUMNS, find_placeholder_positions
from placelink.operators.prepare import (
    Prepared,
    clean_names,
    with_pairing_columns,
    filter_coordinates,
    hash_names,
)
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import materialize


def cluster_linked_stores(
    prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster stores that match directly or transitively, within and across sources and geohash cells.

    Stores at a geocoder placeholder position are not linked, as their proximity is meaningless. A
    cluster takes the name of its golden record, chosen by GI before TH, then the highest id.
    """
    nodes = prepared.together().withColumn("node_key", node_key())
    candidates = nodes.select("node_key", *PAIRING_COLUMNS)
    linkable = materialize(
        lookup_join(
            candidates,
            find_placeholder_positions(prepared),
            POSITION_COLUMNS,
            "left_anti",
        )
    )
    is_canonical_pair = F.expr("left_node_key < right_node_key")
    edges = find_accepted_pairs(
        linkable, linkable, replace(config, across_cells=True), where=is_canonical_pair
    )

    members = nodes.select("node_key", "source", "original_id", "name")
    members = materialize(
        with_components(
            members, "node_key", edges.select("left_node_key", "right_node_key")
        )
    )
    priority = [F.col("source") != GI, F.desc_nulls_last("original_id"), "node_key"]
    golden_names = first_row_per_group(members, ["component"], priority).selectExpr(
        "component", "name AS golden_name"
    )
    sizes = members.groupBy("component").agg(
        F.min("node_key").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(
        members.drop("name"), sizes.join(golden_names, "component"), ["component"]
    ).drop("component")


def match_one_to_one(
    prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match each store at most once, across geohash cells, by greedily assigning the best remaining pair."""
    gi, th = (
        stores.select(node_key().alias("node_key"), "original_id", *PAIRING_COLUMNS)
        for stores in prepared
    )
    keys = ("gi_node_key", "th_node_key")
    columns = [
        *keys,
        "gi_original_id",
        "th_original_id",
        "match_score",
        "distance_meters",
    ]
    pairs = rename_sides_to_sources(
        find_accepted_pairs(gi, th, replace(config, across_cells=True))
    ).select(*columns)
    return greedy_assignment(pairs, *keys, pair_order(*keys)).select(*columns)


def find_shared_th_matches(best_matches: DataFrame) -> DataFrame:
    """Return TH stores that are the best match of multiple GI stores, a sign of duplicates or false matches."""
    matches = rename_sides_to_sources(best_matches).filter(
        F.isnotnull("th_generated_id")
    )
    return (
        matches.groupBy("th_generated_id", "th_original_id")
        .agg(
            F.count("*").alias("gi_store_count"),
            F.sort_array(F.collect_list("gi_original_id")).alias("gi_original_ids"),
            F.max("match_score").alias("best_score"),
            F.min("match_score").alias("worst_score"),
        )
        .filter("gi_store_count > 1")
    )


def build_store_id_crosswalk(
    stores: DataFrame, dimension: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map every source id to its dimension store ids, including source ids dropped by deduplication.

    An id with no matching dimension row appears once, with a null ``store_id``.
    """
    stores_with_id = stores.filter(F.isnotnull("id"))
    source_keys = with_pairing_columns(
        filter_coordinates(stores_with_id), config
    ).select("id", node_key().alias("node_key"))
    pairs = Tiles(
        materialize(source_keys.distinct()), _get_survivor_keys(dimension), ["node_key"]
    ).join()
    is_survivor = F.expr("any(id <=> survivor_id) AS is_survivor")
    mapped = materialize(pairs.groupBy("source", "id", "store_id").agg(is_survivor))
    all_ids = stores_with_id.select(*STORE_KEY).distinct()
    unmapped = all_ids.join(
        mapped.select(*STORE_KEY).distinct(), list(STORE_KEY), "left_anti"
    )
    return mapped.unionByName(
        unmapped.withColumn("is_survivor", F.lit(False)), allowMissingColumns=True
    )


def link_new_source(
    prepared_rows: DataFrame, dimension: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Link each prepared store from an additional source to its best dimension match, or mark it as new."""
    stores = prepared_rows.withColumn("node_key", node_key())
    existing_stores = hash_names(
        clean_names(dimension, "store_name", config.stop_words)
    )
    links = find_best_counterparts(
        stores, existing_stores, ["node_key"], "store_id", config
    )
    return stores.join(links, "node_key", "left").selectExpr(
        "geohash_1200m",
        "name_hash",
        "original_id",
        "name",
        "if(store_id IS NULL, 'NEW_STORE', 'LINKED') AS link_status",
        "store_id",
        "match_score",
        "distance_meters",
    )


def _get_survivor_keys(dimension: DataFrame) -> DataFrame:
    """Unpivot each dimension row into the ``node_key`` and ``survivor_id`` of its one or two prepared rows."""
    unpivot_sql = (
        f"stack(2, '{GI}', gi_name_hash, gi_original_id, '{TH}', th_name_hash, th_original_id)"
        " AS (source, name_hash, survivor_id)"
    )
    return (
        dimension.selectExpr("store_id", "record_status", "geohash_1200m", unpivot_sql)
        .filter(f"record_status IN ('{MATCHED}', concat(source, '_ONLY'))")
        .select("store_id", "source", "survivor_id", node_key().alias("node_key"))
    )
