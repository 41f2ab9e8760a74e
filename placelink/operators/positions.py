"""Detect coordinates that are numerically valid but point to the wrong location."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, TH, MatchConfig
from placelink.operators.joins import lookup_join
from placelink.operators.matching import find_best_counterparts
from placelink.operators.prepare import (
    Prepared,
    with_pairing_columns,
    filter_coordinates,
)
from placelink.runtime import materialize

POSITION_COLUMNS = ("latitude", "longitude")


def find_shared_positions(
    prepared_rows: DataFrame, min_rows: int = 3, min_placeholder_rows: int = 20
) -> DataFrame:
    """Return positions shared by at least ``min_rows`` stores, such as malls.

    Positions with at least ``min_placeholder_rows`` stores are flagged as geocoder placeholders.
    """
    position_counts = prepared_rows.groupBy(*POSITION_COLUMNS, "geohash_1200m").agg(
        F.count_if(F.col("source") == GI).alias("gi_rows"),
        F.count_if(F.col("source") == TH).alias("th_rows"),
        F.count_distinct("name_cleaned").alias("distinct_names"),
    )
    row_count = F.col("gi_rows") + F.col("th_rows")
    return position_counts.filter(row_count >= min_rows).withColumn(
        "is_placeholder", row_count >= min_placeholder_rows
    )


def find_placeholder_positions(prepared: Prepared) -> DataFrame:
    """Return each ``latitude`` and ``longitude`` shared by enough stores to be a geocoder placeholder."""
    return (
        find_shared_positions(prepared.together())
        .filter("is_placeholder")
        .select(*POSITION_COLUMNS)
    )


def propose_relocations(prepared: Prepared) -> DataFrame:
    """Propose corrected coordinates for stores geocoded to a placeholder position.

    The coordinates come from the store with the same cleaned name in the other source. The name
    must appear exactly once in each source, which excludes chains.
    """
    placeholders = find_placeholder_positions(prepared).withColumn(
        "parked", F.lit(True)
    )
    stores = lookup_join(
        prepared.together().filter("name_cleaned != ''"),
        placeholders,
        POSITION_COLUMNS,
        "left",
    )
    store_struct = F.struct("source", "original_id", "name", *POSITION_COLUMNS)
    by_name = stores.groupBy("name_hash").agg(
        F.count("*").alias("stores"),
        F.max(F.when(F.col("parked"), store_struct)).alias("parked"),
        F.max(F.when(F.isnull("parked"), store_struct)).alias("placed"),
    )
    return by_name.filter("stores = 2 AND parked.source != placed.source").selectExpr(
        "parked.*",
        "placed.original_id AS counterpart_id",
        "placed.latitude AS proposed_latitude",
        "placed.longitude AS proposed_longitude",
    )


def find_swapped_coordinates(
    stores: DataFrame, prepared_gi: DataFrame, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the raw rows that match a GI store when their latitude and longitude are swapped."""
    store_columns = ["id", "name", "latitude", "longitude"]
    swapped = filter_coordinates(
        _swap_coordinates(stores.select(*store_columns).filter("latitude != longitude"))
    ).distinct()
    cross_cell_config = replace(config, across_cells=True)
    swapped = materialize(with_pairing_columns(swapped, config))
    matches = find_best_counterparts(
        swapped, prepared_gi, store_columns, "original_id", cross_cell_config
    )
    return _swap_coordinates(matches).withColumnRenamed("original_id", "gi_original_id")


def _swap_coordinates(stores: DataFrame) -> DataFrame:
    return stores.withColumns(
        {"latitude": F.col("longitude"), "longitude": F.col("latitude")}
    )
