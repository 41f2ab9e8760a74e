"""Prune large tables to the rows near a small set of stores, without a shuffle.

Cell lists are counted before they are broadcast. If a list is too large, pruning is skipped and downstream
joins filter the rows instead. Bloom filters support any number of locations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import grid
from placelink.functions.geo import geohash, is_usable_position
from placelink.functions.names import clean_name
from placelink.operators.joins import BROADCAST_KEYS
from placelink.operators.sieve import BloomFilter

# Maximum number of cell ranges pushed down to a scan.
_MAX_SCAN_RANGES = 32

_CELL_LENGTH = 6
_MIN_CUBE_METERS = 1200


class StoreCells:
    """The geohash cells of a small set of stores, collected lazily on first use."""

    def __init__(self, stores: DataFrame) -> None:
        self._stores = stores

    def of_list(self, stores: DataFrame) -> DataFrame:
        """Filter a raw store list to the rows in these cells."""
        return _filter_by_keys(stores, _cell_column(stores), self._found)

    def to_prepare(self, stores: DataFrame, config: MatchConfig) -> DataFrame:
        """Return a superset of the raw rows that duplicate these stores, keeping every duplicate group complete."""
        return self.of_list(stores)

    def of_prepared(self, prepared: DataFrame) -> DataFrame:
        """Filter prepared rows to these cells. The files are sorted by cell, so the scan skips other regions."""
        if self._found is None:
            return prepared
        cells = sorted(self._found[0].to_pylist())
        range_predicate = " OR ".join(
            f"geohash_1200m BETWEEN '{low}' AND '{high}'"
            for low, high in _compute_scan_ranges(cells)
        )
        return _filter_by_keys(
            prepared.filter(range_predicate or "false"),
            _cell_column(prepared),
            self._found,
        )

    @cached_property
    def _found(self) -> pa.Table | None:
        return _collect_broadcast_keys(self._stores, _cell_column(self._stores))


class ChangedListingCells(StoreCells):
    """The cells and names of all source-tagged rows added to or removed from the store lists."""

    def to_prepare(self, stores: DataFrame, config: MatchConfig) -> DataFrame:
        """Return the duplicates of the changed rows, with few false positives, for any number of cells."""
        dedup_key = F.xxhash64(
            "source", _cell_column(stores), clean_name("name", config.stop_words)
        )
        # Wrap the key in explode() so it is evaluated once, not for every bit the Bloom filter checks.
        changed_stores, all_stores = (
            df.withColumn("_group", F.explode(F.array(dedup_key)))
            for df in (self._stores, stores)
        )
        return (
            BloomFilter.of(changed_stores, ["_group"])
            .passing(all_stores)
            .drop("_group")
        )


class NewListingCells(StoreCells):
    """The cells of a store list that contains only newly delivered rows."""

    def to_prepare(self, stores: DataFrame, config: MatchConfig) -> DataFrame:
        """Return the store list unfiltered."""
        return stores


def prune_to_match_candidates(
    tables: Sequence[DataFrame], query_stores: DataFrame, config: MatchConfig
) -> list[DataFrame]:
    """Prune each prepared table to a superset of the rows that could match one of the ``query_stores``."""
    if not config.across_cells:
        return list(map(StoreCells(query_stores).of_prepared, tables))
    max_meters = config.reach_meters(config.threshold)
    cube_size = max(2 * max_meters, _MIN_CUBE_METERS)
    cube_filter = BloomFilter.of(
        grid.explode_nearby_cubes(
            grid.with_cartesian_coords(query_stores.filter(is_usable_position())),
            max_meters,
            cube_size,
        ),
        ["cube"],
    )
    # Wrap the cube key in explode() so it is evaluated once, not for every bit the Bloom filter checks.
    keyed_tables = (
        grid.with_cartesian_coords(table).withColumn(
            "cube", F.explode(F.array(grid.cube_key(cube_size)))
        )
        for table in tables
    )
    return [
        cube_filter.passing(table).drop("cube", *grid.AXES) for table in keyed_tables
    ]


def _cell_column(stores: DataFrame) -> Column:
    return (
        F.col("geohash_1200m")
        if "geohash_1200m" in stores.columns
        else F.when(is_usable_position(), geohash(_CELL_LENGTH))
    )


def _collect_broadcast_keys(rows: DataFrame, key: Column) -> pa.Table | None:
    distinct_keys = (
        rows.select(key.alias("_place")).distinct().limit(BROADCAST_KEYS + 1).toArrow()
    )
    return distinct_keys.drop_null() if len(distinct_keys) <= BROADCAST_KEYS else None


def _filter_by_keys(
    rows: DataFrame, key: Column, allowed_keys: pa.Table | None
) -> DataFrame:
    if allowed_keys is None:
        return rows
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(allowed_keys)),
        key == F.col("_place"),
        "left_semi",
    )


def _compute_scan_ranges(cells: Sequence[str]) -> list[tuple[str, str]]:
    """Group sorted cells into (first, last) ranges by the longest prefix that stays within ``_MAX_SCAN_RANGES``."""
    prefix_length = max(
        n
        for n in range(_CELL_LENGTH + 1)
        if len({cell[:n] for cell in cells}) <= _MAX_SCAN_RANGES
    )
    regions = (
        list(region) for _, region in groupby(cells, lambda cell: cell[:prefix_length])
    )
    return [(region[0], region[-1]) for region in regions]
