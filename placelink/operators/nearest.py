"""An exact nearest-neighbour join whose cost scales with the number of stores, not their density.

Each probe is cogrouped with the candidates in the grid cubes within its search radius, in tiles of
bounded size, and each task keeps only the nearest few per probe. Cubes that are dense on both sides
are subdivided instead: their probes first search a downsampled set of candidates (landmarks) to
determine which subcubes they need to search.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelink.functions import grid
from placelink.functions.geo import EARTH_RADIUS_METERS
from placelink.functions.grid import AXES, GRID_EXTENT_METERS, TOLERANCE_METERS
from placelink.operators.joins import TILE_ROWS, Tiles, lookup_join
from placelink.operators.pairing import prefix_side_columns, with_distance
from placelink.operators.ranking import nulls_last, top_k_per_group
from placelink.runtime import run_in_parallel, materialize

# Initial cube size, large enough that few probes lie near a boundary and need to be replicated.
_START_METERS = 2**17

# Subdivide a cube instead of tiling it when the replication factor would exceed this on both sides.
_MAX_COPIES = 4

# Subcubes and downsampling voxels per axis of a dense cube. Each voxel keeps one candidate as its
# landmark, which limits a cube's landmarks to roughly one tile's worth of rows.
_SPLITS, _LANDMARK_STEPS = 8, 128

# Number of pairs a task compares in one batch.
_BLOCK_PAIRS = 2**14

_POSITION_COLUMNS = ["latitude", "longitude"]
_LEFT_SITE, _RIGHT_SITE = (
    [f"{side}_{column}" for column in _POSITION_COLUMNS] for side in ("left", "right")
)

# Pickle the UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    on: str,
    k: int,
    max_meters: float = math.inf,
    tie_breaks: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Pair each probe (left) with a small superset of its ``k`` nearest candidates (right).

    Candidates must match the probe's ``on`` value and be strictly less than ``max_meters`` away. Among
    candidates with identical coordinates, the first ``k`` by ``tie_breaks`` are included. The caller
    ranks the pairs by ``distance_meters``. The inputs must meet the requirements of ``Tiles``.
    """
    cube_size = 2 ** math.ceil(
        math.log2(min(max(_START_METERS, 8 * max_meters), GRID_EXTENT_METERS))
    )
    shared_columns = ["cube", on, *AXES]
    left = prefix_side_columns(
        grid.explode_nearby_cubes(
            grid.with_cartesian_coords(probes), max_meters, cube_size
        ),
        "left",
        shared_columns,
    )
    right = prefix_side_columns(
        grid.with_cartesian_coords(candidates).withColumn(
            "cube", grid.cube_key(cube_size)
        ),
        "right",
        shared_columns,
    )
    sort_columns = [*_RIGHT_SITE, *(f"right_{column}" for column in tie_breaks)]
    pairs = _NearestNeighbourSearch(
        on, k, max_meters, sort_columns, tile_rows
    ).within_cubes(left, right, cube_size)
    return with_distance(pairs).where(F.col("distance_meters") < max_meters)


def find_isolated_probes(
    probes: DataFrame, candidates: DataFrame, on: str, min_meters: float
) -> DataFrame:
    """Return probes with no candidate closer than ``min_meters``, adding the uncapped distance ``nearest_meters``.

    ``nearest_meters`` is null if there is no candidate at all.
    """
    site_key = [*_POSITION_COLUMNS, on]
    jobs = [
        partial(materialize, df.select(*site_key).distinct())
        for df in (probes, candidates)
    ]
    probe_sites, candidate_sites = run_in_parallel(probes.sparkSession, jobs)

    def with_nearest_distance(sites: DataFrame, max_meters: float) -> DataFrame:
        pairs = find_nearest_pairs(sites, candidate_sites, on, 1, max_meters)
        nearest = (
            pairs.groupBy(*_LEFT_SITE, on)
            .agg(F.min("distance_meters"))
            .toDF(*site_key, "nearest_meters")
        )
        return sites.join(nearest, site_key, "left")

    isolated_sites = materialize(
        with_nearest_distance(probe_sites, min_meters)
        .where("nearest_meters IS NULL")
        .select(*site_key)
    )
    return lookup_join(
        probes, with_nearest_distance(isolated_sites, math.inf), site_key
    )


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    on: str
    k: int
    max_meters: float
    pile_order: list[str]
    tile_rows: int

    def within_cubes(
        self, probes: DataFrame, candidates: DataFrame, cube_size: float
    ) -> DataFrame:
        """Find the nearest pairs within each ``cube`` of edge length ``cube_size``."""
        tiles = self._tiles(probes, candidates)
        if cube_size < 1 or not tiles.is_crowded(_MAX_COPIES):
            return self._compare(tiles, probes, candidates)
        dense_probes, probes = tiles.split_crowded(probes, _MAX_COPIES)
        dense_candidates, candidates = tiles.split_crowded(candidates, _MAX_COPIES)
        # Subdividing cannot separate candidates with identical coordinates, and only the first k can be selected.
        dense_candidates = materialize(
            top_k_per_group(
                dense_candidates,
                [*_RIGHT_SITE, self.on],
                nulls_last(*self.pile_order),
                self.k,
            )
        )
        routed_probes = materialize(
            self._route(dense_probes, dense_candidates, cube_size)
        )
        subcube_size = cube_size / _SPLITS
        subcube_pairs = self.within_cubes(
            routed_probes,
            dense_candidates.withColumn("cube", grid.cube_key(subcube_size)),
            subcube_size,
        )
        return self.within_cubes(probes, candidates, cube_size).unionByName(
            subcube_pairs
        )

    def _compare(
        self, tiles: Tiles, probes: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        pair_fields = [
            field
            for field in (*probes.schema, *candidates.schema)
            if field.name.startswith(("left_", "right_"))
        ]
        schema = StructType([probes.schema[self.on], *pair_fields])
        pair_nearest = partial(
            _pair_nearest_in_tile,
            to_arrow_schema(schema),
            self.k,
            self.max_meters,
            self.pile_order,
        )
        # Cartesian coordinates do not compress and are cheaper to recompute than to shuffle.
        return (
            tiles.mapped(lambda df: df.drop(*AXES))
            .cogroup()
            .applyInArrow(pair_nearest, schema)
        )

    def _route(
        self, probes: DataFrame, candidates: DataFrame, cube_size: float
    ) -> DataFrame:
        """Replicate each probe to the subcubes that may contain one of its nearest candidates."""
        voxel_size = cube_size / _LANDMARK_STEPS
        landmarks = materialize(
            candidates.groupBy("cube", self.on, grid.cube_key(voxel_size))
            .agg(F.min(F.struct(*AXES)).alias("landmark"))
            .select("cube", self.on, "landmark.*")
            .withColumn("smaller_cube", grid.cube_key(cube_size / _SPLITS))
        )
        # A candidate is at most one voxel diagonal away from its landmark.
        route_probes = partial(
            _route_probes_to_subcubes,
            to_arrow_schema(probes.schema),
            self.k,
            self.max_meters,
            voxel_size * math.sqrt(3),
        )
        return (
            self._tiles(probes, landmarks)
            .cogroup(split_right=False)
            .applyInArrow(route_probes, probes.schema)
        )

    def _tiles(self, probes: DataFrame, candidates: DataFrame) -> Tiles:
        return Tiles(
            probes, candidates, ["cube", self.on], self.tile_rows, self.tile_rows**2
        )


def _pair_nearest_in_tile(
    schema: pa.Schema,
    k: int,
    max_meters: float,
    pile_order: list[str],
    probes: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    """Pair each probe in a tile with its nearest candidates."""
    if not len(probes) or not len(candidates):
        return schema.empty_table()
    candidates = candidates.sort_by([(column, "ascending") for column in pile_order])
    sites = _to_matrix(candidates, _RIGHT_SITE)
    eligible_indices = np.flatnonzero(
        (np.arange(len(sites)) < k) | (sites != np.roll(sites, k, axis=0)).any(axis=1)
    )
    probe_indices, candidate_indices = _find_nearest_indices(
        _to_cartesian(_to_matrix(probes, _LEFT_SITE)),
        _to_cartesian(sites[eligible_indices]),
        k,
        max_meters,
        TOLERANCE_METERS,
    )
    tables = (
        probes.take(probe_indices),
        candidates.take(eligible_indices[candidate_indices]),
    )
    return pa.table(
        {name: table[name] for table in tables for name in table.column_names},
        schema=schema,
    )


def _route_probes_to_subcubes(
    schema: pa.Schema,
    k: int,
    max_meters: float,
    margin: float,
    probes: pa.Table,
    landmarks: pa.Table,
) -> pa.Table:
    """Replicate each probe in a tile to the subcubes of its nearest landmarks, setting ``cube`` to the subcube."""
    if not len(probes) or not len(landmarks):
        return schema.empty_table()
    probe_indices, landmark_indices = _find_nearest_indices(
        _to_matrix(probes, AXES),
        _to_matrix(landmarks, AXES),
        k,
        max_meters,
        margin + TOLERANCE_METERS,
    )
    subcubes, landmark_to_subcube = np.unique(
        landmarks["smaller_cube"].to_numpy(), return_inverse=True
    )
    probe_indices, subcube_indices = np.divmod(
        np.unique(
            probe_indices * len(subcubes) + landmark_to_subcube[landmark_indices]
        ),
        len(subcubes),
    )
    routed_probes = probes.take(probe_indices)
    return pa.table(
        {
            name: subcubes[subcube_indices] if name == "cube" else routed_probes[name]
            for name in schema.names
        },
        schema=schema,
    )


def _find_nearest_indices(
    probes: np.ndarray, candidates: np.ndarray, k: int, max_meters: float, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe, candidate) index arrays for candidates at most ``margin`` beyond each probe's k-th nearest.

    Probes are bisected repeatedly. Each half keeps only the candidates that could qualify for some point
    in its bounding box, until few enough pairs remain for a brute-force comparison.
    """

    def compute_neighbour_mask(
        points: np.ndarray, indices: np.ndarray, tolerance: float
    ) -> np.ndarray:
        distances = np.sqrt(
            sum(
                (points[:, axis, None] - candidates[indices, axis]) ** 2
                for axis in range(len(AXES))
            )
        )
        kth_distance = (
            np.partition(distances, k - 1)[:, k - 1, None]
            if len(indices) >= k
            else np.inf
        )
        return distances <= np.minimum(kth_distance, max_meters) + tolerance

    index_pairs = []
    stack = [(np.arange(len(probes)), np.arange(len(candidates)))]
    while stack:
        probe_indices, candidate_indices = stack.pop()
        points = probes[probe_indices]
        min_corner, extent = points.min(axis=0), np.ptp(points, axis=0)
        candidate_indices = candidate_indices[
            compute_neighbour_mask(
                (min_corner + extent / 2)[None],
                candidate_indices,
                margin + np.linalg.norm(extent),
            )[0]
        ]
        if (
            len(probe_indices) == 1
            or len(probe_indices) * len(candidate_indices) <= _BLOCK_PAIRS
        ):
            rows, columns = np.nonzero(
                compute_neighbour_mask(points, candidate_indices, margin)
            )
            index_pairs.append((probe_indices[rows], candidate_indices[columns]))
        else:
            stack += [
                (half, candidate_indices)
                for half in np.array_split(
                    probe_indices[np.argsort(points[:, extent.argmax()])], 2
                )
            ]
    left, right = zip(*index_pairs)
    return np.concatenate(left), np.concatenate(right)


def _to_cartesian(sites: np.ndarray) -> np.ndarray:
    """Convert (latitude, longitude) rows to Cartesian coordinates, mirroring ``grid.with_cartesian_coords``."""
    latitude, longitude = np.radians(sites.astype(float)).T
    directions = (
        np.cos(latitude) * np.cos(longitude),
        np.cos(latitude) * np.sin(longitude),
        np.sin(latitude),
    )
    return EARTH_RADIUS_METERS * (1 + np.column_stack(directions))


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns])
