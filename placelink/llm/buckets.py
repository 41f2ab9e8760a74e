"""Near-duplicate clustering from hash buckets, without materializing each bucket's candidate pairs.

Each bucket is self-joined within a task. Oversized buckets are split into parts by hash, and each pair
of parts is compared in a separate tile, which distributes the work without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.graph import connected_components
from placelink.operators.joins import lookup_join
from placelink.runtime import materialize

# Maximum number of pairs that a task compares at once.
BLOCK_PAIRS = 1 << 18

# Takes the left and right row indices of k tiles, shaped (k, n) and (k, m), and returns a (k, n, m) match mask.
BlockMatcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


def deal_into_tiles(entries: DataFrame, part_rows: int) -> DataFrame:
    """Repartition and sort (``node``, ``bucket``) rows so that each pair in a bucket is compared in exactly one tile.

    Two rows that are both ``is_passive`` are never compared. ``active_rows`` and ``passive_rows`` are
    per-bucket row counts; estimates are sufficient, as they only affect load balancing.
    The output ``side`` is -1 or 1 in a tile that compares two parts, and 0 in one that compares a part with itself.
    """
    part_expr = "if(is_passive, active_parts + pmod(xxhash64(node), passive_parts), pmod(xxhash64(node), active_parts))"
    paired_parts_expr = (
        "sequence(0, active_parts + if(is_passive, 0, passive_parts) - 1)"
    )
    replicated = entries.selectExpr(
        "* EXCEPT (active_rows, passive_rows)",
        f"greatest(ceil(active_rows / {part_rows}), 1) AS active_parts",
        f"ceil(passive_rows / {part_rows}) AS passive_parts",
    ).selectExpr("*", f"{part_expr} AS own", f"explode({paired_parts_expr}) AS other")
    tiled = replicated.selectExpr(
        "* EXCEPT (is_passive, active_parts, passive_parts, own, other)",
        "greatest(own, other) * active_parts + least(own, other) AS tile",
        "tinyint(sign(own - other)) AS side",
    )
    return tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(rows)[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from pending


def iter_matching_pairs(
    tiles: pa.RecordBatch, matcher: BlockMatcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs within each tile, in bounded-size blocks. Each pair appears once."""
    for left, right in _iter_blocks(tiles):
        tile, row, column = np.nonzero(
            matcher(left, right) & (left[:, :, None] < right[:, None, :])
        )
        yield left[tile, row], right[tile, column]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    components = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup_join(components, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
    )


def _iter_blocks(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left and right row indices, batching small tiles of the same shape and chunking large ones."""
    starts, side = _tile_starts(tiles), tiles["side"].to_numpy()
    shapes = np.column_stack(
        [np.add.reduceat(mask, starts) for mask in (side <= 0, side < 0, side >= 0)]
    )
    has_pairs = (
        (shapes[:, 0] > 0) & (shapes[:, 2] > 0) & (shapes[:, 1] + shapes[:, 2] > 1)
    )
    starts, shapes = starts[has_pairs], shapes[has_pairs]
    for shape in np.unique(shapes, axis=0):
        left_rows, right_start, right_rows = shape
        same_shape_starts = starts[(shapes == shape).all(axis=1), None]
        tiles_per_block = max(1, BLOCK_PAIRS // (left_rows * right_rows))
        chunk_rows = max(1, BLOCK_PAIRS // right_rows)
        for first_tile in range(0, len(same_shape_starts), tiles_per_block):
            block_starts = same_shape_starts[first_tile : first_tile + tiles_per_block]
            for chunk_start in range(0, left_rows, chunk_rows):
                left_offsets = np.arange(
                    chunk_start, min(chunk_start + chunk_rows, left_rows)
                )
                yield block_starts + left_offsets, block_starts + right_start + np.arange(
                    right_rows
                )
