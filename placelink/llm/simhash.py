"""Near-duplicate document detection with SimHash (Charikar 2002) and Golay-code blocking keys.

Every pair of fingerprints within the maximum Hamming distance is found. Null and empty texts have
fingerprint 0 and are matched like any other. Texts are never truncated, null ids sort last, and an
empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.batches import map_slices
from placelink.llm.buckets import (
    deal_into_tiles,
    iter_matching_pairs,
    with_component_ids,
    rebatch_by_tile,
)
from placelink.llm.documents import pack_columns, unpack_columns, sanitize_text
from placelink.llm.golay import GolayKeys
from placelink.operators.graph import union_components
from placelink.operators.joins import lookup_join
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's ``xxhash64``, so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42

# Buckets are split into parts of about this many fingerprints.
PART_ROWS = 2048

# Fingerprints sampled per part to estimate bucket sizes. The estimates affect only load balancing.
_SAMPLED_PER_PART = 32

# Number of shingle hashes unpacked into bits at a time.
_VOTING_BLOCK = 1 << 15


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text column's SimHash as a long. A bit is 1 if it is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with too few words is one shingle.
    """
    return map_slices(
        sanitize_text(text_column), partial(_fingerprint_slices, shingle_words), "long"
    )


def find_simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    wide_keys: bool = False,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` (smallest connected id) of every row, including duplicates.

    ``wide_keys`` does not affect results. It trades more keys for smaller buckets, which helps with billions of documents.
    """
    fingerprints_df = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("node"),
    )
    groups_df = group_fingerprints(
        materialize(fingerprints_df), GolayKeys(max_distance, wide_keys)
    )
    return groups_df.select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    wide_keys: bool = False,
) -> DataFrame:
    """Keep exactly one row with the smallest id per group, even with duplicate ids or rows. Columns are unchanged."""
    doc_id = F.col(id_column)
    text_hash = F.xxhash64(sanitize_text(text_column))
    row_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    fingerprints_df = materialize(
        docs.select(
            row_key.alias("id"), fingerprint(text_column, shingle_words).alias("node")
        )
    )
    groups_df = group_fingerprints(fingerprints_df, GolayKeys(max_distance, wide_keys))
    # Use a string key: with a struct key, Spark would shuffle the texts once to deduplicate and again to join.
    canonical_ids_df = groups_df.filter("id = component_id").selectExpr(
        "string(id) AS id"
    )
    return unpack_columns(
        first_row_per_group(
            pack_columns(docs, id=row_key.cast("string")), ["id"], ["id"]
        ).join(canonical_ids_df, "id", "left_semi")
    )


def group_fingerprints(
    fingerprints_df: DataFrame, keys: GolayKeys, part_rows: int = PART_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with an ``id`` and a fingerprint column named ``node``.

    Identical fingerprints are first deduplicated into one node, so duplicates add no further work.
    """
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    components_df = with_component_ids(
        nodes_df, _find_links(nodes_df.select("node"), keys, part_rows)
    )
    return lookup_join(fingerprints_df, components_df.drop("first_id"), ["node"])


def _find_links(nodes_df: DataFrame, keys: GolayKeys, part_rows: int) -> DataFrame:
    """Return enough edges to connect every pair of fingerprints within the maximum Hamming distance."""

    def assign_buckets(fingerprints: DataFrame) -> DataFrame:
        return fingerprints.mapInArrow(
            partial(_key_batches, keys), "node long, bucket long"
        )

    fraction = min(1.0, _SAMPLED_PER_PART / part_rows)
    bucket_sizes_df = (
        assign_buckets(nodes_df.sample(fraction, seed=0))
        .groupBy("bucket")
        .agg((F.count("*") / fraction).alias("active_rows"))
    )
    large_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("active_rows") > part_rows)
    )
    # Repartition first: the narrow fingerprint rows fit in a few input splits, but each expands to dozens of keys.
    num_partitions = int(nodes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = assign_buckets(nodes_df.repartition(num_partitions)).join(
        large_buckets_df, "bucket", "left"
    )
    tiles_df = deal_into_tiles(
        bucketed_df.selectExpr("*", "false AS is_passive", "0 AS passive_rows"),
        part_rows,
    )
    return tiles_df.mapInArrow(
        partial(_link_tiles, keys), "node long, root long"
    ).distinct()


def _fingerprint_slices(
    shingle_words: int, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        yield pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTING_BLOCK):
        bits = np.unpackbits(hashes[start : start + _VOTING_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _key_batches(
    keys: GolayKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        node_indices, buckets = keys.of(nodes)
        yield pa.record_batch({"node": nodes[node_indices], "bucket": buckets})


def _link_tiles(
    keys: GolayKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs and emit at most one edge per row, to the first row of its component."""
    for tile_batch in rebatch_by_tile(batches):
        nodes = tile_batch["node"].to_numpy()
        buckets = tile_batch["bucket"].to_numpy()
        roots = np.arange(len(nodes))
        for left, right in iter_matching_pairs(
            tile_batch,
            partial(_within_hamming_distance, nodes.view(np.uint64), keys.max_distance),
        ):
            is_first_table = keys.is_first_table(
                buckets[left], nodes[left] ^ nodes[right]
            )
            roots = union_components(roots, left[is_first_table], right[is_first_table])
        has_edge = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[has_edge], "root": nodes[roots[has_edge]]})


def _within_hamming_distance(
    fingerprints: np.ndarray, max_distance: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (
        np.bitwise_count(
            fingerprints[left][:, :, None] ^ fingerprints[right][:, None, :]
        )
        <= max_distance
    )
