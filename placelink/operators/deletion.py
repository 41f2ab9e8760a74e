"""Apply store deletion requests and reassign the stores orphaned by them.

``requests`` must contain distinct, non-null ``source`` and ``id`` pairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import GI, MATCHED, SOURCES, TH, MatchConfig
from placelink.functions.keys import (
    UNKNOWN_STORE_IDS,
    single_store_id,
    superseded_store_ids,
)
from placelink.functions.times import timestamp_literal
from placelink.operators.changes import INSERT
from placelink.operators.dimension import (
    assemble_dimension,
    filter_status,
    drop_superseded_rows,
)
from placelink.operators.joins import lookup_join
from placelink.operators.matching import find_best_matches
from placelink.operators.narrowing import prune_to_match_candidates
from placelink.operators.prepare import Prepared, filter_source
from placelink.operators.sieve import BloomFilter, bloom_filter_join
from placelink.runtime import materialize


def drop_requested_rows(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop the prepared rows that match a deletion request."""
    requested_keys = requests.withColumnRenamed("id", "original_id")
    return bloom_filter_join(
        prepared, requested_keys, ["source", "original_id"], "left_anti"
    )


def purge_dimension(
    dimension: DataFrame,
    remaining: Prepared,
    requests: DataFrame,
    as_of: datetime,
    config: MatchConfig,
) -> DataFrame:
    """Delete dimension rows that reference a requested store, and rematch using the ``remaining`` prepared rows.

    A store that loses its last row is an orphan. A GI orphan is matched to its best remaining TH store, whose
    single-source row is then dropped. All other orphans get single-source rows. Other rows are unchanged.
    """
    possibly_requested, unaffected = _split_by_requests(dimension, requests)
    flagged = materialize(_mark_requested(possibly_requested, requests))
    retained = unaffected.unionByName(
        flagged.filter("NOT is_requested").drop("is_requested")
    )
    orphans = materialize(
        _find_orphans(remaining, flagged.filter("is_requested"), retained)
    )
    gi_orphans = filter_source(orphans, GI)
    th_orphans = filter_source(orphans, TH)

    [candidates] = prune_to_match_candidates(
        [remaining.th.filter(F.isnotnull("generated_id"))], gi_orphans, config
    )
    best_matches = find_best_matches(Prepared(gi_orphans, candidates), config)
    inserts = assemble_dimension(
        best_matches, Prepared(gi_orphans, th_orphans), INSERT
    ).withColumn("updated_at", timestamp_literal(as_of))
    return drop_superseded_rows(
        retained, filter_status(inserts, [MATCHED]), few_matches=True
    ).unionByName(inserts)


def _split_by_requests(
    dimension: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use Bloom filters to split rows that may reference a requested store from those that definitely do not."""
    bloom_filters = []
    for source in SOURCES:
        column = f"{source.lower()}_original_id"
        ids = filter_source(requests, source).select(F.col("id").alias(column))
        # Numeric and string IDs that compare equal in a join must hash to the same value.
        normalized_id = F.coalesce(
            F.col(column).try_cast("long").cast("string"), F.col(column).cast("string")
        )
        bloom_filters.append(BloomFilter.of(ids, [normalized_id]))
    gi, th = bloom_filters
    return gi.passing(dimension).union(th.passing(gi.failing(dimension))), th.failing(
        gi.failing(dimension)
    )


def _mark_requested(dimension: DataFrame, requests: DataFrame) -> DataFrame:
    flagged = dimension
    for source in SOURCES:
        prefix = source.lower()
        ids = filter_source(requests, source).selectExpr(
            f"id AS {prefix}_original_id", f"true AS {prefix}_requested"
        )
        flagged = lookup_join(flagged, ids, [f"{prefix}_original_id"], "left")
    return flagged.selectExpr(
        *dimension.columns,
        "coalesce(gi_requested, th_requested, false) AS is_requested",
    )


def _find_orphans(
    prepared: Prepared, deleted: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return the prepared rows whose key is referenced by a deleted row but not by any retained row."""
    candidate_ids = materialize(_referenced_store_ids(deleted).distinct())
    orphan_ids = candidate_ids.subtract(
        bloom_filter_join(
            _referenced_store_ids(retained), candidate_ids, ["store_id"], "left_semi"
        )
    )
    gi, th = (
        df.withColumn("store_id", single_store_id(src, "generated_id"))
        for src, df in zip(SOURCES, prepared)
    )
    keyed = gi.unionByName(th).filter(F.isnotnull("generated_id"))
    return bloom_filter_join(
        keyed, materialize(orphan_ids), ["store_id"], "left_semi"
    ).drop("store_id")


def _referenced_store_ids(dimension: DataFrame) -> DataFrame:
    """Return the single-source ``store_id`` of each prepared key contained in a row's store ID."""
    store_ids = F.when(
        F.col("record_status") == MATCHED, superseded_store_ids("store_id")
    ).otherwise(F.array("store_id"))
    return dimension.filter(~F.col("store_id").isin(*UNKNOWN_STORE_IDS)).select(
        F.explode(store_ids).alias("store_id")
    )
