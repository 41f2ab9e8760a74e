"""Timestamp output rows with their source load time instead of the build time.

A build gives every row the same timestamp. Source load times give the monitors a time series from a single build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, GI_ONLY, TH, TH_ONLY, MatchConfig
from placelink.functions.geo import geohash
from placelink.functions.keys import node_key
from placelink.operators.joins import lookup_join
from placelink.operators.prepare import prepare_source
from placelink.runtime import materialize


class SourceLoadTimes:
    """Load time lookup for the deduplicated listings in a source-tagged store DataFrame."""

    def __init__(self, stores: DataFrame, config: MatchConfig = DEFAULT_CONFIG) -> None:
        listings = prepare_source(stores, None, config, sieved=True)
        self._times = materialize(
            listings.select(_md5_digest(node_key()).alias("key"), "updated_at")
        )

    def of_dimension(self, dimension: DataFrame) -> DataFrame:
        """Set ``updated_at`` to the latest load time of each row's listings, or null if none has one."""
        th_cell = geohash(
            6, "coalesce(closest_lat, latitude)", "coalesce(closest_lon, longitude)"
        )
        gi_key = _md5_digest(node_key(F.lit(GI), "geohash_1200m", "gi_name_hash"))
        th_key = _md5_digest(node_key(F.lit(TH), th_cell, "th_name_hash"))
        keyed = dimension.withColumn(
            "_own", F.when(F.col("record_status") == TH_ONLY, th_key).otherwise(gi_key)
        )
        # Only matched rows have a second listing to look up.
        is_single_source = (
            F.col("record_status").isin(GI_ONLY, TH_ONLY).eqNullSafe(True)
        )
        matches = self._look_up(keyed.filter(~is_single_source), th_key, "partner_at")
        keyed = matches.unionByName(
            keyed.filter(is_single_source), allowMissingColumns=True
        )
        timestamped = self._look_up(keyed, F.col("_own"), "own_at")
        return timestamped.withColumn(
            "updated_at", F.greatest("own_at", "partner_at")
        ).select(*dimension.columns)

    def of_diagnostics(self, diagnostics: DataFrame) -> DataFrame:
        """Set ``updated_at`` to the load time of each unmatched store's listing."""
        source = F.when(F.col("source") == GI_ONLY, GI).otherwise(TH)
        key = _md5_digest(
            node_key(source, "unmatched_geohash_1200m", "unmatched_name_hash")
        )
        return self._look_up(diagnostics.drop("updated_at"), key, "updated_at")

    def _look_up(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        return lookup_join(
            df.withColumn("_key", key),
            self._times.toDF("_key", output_column),
            ["_key"],
            "left",
        ).drop("_key")


def _md5_digest(key: Column) -> Column:
    """Return the key's 16-byte MD5 digest, which is as collision-resistant as the name hash within the key."""
    return F.unhex(F.md5(key))
