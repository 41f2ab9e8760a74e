"""Streaming jobs that match deliveries against the prepared lists or against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, GI, TH, MatchConfig
from placelink.functions.geo import is_usable_position
from placelink.functions.times import MICROS_PER_HOUR, hours_between, period_number
from placelink.operators.feed import filter_valid_deliveries
from placelink.operators.joins import lookup_join
from placelink.operators.matching import find_best_counterparts
from placelink.operators.narrowing import prune_to_match_candidates
from placelink.operators.pairing import PAIRING_COLUMNS, find_accepted_pairs
from placelink.operators.prepare import (
    Prepared,
    with_pairing_columns,
    filter_coordinates,
    filter_source,
    other_source,
)
from placelink.runtime import materialize
from placelink.sources.table import Table
from placelink.sources.warehouse import Warehouse
from placelink.streaming.inbox import consume_deliveries


def match_arrivals(
    warehouse: Warehouse,
    feed: DataFrame,
    prepared: Prepared,
    config: MatchConfig = DEFAULT_CONFIG,
) -> Table:
    """Match each valid delivery against the other source's prepared list and append the outcome."""
    table = warehouse.table("staging", "arrival_matches")
    consume_deliveries(
        warehouse,
        table.name,
        feed,
        lambda batch_df, run_name: table.append(
            look_up_deliveries(batch_df, prepared, config), run_name
        ),
    )
    return table


def look_up_deliveries(
    deliveries: DataFrame, prepared: Prepared, config: MatchConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each valid delivery's ``outcome`` and its best match in the other source.

    Each distinct name and position is looked up once, however often a store resends it.
    """
    join_keys = ["name_hash", "latitude", "longitude", "source"]
    valid_df = materialize(
        with_pairing_columns(filter_valid_deliveries(deliveries), config)
    )
    listings = (
        filter_coordinates(valid_df).select("source", *PAIRING_COLUMNS).distinct()
    )
    [candidates] = prune_to_match_candidates(
        [prepared.together().withColumn("source", other_source())], valid_df, config
    )
    best_matches = find_best_counterparts(
        listings, candidates, join_keys, "original_id", config, on=["source"]
    )
    outcome = (
        F.when(F.isnotnull("match_score"), "MATCHED")
        .when(is_usable_position(), "UNMATCHED")
        .otherwise("NO_POSITION")
    )
    return lookup_join(
        valid_df.select("delivery_id", "id", *join_keys),
        best_matches,
        join_keys,
        "left",
    ).select(
        "delivery_id",
        "source",
        "id",
        outcome.alias("outcome"),
        F.col("original_id").alias("matched_id"),
        "match_score",
        "distance_meters",
    )


def pair_arrivals(
    warehouse: Warehouse,
    feed: DataFrame,
    within_hours: int = 24,
    config: MatchConfig = DEFAULT_CONFIG,
) -> Table:
    """Append every accepted pair of GI and TH deliveries updated at most ``within_hours`` apart.

    A pair is written by the micro-batch that contains its second delivery, however late it arrives.
    """
    pairs_table = warehouse.table("staging", "arrival_pairs")
    state_table = warehouse.table("raw", "pairable_arrivals")

    def process_batch(batch_df: DataFrame, run_name: str) -> None:
        pairable_df = with_pairing_columns(
            filter_coordinates(filter_valid_deliveries(batch_df)).filter(
                F.isnotnull("updated_at")
            ),
            config,
        )
        pairable_df = pairable_df.select(
            "delivery_id",
            "source",
            "updated_at",
            *PAIRING_COLUMNS,
            F.lit(run_name).alias("run"),
        )
        version = state_table.append(pairable_df, run_name)
        min_updated_micros = (
            state_table.read_written(version)
            .agg(F.unix_micros(F.min("updated_at")))
            .first()[0]
            or 0
        )
        is_recent = F.col("updated_at") >= F.timestamp_micros(
            F.lit(min_updated_micros - within_hours * MICROS_PER_HOUR)
        )
        pairs_table.append(
            _find_pairs_for_run(
                state_table.read(version.number).filter(is_recent),
                run_name,
                within_hours,
                config,
            ),
            run_name,
        )

    consume_deliveries(warehouse, pairs_table.name, feed, process_batch)
    return pairs_table


def _find_pairs_for_run(
    deliveries: DataFrame, run_name: str, within_hours: int, config: MatchConfig
) -> DataFrame:
    period = period_number("updated_at", within_hours)
    gi_df = filter_source(deliveries, GI).withColumn(
        "period", F.explode(F.array(period - 1, period, period + 1))
    )
    th_df = filter_source(deliveries, TH).withColumn("period", period)
    within_window = (
        F.abs(hours_between("left_updated_at", "right_updated_at")) <= within_hours
    )
    return find_accepted_pairs(
        gi_df,
        th_df,
        config,
        on=["period"],
        where=within_window,
        touching=F.col("run") == run_name,
    ).selectExpr(
        "left_delivery_id AS gi_delivery_id",
        "right_delivery_id AS th_delivery_id",
        "left_geohash_1200m AS geohash_1200m",
        "match_score",
        "distance_meters",
        "greatest(left_updated_at, right_updated_at) AS paired_at",
    )
