"""Source data ingestion: the delivery feed, landed text files, and row count reconciliation."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from placelink.config import DEFAULT_CONFIG, SOURCES, MatchConfig
from placelink.operators.feed import apply_feed, invalid_deliveries
from placelink.operators.prepare import filter_source
from placelink.quality.audits import count_outcomes, dropped_rows
from placelink.runtime import run_in_parallel, materialize
from placelink.sources.landed import (
    filter_parsed_rows,
    standardize_landed,
    filter_malformed_rows,
)
from placelink.sources.warehouse import Run, Warehouse


def update_sources(
    warehouse: Warehouse, stores: DataFrame, feed: DataFrame, run_at: datetime
) -> DataFrame:
    """Apply the feed, write both source tables and return their union. Invalid deliveries are quarantined."""
    run = Run("feed", run_at)
    updated = apply_feed(stores, feed)
    gi, th = (
        warehouse.table("source", f"{source.lower()}_stores") for source in SOURCES
    )
    writes = [
        partial(table.replace, filter_source(updated, source), run.name)
        for table, source in zip((gi, th), SOURCES)
    ]
    writes.append(
        partial(
            warehouse.quarantine("invalid_deliveries").replace,
            invalid_deliveries(feed),
            run.name,
        )
    )
    run_in_parallel(warehouse.spark, writes)
    return gi.read().unionByName(th.read())


def land_stores(
    warehouse: Warehouse, name: str, landed: DataFrame, run_at: datetime
) -> DataFrame:
    """Parse a landed text list into a typed source table and quarantine the malformed rows.

    Returns all rows, including malformed ones, with typed columns and ``bad_field``.
    """
    run = Run("land", run_at)
    standardized = materialize(standardize_landed(landed))
    writes = [
        partial(
            warehouse.table("source", name).replace,
            filter_parsed_rows(standardized),
            run.name,
        ),
        partial(
            warehouse.quarantine(name).replace,
            filter_malformed_rows(standardized),
            run.name,
        ),
    ]
    run_in_parallel(warehouse.spark, writes)
    return standardized.drop("landed")


def reconcile_source_rows(
    warehouse: Warehouse,
    stores: DataFrame,
    run_at: datetime,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Quarantine the source rows dropped during preparation, and count all rows by outcome."""
    quarantine = warehouse.quarantine("dropped_source_rows")
    quarantine.replace(dropped_rows(stores, config), Run("account", run_at).name)
    return count_outcomes(stores, quarantine.read())
