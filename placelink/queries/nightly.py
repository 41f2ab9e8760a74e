"""Queries that keep the tables up to date from the nightly change feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import TH
from placelink.functions.times import timestamp_literal
from placelink.operators import changes, feed, history
from placelink.operators.dimension import unify
from placelink.operators.prepare import filter_source, prepare_lists, tag_source
from placelink.plans import loading
from placelink.plans.audit import read_run_log
from placelink.plans.build import refresh_table
from placelink.plans.ingestion import update_sources
from placelink.plans.loading import (
    Mode,
    NightlyLoad,
    LoadStep,
    load_nights,
    load_stores,
)
from placelink.queries.inputs import Inputs, get_run_time
from placelink.runtime import run_in_parallel, materialize
from placelink.sources.warehouse import DIMENSION, Run, Warehouse


def apply_store_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return both store lists after applying the full change feed.

    A store's latest change replaces all rows with its id. Deliveries that identify no store are quarantined.
    """
    inputs = Inputs(spark, folder)
    return update_sources(
        inputs.empty_warehouse(), inputs.stores, inputs.feed, inputs.last_night().at
    )


def store_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect name and location changes between each store's consecutive deliveries.

    Incremental loads do not pick up renames or small moves, so this shows how many changes they miss.
    """
    return feed.detect_store_edits(Inputs(spark, folder).feed)


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feed latency per source and nightly load.

    Shows how stale the dimension can be and which source causes the delay.
    """
    inputs = Inputs(spark, folder)
    return feed.compute_feed_latency(
        inputs.feed,
        {batch: get_run_time(n) for n, batch in enumerate(inputs.batches, start=1)},
    )


def pending_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores that remain in the dimension despite a deletion request from their source.

    Uses the dimension after all nightly loads. Loads never apply deletion requests, so these need manual review.
    """
    inputs = Inputs(spark, folder)
    return feed.find_pending_deletions(inputs.all_loads().dimension.read(), inputs.feed)


def purge_deleted_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incrementally loaded dimension after applying pending deletions.

    A store whose match was deleted is rematched or kept as single-source, so only the requested stores are removed.
    """
    inputs = Inputs(spark, folder)
    return loading.purge_stores(
        inputs.all_loads(),
        feed.get_deletion_requests(inputs.feed),
        inputs.maintenance_time(),
    )


def refresh_selected_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild only the TH prepared table from the full feed and return the dimension with its rows merged in.

    Picks up one source's renames and small moves without reading the other's store list. No rows are deleted.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.first_load()
    run_at = inputs.maintenance_time()
    th_stores_df = feed.apply_feed(
        tag_source(inputs.table("th_stores"), TH), filter_source(inputs.feed, TH)
    )
    refresh_table(
        warehouse, warehouse.prepared[TH].name, run_at, th_stores_df, full_refresh=True
    )
    return refresh_table(warehouse, DIMENSION, run_at)


def append_prepared_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prepared tables after each nightly load has appended the stores with new keys.

    The tables are append-only, which keeps loads cheap. A store that moved far enough appears twice.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    for night in inputs.nights():
        load_stores(
            warehouse,
            night.stores,
            night.at,
            stop_after=LoadStep.PREPARE,
            changed=night.changed,
        )
    return warehouse.read_prepared().together()


def unify_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after each nightly load has matched and merged only its new stores.

    This is the standard nightly run. It never deletes rows, so the result can differ from a full refresh.
    """
    return Inputs(spark, folder).all_loads().dimension.read()


def retire_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incrementally loaded dimension without single-source rows superseded by a later match.

    Keeping those rows would double-count their stores.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.all_loads()
    loading.retire_superseded(warehouse, inputs.last_night().at)
    return warehouse.dimension.read()


def full_refresh_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stale, missing and outdated rows that a full refresh corrects after the incremental loads.

    Helps decide how often a full refresh is worth its cost.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.all_loads()
    incremental_df = warehouse.dimension.read()
    night = inputs.last_night()
    load_stores(warehouse, night.stores, night.at, Mode.FULL_REFRESH)
    return changes.dimension_drift(incremental_df, warehouse.dimension.read())


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume the first and last nightly loads, and return the table row counts per run.

    Exercises recovery: each run must end with the row counts of an uninterrupted run and exactly one audit log row.
    """
    inputs = Inputs(spark, folder)
    warehouse, nights = inputs.empty_warehouse(), inputs.nights()
    runs = []
    for run_no, night in enumerate(nights):
        if run_no == 1:
            load_stores(
                warehouse,
                night.stores,
                night.at,
                stop_after=LoadStep.PREPARE,
                changed=night.changed,
            )
            warehouse = Warehouse(spark, warehouse.root)
        if run_no == len(nights) - 1:
            load_stores(
                warehouse,
                night.stores,
                night.at,
                stop_after=LoadStep.UNIFY,
                changed=night.changed,
            )
            warehouse = Warehouse(spark, warehouse.root)
        runs.append(
            load_stores(warehouse, night.stores, night.at, changed=night.changed)
        )
    return reduce(
        DataFrame.union,
        (_count_stored_rows(warehouse, run_no, run) for run_no, run in enumerate(runs)),
    )


def classify_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the new and changed rows in a dimension rebuilt after applying the full feed.

    This is a dry run of a merge. Rows with a duplicate store id are marked ambiguous instead of being compared.
    """
    inputs = Inputs(spark, folder)
    incoming_df, existing_df = run_in_parallel(
        spark,
        [
            partial(_rebuild_dimension, inputs.last_night()),
            partial(_rebuild_dimension, inputs.night(0)),
        ],
    )
    return changes.classify_changes(
        *changes.prune_unchanged_rows(incoming_df, existing_df)
    ).select(
        "store_id",
        "store_name",
        "latitude",
        "longitude",
        "match_score",
        "record_status",
        "updated_at",
        "change_type",
        "previous_updated_at",
    )


def merge_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension table after upserting a rebuild from the full feed.

    Picks up the renames and moves that incremental loads miss, but keeps stores that are no longer in the sources.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    load_nights(warehouse, [inputs.night(0), inputs.last_night()], Mode.MERGE)
    return warehouse.dimension.read()


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each store across nightly loads, with its validity interval (SCD Type 2).

    Merges overwrite dimension rows, so this is the only record of their previous values.
    """
    return history.build_dimension_history(_read_history_entries(Inputs(spark, folder)))


def deliveries_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each delivery to the version of its store that was valid at the time of the change.

    A point-in-time join against the dimension history. Deliveries with no version at that time are kept with nulls.
    """
    inputs = Inputs(spark, folder)
    return history.join_deliveries_as_of(
        inputs.feed,
        materialize(history.build_dimension_history(_read_history_entries(inputs))),
    )


def stable_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map all of a store's historical store ids to one stable key.

    A store id changes when the store moves or is matched, so other tables should reference this key instead.
    """
    return history.assign_stable_store_keys(
        _read_history_entries(Inputs(spark, folder))
    )


def _rebuild_dimension(night: NightlyLoad) -> DataFrame:
    return materialize(unify(prepare_lists(night.stores, night.at)))


def _read_history_entries(inputs: Inputs) -> DataFrame:
    return inputs.all_loads(Mode.MERGE, keep_history=True).history.read()


def _count_stored_rows(warehouse: Warehouse, number: int, run: Run) -> DataFrame:
    tables = {
        "prepared_rows": warehouse.read_prepared(as_of=run.at).together(),
        "dimension_rows": warehouse.dimension.read(
            warehouse.dimension.written_by(run.name).number
        ),
        "log_rows": read_run_log(warehouse, run),
    }
    tagged_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("table")) for name, df in tables.items()),
    )
    count_exprs = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return tagged_df.select(
        F.lit(number).alias("run_no"),
        timestamp_literal(run.at).alias("run_at"),
        *count_exprs,
    )
