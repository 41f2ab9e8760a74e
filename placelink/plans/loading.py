"""Load the store lists into the prepared tables and the dimension."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum, IntEnum
from functools import partial

from pyspark.sql import DataFrame

from placelink.config import DEFAULT_CONFIG, MATCHED, SOURCES, MatchConfig
from placelink.functions.packing import pack_hashes, unpack_hashes
from placelink.functions.times import as_utc
from placelink.operators import changes, deletion
from placelink.operators.dimension import (
    filter_status,
    get_high_water_mark,
    unify,
    unify_since_watermark,
    drop_superseded_rows,
)
from placelink.operators.feed import STORE_KEY
from placelink.operators.history import build_history_entries
from placelink.operators.narrowing import StoreCells
from placelink.operators.prepare import (
    has_matching_stop_words,
    filter_source,
    prepare_source,
    tag_source,
)
from placelink.operators.sieve import BloomFilter
from placelink.plans.audit import log_run
from placelink.runtime import run_in_parallel, materialize, temporary_steps
from placelink.schemas import STORE_LIST
from placelink.sources.readers import require_columns
from placelink.sources.sinks import append_synced, filter_new_keys, sync_columns
from placelink.sources.table import Table
from placelink.sources.warehouse import Run, Warehouse, get_effective_runs

logger = logging.getLogger(__name__)

# Run variant that matches the existing prepared tables without reloading them.
_DIMENSION_ONLY = "dimension"


class UnfinishedLoadError(RuntimeError):
    """Raised when a load has written prepared rows but has not yet updated the dimension."""


class Mode(Enum):
    """How a load handles existing data. On an empty warehouse, every mode does a full build.

    Attributes:
        INCREMENTAL: Appends new stores and matches only those. Misses renames and small location changes.
        MERGE: Prepares and matches all stores again, and upserts the changes into the dimension.
        FULL_REFRESH: Overwrites the prepared tables and the dimension.
    """

    INCREMENTAL = "incremental"
    MERGE = "merge"
    FULL_REFRESH = "full-refresh"


class LoadStep(IntEnum):
    """The steps of a load, in execution order."""

    PREPARE = 1
    UNIFY = 2
    LOG = 3


@dataclass(frozen=True)
class NightlyLoad:
    """The source-tagged stores and other ``load_stores`` arguments for one nightly load."""

    stores: DataFrame
    at: datetime
    changed: StoreCells | None = None
    variant: str = ""


def load_stores(
    warehouse: Warehouse,
    stores: DataFrame,
    run_at: datetime,
    mode: Mode = Mode.INCREMENTAL,
    config: MatchConfig = DEFAULT_CONFIG,
    keep_history: bool = False,
    stop_after: LoadStep = LoadStep.LOG,
    changed: StoreCells | None = None,
    variant: str = "",
) -> Run:
    """Load source-tagged ``stores`` into the prepared tables and the dimension.

    Steps share state only through persisted tables, so a load that failed or was ended early by
    ``stop_after`` can be resumed by calling this again with the same ``run_at``. Run times must increase
    between loads. With ``keep_history``, every version of a store is appended to the history table.

    Pass the cells that have ``changed`` since the last load to let an incremental load skip all
    other cells. ``variant`` distinguishes loads of the same night that use different inputs.
    The store lists are read more than once, so they must not change during the load.
    """
    require_columns(stores, ["source", *STORE_LIST.names], "The store list")
    run = Run(mode.value, run_at, variant)
    with temporary_steps(warehouse.spark):
        _write_prepared(warehouse, stores, run, mode, config, changed)
    if stop_after >= LoadStep.UNIFY:
        with temporary_steps(warehouse.spark):
            _write_dimension(warehouse, run, mode, config, keep_history)
    if stop_after >= LoadStep.LOG:
        log_run(warehouse, run)
    return run


def load_nights(
    warehouse: Warehouse,
    nights: Sequence[NightlyLoad],
    mode: Mode = Mode.INCREMENTAL,
    config: MatchConfig = DEFAULT_CONFIG,
    keep_history: bool = False,
) -> None:
    """Backfill nightly loads in order, matching each while preparing the next and logging the previous one."""

    def run_step(night: NightlyLoad, step: LoadStep) -> None:
        load_stores(
            warehouse,
            night.stores,
            night.at,
            mode,
            config,
            keep_history,
            step,
            night.changed,
            night.variant,
        )

    for cycle in range(len(nights) + len(LoadStep) - 1):
        ready_steps = [
            (nights[cycle - lag], step)
            for lag, step in enumerate(LoadStep)
            if 0 <= cycle - lag < len(nights)
        ]
        run_in_parallel(
            warehouse.spark,
            [partial(run_step, night, step) for night, step in ready_steps],
        )


def load_source(
    warehouse: Warehouse,
    listed: DataFrame,
    source: str,
    run_at: datetime,
    mode: Mode = Mode.INCREMENTAL,
    config: MatchConfig = DEFAULT_CONFIG,
) -> None:
    """Load one source's store list into its prepared table only. The next load matches the new rows."""
    require_columns(listed, STORE_LIST.names, "The store list")
    stores = tag_source(listed.select(*STORE_LIST.names), source)
    with temporary_steps(warehouse.spark):
        _write_prepared(
            warehouse, stores, Run(mode.value, run_at), mode, config, sources=[source]
        )


def load_dimension(
    warehouse: Warehouse,
    run_at: datetime,
    mode: Mode = Mode.INCREMENTAL,
    config: MatchConfig = DEFAULT_CONFIG,
) -> None:
    """Update only the dimension, using the existing prepared tables."""
    for table in warehouse.prepared.values():
        _require_matching_stop_words(table, config)
    run = Run(mode.value, run_at, _DIMENSION_ONLY)
    with temporary_steps(warehouse.spark):
        _write_dimension(warehouse, run, mode, config, keep_history=False)
    log_run(warehouse, run)


def require_finished_loads(warehouse: Warehouse, resumed: Run | None = None) -> None:
    """Raise ``UnfinishedLoadError`` if a run other than ``resumed`` has prepared rows pending matching.

    If another job wrote the dimension now, its high-water mark would permanently skip those rows.
    """
    dimension_run_times = [
        run.at
        for run in get_effective_runs(warehouse.dimension)
        if run.variant == _DIMENSION_ONLY
    ]
    for table in warehouse.prepared.values():
        for run in get_effective_runs(table)[-1:]:
            is_finished = warehouse.dimension.written_by(run.name) or any(
                run_time >= run.at for run_time in dimension_run_times
            )
            if not is_finished and (resumed is None or run.name != resumed.name):
                raise UnfinishedLoadError(
                    f"Run {run.name} has not reached the dimension; finish it or load again"
                )


def merge_changes(
    warehouse: Warehouse, classified: DataFrame, run: Run, keep_history: bool = False
) -> None:
    """Upsert the output of ``classify_changes`` into the dimension table.

    Rows with an ambiguous key are quarantined. If there are no updates, as on most nights, the new
    rows are simply appended. The dimension is written last, so a retry sees the same changes.
    """
    classified = _materialize_packed(classified)
    ambiguous_rows = changes.get_ambiguous_changes(classified)
    jobs = [
        changes.get_updates(classified).isEmpty,
        partial(
            append_synced,
            warehouse.quarantine("ambiguous_keys"),
            ambiguous_rows,
            run.name,
        ),
    ]
    if keep_history:
        jobs.append(
            partial(
                _append_history,
                warehouse,
                changes.get_applicable_changes(classified),
                run,
            )
        )
    inserts_only, *_ = run_in_parallel(warehouse.spark, jobs)
    if inserts_only:
        append_synced(warehouse.dimension, changes.get_inserts(classified), run.name)
    else:
        existing = sync_columns(warehouse.dimension.read(), classified.schema)
        warehouse.dimension.replace(
            changes.merge_upsert(existing, classified), run.name
        )


def retire_superseded(warehouse: Warehouse, run_at: datetime) -> None:
    """Delete stale single-source rows that incremental loads left behind when a store was matched later."""
    require_finished_loads(warehouse)
    run = Run("retire", run_at)
    existing = warehouse.dimension.read()
    warehouse.dimension.replace(
        drop_superseded_rows(existing, filter_status(existing, [MATCHED])), run.name
    )
    log_run(warehouse, run)


def purge_stores(
    warehouse: Warehouse,
    requests: DataFrame,
    run_at: datetime,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Delete the stores in ``requests``, keyed by ``source`` and ``id``, and return the resulting dimension.

    The stores are removed from both prepared tables and the dimension, and their former counterparts are rematched.
    Earlier table versions still contain them, and the next load reinserts any that remain in a source list.
    """
    run = Run("purge", run_at)
    if not warehouse.dimension.written_by(run.name):
        require_finished_loads(warehouse, resumed=run)
        _require_latest_run(run, Mode.MERGE, warehouse.dimension)
        requests = materialize(requests.select(*STORE_KEY).dropna().distinct())

        def purge_table(table: Table) -> None:
            table.replace(
                _sort_by_cell(deletion.drop_requested_rows(table.read(), requests)),
                run.name,
            )

        run_in_parallel(
            warehouse.spark,
            [partial(purge_table, table) for table in warehouse.prepared.values()],
        )
        rows = deletion.purge_dimension(
            warehouse.dimension.read(),
            warehouse.read_prepared(),
            requests,
            run_at,
            config,
        )
        warehouse.dimension.replace(rows, run.name)
    log_run(warehouse, run)
    return warehouse.dimension.read(warehouse.dimension.written_by(run.name).number)


def _write_prepared(
    warehouse: Warehouse,
    stores: DataFrame,
    run: Run,
    mode: Mode,
    config: MatchConfig,
    changed: StoreCells | None = None,
    sources: Sequence[str] = SOURCES,
) -> None:
    if pending_sources := [
        source
        for source in sources
        if not warehouse.prepared[source].written_by(run.name)
    ]:
        for table in (*warehouse.prepared.values(), warehouse.dimension):
            _require_latest_run(run, mode, table)
        writes = []
        for source in pending_sources:
            table = warehouse.prepared[source]
            listed = filter_source(stores, source)
            if mode is not Mode.FULL_REFRESH:
                _require_matching_stop_words(table, config)
            if mode is Mode.INCREMENTAL and table.exists():
                new_stores = _find_new_stores(table, listed, run, config, changed)
                writes.append(
                    partial(append_synced, table, _sort_by_cell(new_stores), run.name)
                )
            else:
                writes.append(partial(_replace_prepared, table, listed, run, config))
        logger.info("Run %s prepares %s", run.name, " and ".join(pending_sources))
        run_in_parallel(warehouse.spark, writes)


def _replace_prepared(
    table: Table, listed: DataFrame, run: Run, config: MatchConfig
) -> None:
    """Overwrite a prepared table. Only file inputs are prefiltered, as others may be costly or non-deterministic to reread."""
    if listed.inputFiles():
        table.replace(prepare_source(listed, run.at, config, sieved=True), run.name)
    else:
        table.replace(_sort_by_cell(prepare_source(listed, run.at, config)), run.name)


def _sort_by_cell(prepared: DataFrame) -> DataFrame:
    """Sort each partition by geohash cell, so that scans filtering on a few cells can skip the other pages."""
    return prepared.sortWithinPartitions("geohash_1200m")


def _find_new_stores(
    table: Table,
    listed: DataFrame,
    run: Run,
    config: MatchConfig,
    changed: StoreCells | None,
) -> DataFrame:
    existing = table.read()
    key_columns = ["generated_id"]
    if not changed:
        return filter_new_keys(
            prepare_source(listed, run.at, config), existing, key_columns
        )
    # Where no duplicate was added or removed, deduplication keeps the same row as last time, so its key already exists.
    rows = materialize(
        prepare_source(changed.to_prepare(listed, config), run.at, config)
    )
    return filter_new_keys(
        rows, BloomFilter.of(rows, key_columns).passing(existing), key_columns
    )


def _write_dimension(
    warehouse: Warehouse, run: Run, mode: Mode, config: MatchConfig, keep_history: bool
) -> None:
    table = warehouse.dimension
    if not table.written_by(run.name):
        _require_latest_run(run, mode, table)
        logger.info("Run %s matches the stores", run.name)
        prepared = warehouse.read_prepared(as_of=run.at)
        if mode is Mode.FULL_REFRESH or not get_effective_runs(table):
            table.replace(unify(prepared, config), run.name)
        else:
            existing = table.read()
            if mode is Mode.MERGE:
                rows, is_rebuilt = unify(prepared, config), True
            else:
                watermark = get_high_water_mark(existing)
                rows = unify_since_watermark(prepared, watermark, config)
                is_rebuilt = _has_replaced_prepared(warehouse, watermark)
            incoming = _materialize_packed(rows)
            existing = sync_columns(existing, incoming.schema)
            if is_rebuilt:
                incoming, existing = changes.prune_unchanged_rows(
                    incoming, existing, only_of_one=True
                )
            else:
                existing = changes.prefilter_stored_rows(existing, incoming)
            merge_changes(
                warehouse,
                changes.classify_changes(incoming, existing),
                run,
                keep_history,
            )
    if keep_history and not warehouse.history.written_by(run.name):
        _append_history(warehouse, table.read_written(table.written_by(run.name)), run)


def _has_replaced_prepared(warehouse: Warehouse, since: datetime) -> bool:
    """Return whether a prepared table was rebuilt after ``since``, making all its rows look new even if few changed."""
    return any(
        Run.named(table.writes_in()[0].run).at > since
        for table in warehouse.prepared.values()
    )


def _materialize_packed(rows: DataFrame) -> DataFrame:
    return unpack_hashes(materialize(pack_hashes(rows)))


def _append_history(warehouse: Warehouse, rows: DataFrame, run: Run) -> None:
    append_synced(warehouse.history, build_history_entries(rows, run.at), run.name)


def _require_matching_stop_words(table: Table, config: MatchConfig) -> None:
    if table.exists() and not has_matching_stop_words(table.schema(), config):
        raise ValueError(
            f"{table.name} was cleaned with other stop words; only a full refresh can change them"
        )


def _require_latest_run(run: Run, mode: Mode, table: Table) -> None:
    """Reject older runs, which would undo newer ones, and incremental runs at the same time, which would find no new rows."""
    run_at = as_utc(run.at)
    for other_run in get_effective_runs(table):
        if other_run.name != run.name and (
            other_run.at > run_at or other_run.at == run_at and mode is Mode.INCREMENTAL
        ):
            raise ValueError(
                f"Run {run.name} must be later than the stored run {other_run.name}"
            )
