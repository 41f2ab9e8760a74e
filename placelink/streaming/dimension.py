"""Incremental updates of the prepared tables and the dimension from the delivery stream."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.operators.feed import invalid_deliveries, filter_valid_deliveries
from placelink.operators.narrowing import NewListingCells
from placelink.plans.audit import get_logged_run_names
from placelink.plans.loading import Mode, NightlyLoad, load_nights
from placelink.sources.warehouse import (
    Run,
    Warehouse,
    roll_back_table,
    get_effective_runs,
)
from placelink.streaming.inbox import consume_deliveries, get_inbox_table

logger = logging.getLogger(__name__)

_JOB = "unify"

# A load's variant identifies the last micro-batch that added rows to its nightly batch or an earlier one.
_VARIANT_PREFIX = "inbox"


def stream_unify(
    warehouse: Warehouse,
    feed: DataFrame,
    start_at: datetime,
    config: MatchConfig = DEFAULT_CONFIG,
    keep_open: bool = False,
) -> None:
    """Run one incremental load per nightly batch of the feed; the n-th has logical time ``start_at`` + n days.

    Deliveries are staged in the inbox first and each load reads only its own batch, so results do not depend
    on file order or on how files are split across micro-batches and calls. If a delivery arrives after its
    batch was loaded, the tables are rolled back to before that batch and reloaded from there. To avoid this
    when the latest batch is known to be incomplete, set ``keep_open`` to defer loading it.
    """

    def quarantine_invalid(batch_df: DataFrame, run_name: str) -> None:
        warehouse.quarantine("invalid_arrivals").append(
            invalid_deliveries(batch_df), run_name
        )

    consume_deliveries(warehouse, _JOB, feed, quarantine_invalid)
    loads = _list_inbox_loads(warehouse, start_at)
    _roll_back_outdated_loads(warehouse, loads)
    logged_run_names = get_logged_run_names(warehouse)
    ready_loads = loads[:-1] if keep_open else loads
    load_nights(
        warehouse,
        [
            load
            for load in ready_loads
            if _build_incremental_run(load).name not in logged_run_names
        ],
        config=config,
    )


def _list_inbox_loads(warehouse: Warehouse, start_at: datetime) -> list[NightlyLoad]:
    inbox = get_inbox_table(warehouse, _JOB)
    if not inbox.exists():
        return []
    deliveries = inbox.read()
    # Collects only one row per nightly batch.
    batches = (
        deliveries.groupBy("batch_no")
        .agg(F.max("micro_batch").alias("last"))
        .orderBy("batch_no")
        .collect()
    )
    loads = []
    for day_offset, (batch, last_micro_batch) in enumerate(
        zip(batches, accumulate((batch.last for batch in batches), max)), 1
    ):
        stores = filter_valid_deliveries(deliveries).filter(
            F.col("batch_no").eqNullSafe(batch.batch_no)
        )
        loads.append(
            NightlyLoad(
                stores,
                start_at + timedelta(days=day_offset),
                NewListingCells(stores),
                f"{_VARIANT_PREFIX}{last_micro_batch}",
            )
        )
    return loads


def _roll_back_outdated_loads(
    warehouse: Warehouse, loads: Sequence[NightlyLoad]
) -> None:
    current_run_names = {_build_incremental_run(load).name for load in loads}
    for table in (*warehouse.prepared.values(), warehouse.dimension):
        inbox_runs = (
            run
            for run in get_effective_runs(table)
            if run.variant.startswith(_VARIANT_PREFIX)
        )
        if outdated_times := [
            run.at for run in inbox_runs if run.name not in current_run_names
        ]:
            logger.warning(
                "Late deliveries undo everything written to %s since %s",
                table.name,
                outdated_times[0],
            )
            roll_back_table(table, outdated_times[0], loads[-1].variant)


def _build_incremental_run(load: NightlyLoad) -> Run:
    return Run(Mode.INCREMENTAL.value, load.at, load.variant)
