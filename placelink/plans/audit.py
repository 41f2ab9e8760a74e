"""The append-only audit log of completed builds and the registry of the versions they wrote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.times import as_utc, timestamp_literal
from placelink.operators.changes import version_turnover
from placelink.operators.runs import ROLLED_BACK, SUCCESS, WRITTEN
from placelink.runtime import run_in_parallel, create_local_dataframe
from placelink.schemas import AUDIT_LOG, VERSION_EVENTS
from placelink.sources.table import Version
from placelink.sources.warehouse import Run, Warehouse

_CLEANING_RULE_SCHEMA = (
    "version_id long, invocation_id string, stop_words array<string>"
)
_REGISTERED_RUN_SCHEMA = "run_no int, run_kind string, run_at timestamp, version_id long, written_events long"


def log_run(warehouse: Warehouse, run: Run) -> None:
    """Log and register the dimension version written by a run. Idempotent."""
    table = warehouse.dimension
    version = table.written_by(run.name)
    if version is None:
        raise RuntimeError(f"Run {run.name} has stored no dimension to log")
    completed_at = datetime.now(timezone.utc)
    entry = {
        "model_name": F.lit(table.name),
        "schema_name": F.lit(table.layer),
        "database_name": F.lit(warehouse.database),
        "run_started_at": F.lit(f"{run.started_at:%Y-%m-%d %H:%M:%S.%f}").cast(
            "timestamp_ntz"
        ),
        "run_completed_at": timestamp_literal(completed_at),
        "execution_duration_seconds": F.lit(
            round((completed_at - run.started_at).total_seconds())
        ).cast("long"),
        "target_name": F.lit(warehouse.target),
        "invocation_id": F.lit(warehouse.invocation_id(run)),
        "status": F.lit(SUCCESS),
        "error_message": F.lit(None).cast("string"),
        "run_by": F.current_user(),
        "created_at": timestamp_literal(completed_at),
    }
    row_count_df = table.read(version.number).selectExpr("count(*) AS rows_affected")
    append_log = partial(
        warehouse.audit_log.append,
        row_count_df.withColumns(entry).select(*AUDIT_LOG.names),
        run.name,
    )
    run_in_parallel(
        warehouse.spark,
        [append_log, partial(register_event, warehouse, version, WRITTEN, run)],
    )


def register_event(
    warehouse: Warehouse, version: Version, action: str, run: Run
) -> None:
    """Append a run's action on a dimension version to the registry. Idempotent."""
    invocation_id = (
        None
        if action == ROLLED_BACK
        else warehouse.invocation_id(Run.named(version.run))
    )
    event_id = len(warehouse.registry.versions()) + 1
    event = (
        event_id,
        warehouse.database,
        version.number,
        action,
        invocation_id,
        as_utc(run.at),
    )
    warehouse.registry.append(
        create_local_dataframe(warehouse.spark, [event], VERSION_EVENTS), run.name
    )


def record_cleaning_rule(
    warehouse: Warehouse, version: Version, stop_words: Sequence[str]
) -> None:
    """Record the stop words used for matching in a dimension version. Idempotent."""
    rule = (
        version.number,
        warehouse.invocation_id(Run.named(version.run)),
        list(stop_words),
    )
    warehouse.cleaning_rules.append(
        create_local_dataframe(warehouse.spark, [rule], _CLEANING_RULE_SCHEMA),
        version.run,
    )


def audit_versions(warehouse: Warehouse) -> DataFrame:
    """Return one row per registered run, with its version's row count and the store ids added and removed.

    The first run is labeled ``BUILD``, and later runs are labeled by job name. Versions that were only
    staged for publishing are excluded, as no run builds on them.
    """
    events = warehouse.registry.read().filter(
        F.col("database_name") == warehouse.database
    )
    # Safe to collect: there is only one row per run.
    write_events = (
        events.filter(F.col("action") == WRITTEN)
        .groupBy("version_id", "event_at")
        .count()
        .collect()
    )
    versions = {version.number: version for version in warehouse.dimension.versions()}
    runs, snapshots = [], []
    for version_id, run_at, count in sorted(
        row for row in write_events if not versions[row.version_id].is_aside
    ):
        job = Run.named(versions[version_id].run).job if runs else "build"
        runs.append(
            (
                len(runs),
                job.upper().replace("-", "_"),
                run_at.astimezone(timezone.utc),
                version_id,
                count,
            )
        )
        snapshots.append(warehouse.dimension.read(version_id))
    report = create_local_dataframe(warehouse.spark, runs, _REGISTERED_RUN_SCHEMA).join(
        version_turnover(snapshots), "run_no", "left"
    )
    return report.fillna(0).selectExpr("* EXCEPT (written_events)", "written_events")


def get_logged_run_names(warehouse: Warehouse) -> set[str]:
    """Return the names of the runs that ``log_run`` has recorded in both the audit log and the registry."""
    logged = {version.run for version in warehouse.audit_log.versions()}
    return logged.intersection(version.run for version in warehouse.registry.versions())


def read_run_log(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read the audit log rows for a run."""
    return warehouse.audit_log.read().filter(
        F.col("invocation_id") == warehouse.invocation_id(run)
    )
