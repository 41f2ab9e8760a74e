"""Queries over the audit log and the version registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.operators import runs
from placelink.plans.audit import read_run_log
from placelink.plans.loading import Mode, load_stores
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.sources.warehouse import Run


def log_unify_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension and return the row appended to the existing audit log.

    The row is written only after the dimension is persisted, and records the user, row count and timestamps.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    warehouse.audit_log.replace(
        inputs.table("transformation_logs"), Run("adopt-log", EXPORTED_AT).name
    )
    return read_run_log(
        warehouse, load_stores(warehouse, inputs.stores, EXPORTED_AT, Mode.FULL_REFRESH)
    )


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the audit log by table and week: runs, failures, durations and row count decreases.

    Loads only add rows, so a drop in row count should be investigated.
    """
    return runs.summarize_run_log(Inputs(spark, folder).table("transformation_logs"))


def active_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each database's active version and rollback target.

    Derived from version registry events, which may arrive late or be duplicated.
    """
    return runs.get_active_versions(Inputs(spark, folder).table("version_events"))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that are incomplete in the audit log, the version registry or both.

    These must be restarted unless a later run has superseded them.
    """
    inputs = Inputs(spark, folder)
    return runs.find_unfinished_runs(
        inputs.table("transformation_logs"), inputs.table("version_events")
    )
