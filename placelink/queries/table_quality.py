"""Data quality queries for the derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.operators import coverage
from placelink.operators.diagnostics import unmatched_diagnostics
from placelink.operators.dimension import unify, filter_unmatched_stores
from placelink.operators.prepare import Prepared, prepare_lists
from placelink.plans.build import build_layers
from placelink.plans.monitoring import (
    check_tables,
    monitor_daily,
    monitor_runs,
    stored_results,
)
from placelink.plans.views import (
    DIAGNOSTICS_VIEW,
    MATCHED_VIEW,
    register_diagnostics_view,
    register_matched_view,
)
from placelink.quality import audits, suites
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.runtime import materialize
from placelink.sources.warehouse import DIMENSION, Run, Warehouse


def check_unified_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checks declared on the dimension and return the status of each.

    Covers keys, ranges, labels, match rate and match quality. The results are persisted.
    """
    warehouse = Inputs(spark, folder).first_load()
    return _check(warehouse, DIMENSION, warehouse.dimension.read())


def check_matched_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checks declared on the matched stores view and return the status of each.

    Downstream teams rely on this view, so every failure is an error. The results are persisted.
    """
    warehouse = Inputs(spark, folder).first_load()
    return _check(
        warehouse, MATCHED_VIEW, register_matched_view(warehouse.dimension.read())
    )


def check_unmatched_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checks and alerts declared on the diagnostics view and return the status of each.

    The alerts warn when many unmatched stores have a very strong candidate, or only a weak one.
    """
    warehouse = Inputs(spark, folder).first_load()
    diagnostics_df = register_diagnostics_view(
        warehouse.dimension.read(), warehouse.read_prepared()
    )
    return _check(warehouse, DIAGNOSTICS_VIEW, diagnostics_df)


def run_declared_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full build and return the persisted result of every check, including anomaly checks.

    Anomaly checks group rows by source load date. They report all anomalies but fail only for those on the last day.
    """
    inputs = Inputs(spark, folder)
    warehouse = inputs.empty_warehouse()
    build_layers(
        warehouse, inputs.stores, EXPORTED_AT, full_refresh=True, by_source_time=True
    )
    results_df = stored_results(warehouse, EXPORTED_AT)
    return results_df.select(
        "table_name", "check_name", "severity", "observed", "failures", "status"
    )


def monitor_unified_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dimension's daily volume, score, distance and missing value metrics and flag anomalies.

    Rows are grouped by source load date so that an anomaly can be traced to the load that caused it.
    """
    inputs = Inputs(spark, folder)
    dimension_df = unify(_dated(inputs))
    return monitor_daily(
        inputs.empty_warehouse(),
        DIMENSION,
        dimension_df,
        suites.DIMENSION_SERIES,
        EXPORTED_AT,
    )


def monitor_unmatched_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalies in the daily volume, similarity, distance and score of unmatched stores' candidates.

    A spike in distance or a drop in similarity indicates which kind of defect a load introduced.
    """
    inputs = Inputs(spark, folder)
    prepared = _dated(inputs)
    diagnostics_df = unmatched_diagnostics(
        materialize(filter_unmatched_stores(unify(prepared))), prepared
    )
    return monitor_daily(
        inputs.empty_warehouse(),
        DIAGNOSTICS_VIEW,
        diagnostics_df,
        suites.DIAGNOSTICS_SERIES,
        EXPORTED_AT,
    )


def monitor_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute table-level name and coordinate metrics for each daily run and flag sudden changes.

    Each run covers all rows up to its date, so the first store far outside the usual area stands out.
    """
    inputs = Inputs(spark, folder)
    dimension_df = unify(_dated(inputs))
    return monitor_runs(
        inputs.empty_warehouse(),
        DIMENSION,
        dimension_df,
        suites.DIMENSION_RUN_SERIES,
        EXPORTED_AT,
    )


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the build's row counts, match rate, mean score and share of poor candidates.

    Returns a single row for a dashboard or a nightly run notification.
    """
    inputs = Inputs(spark, folder)
    dimension_df = materialize(inputs.dimension())
    return coverage.match_summary(
        dimension_df, unmatched_diagnostics(dimension_df, inputs.prepared)
    )


def match_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the match rate and mean score, overall and by nested geographic area.

    Shows where a source has missing coverage or poor geocoding.
    """
    return coverage.match_rate_by_area(Inputs(spark, folder).dimension())


def chain_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both sources' coverage of each retail chain's outlets.

    A chain with a low match rate is usually spelled differently in the two sources.
    """
    return coverage.chain_coverage(Inputs(spark, folder).dimension())


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 50 stores per quality tier for manual audit.

    Sampling depends only on the store ids, so repeated audits get the same stores.
    """
    return audits.review_sample(Inputs(spark, folder).dimension())


def _check(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    return check_tables(warehouse, {name: rows}, Run("check", EXPORTED_AT)).drop(
        "table_name"
    )


def _dated(inputs: Inputs) -> Prepared:
    """Prepare the store lists, preserving source load timestamps so that the rows form a time series."""
    return prepare_lists(inputs.stores, as_of=None)
