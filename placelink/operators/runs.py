"""Query the audit log and the version registry across any number of databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.rules import first_matching_label
from placelink.functions.times import week_start
from placelink.operators.joins import lookup_join
from placelink.operators.ranking import top_k_per_group, with_previous
from placelink.runtime import materialize

SUCCESS = "SUCCESS"
WRITTEN = "WRITTEN"
PASSED = "PASSED"
FAILED = "FAILED"
ROLLED_BACK = "ROLLED_BACK"

# Conditions that identify a run's first incomplete step, evaluated over all its log rows and registry events.
_PROBLEM_CONDITIONS = {
    "NOT_LOGGED": "count(status) = 0",
    "RUN_FAILED": f"count_if(status = '{SUCCESS}') = 0",
    "NOT_REGISTERED": f"count_if(action = '{WRITTEN}') = 0",
    "NOT_AUDITED": f"count_if(action IN ('{PASSED}', '{FAILED}')) = 0",
}


def get_active_versions(events: DataFrame) -> DataFrame:
    """Return the active version and the rollback target for each database.

    A version is servable if it passed its checks and has never failed them or been rolled back.
    Out-of-order and duplicate events do not affect the result.
    """
    is_excluded_sql = f"any(action IN ('{FAILED}', '{ROLLED_BACK}'))"
    versions = events.groupBy("database_name", "version_id").agg(
        F.expr(
            f"if({is_excluded_sql}, NULL, min(event_at) FILTER (WHERE action = '{PASSED}')) AS passed_at"
        )
    )
    counts = versions.groupBy("database_name").agg(
        F.count("*").alias("versions"), F.count("passed_at").alias("servable_versions")
    )
    latest_first = [F.desc("passed_at"), F.desc("version_id")]
    latest = top_k_per_group(
        versions.filter(F.isnotnull("passed_at")),
        ["database_name"],
        latest_first,
        2,
        "age",
    )
    active_versions = latest.groupBy("database_name").agg(
        F.expr("max(if(age = 1, version_id, NULL)) AS active_version"),
        F.max("passed_at").alias("passed_at"),
        F.expr("max(if(age = 2, version_id, NULL)) AS rollback_version"),
    )
    return active_versions.join(counts, "database_name", "right")


def find_unfinished_runs(audit_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return incomplete runs, flagged as ``superseded`` if a later run completed in the same database."""
    run_key = ["database_name", "invocation_id"]
    run_events = audit_log.selectExpr(
        *run_key, "status", "created_at AS seen_at"
    ).unionByName(
        events.selectExpr(*run_key, "action", "event_at AS seen_at"),
        allowMissingColumns=True,
    )
    runs = materialize(
        run_events.filter(F.isnotnull("invocation_id"))
        .groupBy(*run_key)
        .agg(
            first_matching_label(_PROBLEM_CONDITIONS).alias("problem"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )
    last_completed = (
        runs.filter(F.isnull("problem"))
        .groupBy("database_name")
        .agg(F.max("last_seen_at").alias("complete_at"))
    )
    return lookup_join(
        runs.filter(F.isnotnull("problem")), last_completed, ["database_name"], "left"
    ).selectExpr(*runs.columns, "(complete_at > last_seen_at) IS TRUE AS superseded")


def summarize_run_log(audit_log: DataFrame) -> DataFrame:
    """Summarize runs, failures, durations and row count drops between successful builds, per table and week."""
    table_key = ["database_name", "target_name", "model_name"]
    succeeded = F.col("status") == SUCCESS
    runs = audit_log.distinct().select(
        *table_key,
        "run_started_at",
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("execution_duration_seconds")).alias("seconds"),
        F.when(succeeded, F.col("rows_affected")).alias("size"),
    )
    # Group runs without a row count separately, so the others are compared with the last known count.
    runs = runs.withColumn("sized", F.isnotnull("size"))
    lagged = with_previous(
        runs, [*table_key, "sized"], ["run_started_at", "size"], ["size"]
    )
    return lagged.groupBy(
        *table_key, week_start(F.col("run_started_at").cast("date")).alias("week_start")
    ).agg(
        F.count("*").alias("runs"),
        F.expr("count_if(succeeded IS NOT TRUE) AS failed_runs"),
        # An exact median is cheap: Spark keeps one count per distinct value, and whole seconds have low cardinality.
        F.median("seconds").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.expr("count_if(size < previous.size) AS shrinking_runs"),
    )
