"""Helpers for running available-now streams and processing each delivery exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.sources.table import Table
from placelink.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch available since the job's last checkpoint, then return.

    The checkpoint is stored alongside the job's tables so that they are moved and restored together.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{job}"
    ).start().awaitTermination()


def batch_run_name(job: str, batch_id: int) -> str:
    """Return a deterministic run name for a micro-batch, which makes replayed writes idempotent."""
    return f"{job}-{batch_id}"


def get_inbox_table(warehouse: Warehouse, job: str) -> Table:
    """Return the table of a job's deduplicated deliveries, each tagged with its ``micro_batch`` id."""
    return warehouse.table("source", f"{job}_inbox")


def consume_deliveries(
    warehouse: Warehouse,
    job: str,
    feed: DataFrame,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Consume all available deliveries, calling ``handler(new_deliveries, run_name)`` per micro-batch.

    Deliveries are deduplicated and stored in the job's inbox before the handler runs. A retry passes
    the same rows with the same run name, so writes under that name happen exactly once.
    """
    inbox = get_inbox_table(warehouse, job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_name = batch_run_name(job, batch_id)
        new_deliveries = _deduplicate_deliveries(batch_df, inbox).withColumn(
            "micro_batch", F.lit(batch_id).cast("long")
        )
        handler(
            inbox.read_written(inbox.append(new_deliveries, run_name)).drop(
                "micro_batch"
            ),
            run_name,
        )

    process_available_batches(warehouse, job, feed, process_batch)


def _deduplicate_deliveries(batch_df: DataFrame, inbox: Table) -> DataFrame:
    distinct_df = batch_df.distinct()
    if not inbox.exists():
        return distinct_df
    # Ids increase in arrival order, so this lower bound lets the scan skip nearly all inbox files.
    min_id = batch_df.agg(F.min("delivery_id")).first()[0]
    recent_df = inbox.read().filter(F.col("delivery_id") >= F.lit(min_id))
    return distinct_df.join(recent_df.select("delivery_id"), "delivery_id", "left_anti")
