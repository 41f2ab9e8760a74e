"""Test that streaming jobs produce the same results regardless of micro-batch boundaries or failures."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from placelink.operators.prepare import tag_source
from placelink.plans.loading import load_stores
from placelink.queries.inputs import EXPORTED_AT, Inputs
from placelink.queries.plain_sql import statement
from placelink.runtime import create_local_dataframe
from placelink.schemas import STORE_FEED, STORE_LIST
from placelink.sources.readers import read_stream
from placelink.sources.table import Table
from placelink.sources.warehouse import Warehouse
from placelink.streaming import dimension, matching, monitors, stores
from tests.support import assert_same_rows, day, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def feed(spark, folder, tmp_path):
    """Stream the feed as three overlapping micro-batches whose boundaries fall within nightly batches."""
    deliveries = pq.read_table(folder / "store_feed.parquet")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    tenth = len(deliveries) // 10
    for index, batch in enumerate(
        [
            deliveries[: 2 * tenth],
            deliveries[tenth : 5 * tenth],
            deliveries[4 * tenth :],
        ]
    ):
        pq.write_table(batch, feed_dir / f"{index}.parquet")
        os.utime(feed_dir / f"{index}.parquet", (index + 1, index + 1))
    return read_stream(spark, str(feed_dir), STORE_FEED, files_per_batch=1)


def fail_after_write(monkeypatch, table_name, version_number):
    """Inject a single failure after the table version is written but before its step is marked complete."""
    original_write, failures = Table._write, []

    def write_then_fail(table, *args):
        version = original_write(table, *args)
        if (table.name, version.number) == (
            table_name,
            version_number,
        ) and not failures:
            failures.append(version)
            raise ConnectionError("lost after writing")
        return version

    monkeypatch.setattr(Table, "_write", write_then_fail)


def unify(warehouse, feed, inputs):
    load_stores(warehouse, inputs.stores, EXPORTED_AT)
    dimension.stream_unify(warehouse, feed, EXPORTED_AT)
    assert (
        warehouse.audit_log.read().count()
        == len(warehouse.dimension.versions())
        == len(inputs.nights())
    )
    return warehouse.dimension


JOBS = {
    "stream_unify": ("stores_unified", unify),
    "stream_latest_stores": (
        "latest_stores",
        lambda warehouse, feed, _: stores.upsert_latest_stores(warehouse, feed),
    ),
    "stream_prepared_survivors": (
        "prepared_survivors",
        lambda warehouse, feed, _: stores.upsert_survivors(warehouse, feed),
    ),
    "stream_match_arrivals": (
        "arrival_matches",
        lambda warehouse, feed, inputs: matching.match_arrivals(
            warehouse, feed, inputs.prepared
        ),
    ),
    "stream_pair_arrivals": (
        "arrival_pairs",
        lambda warehouse, feed, _: matching.pair_arrivals(warehouse, feed),
    ),
    "stream_hourly_quality": (
        "hourly_feed_quality",
        lambda warehouse, feed, _: monitors.track_hourly_quality(warehouse, feed),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_restarted_after_failure_matches_batch_result(
    spark, warehouse, feed, folder, name, monkeypatch
):
    (table_name, job), inputs = JOBS[name], Inputs(spark, folder)
    fail_after_write(monkeypatch, table_name, 2)
    with pytest.raises(
        (StreamingQueryException, ConnectionError), match="lost after writing"
    ):
        job(warehouse, feed, inputs)
    result = job(Warehouse(spark, warehouse.root), feed, inputs)
    assert_same_rows(result.read().toArrow(), run_sql(statement(name), folder))


def write_feed_file(folder, *deliveries):
    """Adds a file of ``(delivery_id, batch_no, source, name)`` to a feed. All stores are on one spot."""
    folder.mkdir(exist_ok=True)
    file_number = len(list(folder.iterdir())) + 1
    rows = [
        (delivery_id, batch_no, source, delivery_id, name, 48.1, 2.1, None)
        for delivery_id, batch_no, source, name in deliveries
    ]
    records = [dict(zip(STORE_FEED.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(STORE_FEED)),
        folder / f"{file_number}.parquet",
    )
    os.utime(folder / f"{file_number}.parquet", (file_number, file_number))


def load_feed(warehouse, folder, keep_open=False):
    feed = read_stream(warehouse.spark, str(folder), STORE_FEED, files_per_batch=1)
    dimension.stream_unify(warehouse, feed, day(1), keep_open=keep_open)


# Nightly batch 1 spans both files; of its two duplicate stores, only the higher id survives deduplication.
EARLY_DELIVERIES = [(1, 1, "GI", "Cave"), (3, 2, "GI", "Fleurs")]
LATE_DELIVERIES = [
    (2, 1, "GI", "Cave"),
    (3, 2, "GI", "Fleurs"),
    (4, 1, "unknown", "Tabac"),
]


def assert_loaded_in_nightly_batches(warehouse):
    loaded_rows = collect_sorted_rows(
        warehouse.dimension.read(), "gi_original_id", "updated_at", "change_type"
    )
    assert loaded_rows == [(2, day(2), "INITIAL_LOAD"), (3, day(3), "INSERT")]
    assert collect_sorted_rows(warehouse.read_prepared().gi, "original_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("invalid_arrivals").read(), "delivery_id"
    ) == [(4,)]


def test_nightly_batch_spanning_files_loads_once_and_open_batch_is_deferred(
    warehouse, tmp_path
):
    write_feed_file(tmp_path / "feed", *EARLY_DELIVERIES)
    write_feed_file(tmp_path / "feed", *LATE_DELIVERIES)
    load_feed(warehouse, tmp_path / "feed", keep_open=True)
    assert collect_sorted_rows(warehouse.dimension.read(), "gi_original_id") == [(2,)]
    load_feed(warehouse, tmp_path / "feed")
    assert_loaded_in_nightly_batches(warehouse)
    assert warehouse.audit_log.read().count() == 2


def test_late_delivery_replays_its_nightly_batch_even_after_failure(
    warehouse, tmp_path, monkeypatch
):
    write_feed_file(tmp_path / "feed", *EARLY_DELIVERIES)
    load_feed(warehouse, tmp_path / "feed")
    write_feed_file(tmp_path / "feed", *LATE_DELIVERIES)
    fail_after_write(monkeypatch, "gi_prepared", 3)
    with pytest.raises(ConnectionError):
        load_feed(warehouse, tmp_path / "feed")
    load_feed(warehouse, tmp_path / "feed")
    assert_loaded_in_nightly_batches(warehouse)

    write_feed_file(tmp_path / "feed", (5, 2, "TH", "Fleurs"))
    for _repeat in range(2):
        load_feed(warehouse, tmp_path / "feed")
    assert collect_sorted_rows(
        warehouse.dimension.read(), "gi_original_id", "th_original_id"
    ) == [(2, None), (3, 5)]
    assert warehouse.audit_log.read().count() == 5


def test_late_rows_shorten_split_and_remove_freshness_gaps(spark, warehouse, tmp_path):
    def ingest_and_collect_gaps(*timestamps):
        rows = [(1, "Cave", 1.0, 1.0, updated_at) for updated_at in timestamps]
        create_local_dataframe(spark, rows, STORE_LIST).write.mode("append").parquet(
            str(tmp_path / "list")
        )
        stream_df = tag_source(
            read_stream(spark, str(tmp_path / "list"), STORE_LIST), "GI"
        )
        return collect_sorted_rows(
            monitors.track_freshness_gaps(warehouse, stream_df).read(),
            "silent_from",
            "gap_hours",
            "status",
        )

    assert ingest_and_collect_gaps(day(7), day(1), None, day(9)) == [
        (day(1), 144, "error"),
        (day(7), 48, "warn"),
    ]
    assert ingest_and_collect_gaps(day(8), day(2, 1)) == [
        (day(1), 25, "warn"),
        (day(2, 1), 119, "error"),
    ]
