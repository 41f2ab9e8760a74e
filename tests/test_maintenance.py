"""Tests for maintenance between nightly loads: purges, cleaning fixes, single-table refreshes and version audits."""

import pytest

from placelink.config import MatchConfig
from placelink.operators.changes import version_turnover
from placelink.operators.dating import SourceLoadTimes
from placelink.operators.dimension import unify
from placelink.operators.prepare import prepare_lists
from placelink.plans.audit import audit_versions
from placelink.plans.loading import (
    UnfinishedLoadError,
    load_stores,
    purge_stores,
    require_finished_loads,
)
from placelink.quality.metrics import build_metric_series, build_volume_series
from placelink.runtime import create_local_dataframe
from placelink.sources.table import Table
from placelink.sources.warehouse import DIMENSION
from tests.support import (
    TAGGED_STORES_SCHEMA,
    day,
    offset_latitude,
    collect_sorted_rows,
    create_tagged_stores_df,
)

PARIS = (48.8566, 2.3522)
LYON = (45.764, 4.8357)
NICE = (43.7034, 7.2663)
METZ = (49.1193, 6.1757)


@pytest.fixture
def fail_next_write(monkeypatch):
    """Return a function that makes the next write to the given table fail."""
    tables_to_fail = set()
    original_write = Table._write

    def fail_once(table, *args):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise ConnectionError(table.name)
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", fail_once)
    return tables_to_fail.add


def test_purge_rematches_orphaned_stores_and_recovers_from_write_failure(
    spark, warehouse, fail_next_write
):
    gi = [
        (1, "Fournil", *PARIS),
        (2, "Cave", *LYON),
        (3, "Tabac", *NICE),
        (4, "Fleurs", *METZ),
        (5, "Fleur", *METZ),
    ]
    th = [
        (1, "Fournil", *PARIS),
        (6, "Fournils", *PARIS),
        (7, "Cave", *LYON),
        (8, "Tabac", *NICE),
    ]
    load_stores(
        warehouse,
        create_tagged_stores_df(
            spark, [*gi, (None, "Kiosque", *METZ)], [*th, (9, "Fleurs", *METZ)]
        ),
        day(1),
    )
    keys_to_delete = [
        ("TH", 1),
        ("TH", 1),
        ("GI", 2),
        ("TH", 8),
        ("GI", 4),
        ("GI", None),
        ("TH", 99),
    ]
    requests_df = create_local_dataframe(
        spark, keys_to_delete, "source string, id long"
    )

    fail_next_write(DIMENSION)
    with pytest.raises(ConnectionError):
        purge_stores(warehouse, requests_df, day(2))
    with pytest.raises(UnfinishedLoadError):
        require_finished_loads(warehouse)
    for run_at in (day(2), day(2), day(3)):
        purged_df = purge_stores(warehouse, requests_df, run_at)
        assert collect_sorted_rows(
            purged_df, "gi_original_id", "th_original_id", "change_type", "updated_at"
        ) == [
            (1, 6, "INSERT", day(2)),
            (3, None, "INSERT", day(2)),
            (5, 9, "INITIAL_LOAD", day(1)),
            (None, 7, "INSERT", day(2)),
            (None, None, "INITIAL_LOAD", day(1)),
        ]
    remaining_ids = [
        collect_sorted_rows(df, "original_id") for df in warehouse.read_prepared()
    ]
    assert remaining_ids == [[(1,), (3,), (5,), (None,)], [(6,), (7,), (9,)]]
    assert warehouse.audit_log.read().count() == 3
    assert collect_sorted_rows(audit_versions(warehouse)) == [
        (0, "BUILD", day(1), 1, 7, 5, 7, 0, 1),
        (1, "PURGE", day(2), 2, 5, 2, 3, 5, 1),
        (2, "PURGE", day(3), 3, 5, 2, 0, 0, 1),
    ]


def test_turnover_deduplicates_ids_and_counts_reappearing_ids_as_added(spark):
    ids_by_version = (["a", "a", "b"], [], ["a", "c"], ["c", "c"])
    schema = "store_id string, record_status string"
    versions = [
        create_local_dataframe(
            spark, [(key, "MATCHED" if key == "a" else "") for key in keys], schema
        )
        for keys in ids_by_version
    ]
    assert collect_sorted_rows(version_turnover(versions)) == [
        (0, 3, 2, 2, 0),
        (1, 0, 0, 0, 2),
        (2, 2, 1, 2, 0),
        (3, 2, 0, 0, 1),
    ]


def test_dimension_row_uses_latest_timestamp_of_its_source_listings(spark):
    listings = [
        ("GI", 1, "Meridien", 45.1, -0.0001, day(3)),
        ("TH", 1, "Meridien", 45.1, 0.0001, day(5)),
        ("GI", 2, None, *LYON, day(2)),
        ("TH", 2, None, *LYON, day(7)),
        ("GI", 3, "Cave", *NICE, None),
    ]
    stores_df = create_local_dataframe(spark, listings, TAGGED_STORES_SCHEMA)
    timestamped_df = SourceLoadTimes(stores_df).of_dimension(
        unify(prepare_lists(stores_df, day(9)), MatchConfig(across_cells=True))
    )
    timestamps = collect_sorted_rows(
        timestamped_df, "gi_original_id", "th_original_id", "updated_at"
    )
    assert timestamps == [
        (1, 1, day(5)),
        (2, None, day(2)),
        (3, None, None),
        (None, 2, day(7)),
    ]
