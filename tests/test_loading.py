"""Tests for nightly loads: load modes, idempotency and failure recovery."""

from functools import partial

import pytest

from placelink.config import MatchConfig
from placelink.operators import changes
from placelink.operators.history import build_dimension_history
from placelink.plans.loading import Mode, LoadStep, load_stores, retire_superseded
from placelink.runtime import create_local_dataframe
from placelink.sources.readers import MissingColumnsError
from placelink.sources.table import Table
from placelink.sources.warehouse import Warehouse
from tests.support import day, collect_sorted_rows, create_tagged_stores_df

BAKERY = (48.8566, 2.3522)
FLORIST = (45.764, 4.8357)


@pytest.fixture
def first_night(spark):
    return create_tagged_stores_df(
        spark,
        [(1, "Fournil", *BAKERY), (2, "Fleurs", *FLORIST)],
        [(11, "Fournil", *BAKERY)],
    )


@pytest.fixture
def second_night(spark):
    """Return the next snapshot, in which GI renames the bakery and TH adds the florist."""
    gi = [(1, "Fournils", *BAKERY), (2, "Fleurs", *FLORIST)]
    return create_tagged_stores_df(
        spark, gi, [(11, "Fournil", *BAKERY), (12, "Fleurs", *FLORIST)]
    )


def stored(warehouse):
    return collect_sorted_rows(
        warehouse.dimension.read(), "store_name", "record_status", "change_type"
    )


def test_incremental_loads_are_append_only_until_superseded_rows_are_retired(
    warehouse, first_night, second_night
):
    load_stores(warehouse, first_night, day(1))
    load_stores(warehouse, second_night, day(2))
    matches = [("Fleurs", "MATCHED", "INSERT"), ("Fournil", "MATCHED", "INITIAL_LOAD")]
    assert stored(warehouse) == [("Fleurs", "GI_ONLY", "INITIAL_LOAD"), *matches]
    assert not warehouse.dimension.versions()[-1].replaces

    retire_superseded(warehouse, day(2, 12))
    load_stores(warehouse, second_night, day(3))
    assert stored(warehouse) == matches
    assert collect_sorted_rows(warehouse.audit_log.read(), "rows_affected") == [
        (2,),
        (2,),
        (2,),
        (3,),
    ]


def test_merge_recovers_from_each_write_failure_and_is_idempotent(
    spark, warehouse, first_night, second_night, monkeypatch
):
    load_stores(warehouse, first_night, day(1), keep_history=True)
    tables_to_fail = [
        "th_prepared",
        "stores_history",
        "stores_unified",
        "transformation_logs",
    ]
    original_write = Table._write

    def fail_once(table, *args):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise ConnectionError(table.name)
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", fail_once)
    for table_name in list(tables_to_fail):
        with pytest.raises(ConnectionError, match=table_name):
            load_stores(
                Warehouse(spark, warehouse.root),
                second_night,
                day(2),
                Mode.MERGE,
                keep_history=True,
            )
    for _ in range(2):
        load_stores(
            Warehouse(spark, warehouse.root),
            second_night,
            day(2),
            Mode.MERGE,
            keep_history=True,
        )

    tables = (
        *warehouse.prepared.values(),
        warehouse.dimension,
        warehouse.history,
        warehouse.audit_log,
    )
    assert [len(table.versions()) for table in tables] == [2] * 5
    history_df = build_dimension_history(warehouse.history.read())
    assert collect_sorted_rows(
        history_df, "store_name", "change_type", "valid_from", "valid_to"
    ) == [
        ("Fleurs", "INITIAL_LOAD", day(1), None),
        ("Fleurs", "INSERT", day(2), None),
        ("Fournil", "INITIAL_LOAD", day(1), day(2)),
        ("Fournils", "SCORE_CHANGED", day(2), None),
    ]


def test_load_with_stale_timestamp_or_missing_column_writes_nothing(
    warehouse, first_night
):
    load_stores(
        warehouse, first_night, day(2), Mode.FULL_REFRESH, stop_after=LoadStep.PREPARE
    )
    for run_at, mode in ((day(1), Mode.FULL_REFRESH), (day(2), Mode.INCREMENTAL)):
        with pytest.raises(ValueError, match="must be later"):
            load_stores(warehouse, first_night, run_at, mode)
    with pytest.raises(MissingColumnsError):
        load_stores(warehouse, first_night.drop("name"), day(3))
    assert [len(table.versions()) for table in warehouse.prepared.values()] == [1, 1]


def test_changing_stop_words_requires_full_refresh(spark, warehouse, first_night):
    load_stores(warehouse, first_night, day(1), stop_after=LoadStep.PREPARE)
    new_config = MatchConfig(stop_words=("ETS",))
    load = partial(
        load_stores,
        Warehouse(spark, warehouse.root),
        first_night,
        config=new_config,
        stop_after=LoadStep.PREPARE,
    )
    for mode in (Mode.INCREMENTAL, Mode.MERGE):
        with pytest.raises(ValueError, match="other stop words"):
            load(day(2), mode)
    load(day(2), Mode.FULL_REFRESH)
    load(day(3), Mode.INCREMENTAL)


def test_merge_quarantines_ambiguous_keys_and_preserves_existing_audit_entries(
    spark, warehouse
):
    null_ids_df = create_tagged_stores_df(
        spark, [(None, "Fournil", *BAKERY), (None, "Fleurs", *FLORIST)], []
    )
    load_stores(warehouse, null_ids_df, day(1))
    [first_entry] = collect_sorted_rows(warehouse.audit_log.read())
    load_stores(warehouse, null_ids_df, day(2), Mode.MERGE)
    assert collect_sorted_rows(
        warehouse.quarantine("ambiguous_keys").read(), "store_name"
    ) == [("Fleurs",), ("Fournil",)]
    entries = collect_sorted_rows(warehouse.audit_log.read())
    assert len(entries) == 2 and first_entry in entries


def test_changes_are_classified_and_upsert_updates_only_specified_columns(spark):
    schema = """store_id string, match_score double, record_status string, store_name string, latitude double,
        longitude double, note string, updated_at timestamp, change_type string, previous_updated_at timestamp"""

    def make_row(key, run_day, score=95.0, status="MATCHED", name="Cave", latitude=1.0):
        return (
            key,
            score,
            status,
            name,
            latitude,
            2.0,
            f"day {run_day}",
            day(run_day),
            "INITIAL_LOAD",
            None,
        )

    keys = [
        "same",
        "score",
        "status",
        "name",
        "moved",
        "nulled",
        "twice",
        "twice",
        "sent twice",
        "gone",
    ]
    existing_df = create_local_dataframe(
        spark, [make_row(key, 1) for key in keys], schema
    )
    incoming_rows = [
        *(
            make_row(key, 2)
            for key in ("same", "twice", "sent twice", "sent twice", "new", "new")
        ),
        make_row("score", 2, score=85.0, name=None),
        make_row("status", 2, status="GI_ONLY"),
        make_row("name", 2, name="cave"),
        make_row("moved", 2, latitude=1.5),
        make_row("nulled", 2, name=None),
    ]
    classified_df = changes.classify_changes(
        create_local_dataframe(spark, incoming_rows, schema), existing_df
    )
    assert collect_sorted_rows(
        classified_df, "store_id", "change_type", "previous_updated_at"
    ) == [
        ("moved", "LOCATION_CHANGED", day(1)),
        ("name", "NAME_CHANGED", day(1)),
        *[("new", "INSERT", None)] * 2,
        ("score", "SCORE_CHANGED", day(1)),
        *[("sent twice", "AMBIGUOUS_KEY", None)] * 2,
        ("status", "STATUS_CHANGED", day(1)),
        ("twice", "AMBIGUOUS_KEY", None),
    ]
    merged_rows = collect_sorted_rows(
        changes.merge_upsert(existing_df, classified_df, ["store_name"]),
        "store_id",
        "store_name",
        "note",
    )
    assert len(merged_rows) == len(keys) + 2
    assert {
        ("score", None, "day 1"),
        ("gone", "Cave", "day 1"),
        ("new", "Cave", "day 2"),
    } <= set(merged_rows)
