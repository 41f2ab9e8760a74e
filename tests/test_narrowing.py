"""Test that spatial pruning drops irrelevant rows without losing match candidates or affected stores."""

from random import Random

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.operators import narrowing
from placelink.operators.feed import get_affected_rows, apply_feed
from placelink.operators.narrowing import StoreCells, prune_to_match_candidates
from placelink.plans.loading import LoadStep, load_stores
from placelink.runtime import create_local_dataframe
from placelink.schemas import STORE_FEED
from tests.support import (
    day,
    executed_plan,
    great_circle_meters,
    collect_sorted_rows,
    random_positions,
    create_tagged_stores_df,
)

PARIS = (48.8566, 2.3522)
LYON = (45.764, 4.8357)
LILLE = (50.6292, 3.0573)
POSITIONS_SCHEMA = "latitude double, longitude double"


def test_cell_filter_is_pushed_down_to_table_sorted_by_cell(
    spark, warehouse, monkeypatch
):
    gi_rows = [(1, "Cave", *LILLE), (2, "Cave", *PARIS), (3, "Cave", *LYON)]
    load_stores(
        warehouse,
        create_tagged_stores_df(spark, gi_rows, []),
        day(1),
        stop_after=LoadStep.PREPARE,
    )
    prepared_df = warehouse.read_prepared().gi
    probes_df = create_local_dataframe(spark, [PARIS, (None, None)], POSITIONS_SCHEMA)
    assert [row.original_id for row in prepared_df.collect()] == [3, 2, 1]

    [pruned_df] = prune_to_match_candidates([prepared_df], probes_df, DEFAULT_CONFIG)
    assert collect_sorted_rows(pruned_df, "original_id") == [(2,)]
    assert "GreaterThanOrEqual(geohash_1200m,u09tvw)" in executed_plan(pruned_df)
    assert prune_to_match_candidates([prepared_df], probes_df.limit(0), DEFAULT_CONFIG)[
        0
    ].isEmpty()
    monkeypatch.setattr(narrowing, "BROADCAST_KEYS", 1)
    assert (
        prune_to_match_candidates([prepared_df], probes_df, DEFAULT_CONFIG)[0].count()
        == 3
    )


def test_cross_cell_pruning_keeps_all_stores_within_radius_even_at_pole(spark):
    positions = random_positions(Random(1), per_place=800, degrees=0.03)
    probes = positions[::100]
    tables = [create_local_dataframe(spark, positions, POSITIONS_SCHEMA)]
    [pruned_df] = prune_to_match_candidates(
        tables,
        create_local_dataframe(spark, probes, POSITIONS_SCHEMA),
        MatchConfig(across_cells=True),
    )
    within_radius = {
        position
        for position in positions
        if any(great_circle_meters(position, probe) < 150 for probe in probes)
    }
    retained_positions = set(collect_sorted_rows(pruned_df))
    assert (
        within_radius <= retained_positions
        and len(retained_positions) < len(positions) / 2
    )


def test_relocating_store_restores_its_duplicate_in_previous_cell(spark, warehouse):
    stores_df = create_tagged_stores_df(
        spark, [(1, "Cave", *PARIS), (2, "Cave", *PARIS), (3, "Fleurs", *LILLE)], []
    )
    feed_df = create_local_dataframe(
        spark, [(1, 1, "GI", 2, "Cave", *LYON, day(1))], STORE_FEED
    )
    updated_df = apply_feed(stores_df, feed_df)
    changed_cells = StoreCells(get_affected_rows(stores_df, feed_df, batch_no=1))
    assert collect_sorted_rows(changed_cells.of_list(updated_df), "id") == [(1,), (2,)]

    load_stores(warehouse, stores_df, day(1), stop_after=LoadStep.PREPARE)
    load_stores(
        warehouse,
        updated_df,
        day(2),
        stop_after=LoadStep.PREPARE,
        changed=changed_cells,
    )
    loaded_rows = collect_sorted_rows(
        warehouse.read_prepared().gi, "updated_at", "original_id"
    )
    assert loaded_rows == [(day(1), 2), (day(1), 3), (day(2), 1), (day(2), 2)]
