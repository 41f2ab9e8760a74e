"""Tests for full builds, trial builds and the auxiliary tables that jobs write."""

import pytest

from placelink.config import STOP_WORDS, MatchConfig
from placelink.operators.runs import find_unfinished_runs
from placelink.plans import ingestion
from placelink.plans.build import build_table
from placelink.plans.loading import load_stores
from placelink.queries.nightly import pending_deletions
from placelink.runtime import create_local_dataframe
from placelink.schemas import LANDED_STORES, STORE_FEED, STORE_LIST
from placelink.sources.warehouse import DIMENSION, Warehouse
from tests.support import (
    day,
    offset_latitude,
    collect_sorted_rows,
    create_tagged_stores_df,
)

PARIS, LYON = (48.8566, 2.3522), (45.764, 4.8357)


@pytest.fixture
def stores(spark):
    """Two store pairs: one that scores 85 and one that matches only with an extra stop word."""
    gi_rows = [(1, "Fournil", *PARIS), (2, "Dupont", *LYON)]
    th_rows = [
        (11, "Fournil", offset_latitude(PARIS[0], 120), PARIS[1]),
        (12, "ETABLISSEMENTS Dupont", *LYON),
    ]
    return create_tagged_stores_df(spark, gi_rows, th_rows)


def test_each_trial_build_uses_its_own_match_config(spark, warehouse, stores, tmp_path):
    load_stores(warehouse, stores, day(1))
    trial_warehouse = Warehouse(spark, str(tmp_path / "trial"))

    def build_and_get_matched_ids(**overrides):
        dimension_df = build_table(
            trial_warehouse, DIMENSION, warehouse, day(2), MatchConfig(**overrides)
        )
        return [
            gi_id
            for (gi_id,) in collect_sorted_rows(
                dimension_df.filter("record_status = 'MATCHED'"), "gi_original_id"
            )
        ]

    assert build_and_get_matched_ids(threshold=90) == []
    assert build_and_get_matched_ids(stop_words=(*STOP_WORDS, "ETABLISSEMENTS")) == [
        1,
        2,
    ]
    assert (
        build_and_get_matched_ids(threshold=90) == []
        and len(trial_warehouse.dimension.versions()) == 2
    )


def test_ingestion_quarantines_rejected_rows(spark, warehouse):
    stores_df = create_tagged_stores_df(
        spark,
        [(1, "Cave", *PARIS), (2, "Cave", *PARIS), (3, "Nulle part", 0.0, 0.0)],
        [],
    )
    deliveries = [(1, "GI", 1), (2, "gi", 1), (3, "TH", None)]
    feed_df = create_local_dataframe(
        spark,
        [
            (delivery_id, 1, source, store_id, "Cave", *LYON, None)
            for delivery_id, source, store_id in deliveries
        ],
        STORE_FEED,
    )
    # The unparseable latitude is deliberate test data.
    landed_df = create_local_dataframe(
        spark,
        [("a", "Cave", "48", "2", ""), ("b", "Cave", "north", "2", "")],
        LANDED_STORES,
    )

    ingestion.update_sources(warehouse, stores_df, feed_df, day(1))
    ingestion.land_stores(warehouse, "third_list", landed_df, day(1))
    ingestion.reconcile_source_rows(warehouse, stores_df, day(1))
    assert collect_sorted_rows(
        warehouse.quarantine("invalid_deliveries").read(), "delivery_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        warehouse.quarantine("third_list").read(), "id", "bad_field"
    ) == [("b", "latitude")]
    assert collect_sorted_rows(
        warehouse.quarantine("dropped_source_rows").read(), "id"
    ) == [(1,), (3,)]


def test_store_inserted_then_flagged_by_feed_is_pending_deletion(spark, tmp_path):
    deliveries = [
        (1, 1, "GI", 5, "Cave", *LYON, day(1)),
        (2, 2, "GI", 5, "TO DELETE", None, None, day(2)),
    ]
    create_local_dataframe(spark, deliveries, STORE_FEED).write.parquet(
        str(tmp_path / "store_feed.parquet")
    )
    for name in ("gi_stores", "th_stores"):
        create_local_dataframe(
            spark, [(1, "Fournil", *PARIS, None)], STORE_LIST
        ).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(
        pending_deletions(spark, str(tmp_path)), "id", "store_name", "requested_at"
    ) == [(5, "Cave", day(2))]
