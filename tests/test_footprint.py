"""Tests that jobs minimize shuffle volume and clean up intermediate files. All store data is synthetic."""

import uuid
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from placelink.config import STOP_WORDS, MatchConfig
from placelink.functions.packing import (
    pack_hashes,
    restore_derived_columns,
    slimmed,
    unpack_hashes,
)
from placelink.operators import (
    changes,
    deletion,
    diagnostics,
    feed,
    history,
    name_search,
    narrowing,
    sieve,
)
from placelink.operators.dating import SourceLoadTimes
from placelink.operators.dimension import (
    assemble_dimension,
    filter_status,
    unify,
    drop_superseded_rows,
)
from placelink.operators.joins import lookup_join
from placelink.operators.matching import find_best_matches
from placelink.operators.pairing import find_accepted_pairs
from placelink.operators.prepare import (
    Prepared,
    filter_source,
    prepare_lists,
    prepare_source,
)
from placelink.plans.loading import (
    Mode,
    LoadStep,
    load_dimension,
    load_source,
    load_stores,
)
from placelink.queries import nightly
from placelink.queries.inputs import Inputs
from placelink.runtime import (
    get_checkpoint_folder,
    create_local_dataframe,
    materialize,
    temporary_steps,
)
from placelink.schemas import STORE_FEED
from placelink.sources.warehouse import Warehouse
from placelink.streaming.dimension import stream_unify
from tests.support import (
    day,
    offset_latitude,
    collect_sorted_rows,
    create_tagged_stores_df,
)

NUM_STORES = 4000


def measure_shuffle_per_store(spark, job):
    """Run a job and return its shuffle write rows and bytes, divided by the number of stores per source."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return {
        "rows": sum(stage.shuffleWriteRecords() for stage in stages) / NUM_STORES,
        "bytes": sum(stage.shuffleWriteBytes() for stage in stages) / NUM_STORES,
    }


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcasting disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def stores(session):
    """Generate GI and TH listings with ten stores per street and an 80% match rate."""
    ids_df = session.range(NUM_STORES, numPartitions=1).selectExpr(
        "explode(array('GI', 'TH')) AS source", "id"
    )
    name_expr = (
        "substr(md5(if(id % 5 = 0, concat(source, id), string(id))), 1, 10) AS name"
    )
    coordinate_exprs = [
        "40 + id DIV 10 * 0.02D + id % 10 * 0.0001D AS latitude",
        "2.1D AS longitude",
    ]
    return materialize(
        ids_df.selectExpr(
            "source",
            "id",
            name_expr,
            *coordinate_exprs,
            "timestamp(NULL) AS updated_at",
        )
    )


@pytest.fixture(scope="module")
def deliveries(session):
    rows = [
        (1, 1, "GI", 1, "Cave", 45.0, 3.0, day(1)),
        (2, 1, "TH", 2, "TO DELETE", None, None, day(1)),
    ]
    return create_local_dataframe(session, rows, STORE_FEED)


@pytest.fixture(scope="module")
def prepared(stores):
    return prepare_lists(stores, day(1))


@pytest.fixture(scope="module")
def dimension(prepared):
    return materialize(unify(prepared))


@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull", "roomy"])
def test_bloom_filter_join_matches_lookup_join(session, words, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = session.range(300).selectExpr("nullif(id % 100, 7) AS key", "id")
    lookup_df = session.range(30).selectExpr("nullif(id * 5, 0) AS key", "id AS value")
    for how in ("inner", "left", "left_semi", "left_anti"):
        args = (df, lookup_df, ["key"], how)
        assert collect_sorted_rows(
            sieve.bloom_filter_join(*args)
        ) == collect_sorted_rows(lookup_join(*args))


def test_small_feed_does_not_shuffle_source_tables(session, stores, deliveries):
    assert (
        measure_shuffle_per_store(session, feed.apply_feed(stores, deliveries).collect)[
            "rows"
        ]
        < 0.1
    )


def test_pruning_keeps_only_changed_and_duplicate_ids(dimension):
    renamed_df = dimension.withColumn(
        "store_name", F.expr("if(gi_original_id = 1, 'Cave', store_name)")
    )
    incoming_df = renamed_df.union(dimension.filter("gi_original_id = 2"))
    pruned_dfs = changes.prune_unchanged_rows(incoming_df, dimension)
    assert [collect_sorted_rows(df, "gi_original_id") for df in pruned_dfs] == [
        [(1,), (2,), (2,)],
        [(1,), (2,)],
    ]
    assert collect_sorted_rows(
        changes.classify_changes(*pruned_dfs)
    ) == collect_sorted_rows(changes.classify_changes(incoming_df, dimension))


def test_load_removes_only_its_own_checkpoints(spark, warehouse):
    stores = materialize(
        create_tagged_stores_df(
            spark, [(1, "Cave", 48.0, 2.0)], [(2, "Cave", 48.0, 2.0)]
        )
    )
    existing_checkpoints = set(Path(get_checkpoint_folder(spark)).iterdir())
    for run_day in (1, 2):
        load_stores(warehouse, stores, day(run_day), Mode.MERGE)
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == existing_checkpoints
    assert warehouse.dimension.read().count() == 1


def test_materialize_leaves_session_config_unchanged(session):
    with temporary_steps(session):
        assert materialize(session.range(3).repartition(2)).count() == 3
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_computing_valid_to_does_not_shuffle_single_version_stores(session, dimension):
    changed_df = history.build_history_entries(
        dimension.filter("gi_original_id = 1"), day(2)
    )
    entries_df = history.build_history_entries(dimension, day(1)).union(changed_df)
    assert (
        measure_shuffle_per_store(
            session, lambda: history.build_dimension_history(entries_df).collect()
        )["bytes"]
        < 40
    )
    assert collect_sorted_rows(
        history.build_dimension_history(entries_df).filter("NOT is_current"), "valid_to"
    ) == [(day(2),)]


def test_packing_preserves_hashes_that_cannot_be_recomputed(prepared):
    overrides = {
        "name_cleaned": F.expr(
            "CASE original_id WHEN 1 THEN 'CAVE' WHEN 2 THEN NULL ELSE name_cleaned END"
        ),
        "generated_id": F.expr("if(original_id = 3, NULL, generated_id)"),
    }
    df = prepared.gi.withColumns(overrides)
    assert collect_sorted_rows(
        pack_hashes(df).filter("name_hash != '' OR generated_id != ''"), "original_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(unpack_hashes(pack_hashes(df))) == collect_sorted_rows(
        df
    )


def test_unlinked_store_ids_skip_connected_components(session, dimension):
    moved_df = dimension.filter("gi_original_id = 1").withColumn(
        "store_id", F.lit("moved")
    )
    entries_df = history.build_history_entries(dimension, day(1)).union(
        history.build_history_entries(moved_df, day(2))
    )
    keys = []
    assert (
        measure_shuffle_per_store(
            session,
            lambda: keys.extend(history.assign_stable_store_keys(entries_df).collect()),
        )["rows"]
        < 4
    )
    assert sorted(row.family_size for row in keys) == [1] * (dimension.count() - 1) + [
        2,
        2,
    ]
    assert [row.store_id for row in keys if row.stable_key != row.store_id] == ["moved"]


def test_name_search_shuffles_only_probed_buckets_and_supports_multiple_passes(
    session, stores, monkeypatch
):
    probe_overrides = {"latitude": F.lit(0.0), "name": F.concat("name", F.lit("s"))}
    listings_df = stores.union(stores.filter("id < 20").withColumns(probe_overrides))
    matches = []
    assert (
        measure_shuffle_per_store(
            session,
            lambda: matches.extend(
                collect_sorted_rows(name_search.find_similar_names(listings_df))
            ),
        )["rows"]
        < 3
    )
    monkeypatch.setattr(name_search, "SIEVE_KEYS", 300)
    assert (
        len(matches) == 32
        and collect_sorted_rows(name_search.find_similar_names(listings_df)) == matches
    )


def test_turnover_shuffles_each_id_once_and_supports_many_versions(session, dimension):
    assert (
        measure_shuffle_per_store(
            session, changes.version_turnover([dimension] * 2).collect
        )["bytes"]
        < 100
    )
    duplicate_ids_df, distinct_ids_df, empty_df = (
        create_local_dataframe(
            session,
            [(key, "MATCHED") for key in keys],
            "store_id string, record_status string",
        ).coalesce(1)
        for keys in ("aa", "ab", "")
    )
    assert collect_sorted_rows(
        changes.version_turnover(
            [duplicate_ids_df] * 63
            + [distinct_ids_df, duplicate_ids_df, empty_df, empty_df, distinct_ids_df]
        )
    ) == [
        (0, 2, 2, 1, 0),
        *((version, 2, 2, 0, 0) for version in range(1, 63)),
        (63, 2, 2, 1, 0),
        (64, 2, 2, 0, 1),
        (65, 0, 0, 0, 1),
        (67, 2, 2, 2, 0),
    ]


def test_rebuild_shuffles_each_store_once_and_drift_shuffles_only_hashes(
    session, prepared, dimension
):
    assert (
        measure_shuffle_per_store(session, lambda: unify(prepared).collect())["rows"]
        < 2.5
    )
    assert (
        measure_shuffle_per_store(
            session, lambda: changes.dimension_drift(dimension, dimension).collect()
        )["bytes"]
        < 80
    )


@pytest.mark.parametrize(
    "threshold", [45, 80, 97], ids=["name alone", "tiers", "equal names only"]
)
def test_per_cell_matching_equals_ranking_all_pairs(spark, threshold):
    session = spark.newSession()
    rng = Random(3)
    config = MatchConfig(threshold=threshold)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)

    def generate_listings(num_null_id_towns):
        for i in range(300):
            town = rng.randrange(12)
            name = "".join(rng.choices("ABC", k=rng.randrange(6)))
            key = rng.choice([None if town < num_null_id_towns else 8, 7, i, i])
            yield key, name if i % 30 else None, offset_latitude(
                40 + town, rng.choice([0, 0, 70, 140, 400])
            ), 0.1219

    prepared = prepare_lists(
        create_tagged_stores_df(session, generate_listings(2), generate_listings(12)),
        day(1),
    )
    assert collect_sorted_rows(unify(prepared, config)) == collect_sorted_rows(
        assemble_dimension(find_best_matches(prepared, config), prepared)
    )


def test_purge_shuffles_only_stores_near_deletion_requests(
    session, prepared, dimension, deliveries
):
    requests_df = feed.get_deletion_requests(deliveries).select(*feed.STORE_KEY)

    def purge():
        remaining = Prepared(
            *(
                materialize(deletion.drop_requested_rows(df, requests_df))
                for df in prepared
            )
        )
        purged_df = deletion.purge_dimension(
            dimension, remaining, requests_df, day(2), MatchConfig()
        )
        assert collect_sorted_rows(
            purged_df.filter("2 IN (gi_original_id, th_original_id)"), "record_status"
        ) == [("GI_ONLY",)]

    assert measure_shuffle_per_store(session, purge)["rows"] < 0.1


def test_dropping_superseded_rows_does_not_shuffle_matched_or_retained_rows(
    session, dimension
):
    gi_only_overrides = {
        "store_id": F.expr("concat('GI_', left(store_id, 32))"),
        "record_status": F.lit("GI_ONLY"),
    }
    existing_df = dimension.union(
        dimension.filter("gi_original_id = 1").withColumns(gi_only_overrides)
    )
    retained_rows = []
    matches_df = filter_status(existing_df, ["MATCHED"])
    assert (
        measure_shuffle_per_store(
            session,
            lambda: retained_rows.extend(
                collect_sorted_rows(drop_superseded_rows(existing_df, matches_df))
            ),
        )["bytes"]
        < 20
    )
    assert retained_rows == collect_sorted_rows(dimension)


def test_pending_deletions_shuffle_only_the_requested_stores(
    session, dimension, deliveries
):
    pending_df = feed.find_pending_deletions(dimension, deliveries)
    assert measure_shuffle_per_store(session, pending_df.collect)["rows"] < 0.1
    assert collect_sorted_rows(pending_df, "source", "id") == [("TH", 2)]


def test_incremental_load_limits_shuffle_when_changed_cells_exceed_broadcast_limit(
    session, stores, deliveries, tmp_path, monkeypatch
):
    monkeypatch.setattr(narrowing, "BROADCAST_KEYS", 0)
    warehouse = Warehouse(session, str(tmp_path))
    load_stores(warehouse, stores, day(1))
    listings_df = feed.apply_feed(stores, deliveries)
    changed_cells = narrowing.ChangedListingCells(
        feed.get_affected_rows(stores, deliveries, 1)
    )
    assert (
        measure_shuffle_per_store(
            session,
            lambda: load_stores(warehouse, listings_df, day(2), changed=changed_cells),
        )["rows"]
        < 0.1
    )
    assert collect_sorted_rows(
        warehouse.dimension.read().filter("change_type = 'INSERT'"), "store_name"
    ) == [("Cave",)]


@pytest.fixture(scope="module")
def input_folder(stores, deliveries, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streets")
    tables = {
        "gi_stores": filter_source(stores, "GI"),
        "th_stores": filter_source(stores, "TH"),
        "store_feed": deliveries,
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_resumed_run_does_not_repeat_full_source_preparation(session, input_folder):
    assert (
        measure_shuffle_per_store(
            session, lambda: nightly.resume_stopped_run(session, input_folder).collect()
        )["rows"]
        < 5
    )


def test_cross_cell_pairing_does_not_shuffle_hashes(session, prepared):
    assert (
        measure_shuffle_per_store(
            session,
            lambda: find_accepted_pairs(
                *prepared, MatchConfig(across_cells=True)
            ).collect(),
        )["bytes"]
        < 280
    )


def test_prepare_source_does_not_shuffle_overwritten_timestamps(session, stores):
    timestamped_df = stores.withColumn(
        "updated_at",
        F.expr("timestamp_micros(pmod(xxhash64(source, id), 1000000000000000))"),
    )
    baseline_bytes, timestamped_bytes = (
        measure_shuffle_per_store(session, prepare_source(df, day(1)).collect)["bytes"]
        for df in (stores, timestamped_df)
    )
    assert timestamped_bytes == pytest.approx(baseline_bytes, rel=0.01)


def test_change_preview_does_not_shuffle_unchanged_stores(session, input_folder):
    assert (
        measure_shuffle_per_store(
            session, nightly.classify_store_changes(session, input_folder).collect
        )["rows"]
        < 0.1
    )


def test_sorting_diagnostics_does_not_shuffle_hashes(session, dimension, prepared):
    diagnostics_df = materialize(diagnostics.unmatched_diagnostics(dimension, prepared))
    optimized_df = diagnostics.sort_for_review(diagnostics_df)
    baseline_df = diagnostics_df.orderBy(
        F.desc("potential_match_score"), "distance_meters"
    )
    assert (
        measure_shuffle_per_store(session, optimized_df.collect)["bytes"]
        < 0.85 * measure_shuffle_per_store(session, baseline_df.collect)["bytes"]
    )
    sort_keys = [
        (-row.potential_match_score, row.distance_meters)
        for row in optimized_df.collect()
    ]
    assert sort_keys == sorted(sort_keys) and collect_sorted_rows(
        optimized_df
    ) == collect_sorted_rows(diagnostics_df)


def test_streaming_load_does_not_shuffle_existing_keys(session, input_folder):
    inputs = Inputs(session, input_folder)
    warehouse = inputs.first_load()
    assert (
        measure_shuffle_per_store(
            session,
            lambda: stream_unify(warehouse, inputs.stream("store_feed"), day(1)),
        )["rows"]
        < 0.1
    )
    assert collect_sorted_rows(
        warehouse.dimension.read().filter("change_type = 'INSERT'"), "store_name"
    ) == [("Cave",)]


def test_inserts_are_classified_without_a_shuffle(session, dimension):
    classified_df = changes.classify_changes(
        dimension, dimension.filter("gi_original_id = 1")
    )
    change_types = []
    assert (
        measure_shuffle_per_store(
            session,
            lambda: change_types.extend(
                collect_sorted_rows(classified_df, "change_type")
            ),
        )["rows"]
        < 0.1
    )
    assert change_types == [("INSERT",)] * (dimension.count() - 1)


def test_packing_preserves_cleaned_names_that_cannot_be_recomputed(prepared):
    name_cleaned_expr = "CASE original_id WHEN 1 THEN 'CAVE' WHEN 2 THEN '' WHEN 3 THEN NULL ELSE name_cleaned END"
    df = prepared.gi.withColumns(
        {
            "name_cleaned": F.expr(name_cleaned_expr),
            "name": F.expr("if(original_id = 4, NULL, name)"),
        }
    )
    packed_df = slimmed(df, STOP_WORDS)
    assert collect_sorted_rows(
        packed_df.filter("name_cleaned != '='"), "original_id"
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        restore_derived_columns(packed_df, STOP_WORDS), *df.columns
    ) == collect_sorted_rows(df)


def test_cross_cell_rebuild_shuffles_full_rows_only_for_pairing(session, prepared):
    assert (
        measure_shuffle_per_store(
            session, lambda: unify(prepared, MatchConfig(across_cells=True)).collect()
        )["bytes"]
        < 450
    )


@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull", "roomy"])
def test_cross_cell_rebuild_equals_ranking_all_pairs(spark, words, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", words)
    rng = Random(5)
    config = MatchConfig(across_cells=True)

    def generate_listings():
        for i in range(100):
            key = rng.choice([None, 7, i, i])
            name = rng.choice([None, "", "Cave", "LA Cave", "Caves", "Bar"])
            yield key, name, offset_latitude(
                40 + rng.randrange(20), rng.choice([0, 70, 140, 400])
            ), 0.1219

    prepared = prepare_lists(
        create_tagged_stores_df(spark, generate_listings(), generate_listings()), day(1)
    )
    assert collect_sorted_rows(unify(prepared, config)) == collect_sorted_rows(
        assemble_dimension(find_best_matches(prepared, config), prepared)
    )


def test_overwriting_prepared_tables_shuffles_full_rows_only_for_duplicates(
    session, stores, tmp_path
):
    duplicates_df = stores.filter("id < 20")
    listings_df = stores.union(duplicates_df).union(
        duplicates_df.withColumn("id", F.expr(f"nullif(id, 3) + {NUM_STORES}"))
    )
    listings_df = listings_df.union(
        duplicates_df.withColumn("name", F.expr("if(id < 5, '', NULL)"))
    )
    warehouse = Warehouse(session, str(tmp_path))
    assert (
        measure_shuffle_per_store(
            session,
            lambda: load_stores(
                warehouse, listings_df, day(1), stop_after=LoadStep.PREPARE
            ),
        )["bytes"]
        < 40
    )
    assert collect_sorted_rows(
        warehouse.read_prepared().together()
    ) == collect_sorted_rows(prepare_source(listings_df, day(1)))


def test_change_detection_after_source_refresh_shuffles_only_hashes(
    session, stores, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path))
    load_stores(warehouse, stores, day(1))
    renamed_df = filter_source(stores, "TH").withColumn(
        "name", F.expr("if(id = 5, 'Cave', name)")
    )
    load_source(warehouse, renamed_df, "TH", day(2), Mode.FULL_REFRESH)
    assert (
        measure_shuffle_per_store(session, lambda: load_dimension(warehouse, day(2)))[
            "bytes"
        ]
        < 200
    )
    changed_df = warehouse.dimension.read().filter("change_type != 'INITIAL_LOAD'")
    assert collect_sorted_rows(changed_df, "store_name", "change_type") == [
        ("Cave", "NAME_CHANGED")
    ]


def test_source_timestamp_lookup_shuffles_only_compact_keys(session, stores, dimension):
    listings_df = stores.withColumn(
        "updated_at", F.expr("timestamp_seconds(id + int(source = 'TH'))")
    )
    timestamps = []

    def collect_timestamps():
        timestamped_df = SourceLoadTimes(listings_df).of_dimension(dimension)
        timestamps.extend(
            collect_sorted_rows(timestamped_df.select(F.unix_seconds("updated_at")))
        )

    assert measure_shuffle_per_store(session, collect_timestamps)["bytes"] < 200
    assert timestamps == collect_sorted_rows(
        dimension.selectExpr("greatest(gi_original_id, th_original_id + 1)")
    )
