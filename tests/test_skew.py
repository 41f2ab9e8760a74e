"""Test that skew-aware operators split hot keys and return the same results as the standard operations."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from placelink.operators import joins
from placelink.operators.joins import Tiles, lookup_join
from placelink.operators.prepare import prepare_source
from placelink.operators.ranking import first_row_per_group, number_rows, with_previous
from placelink.runtime import create_local_dataframe
from tests.support import executed_plan, collect_sorted_rows


def create_skewed_df(spark, value_col, num_rows, seed):
    """Create numbered rows where a third share the hot key 0 and some have a null key."""
    rng = Random(seed)
    keys = [
        0 if i % 3 == 0 else rng.choice([None, *range(1, 40)]) for i in range(num_rows)
    ]
    return create_local_dataframe(
        spark, zip(keys, range(num_rows)), f"key int, {value_col} int"
    )


@pytest.fixture
def sides(spark):
    return create_skewed_df(spark, "a", 150, seed=1), create_skewed_df(
        spark, "b", 240, seed=2
    )


@pytest.mark.parametrize(
    "broadcast_keys",
    [100, 0],
    ids=["hot keys broadcast", "too many hot keys to broadcast"],
)
def test_tiled_join_matches_standard_join(sides, broadcast_keys, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    left_df, right_df = sides
    tiles = Tiles(left_df, right_df, ["key"], max_rows=50, max_pairs=100)
    assert tiles.is_crowded()
    assert collect_sorted_rows(tiles.join()) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_hot_key_is_split_across_tiles(sides):
    tiles = Tiles(*sides, ["key"], max_rows=50, max_pairs=100)
    pair_counts_df = tiles.cogroup().applyInArrow(
        lambda left, right: pa.table({"pairs": [len(left) * len(right)]}), "pairs long"
    )
    assert pair_counts_df.agg(F.max("pairs")).first()[0] < 300


def test_tiles_reject_mismatched_join_key_types(sides):
    left_df, right_df = sides
    with pytest.raises(TypeError):
        Tiles(left_df, right_df.withColumn("key", F.col("key").cast("long")), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_in_lookup_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000).selectExpr(
        "if(id % 10 = 0, id, NULL) AS key", "id"
    )
    lookup_df = session.range(5_000).groupBy(F.expr("nullif(id, 0) AS key")).count()
    assert "skew=true" in executed_plan(lookup_join(skewed_df, lookup_df, ["key"], how))


def test_first_row_limits_each_group_before_shuffle(sides):
    assert ", 1, Partial" in executed_plan(
        first_row_per_group(sides[0], ["key"], ["a"])
    )


def test_listings_are_deduplicated_before_shuffle(spark, tmp_path):
    store_exprs = [
        "if(id % 3 = 0, 7, id) AS id",
        "if(id % 3 = 0, 'Cave', sha2(string(id), 512)) AS name",
    ]
    constant_exprs = [
        "'GI' AS source",
        "48.1D AS latitude",
        "2.1D AS longitude",
        "timestamp(NULL) AS updated_at",
    ]
    spark.range(120_000, numPartitions=1).selectExpr(
        *store_exprs, *constant_exprs
    ).write.parquet(str(tmp_path / "list"))
    plan = executed_plan(
        prepare_source(spark.read.parquet(str(tmp_path / "list")), None).select(
            "original_id"
        )
    )
    assert (
        plan.count("Exchange") == 1 and ", 1, Partial" in plan.partition("Exchange")[2]
    )


def test_row_numbering_and_lag_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_skewed_df(session, "a", 300, seed=3)
    expected_numbered_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy("key", "a"))
    )
    assert collect_sorted_rows(
        number_rows(df, ["key", "a"], "number")
    ) == collect_sorted_rows(expected_numbered_df)
    expected_lag_df = df.withColumn(
        "previous", F.lag("a").over(Window.partitionBy("key").orderBy("a"))
    )
    actual_lag_df = with_previous(df, ["key"], ["a"], ["a"]).withColumn(
        "previous", F.col("previous.a")
    )
    assert collect_sorted_rows(actual_lag_df) == collect_sorted_rows(expected_lag_df)
    assert number_rows(df.filter("false"), ["a"], "number").isEmpty()
