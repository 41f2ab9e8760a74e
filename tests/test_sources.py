"""Test source readers and table sinks."""

from datetime import datetime, timezone
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placelink.runtime import get_checkpoint_folder, create_local_dataframe, materialize
from placelink.schemas import LANDED_STORES, STORE_LIST
from placelink.sources.landed import standardize_landed, filter_malformed_rows
from placelink.sources.readers import CATALOG_FORMAT, MissingColumnsError, read_source
from placelink.sources.sinks import KeyedTable, append_new
from tests.support import day, collect_sorted_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "example")


@pytest.mark.parametrize(
    "file_format", ["parquet", "orc", "json", "csv", CATALOG_FORMAT]
)
def test_every_format_is_read_with_declared_schema(spark, tmp_path, file_format):
    rows = [(2**40, 'Chez "Nous",\nrue Haute', 48.5, 2.25, day(1, 12))]
    source_df = create_local_dataframe(spark, rows, STORE_LIST).withColumn(
        "ignored", F.lit(1)
    )
    location = "listed" if file_format == CATALOG_FORMAT else str(tmp_path / "list")
    if file_format == CATALOG_FORMAT:
        source_df.createOrReplaceTempView(location)
    else:
        source_df.write.format(file_format).options(header=True, escape='"').save(
            location
        )
    result_df = read_source(spark, location, STORE_LIST, file_format)
    assert result_df.dtypes == source_df.drop("ignored").dtypes
    assert collect_sorted_rows(result_df) == rows


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        ",".join(STORE_LIST.names) + "\n1,Cave,48.5,2.25," * 1000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    stores_df = read_source(
        session, str(tmp_path / "list.csv"), STORE_LIST, "csv", {"multiLine": "false"}
    )
    assert (
        stores_df.count(),
        stores_df.select(F.spark_partition_id()).distinct().count(),
    ) == (1000, 4)


def test_source_missing_required_column_is_rejected(spark, tmp_path):
    create_local_dataframe(spark, [], STORE_LIST).drop("latitude").write.parquet(
        str(tmp_path / "list")
    )
    with pytest.raises(MissingColumnsError, match="latitude"):
        read_source(spark, str(tmp_path / "list"), STORE_LIST)


def test_landed_rows_are_parsed_or_flagged_as_malformed(spark):
    # The malformed values are synthetic.
    rows = [
        (" 007 ", "a", " +48,5 ", "-2.25", "2024-03-07T18:35:38-02:30"),
        ("", "b", "", None, "14/01/2024"),
        ("x", "c", "4.8e1", "2°", "never"),
        ("x", "d", "48", "2\n", ""),
        ("x", "e", "48", "2", "2024-02-30 10:00:00"),
        ("x", "f", "48", "2", "2024-02-03 24:00:00"),
    ]
    parsed_df = standardize_landed(create_local_dataframe(spark, rows, LANDED_STORES))
    assert collect_sorted_rows(
        parsed_df.filter("bad_field IS NULL"), *LANDED_STORES.names
    ) == [
        ("007", "a", 48.5, -2.25, datetime(2024, 3, 7, 21, 5, 38, tzinfo=timezone.utc)),
        (None, "b", None, None, datetime(2024, 1, 14, tzinfo=timezone.utc)),
    ]
    bad_fields = ["latitude", "longitude", "updated_at", "updated_at"]
    assert collect_sorted_rows(filter_malformed_rows(parsed_df)) == [
        (*row, field) for row, field in zip(rows[2:], bad_fields)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_all_versions_stay_readable_and_writes_are_idempotent_per_run(spark, table):
    table.replace(spark.range(2), "first")
    table.append(spark.range(2, 3), "second")
    table.append(spark.range(50), "second")
    table.replace(table.read().filter("id > 0"), "third")
    assert [table.read(version).count() for version in (1, 2, 3)] == [2, 3, 2]
    with pytest.raises(FileNotFoundError):
        table.read(4)
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"), "fourth")


def test_failed_write_is_not_committed_and_can_be_retried(spark, table):
    table.replace(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.replace(spark.range(10).filter("assert_true(id < 9) IS NULL"), "second")
    assert table.read().count() == 2
    table.replace(spark.range(9), "second")
    assert (len(table.versions()), table.read().count()) == (2, 9)


def test_append_new_uses_null_safe_keys_and_evolves_schema(spark, table):
    table.replace(
        create_local_dataframe(
            spark, [("1", "old"), (None, "old")], "key string, note string"
        ),
        "first",
    )
    incoming_df = create_local_dataframe(
        spark, [(1, 1.0), (None, 1.0), (2, 1.0), (2, 2.0)], "key long, size double"
    )
    append_new(table, incoming_df, ["key"], "second")
    assert table.read().dtypes == incoming_df.dtypes
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (2, 1.0),
        (2, 2.0),
        (None, None),
    ]


def test_upsert_results_are_consistent_before_and_after_compaction(spark, table):
    totals = KeyedTable(
        table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_pending=1
    )
    for size in range(1, 5):
        for _replay in range(2):
            totals.upsert(
                spark.range(size).selectExpr("id", "1L AS n"), f"batch-{size}"
            )
        assert collect_sorted_rows(totals.read()) == [
            (key, size - key) for key in range(size)
        ]
    assert [version.replaces for version in table.versions()] == [
        True,
        False,
        True,
        False,
    ]
