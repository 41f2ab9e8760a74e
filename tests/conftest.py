"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from placelink.runtime import build_session
from placelink.sources.warehouse import Warehouse
from tests.made_up import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("made-up")
    write_inputs(input_dir)
    return input_dir


@pytest.fixture(scope="module", params=["made-up rows", "sample data"])
def folder(request, made_up_folder):
    return (
        made_up_folder
        if request.param == "made-up rows"
        else request.getfixturevalue("data_dir") / "sf0.01"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
