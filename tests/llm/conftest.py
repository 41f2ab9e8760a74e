"""Shared fixtures, including edge-case documents that every operator must handle."""

import os
from pathlib import Path

import pytest

from placelink.runtime import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with those the operators use."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, source string"
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
