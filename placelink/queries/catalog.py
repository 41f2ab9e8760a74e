"""Discover the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placelink.queries import (
    diagnostics,
    identity,
    learning,
    matching,
    nightly,
    recovery,
    reviews,
    runs,
    source_quality,
    streams,
    table_quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    matching,
    diagnostics,
    nightly,
    recovery,
    runs,
    source_quality,
    table_quality,
    identity,
    reviews,
    learning,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
