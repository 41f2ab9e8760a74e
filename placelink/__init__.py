"""Reconcile lists of stores, or any other named places, into one dimension table on Spark."""

from placelink.config import MatchConfig, ScoreTier
from placelink.operators.diagnostics import unmatched_diagnostics
from placelink.operators.dimension import matched_stores, unify
from placelink.operators.prepare import (
    Prepared,
    prepare_lists,
    prepare_source,
    tag_source,
)
from placelink.plans.build import build_layers
from placelink.plans.loading import Mode, load_stores
from placelink.runtime import build_session
from placelink.sources.readers import read_store_lists
from placelink.sources.warehouse import Warehouse

__all__ = [
    "MatchConfig",
    "Mode",
    "Prepared",
    "ScoreTier",
    "Warehouse",
    "build_layers",
    "build_session",
    "load_stores",
    "matched_stores",
    "prepare_lists",
    "prepare_source",
    "read_store_lists",
    "tag_source",
    "unify",
    "unmatched_diagnostics",
]
