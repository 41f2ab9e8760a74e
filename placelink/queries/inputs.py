"""Input readers and shared setup for the queries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink import schemas
from placelink.operators.diagnostics import unmatched_diagnostics
from placelink.operators.dimension import unify, filter_unmatched_stores
from placelink.operators.feed import get_affected_rows, apply_feed, list_batch_numbers
from placelink.operators.narrowing import ChangedListingCells
from placelink.operators.prepare import Prepared, prepare_lists
from placelink.operators.reviews import build_reviewed_pairs
from placelink.plans.loading import Mode, NightlyLoad, load_nights, load_stores
from placelink.runtime import materialize, new_scratch_path
from placelink.sources.readers import read_source, read_store_lists, read_stream
from placelink.sources.warehouse import Warehouse

# When the store lists were exported.
EXPORTED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Repairs and rebuilds start this long after the previous run, midway between nightly loads.
MAINTENANCE_DELAY = timedelta(hours=12)

TABLES = {
    "gi_stores": schemas.STORE_LIST,
    "th_stores": schemas.STORE_LIST,
    "store_feed": schemas.STORE_FEED,
    "landed_stores": schemas.LANDED_STORES,
    "match_reviews": schemas.MATCH_REVIEWS,
    "transformation_logs": schemas.AUDIT_LOG,
    "version_events": schemas.VERSION_EVENTS,
}


def get_run_time(night_number: int) -> datetime:
    """Return the run time for the n-th feed batch. Night 0 loads the initial export."""
    return EXPORTED_AT + timedelta(days=night_number)


class Inputs:
    """An input folder containing each of the ``TABLES`` as a file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_source(self.spark, self._path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return read_stream(self.spark, self._path(name), TABLES[name])

    @cached_property
    def stores(self) -> DataFrame:
        """Both store lists from the initial export, tagged with their source."""
        return read_store_lists(
            self.spark, self._path("gi_stores"), self._path("th_stores")
        )

    @cached_property
    def feed(self) -> DataFrame:
        """The change feed delivered since the initial export."""
        return self.table("store_feed")

    @cached_property
    def batches(self) -> list[int]:
        """The feed's batch numbers, one per night."""
        return list_batch_numbers(self.feed)

    def night(self, night_number: int) -> NightlyLoad:
        """Return the load with the first ``night_number`` feed batches applied. Night 0 is the initial export."""
        if night_number == 0:
            return NightlyLoad(self.stores, EXPORTED_AT)
        batch_no = self.batches[night_number - 1]
        stores = apply_feed(
            self.stores, self.feed.filter(F.col("batch_no") <= batch_no)
        )
        return NightlyLoad(
            stores,
            get_run_time(night_number),
            changed=ChangedListingCells(
                get_affected_rows(self.stores, self.feed, batch_no)
            ),
        )

    def nights(self) -> list[NightlyLoad]:
        """Return the initial load followed by one nightly load per feed batch."""
        return [
            self.night(night_number) for night_number in range(len(self.batches) + 1)
        ]

    def last_night(self) -> NightlyLoad:
        """Return the final nightly load, with all feed batches applied."""
        return self.night(len(self.batches))

    def maintenance_time(self) -> datetime:
        """Return the run time for a repair or rebuild after the final nightly load."""
        return get_run_time(len(self.batches)) + MAINTENANCE_DELAY

    @cached_property
    def prepared(self) -> Prepared:
        """The prepared rows of the initial export."""
        return prepare_lists(self.stores, EXPORTED_AT)

    def dimension(self) -> DataFrame:
        """Build the dimension from the initial export without writing it to a table."""
        return unify(self.prepared)

    def unmatched(self) -> DataFrame:
        """Materialize and return the dimension's single-source rows."""
        return materialize(filter_unmatched_stores(self.dimension()))

    def diagnostics(self) -> DataFrame:
        """Build the diagnostics for the initial export without writing them to a table."""
        return unmatched_diagnostics(self.unmatched(), self.prepared)

    def reviewed(self) -> DataFrame:
        """Return the pairs labelled by data stewards."""
        return build_reviewed_pairs(self.stores, self.table("match_reviews"))

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse at a new scratch path for this query."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def first_load(self) -> Warehouse:
        """Create a warehouse and load the initial export into its prepared tables and dimension."""
        warehouse = self.empty_warehouse()
        load_stores(warehouse, self.stores, EXPORTED_AT)
        return warehouse

    def all_loads(
        self, mode: Mode = Mode.INCREMENTAL, keep_history: bool = False
    ) -> Warehouse:
        """Create a warehouse and run the initial load, followed by one nightly load per feed batch."""
        warehouse = self.empty_warehouse()
        load_nights(warehouse, self.nights(), mode, keep_history=keep_history)
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
