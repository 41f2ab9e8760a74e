"""The layout of the warehouse tables under one root directory, and the job runs that write them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from placelink.config import SOURCES
from placelink.functions.times import as_utc
from placelink.operators.prepare import Prepared
from placelink.sources.table import Table

DIMENSION = "stores_unified"
GOLD = "gold"

# Maps each prepared table's name to its source.
PREPARED_TABLES = {f"{source.lower()}_prepared": source for source in SOURCES}

_RUN_TIME_FORMAT = "%Y%m%dT%H%M%S%f"
_ROLLBACK = "rewind"


@dataclass(frozen=True)
class Run:
    """One execution of a job.

    A run is identified by its job, its logical time ``at`` and, if the job can run for the same time on
    different inputs, a ``variant``. Restarts are idempotent: they perform only the unfinished work.
    """

    job: str
    at: datetime
    variant: str = ""
    started_at: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc), compare=False
    )

    @property
    def name(self) -> str:
        """The run name recorded on every table version this run writes."""
        return f"{as_utc(self.at):{_RUN_TIME_FORMAT}}-{self.job}{self.variant and '.'}{self.variant}"

    @classmethod
    def named(cls, name: str) -> Run:
        """Parse a run name into a ``Run``."""
        timestamp, _, suffix = name.partition("-")
        job, _, variant = suffix.partition(".")
        return cls(job, as_utc(datetime.strptime(timestamp, _RUN_TIME_FORMAT)), variant)


class Warehouse:
    """The tables of one environment.

    The layers are ``source`` (typed inputs), ``raw`` (prepared stores), ``staging`` (the dimension),
    ``etl`` (logs, queues and monitoring) and ``quarantine``. The ``gold`` layer consists of views.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "retail_main",
        target: str = "dev",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.target = target
        self._tables: dict[tuple[str, str], Table] = {}

        self.prepared = {
            source: self.table("raw", name) for name, source in PREPARED_TABLES.items()
        }
        self.dimension = self.table("staging", DIMENSION)
        self.history = self.table("staging", "stores_history")
        self.audit_log = self.table("etl", "transformation_logs")
        self.registry = self.table("etl", "version_events")
        self.cleaning_rules = self.table("etl", "cleaning_rules")
        self.check_results = self.table("etl", "check_results")
        self.triggers = self.table("etl", "reprocess_triggers")
        self.refresh_flag = self.table("etl", "full_refresh_needed")

    def table(self, layer: str, name: str) -> Table:
        """Return the table with the given layer and name, whether or not it exists yet."""
        return self._tables.setdefault(
            (layer, name), Table(self.spark, self.root, layer, name)
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected rows."""
        return self.table("quarantine", name)

    def read_prepared(self, as_of: datetime | None = None) -> Prepared:
        """Read both prepared tables as of the last run at or before ``as_of`` (default: latest)."""
        return Prepared(
            *(
                table.read(as_of and _version_at(table, as_of))
                for table in self.prepared.values()
            )
        )

    def invocation_id(self, run: Run) -> str:
        """Return the run's id for the audit log and registry. It is stable across restarts."""
        return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{self.root}/{run.name}"))


def get_effective_runs(table: Table) -> list[Run]:
    """Return the runs that produced the current state of a prepared table or the dimension, oldest first."""
    runs = []
    for run in (
        Run.named(version.run) for version in table.versions() if not version.is_aside
    ):
        runs = (
            [prior_run for prior_run in runs if prior_run.at <= run.at]
            if run.job == _ROLLBACK
            else [*runs, run]
        )
    return runs


def roll_back_table(table: Table, timestamp: datetime, variant: str) -> None:
    """Restore the table to its state just before ``timestamp``. Later versions stay readable."""
    rollback_run = Run(
        _ROLLBACK, as_utc(timestamp) - timedelta(microseconds=1), variant
    )
    prior_names = [
        run.name for run in get_effective_runs(table) if run.at <= rollback_run.at
    ]
    table.replace(
        (
            table.read(table.written_by(prior_names[-1]).number)
            if prior_names
            else table.read().limit(0)
        ),
        rollback_run.name,
    )


def _version_at(table: Table, timestamp: datetime) -> int:
    version_numbers = [
        version.number
        for version in table.versions()
        if Run.named(version.run).at <= as_utc(timestamp)
    ]
    if not version_numbers:
        raise FileNotFoundError(f"{table.path} was not stored yet at {timestamp}")
    return version_numbers[-1]
