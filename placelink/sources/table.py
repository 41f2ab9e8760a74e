"""Versioned Parquet tables with atomic commits and one directory per write."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placelink.runtime import write_parquet
from placelink.sources.files import glob_files

_REPLACE = "replace"
_APPEND = "append"
_ASIDE = "aside"

# Delta encoding stores keys, names and sorted cells more compactly than dictionary encoding.
_PARQUET_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Version:
    """A committed write: a full snapshot if ``replaces`` is true, otherwise the appended rows."""

    number: int
    kind: str
    run: str
    path: str

    @property
    def replaces(self) -> bool:
        """Whether this write is a full snapshot."""
        return self.kind != _APPEND

    @property
    def is_aside(self) -> bool:
        """Whether this is a detached snapshot that later writes ignore."""
        return self.kind == _ASIDE


class Table:
    """A versioned table stored as a directory of numbered Spark writes.

    A write is committed once Spark adds its ``_SUCCESS`` marker, so readers never see partial writes
    and a job can read the table it replaces. Each write records its run name, and a run writes to a
    table at most once, which makes restarts idempotent. Nothing is overwritten or deleted, so every
    version stays readable. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, layer: str, name: str) -> None:
        self.spark = spark
        self.layer = layer
        self.name = name
        self.path = f"{root}/{layer}/{name}"
        self._schemas: dict[Version, StructType] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        versions = []
        for marker in glob_files(self.spark, f"{self.path}/*/_SUCCESS"):
            version_dir = marker.split("/")[-2]
            number, write_mode, _attempt_id, run_name = version_dir.split("_", 3)
            versions.append(
                Version(int(number), write_mode, run_name, f"{self.path}/{version_dir}")
            )
        if len({version.number for version in versions}) < len(versions):
            raise RuntimeError(f"Two jobs have written {self.path} at the same time")
        return sorted(versions, key=lambda version: version.number)

    def version(self, number: int) -> Version:
        """Return the committed version with the given number."""
        return self.writes_in(number)[-1]

    def writes_in(self, number: int | None = None) -> list[Version]:
        """Return the base snapshot and subsequent appends that make up a version (default: latest)."""
        versions = [
            version
            for version in self.versions()
            if number is None or version.number <= number
        ]
        versions = [
            version
            for version in versions
            if not version.is_aside or version.number == number
        ]
        if not versions or number not in (None, versions[-1].number):
            raise FileNotFoundError(
                f"{self.path} has no version {number or ''}".rstrip()
            )
        return versions[
            max(index for index, version in enumerate(versions) if version.replaces) :
        ]

    def exists(self) -> bool:
        """Return whether the table has a committed version, excluding detached snapshots."""
        return not all(version.is_aside for version in self.versions())

    def written_by(self, run_name: str) -> Version | None:
        """Return the version written by a run, if any."""
        return next(
            (version for version in self.versions() if version.run == run_name), None
        )

    def schema(self) -> StructType:
        """Return the schema of the latest version."""
        return self._schema_of(self.writes_in()[-1])

    def read(self, number: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest). Later writes do not change the result."""
        return self.read_written(*self.writes_in(number))

    def read_written(self, *versions: Version) -> DataFrame:
        """Read only the rows written by the given versions."""
        return self.spark.read.schema(self._schema_of(versions[-1])).parquet(
            *(version.path for version in versions)
        )

    def replace(self, df: DataFrame, run_name: str) -> Version:
        """Replace the table's contents with ``df``, unless the run has already written to it."""
        return self._write(df, run_name, _REPLACE)

    def append(self, df: DataFrame, run_name: str) -> Version:
        """Append ``df`` without rewriting existing data, unless the run has already written to the table."""
        if not self.exists():
            return self.replace(df, run_name)
        if get_column_types(df.schema) != get_column_types(self.schema()):
            raise ValueError(
                f"The rows appended to {self.path} must have its columns and types"
            )
        return self._write(df, run_name, _APPEND)

    def put_aside(self, df: DataFrame, run_name: str) -> Version:
        """Write a detached snapshot, read only by version number, unless the run has already written to the table."""
        return self._write(df, run_name, _ASIDE)

    def _schema_of(self, version: Version) -> StructType:
        if version not in self._schemas:
            self._schemas[version] = self.spark.read.parquet(version.path).schema
        return self._schemas[version]

    def _write(self, df: DataFrame, run_name: str, write_mode: str) -> Version:
        versions = self.versions()
        if committed := [version for version in versions if version.run == run_name]:
            return committed[0]
        number = versions[-1].number + 1 if versions else 1
        # Use a unique directory per attempt so that a retry never collides with a failed attempt's output.
        version_dir = f"{number:06d}_{write_mode}_{uuid.uuid4().hex[:8]}_{run_name}"
        version = Version(number, write_mode, run_name, f"{self.path}/{version_dir}")
        write_parquet(
            df,
            version.path,
            {
                **_PARQUET_ENCODING_OPTIONS,
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            },
        )
        self._schemas[version] = df.schema
        return version


def get_column_types(schema: StructType) -> dict[str, str]:
    """Return a mapping of column name to SQL type string."""
    return {field.name: field.dataType.simpleString() for field in schema}
