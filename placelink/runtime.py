"""Utilities for Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelink.sources.files import resolve_hadoop_path

T = TypeVar("T")

# These settings only affect performance, never results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no statistics, which prevents data skipping when filtering on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates more classes than the default cache size of 100, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Only ASCII text is upper-cased, and loading the ICU case mappings takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous shuffle cleanup settings, with one entry per active write.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_writes_lock = Lock()

# Folders created by ``materialize`` within the innermost ``temporary_steps`` block.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``. Omit ``master`` to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName("placelink").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_root := spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_root.rstrip('/')}/placelink-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placelink-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so the result survives executor loss.

    Unlike ``checkpoint()``, Parquet supports column pruning in later steps and gives Spark accurate
    size statistics for choosing between broadcast and shuffle joins.
    """
    path = new_scratch_path(df.sparkSession, "step")
    # The data is mostly hashes and names, which do not benefit from dictionary encoding.
    write_parquet(df, path, {"parquet.enable.dictionary": False})
    _step_folders.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created in the block. The block must persist its output."""
    folders = []
    token = _step_folders.set(folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in folders:
            path, filesystem = resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)


def write_parquet(df: DataFrame, path: str, options: Mapping[str, object]) -> None:
    """Write a new Parquet folder and clean up shuffle files. Zstandard, unlike Snappy, halves the size of hex keys."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(compression="zstd", **options).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a log entry, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, which otherwise waits for GC. The last write to finish restores the setting."""
    with _writes_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _writes_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]
