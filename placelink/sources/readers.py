"""Readers that enforce a declared schema on every input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from placelink.config import GI, TH
from placelink.operators.prepare import tag_source
from placelink.schemas import STORE_LIST
from placelink.sources.files import glob_files

# Pass as ``file_format`` to read a table from the session catalog instead of files.
CATALOG_FORMAT = "table"

# RFC 4180 CSV: a header line, doubled quotes, and line breaks inside quoted fields.
_DEFAULT_READER_OPTIONS = {"csv": {"header": True, "escape": '"', "multiLine": True}}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all ``columns``, ignoring the case of its column names."""
    present = {column.lower() for column in df.columns}
    if missing := [column for column in columns if column not in present]:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


def read_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input, select the columns in ``schema`` and cast them to their declared types.

    ``file_format`` is any Spark format, or ``CATALOG_FORMAT``. ``options`` are passed to Spark's reader. CSV
    files need a header line, and take one task each unless ``multiLine=false`` rules out quoted line breaks.
    """
    if file_format == CATALOG_FORMAT:
        df = spark.table(location)
    else:
        df = (
            spark.read.format(file_format)
            .options(**_reader_options(file_format, options))
            .load(location)
        )
    require_columns(df, schema.names, location)
    return df.selectExpr(
        *(f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def store_list_schema(text_ids: bool) -> StructType:
    """Return the store list schema. Text ids compare by code point, so "9" is greater than "10"."""
    return (
        StructType([StructField("id", StringType()), *STORE_LIST[1:]])
        if text_ids
        else STORE_LIST
    )


def read_store_lists(
    spark: SparkSession,
    gi_location: str,
    th_location: str,
    file_format: str = "parquet",
    text_ids: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and union both store lists, adding a ``source`` column."""
    schema = store_list_schema(text_ids)
    gi_df = tag_source(
        read_source(spark, gi_location, schema, file_format, options), GI
    )
    return gi_df.unionByName(
        tag_source(read_source(spark, th_location, schema, file_format, options), TH)
    )


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream with a declared schema."""
    if [path.rpartition("/")[2] for path in glob_files(spark, location)] == [
        location.rpartition("/")[2]
    ]:
        # The file source accepts only directories and globs, so turn the file name into a glob.
        directory, separator, file_name = location.rpartition("/")
        location = f"{directory}{separator}{{{file_name}}}"
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**_reader_options(file_format, options))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location)


def _reader_options(
    file_format: str, options: Mapping[str, str] | None
) -> dict[str, object]:
    return {**_DEFAULT_READER_OPTIONS.get(file_format, {}), **(options or {})}
