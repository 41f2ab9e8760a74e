"""Read and write web pages as sharded WARC archives.

Output is deterministic: the same pages produce byte-identical files regardless of input partitioning
or task retries. Each file is written to a temporary path and renamed once complete.
Writing the manifest commits the archives, and readers open only the files it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placelink.llm import warc_records
from placelink.llm.documents import sanitize_text
from placelink.operators.joins import lookup_join
from placelink.operators.ranking import first_row_per_group
from placelink.runtime import materialize
from placelink.sources.files import glob_files, qualify_uri

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Shard boundaries come from sampled ids. These limits cap the sample collected to the driver at about two million.
MAX_SHARDS = 32_768
_SAMPLES_PER_SHARD = 64

# Maximum number of rows a task holds as Python objects at once.
_BATCH_ROWS = 256


@dataclass(frozen=True)
class WarcOptions:
    """Options for serializing pages as WARC records and splitting the records into files.

    A shard is an id range with about ``shard_bytes`` of payload, written by one task. The writer rolls over
    to a new file before exceeding ``max_file_bytes`` compressed, but always writes at least one page per file.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: later duplicates become revisit records.
    """

    prefix: str = "pages"
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)
    content_type: str = "text/html; charset=utf-8"
    min_revisit_bytes: int = 0
    min_shards: int = 16
    shard_bytes: int = 4 << 30
    max_file_bytes: int = 1_000_000_000
    compression_level: int = 6

    @property
    def date(self) -> str:
        """The capture time in UTC, formatted for WARC headers."""
        return self.captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archives(
    pages: DataFrame, folder: str, options: WarcOptions = WarcOptions()
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row, ordered by id, and return the manifest.

    ``folder`` must be accessible to all executors through PyArrow. Raises ``FileExistsError`` if it already
    contains committed archives; rerunning the same write after an interruption completes it. Among pages with
    identical payloads, the one with the smallest id becomes the response record.

    Null html becomes an empty payload, pages without a URL get a URN, and other columns are ignored. Pages with
    a null id sort first and are always responses. Duplicate rows are each written with their own record id.
    Records are never split, regardless of size. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if _list_manifests(spark, folder):
        raise FileExistsError(f"{folder} already holds archives")
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    index_df = materialize(
        payloads_df.select(
            "page_id", "url", "digest", F.length("payload").alias("size")
        )
    )

    # Union the small revisit markers with the payload rows so that payloads are shuffled only once.
    combined_df = payloads_df.unionByName(
        _find_revisits(index_df, options.min_revisit_bytes), allowMissingColumns=True
    )
    boundaries = _shard_boundaries(index_df, options)
    sharded_df = combined_df.withColumn("shard", _shard_id(boundaries)).repartitionById(
        len(boundaries) + 1, "shard"
    )
    sort_keys = ["shard", "page_id", "digest", "url"]
    records_df = sharded_df.withColumn(
        "original", F.max("original").over(Window.partitionBy(*sort_keys))
    )
    records_df = records_df.where("payload IS NOT NULL").sortWithinPartitions(
        *sort_keys
    )

    write_partition = partial(_write_shards, qualify_uri(spark, folder), options)
    manifest_df = records_df.mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    # Each attempt uses its own manifest directory to avoid colliding with partial output from an earlier one.
    writer = manifest_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.json(f"{folder}/manifest-{uuid.uuid4().hex[:8]}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file with its shard, page count, size and SHA-256 checksum."""
    if not (manifests := _list_manifests(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no finished archives")
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(manifests[0])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all files in the manifest, using one task per file.

    Revisits have a null ``payload``; ``refers_to_record`` identifies the response that contains it. The job
    fails if a record does not match its digest or a file's page count differs from the manifest.
    """
    manifest_df = read_manifest(spark, folder)
    manifest_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "file")
    return manifest_df.mapInArrow(
        partial(_read_files, qualify_uri(spark, folder)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _list_manifests(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        path.removesuffix("/_SUCCESS")
        for path in glob_files(spark, f"{folder}/manifest-*/_SUCCESS")
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate the payload of a page with a smaller id, with the first one as ``original``."""
    eligible_df = index_df.where(f"page_id IS NOT NULL AND size >= {min_bytes}").drop(
        "size"
    )
    originals_df = first_row_per_group(
        eligible_df, ["digest"], ["page_id", "url"]
    ).selectExpr("digest", "struct(page_id, url) AS original")
    return lookup_join(eligible_df, originals_df, ["digest"]).where(
        "page_id != original.page_id"
    )


def _shard_boundaries(index_df: DataFrame, options: WarcOptions) -> np.ndarray:
    """Return the starting id of every shard except the first.

    Spark's range partitioning resamples on every run. For deterministic boundaries, pages are sampled by
    id hash, with probability proportional to their size including headers.
    """
    weight = F.col("size").cast("long") + 512
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(
        MAX_SHARDS,
        max(options.min_shards, math.ceil(total_bytes / options.shard_bytes)),
    )
    uniform_hash = F.xxhash64("page_id") / 2.0**64 + 0.5
    sample_df = (
        index_df.where(
            uniform_hash < weight * (num_shards * _SAMPLES_PER_SHARD / total_bytes)
        )
        .select("page_id")
        .dropna()
    )
    sample_ids = np.sort(sample_df.toArrow()["page_id"].to_numpy())
    return (
        np.unique(sample_ids[np.arange(1, num_shards) * len(sample_ids) // num_shards])
        if len(sample_ids)
        else sample_ids
    )


def _shard_id(boundaries: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, ids.fill_null(-(2**63)), "right"), pa.int32()
        )

    return assign_shard("page_id")


def _write_shards(
    folder: str, options: WarcOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, pages in groupby(_iter_rows(batches), itemgetter("shard")):
        manifest_rows = _write_files(
            folder, shard, _page_records(pages, options), options
        )
        yield pa.RecordBatch.from_pylist(list(manifest_rows), MANIFEST_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch[offset : offset + _BATCH_ROWS].to_pylist()


def _page_records(pages: Iterable[dict], options: WarcOptions) -> Iterator[bytes]:
    for _, identical_pages in groupby(pages, itemgetter("page_id", "digest", "url")):
        for repeat, page in enumerate(identical_pages):
            yield _page_record(page, repeat, options)


def _page_record(page: dict, repeat: int, options: WarcOptions) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_records.labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_records.record_id(
            page["page_id"], page["url"], digest, repeat
        ),
        "WARC-Date": options.date,
        "WARC-Target-URI": warc_records.target_uri(page["url"], page["page_id"]),
        warc_records.PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = warc_records.format_http_headers(options.content_type, payload)
    if not original:
        return warc_records.format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": warc_records.REVISIT_PROFILE,
        "WARC-Refers-To": warc_records.record_id(
            original["page_id"], original["url"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": warc_records.target_uri(
            original["url"], original["page_id"]
        ),
        "WARC-Refers-To-Date": options.date,
    }
    return warc_records.format_record(fields, http_headers)


def _info_record(name: str, options: WarcOptions) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(name, options.date),
        "WARC-Date": options.date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.format_record(
        fields, b"software: placelink\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_files(
    folder: str, shard: int, records: Iterator[bytes], options: WarcOptions
) -> Iterator[dict]:
    """Write each record as a separate gzip member and yield a manifest row for each completed file."""
    filesystem, directory = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(directory)
    compress = partial(gzip.compress, compresslevel=options.compression_level, mtime=0)
    members = map(compress, records)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"{options.prefix}-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
        warcinfo = compress(_info_record(name, options))
        checksum, page_count = hashlib.sha256(warcinfo), 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            size = file.write(warcinfo)
            while member and (
                page_count == 0 or size + len(member) <= options.max_file_bytes
            ):
                size += file.write(member)
                checksum.update(member)
                page_count += 1
                member = next(members, None)
        _commit_file(filesystem, temp_path, f"{directory}/{name}", checksum.hexdigest())
        yield {
            "file": name,
            "shard": shard,
            "records": page_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }


def _commit_file(
    filesystem: fs.FileSystem, temp_path: str, final_path: str, sha256: str
) -> None:
    """Move a completed file to its final path. A file from an earlier attempt is verified, never overwritten."""
    if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, final_path)
        return
    filesystem.delete_file(temp_path)
    with filesystem.open_input_stream(final_path, compression=None) as file:
        if hashlib.file_digest(file, "sha256").hexdigest() != sha256:
            raise FileExistsError(f"{final_path} already holds other records")


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = fs.FileSystem.from_uri(folder)
    for manifest_row in _iter_rows(batches):
        name, page_count = manifest_row["file"], 0
        with filesystem.open_input_stream(
            f"{directory}/{name}", compression=None
        ) as file:
            rows = _record_rows(
                name, warc_records.parse_records(gzip.GzipFile(fileobj=file, mode="rb"))
            )
            while chunk := list(islice(rows, _BATCH_ROWS)):
                page_count += len(chunk)
                yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)
        if page_count != manifest_row["records"]:
            raise ValueError(
                f"{name} holds {page_count} pages, but the manifest lists {manifest_row['records']}"
            )


def _record_rows(
    name: str, records: Iterable[tuple[dict[str, str], bytes]]
) -> Iterator[dict]:
    for fields, block in records:
        if fields["WARC-Type"] != "warcinfo":
            page_id = fields.get(warc_records.PAGE_ID_HEADER)
            yield {
                "file": name,
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "page_id": int(page_id) if page_id else None,
                "url": fields["WARC-Target-URI"],
                "payload_digest": fields["WARC-Payload-Digest"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload": (
                    warc_records.extract_http_payload(block)
                    if fields["WARC-Type"] == "response"
                    else None
                ),
            }
