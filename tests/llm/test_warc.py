"""Tests that WARC archives round-trip losslessly, output is deterministic and partial writes are never read."""

import base64
import gzip
import hashlib
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from placelink.llm import queries, warc
from placelink.llm.warc import WarcOptions, read_archives, write_archives
from placelink.runtime import create_local_dataframe
from tests.llm.corpus import write_corpus, generate_text
from tests.support import collect_sorted_rows

SMALL_FILE_OPTIONS = WarcOptions(min_shards=3, max_file_bytes=8000)
PAGES = [
    (
        page_id,
        f"http://example.com/{page_id}",
        f"<p>{generate_text(page_id if page_id % 3 else 0, 80)}</p>",
    )
    for page_id in range(90)
]


def create_pages_df(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def archives_in(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_files_are_independent_of_partitioning_and_roll_over_by_size(spark, tmp_path):
    manifest_df = write_archives(
        create_pages_df(spark, PAGES), str(tmp_path / "first"), SMALL_FILE_OPTIONS
    )
    write_archives(
        create_pages_df(spark, PAGES[::-1]).repartition(7),
        str(tmp_path / "second copy"),
        SMALL_FILE_OPTIONS,
    )
    files = archives_in(tmp_path / "first")
    assert files == archives_in(tmp_path / "second copy")
    assert (
        len(files) > 3
        and max(map(len, files.values())) <= SMALL_FILE_OPTIONS.max_file_bytes
    )
    expected_manifest = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert (
        collect_sorted_rows(manifest_df, "file", "bytes", "sha256") == expected_manifest
    )
    assert not list((tmp_path / "first").glob(".*.tmp"))

    records = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "first")),
        "page_id",
        "file",
        "record_type",
        "payload",
    )
    assert all(previous[1] <= current[1] for previous, current in pairwise(records))
    assert [record[2:] for record in records] == [
        (
            ("revisit", None)
            if page_id and page_id % 3 == 0
            else ("response", html.encode())
        )
        for page_id, _, html in PAGES
    ]


def test_record_follows_warc_format(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(7, "http://example.com/a b\r\nX: y", "hi")]),
        str(tmp_path),
    )
    [archive] = archives_in(tmp_path).values()
    warc_headers, http_headers, payload, trailing_bytes = (
        gzip.decompress(archive).rpartition(b"WARC/1.1\r\n")[2].split(b"\r\n\r\n")
    )
    fields = dict(line.split(": ") for line in warc_headers.decode().split("\r\n"))
    block = http_headers + b"\r\n\r\n" + payload
    assert (payload, trailing_bytes, int(fields["Content-Length"])) == (
        b"hi",
        b"",
        len(block),
    )
    assert fields["WARC-Target-URI"] == "http://example.com/a%20b%0D%0AX:%20y"
    assert (
        fields["WARC-Block-Digest"]
        == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
    )


def test_failed_write_is_not_readable_and_can_be_retried(spark, tmp_path, monkeypatch):
    original_page_record = warc._page_record
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(
            warc,
            "_page_record",
            lambda page, *args: original_page_record(
                page["page_id"] != 80 and page, *args
            ),
        )
        write_archives(create_pages_df(spark, PAGES), archive_dir, SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError):
        read_archives(spark, archive_dir)
    write_archives(create_pages_df(spark, PAGES), archive_dir, SMALL_FILE_OPTIONS)
    assert read_archives(spark, archive_dir).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, PAGES), archive_dir, SMALL_FILE_OPTIONS)


def test_does_not_overwrite_existing_file_with_different_content(spark, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"precious")
    with pytest.raises(PythonException, match="other records"):
        write_archives(
            create_pages_df(spark, PAGES), str(tmp_path), WarcOptions(min_shards=1)
        )
    assert list(archives_in(tmp_path).values()) == [b"precious"]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data.replace(b"<p>", b"<q>"), "is damaged"),
        (lambda data: b"", "the manifest lists 1"),
    ],
    ids=["changed payload", "lost records"],
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, damage, complaint):
    write_archives(create_pages_df(spark, PAGES[:1]), str(tmp_path))
    [(name, archive)] = archives_in(tmp_path).items()
    # Deliberately corrupt the archive.
    (tmp_path / name).write_bytes(gzip.compress(damage(gzip.decompress(archive))))
    with pytest.raises(PythonException, match=complaint):
        read_archives(spark, str(tmp_path)).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(1, None, "ab"), (2, None, "ab"), (3, None, "éc"), (4, None, "éc")]
    )
    write_archives(
        pages_df, str(tmp_path), replace(SMALL_FILE_OPTIONS, min_revisit_bytes=3)
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'"), "url"
    ) == [("urn:page:4",)]


def test_query_returns_all_edge_case_pages(spark, odd_docs, tmp_path):
    pages_df = odd_docs.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )
    embedded_warc_df = create_pages_df(
        spark, [(99, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n")]
    )
    pages_df = pages_df.unionByName(embedded_warc_df, allowMissingColumns=True)
    expected, first_id_by_payload = [], {}
    for page_id, html in collect_sorted_rows(pages_df, "page_id", "html"):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None)
            if page_id in (None, original_id)
            else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    actual = collect_sorted_rows(
        queries.warc_round_trip(spark, write_corpus(tmp_path, pages=pages_df))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert queries.warc_round_trip(
        spark, write_corpus(tmp_path / "empty", pages=pages_df.limit(0))
    ).isEmpty()
