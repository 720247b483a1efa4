"""Tests that records round-trip byte for byte through the archive and WARC files."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_partitioned_df, with_conflicting_columns
from vitrina.llm.queries import archived_pages
from vitrina.llm.warc.files import read_warc_files, write_warc_files
from vitrina.llm.warc.records import build_response_records
from vitrina.llm.warc.store import Archive

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "warc_header binary, http_header binary, payload binary"
FETCHED_AT = datetime(2026, 1, 2, 3, 4, 5)
# Synthetic pages, some of which embed WARC syntax in their URL or body.
ROWS = [
    (10, "http://a.example/", "<p>é😀</p>"),
    (9, "http://b.example/a b\r\nWARC-Type: revisit", "<p>é😀</p>"),
    (100, None, "<p>é😀</p>"),
    (4, "", None),
    (-3, "http://c.example/", ""),
    (5, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (6, "http://e.example/", "long " * 10**6),
    (7, "http://f.example/", "twice"),
    (7, "http://f.example/", "twice"),
    (None, "http://g.example/", "twice"),
]


def collect_record_counts(records):
    return Counter(tuple(map(bytes, row)) for row in records.collect())


def fields(header):
    return dict(
        line.split(": ", 1) for line in bytes(header).decode().split("\r\n")[1:-2]
    )


def test_archive_deduplicates_payloads_and_restores_all_records(spark, tmp_path):
    pages = with_conflicting_columns(
        create_partitioned_df(spark, ROWS, PAGES_SCHEMA), "payload", "address"
    )
    records = build_response_records(pages, FETCHED_AT)
    archive = Archive.write(with_conflicting_columns(records, "address"), str(tmp_path))
    assert collect_record_counts(archive.records()) == collect_record_counts(records)
    payloads = {(html or "").encode() for _, _, html in ROWS}
    assert collect_record_counts(archive.payloads()) == {
        (hashlib.sha256(p).digest(), p): 1 for p in payloads
    }


def test_archived_pages_reports_size_digest_and_revisits(spark, tmp_path):
    create_partitioned_df(spark, ROWS, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    refers_to = {10: 9, 100: 9, 4: -3, None: 7}
    expected = Counter(
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, _, html in ROWS
    )
    assert (
        Counter(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == expected
    )


def test_revisit_references_original_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    records = build_response_records(
        create_partitioned_df(spark, ROWS[:5], PAGES_SCHEMA), FETCHED_AT
    )
    rows = (
        Archive.write(records, str(tmp_path))
        .deduplicated_records(min_bytes=1)
        .collect()
    )
    headers = {
        int(fields(row.warc_header)["WARC-Page-ID"]): fields(row.warc_header)
        for row in rows
    }
    assert {
        page_id
        for page_id, header in headers.items()
        if header["WARC-Type"] == "revisit"
    } == {10, 100}
    assert headers[10]["WARC-Refers-To"] == headers[9]["WARC-Record-ID"]
    assert headers[10]["WARC-Refers-To-Date"] == "2026-01-02T03:04:05Z"
    assert (
        headers[9]["WARC-Target-URI"]
        == "http://b.example/a%20b%0D%0AWARC-Type:%20revisit"
    )
    for row in rows:
        assert int(fields(row.warc_header)["Content-Length"]) == len(
            row.http_header + row.payload
        )


def test_external_warc_files_with_arbitrary_bytes_round_trip(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(5000)
    blocks = [
        (b"text/plain", b"a\r\n\r\nb"),
        (b"application/http", b"HTTP/1.0 200\r\n\r\n" + random_bytes),
    ]
    records = [
        b"WARC/1.0\r\ncontent-type:%s\r\nX-Odd: \xff\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n"
        % (content_type, len(block), block)
        for content_type, block in blocks
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(records[0])
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )

    archive = Archive.write(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "store")
    )
    write_warc_files(archive.records(), str(tmp_path / "out"), records_per_file=1)

    assert {bytes(row.payload) for row in archive.payloads().collect()} == {
        blocks[0][1],
        random_bytes,
    }
    written = (
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    assert Counter(filter(None, written)) == {records[0]: 2, records[1]: 1}


def test_only_single_record_files_exceed_size_limit(spark, tmp_path):
    sizes = [10, 9000, 9000, 9000, 50_000, 10, 10, 19_000, 50_000, 0]
    pages = create_partitioned_df(
        spark, [(n, None, "x" * size) for n, size in enumerate(sizes)], PAGES_SCHEMA
    )
    records = build_response_records(
        pages.coalesce(1).sortWithinPartitions("page_id"), FETCHED_AT
    )
    write_warc_files(records, str(tmp_path / "out"), file_bytes=20_000)

    files = [
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    assert [content.count(b"WARC/1.1") for content in files] == [3, 1, 1, 2, 1, 1, 1]
    assert [n for n, content in enumerate(files) if len(content) > 20_000] == [2, 5]
    assert collect_record_counts(
        read_warc_files(spark, str(tmp_path / "out"))
    ) == collect_record_counts(records)


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately corrupted: the block is shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="cut.warc holds a record that does not have"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("payloads", "complaint"), [([b"b"], "is damaged"), ([], "is missing")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, payloads, complaint):
    Archive.write(
        create_partitioned_df(spark, [(b"", b"", b"a")], RECORDS_SCHEMA),
        str(tmp_path / "sound"),
    )
    # Build a deliberately corrupted copy of the archive.
    (tmp_path / "spoiled" / "payloads").mkdir(parents=True)
    (tmp_path / "spoiled" / "headers").symlink_to(tmp_path / "sound" / "headers")
    columns = {
        "address": [hashlib.sha256(b"a").digest()] * len(payloads),
        "payload": payloads,
    }
    table = pa.table(
        {name: pa.array(values, pa.binary()) for name, values in columns.items()}
    )
    pq.write_table(table, tmp_path / "spoiled" / "payloads" / "part.parquet")
    with pytest.raises(Exception, match=complaint):
        Archive(spark, str(tmp_path / "spoiled")).records().collect()


def test_handles_null_fields_and_empty_input(spark, tmp_path):
    archive = Archive.write(
        create_partitioned_df(spark, [(None, None, None)], RECORDS_SCHEMA),
        str(tmp_path / "nulls"),
    )
    assert collect_record_counts(archive.records()) == {(b"", b"", b""): 1}
    create_partitioned_df(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []
