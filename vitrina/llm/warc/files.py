"""Read and write WARC files on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tasks import limit_arrow_batch_size, map_batches
from vitrina.llm.warc.records import RECORD_COLUMNS, RECORD_END

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = RECORD_END.encode()
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 4 << 20


def write_warc_files(
    records: DataFrame,
    directory: str,
    *,
    records_per_file: int = 2_000,
    file_bytes: int = 32 << 20,
) -> None:
    """Write ``records`` as gzipped WARC files, committed only once all are complete.

    Each file is limited to ``records_per_file`` records and ``file_bytes`` uncompressed bytes, which
    bounds task memory when writing or reading it. An oversized record gets its own file.

    Spark's text writer passes bytes through unchanged, so using the record separator as ``lineSep``
    produces valid WARC. The files keep Spark's default names, ``part-*.txt.gz``.
    """

    def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for content in _iter_file_contents(raw_records, records_per_file, file_bytes):
            yield pa.record_batch([pa.array([content], pa.binary())], ["content"])

    limit_arrow_batch_size(records.sparkSession)
    serialized = F.concat(
        *(F.coalesce(name, F.lit(b"")) for name in RECORD_COLUMNS)
    ).alias("record")
    files = records.select(serialized).mapInArrow(pack_files, "content binary")
    writer = files.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    writer.text(directory, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read records from all WARC files in ``directory``, plain or gzipped, of up to 2 GB each.

    A truncated or non-WARC file fails the job with an error that includes its path.
    """

    def parse_files(files: pa.RecordBatch) -> Iterator[list]:
        for path, content in zip(*files):
            records, n_bytes = [], 0
            for record in _parse_records(_opened(content.as_py()), path.as_py()):
                records.append(record)
                n_bytes += sum(map(len, record))
                if n_bytes >= _BATCH_BYTES:
                    yield list(zip(*records))
                    records, n_bytes = [], 0
            if records:
                yield list(zip(*records))

    files = spark.read.format("binaryFile").load(directory).select("path", "content")
    return map_batches(
        files, parse_files, ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    )


def _iter_file_contents(
    records: Iterator[bytes], max_records: int, max_bytes: int
) -> Iterator[bytes]:
    """Concatenate ``records`` into file-sized chunks, each without its trailing separator."""
    buffer, n_bytes = [], 0
    for record in records:
        size = len(record) + len(_BLANK_LINE)
        if buffer and (len(buffer) == max_records or n_bytes + size > max_bytes):
            yield _BLANK_LINE.join(buffer)
            buffer, n_bytes = [], 0
        buffer.append(record)
        n_bytes += size
    if buffer:
        yield _BLANK_LINE.join(buffer)


def _opened(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not version_line.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{path} holds a record that does not have its stated length"
            )
        http_header_end = (
            block.find(_BLANK_LINE) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = (
            http_header_end + len(_BLANK_LINE) if http_header_end >= 0 else 0
        )
        yield header, block[:payload_start], block[payload_start:]
