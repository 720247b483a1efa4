"""A content-addressed archive that deduplicates payloads by SHA-256 and stores headers verbatim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.warc.records import (
    PAGE_ID_FIELD,
    RECORD_COLUMNS,
    get_header_field,
    build_revisit_header,
)
from vitrina.operators.skew import broadcast_if_small, skew_join
from vitrina.sources.scratch import checkpoint_with_count

_HEADERS_SCHEMA = "warc_header binary, http_header binary, address binary, payload_bytes long, crc32 long"
_PAYLOADS_SCHEMA = "address binary, payload binary"


class Archive:
    """A directory with ``headers`` and ``payloads`` tables, joined on the payload's ``address``.

    Reads recompute every payload's digest and validate its length and CRC against each record that
    references it. A missing or corrupted payload fails the job.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory.rstrip("/")

    @classmethod
    def write(cls, records: DataFrame, directory: str) -> Archive:
        """Write ``records`` to ``directory``, which must not already contain an archive.

        Null headers and payloads are stored as empty bytes. Duplicate records are preserved, empty
        input produces an empty archive, and other columns are ignored.
        """
        archive = cls(records.sparkSession, directory)
        records = records.select(
            *(F.coalesce(name, F.lit(b"")).alias(name) for name in RECORD_COLUMNS)
        )
        records = records.withColumn("address", _content_address(F.col("payload")))
        headers = records.selectExpr(
            "warc_header",
            "http_header",
            "address",
            "bigint(octet_length(payload)) AS payload_bytes",
            "crc32(payload) AS crc32",
        )
        headers.write.parquet(f"{archive.folder}/headers", compression="zstd")

        # Only duplicated payloads need a shuffle, and each task sends just one copy of each.
        duplicate_keys = archive._repeated_addresses()
        payloads = records.select("address", "payload")
        unique = payloads.join(duplicate_keys, "address", "left_anti")
        deduped = payloads.join(duplicate_keys, "address", "left_semi").dropDuplicates(
            ["address"]
        )
        unique.unionByName(deduped).write.parquet(
            f"{archive.folder}/payloads", compression="zstd"
        )
        return archive

    def headers(self) -> DataFrame:
        """Read each record's WARC and HTTP headers, with its payload's address, length and CRC."""
        return self.spark.read.schema(_HEADERS_SCHEMA).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        """Read each distinct ``payload`` with its ``address``, verifying the digest."""
        stored = self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.folder}/payloads"
        )
        return _checked(
            stored, _content_address(F.col("payload")) == F.col("address"), "is damaged"
        )

    def records(self) -> DataFrame:
        """Reconstruct the stored records byte for byte."""
        return self._with_payloads(self.headers())

    def deduplicated_records(self, min_bytes: int = 0) -> DataFrame:
        """Return the records, replacing responses that duplicate an earlier payload with revisits.

        Responses are ordered by page ID (nulls last), then by date, then by header.
        Payloads smaller than ``min_bytes`` are never deduplicated.
        """
        header = F.col("warc_header")
        is_eligible = get_header_field(header, "WARC-Type").eqNullSafe("response") & (
            F.col("payload_bytes") >= min_bytes
        )
        page_id = get_header_field(header, PAGE_ID_FIELD).try_cast("long")
        sort_key = F.struct(
            page_id.isNull(), page_id, get_header_field(header, "WARC-Date"), header
        )
        duplicate_keys = self._repeated_addresses()
        duplicates = skew_join(self.headers(), duplicate_keys, ["address"], "left_semi")
        originals = duplicates.filter(is_eligible).groupBy("address")
        originals = originals.agg(F.min(sort_key)["warc_header"].alias("original"))
        with_originals = skew_join(duplicates, originals, ["address"])
        is_revisit = F.coalesce(F.col("original") != header, F.lit(False)) & is_eligible

        revisits = with_originals.filter(is_revisit).select(
            build_revisit_header(header, F.col("http_header"), F.col("original")).alias(
                "warc_header"
            ),
            "http_header",
            F.lit(b"").alias("payload"),
        )
        unique = skew_join(self.headers(), duplicate_keys, ["address"], "left_anti")
        unchanged = unique.unionByName(
            with_originals.filter(~is_revisit).drop("original")
        )
        return self._with_payloads(unchanged).unionByName(revisits)

    def _repeated_addresses(self) -> DataFrame:
        counts = self.headers().groupBy("address").count()
        return broadcast_if_small(
            *checkpoint_with_count(counts.filter("count > 1").drop("count"))
        )

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        joined = skew_join(headers, self.payloads(), ["address"])
        is_valid = F.expr(
            "octet_length(payload) = payload_bytes AND crc32(payload) = crc32"
        )
        return _checked(
            joined, is_valid, "is missing or belongs to another record"
        ).select(*RECORD_COLUMNS)


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _checked(df: DataFrame, is_valid: Column, message: str) -> DataFrame:
    error = F.raise_error(
        F.concat(F.lit("Payload "), F.hex("address"), F.lit(f" {message}"))
    )
    return df.withColumn("payload", F.when(is_valid, F.col("payload")).otherwise(error))
