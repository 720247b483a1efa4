"""Column expressions for building WARC 1.1 records and reading their header fields."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ("warc_header", "http_header", "payload")
RECORD_END = "\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, dated in UTC.

    The payload is the full ``html`` encoded as UTF-8, or empty if null. Spaces and control
    characters in URLs are percent-encoded so they cannot terminate a header line. If the URL or ID
    is null, its field is omitted. Duplicate rows produce identical records, and other columns are
    ignored.
    """
    df = pages.select(
        F.col("page_id").cast("string").alias("page_id"),
        _escape_url(F.col("url")).alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    df = df.withColumns({"http_header": http_header, "sha1": F.sha1("payload")})
    date = F.lit(fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.lit("response"),
            "WARC-Record-ID": _record_id(
                F.to_json(F.array("page_id", "url", "sha1", date))
            ),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
            PAGE_ID_FIELD: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_to_base32(F.col("sha1"))
            ),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length("http_header") + F.octet_length("payload"),
        },
    )
    return df.withColumn("warc_header", warc_header).select(*RECORD_COLUMNS)


def build_revisit_header(
    warc_header: Column, http_header: Column, original: Column
) -> Column:
    """Rewrite a response header as a revisit header that refers to ``original``, with no payload."""
    strip_pattern = (
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*|\r\n\r\n\z"
    )
    return _build_header(
        F.regexp_replace(warc_header.cast("string"), strip_pattern, ""),
        {
            "WARC-Type": F.lit("revisit"),
            "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": get_header_field(original, "WARC-Record-ID"),
            "WARC-Refers-To-Target-URI": get_header_field(original, "WARC-Target-URI"),
            "WARC-Refers-To-Date": get_header_field(original, "WARC-Date"),
            "Content-Length": F.octet_length(http_header),
        },
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return the first value of field ``name`` (case-insensitive), or null if empty or missing."""
    value = F.regexp_extract(
        header.cast("string"), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to uppercase Base32, the convention in web archives."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _build_header(prefix: str | Column, fields: dict[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(prefix), *lines), F.lit(RECORD_END)).cast(
        "binary"
    )


def _record_id(name: Column) -> Column:
    """Generate a deterministic, name-based UUID so that task retries write the same record."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_url(url: Column) -> Column:
    def escape(character: Column) -> Column:
        is_unsafe = F.ascii(character).between(0, 32)
        return F.when(is_unsafe, F.concat(F.lit("%"), F.hex(character))).otherwise(
            character
        )

    encoded = F.array_join(F.transform(F.split(url, ""), escape), "")
    return F.when(url.rlike(r"[\x00-\x20]"), encoded).otherwise(url)
