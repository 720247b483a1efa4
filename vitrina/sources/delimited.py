"""CSV reader and writer that round-trip string values exactly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_COLUMN = "malformed_record"

# RFC 4180 quoting, without trimming. An empty field is null if unquoted, an empty string if quoted.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so each file must stay small.
_MAX_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame as CSV to the folder ``path``, which must not already exist."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(
        str(path)
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as raw strings. The job fails if a file's header does not match them.

    Records with too few or too many fields are kept, with their raw text in ``MALFORMED_COLUMN``.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, MALFORMED_COLUMN)]
    )
    # Spark reads any field equal to nullValue as null, so use a value that is never in the data.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    }
    reader = spark.read.schema(schema).options(
        **options, multiLine=True, enforceSchema=False
    )
    return reader.csv(str(path))
