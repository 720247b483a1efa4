"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing any of the same name."""
    added = {name.lower(): F.col(name) for name in result_columns}
    original = [
        added.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*original, *added.values())


def identity() -> Column:
    """Return a composite key that identifies a document even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array as a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def count_below(column: str, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are less than ``column``, using binary search."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"if({bounds[middle]} < {column}, {search(middle + 1, high)}, {search(low, middle)})"

    return F.expr(search(0, len(bounds)))
