"""Helpers for the Python code that corpus operators run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import vitrina

Columns = Sequence[Any]

_SLICE_BYTES = 1 << 20
_PREFILTER_BITS = 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(vitrina)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices of about 1 MB to bound the memory needed to process each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text: Column, function: Callable[[pa.Array], Iterable[Any]], result: str
) -> Column:
    """Apply ``function`` to slices of the ``text`` column, treating nulls as empty strings.

    ``result`` is the return type as a DDL string.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                pa.array(function(texts[chunk]), arrow_type)
                for chunk in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply, spark_type)(F.make_valid_utf8(text))


def map_columns(
    function: Callable[..., Any], result: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to Arrow batches of ``columns``; ``result`` is the DDL return type."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.array(function(*arrays), arrow_type)

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each use of its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    result: str,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch. It yields column lists in the ``result`` schema."""
    schema = to_arrow_schema(DataType.fromDDL(result))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for columns in function(batch):
                yield pa.record_batch(list(columns), schema=schema)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, result)


def map_tiles(
    rows: DataFrame,
    tile: Sequence[str],
    function: Callable[[pa.Table], Columns],
    result: str,
) -> DataFrame:
    """Group by ``tile`` and apply ``function`` to each group. The caller must bound group size."""
    schema = to_arrow_schema(DataType.fromDDL(result))

    def apply(table: pa.Table) -> pa.Table:
        return pa.table(list(function(table)), schema=schema)

    return rows.groupBy(*tile).applyInArrow(apply, result)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit ``values``."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each range of ``values`` to 64 bits, regardless of offset. Ranges must be non-empty."""
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    factors = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)) | 1
    terms = factors[positions] * values[positions + np.repeat(starts, lengths)].astype(
        np.uint64
    )
    return mix64(np.add.reduceat(terms, offsets) + lengths.astype(np.uint64))


def find_sorted_matches(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a large array of ``hashes`` in a small, ascending array of ``sorted_hashes``.

    Return the indexes of the matches in ``hashes`` and in ``sorted_hashes``.
    """
    prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
    prefilter[sorted_hashes >> (64 - _PREFILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
    )
    positions = np.searchsorted(sorted_hashes, hashes[candidates])
    is_match = sorted_hashes.take(positions, mode="clip") == hashes[candidates]
    return candidates[is_match], positions[is_match]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    Several copies of a batch are held at once, all in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
