"""Stateful processing for rules whose outcome depends on which earlier requests were accepted.

These rules cannot be expressed as joins or windows. Jobs resolve what they can with set-based
operations and pass the rest to ``replay``, which processes each group sequentially within a task.
``split_next_wave`` caps the rows of a group sent to one task; deferred rows go through set-based
resolution again before they are replayed.
"""

from __future__ import annotations

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrina.operators.running import Order, highest, with_row_number
from vitrina.operators.skew import max_group_rows, split_by_group_size
from vitrina.sources.scratch import checkpoint

_OUTPUT_BATCH_ROWS = 10_000

# Pickle step functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def replay(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    step: Callable[[Iterator], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``step`` to each group, passed as an iterator of named tuples sorted by ``order``.

    The tuples it yields become the output rows. Spark handles the shuffle and sort, and rows are
    streamed in Arrow batches, so many small groups cost no more than a few large ones.
    """
    columns = rows.columns
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_cls = namedtuple("Record", columns)
        records = chain.from_iterable(
            map(
                record_cls,
                *(col.to_pandas(integer_object_nulls=True).tolist() for col in batch),
            )
            for batch in batches
        )
        groups = groupby(records, attrgetter(*keys))
        results = chain.from_iterable(step(group) for _, group in groups)
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def with_wave(
    requests: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, int]:
    """Number each group's consecutive task-sized chunks as ``wave``; also return the wave count."""
    small_df, large_df = split_by_group_size(requests, keys)
    small_df = small_df.withColumn("wave", F.lit(0).cast("long"))
    if large_df is None:
        return small_df, 1
    wave_size = max_group_rows(requests.sparkSession)
    large_df = with_row_number(large_df, keys, order, "wave")
    large_df = large_df.withColumn("wave", F.expr(f"(wave - 1) DIV {wave_size}"))
    waves = checkpoint(small_df.unionByName(large_df))
    return waves, highest(waves, "wave") + 1


def split_next_wave(
    requests: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Return each group's first task-sized chunk and the deferred rows (None if all groups fit)."""
    waves, n_waves = with_wave(requests, keys, order)
    deferred = waves.where("wave > 0").drop("wave") if n_waves > 1 else None
    return waves.where("wave = 0").drop("wave"), deferred
