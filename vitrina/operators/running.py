"""Skew-safe running aggregates and row numbering that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.skew import split_by_group_size, union_by_name
from vitrina.sources.scratch import checkpoint

Order = Sequence[str | Column]
Aggregate = tuple[Callable[[str], Column], str | Column]


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Aggregate
) -> DataFrame:
    """Add aggregates over the *preceding* rows of each group, which are null for the first row.

    Specify each as ``name=(function, value)``. The function must be able to merge its own partial
    results, like sum, min, max and bit_xor. ``order`` should have no ties.

    Groups that fit in one task use a plain window. Larger groups are range-partitioned, and each
    partition is seeded with a row holding the aggregates of all preceding partitions.
    """
    small_df, large_df = split_by_group_size(df, keys)
    input_cols = {
        name: F.expr(value) if isinstance(value, str) else value
        for name, (_, value) in aggregates.items()
    }

    def aggregate_preceding(
        input_df: DataFrame, partition_by: Sequence[str], order_by: Order
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )

    small_result = aggregate_preceding(small_df.withColumns(input_cols), keys, order)
    if large_df is None:
        return small_result

    partitioned = large_df.withColumns(input_cols).repartitionByRange(*keys, *order)
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = partitioned.groupBy(*keys, "_range").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    seed_rows = aggregate_preceding(totals, keys, ["_range"]).withColumn(
        "_carried", F.lit(True)
    )
    large_result = aggregate_preceding(
        union_by_name([partitioned, seed_rows]),
        [*keys, "_range"],
        [F.desc_nulls_last("_carried"), *order],
    )
    return small_result.unionByName(
        large_result.filter("_carried IS NULL").drop("_range", "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_aggregates(df, keys, order, _earlier=(F.sum, "1L"))
    return counted.withColumn(output_col, F.expr("coalesce(_earlier, 0) + 1")).drop(
        "_earlier"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``columns``, or null."""
    return with_running_aggregates(
        df, keys, order, previous=(F.max, F.struct(*order, *columns))
    )


def with_sequential_id(
    df: DataFrame, order: Order, output_col: str, *, after: int = 0, where: str = "true"
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1`` to rows matching ``where``; others get null.

    The ids depend only on ``order``, which must have no ties. Each range partition is numbered
    independently and then offset, so only one summary row per partition is collected.
    The result is checkpointed.
    """
    flagged = df.withColumn("_counted", F.expr(f"coalesce({where}, false)"))
    sorted_df = flagged.repartitionByRange(*order).sortWithinPartitions(
        F.desc("_counted"), *order
    )
    sorted_df = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    stats = (
        sorted_df.filter("_counted")
        .groupBy("_range")
        .agg(F.min("_slot"), F.count("*"))
        .collect()
    )

    offsets = [0] * (max((partition_id for partition_id, _, _ in stats), default=0) + 1)
    for partition_id, min_id, n_rows in sorted(stats):
        offsets[partition_id] = after + 1 - min_id
        after += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    sequential_id = F.expr(f"CASE WHEN _counted THEN _slot + {offset_expr} END")
    return sorted_df.withColumn(output_col, sequential_id).drop(
        "_counted", "_range", "_slot"
    )


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum of ``column`` (the high-water mark for new ids), or 0 if there is none."""
    return df.agg(F.max(column)).collect()[0][0] or 0
