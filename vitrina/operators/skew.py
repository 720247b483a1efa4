"""Joins and group size checks for skewed data, where a hot key may account for many of the rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.scratch import checkpoint_with_count, scanned_bytes

MAX_GROUP_ROWS = "spark.vitrina.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000
_MAX_BROADCAST_ROWS = 1_000_000
TASK_BYTES = "spark.vitrina.taskBytes"
# This much Parquet can hold up to a million narrow rows, which take about 100 MB in a hash table.
_DEFAULT_TASK_BYTES = 4 << 20
_MAX_TASKS = 20_000

_log = logging.getLogger(__name__)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def max_compared_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may compare pairwise."""
    return isqrt(max_group_rows(spark))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` to avoid a shuffle, if ``n_rows`` is small enough."""
    return F.broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def spread(df: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the size of ``source``.

    Spark sizes tasks by compressed bytes and runs a partial aggregation before the shuffle. With
    mostly unique keys, that builds a huge hash table without reducing the data. Grouping by
    ``keys`` after this step needs no further shuffle, and partition size does not grow with the
    table. All rows with the same key go to one partition. If the source is small or its size is
    unknown, ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))
    n_partitions = -(-scanned_bytes(source) // bytes_per_task)
    if n_partitions < 2:
        return df
    n_partitions = max(
        min(n_partitions, _MAX_TASKS), spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *keys)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and oversized groups (None if there are none).

    Computing group sizes triggers an action, so ``df`` should be cheap to recompute.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys = group_sizes.filter(
        F.col("_size") > (limit or max_group_rows(df.sparkSession))
    )
    if hot_keys.isEmpty():
        return df, None
    hot_keys, n_hot_keys = checkpoint_with_count(
        hot_keys.select(F.struct(*keys).alias("_large"))
    )
    _log.info("%d groups by %s are too large for one task", n_hot_keys, ", ".join(keys))
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    condition = F.struct(*keys) == F.col("_large")
    return df.join(hot_keys, condition, "left_anti"), df.join(
        hot_keys, condition, "left_semi"
    )


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join a large ``df`` to ``table`` on shared columns in a way that lets Spark split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. A table just aggregated by the
    join key prevents this. Adding a redundant join key gives the join its own partitioning. Spark
    still decides whether the table is small enough to broadcast instead.
    """
    aliases = {name: f"_their_{name}" for name in on}
    key_conditions = [f"{name} = {alias}" for name, alias in aliases.items()]
    key_type = df.schema[on[0]].dataType.simpleString()
    redundant_condition = (
        f"hash({on[0]}) = hash(try_cast({aliases[on[0]]} AS {key_type}))"
    )
    condition = F.expr(
        " AND ".join([*key_conditions, redundant_condition, f"({where})"])
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``. Both sides may be skewed."""
    return skew_join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``. Both sides may be skewed."""
    return skew_join(left, right.select(*on).distinct(), on, "left_anti")


def pad_missing_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Add a null-padded row to ``children`` for each parent key that has no child rows.

    An inner join to the result is equivalent to a left join to ``children``, but unlike the left
    join it can be split when one parent has most of the children.
    """
    missing_keys = anti_join(parents.select(key), children, [key]).distinct()
    return children.unionByName(missing_keys, allowMissingColumns=True)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding twice to keep array sizes at O(sqrt(n))."""
    chunk_size = f"ceil(sqrt({count_col}))"
    chunk_starts = f"explode(sequence(1, {count_col}, {chunk_size})) AS _first"
    copies = f"explode(sequence(_first, least(_first + {chunk_size} - 1, {count_col}))) AS _copy"
    chunks = df.filter(f"{count_col} > 0").selectExpr("*", chunk_starts)
    return chunks.selectExpr("*", copies).drop("_first", "_copy")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
