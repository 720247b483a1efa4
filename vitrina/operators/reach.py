"""Prune a stored table to the rows that may match a batch, before any shuffle.

A small batch's keys become a pushdown predicate that Parquet evaluates using its statistics, page
indexes and Bloom filters. A larger batch's keys become a few range predicates, also pushed down,
and a broadcast Bloom filter of bounded size. Pruning allows false positives, so it must be
followed by an exact join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

MAX_LISTED_KEYS = 500

# Maximum number of 64-bit words to broadcast. Gives a 1% false positive rate at ten million keys.
_FILTER_WORDS = 1 << 21
_BIT_SHIFTS = (40, 46, 52, 58)
# Bucket ids by the smallest cell size (1, 16, 256, ...) that fills at most about _FILLED_CELLS.
_CELL_BITS, _FILLED_CELLS = range(0, 64, 4), 200


def split_by_batch_keys(
    stored: DataFrame, batch: DataFrame, column: str, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows whose key may be in ``batch`` and rows whose key is definitely not.

    The key consists of a bigint or string ``column``, used for data skipping, plus any
    ``extra_cols``. Comparison is null-safe. A few rows of ``batch`` are collected eagerly, so it
    should be cheap to recompute.
    """
    keys = batch.select(
        *(F.col(c).cast(stored.schema[c].dataType) for c in (column, *extra_cols))
    )
    key_values = [
        row[0] for row in keys.select(column).limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_LISTED_KEYS:
        is_candidate = F.expr(
            build_equality_predicate(column, list(dict.fromkeys(key_values)))
        )
        return stored.filter(is_candidate), stored.filter(~is_candidate)

    can_skip_files = (
        stored.schema[column].dataType == LongType() and len(stored.inputFiles()) > 1
    )
    range_predicate = build_range_predicate(keys, column) if can_skip_files else "true"
    return split_by_bloom_filter(stored, keys, range_predicate)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, condition: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match a SQL ``condition`` and may be in ``keys``, and the rest.

    ``keys`` must have a subset of the columns of ``df``, with the same types. ``df`` is never
    shuffled, and the broadcast size is bounded regardless of the number of keys.
    """
    bloom_df, might_contain = _build_bloom_filter(keys)
    is_candidate = might_contain & F.expr(condition)
    candidates, unmatched = (
        df.join(bloom_df, is_candidate, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def flag_by_bloom_filters(
    df: DataFrame, key_dfs: Iterable[DataFrame], name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking rows that may match any of ``key_dfs``.

    Each of ``key_dfs`` can have different key columns. As with ``split_by_bloom_filter``, ``df`` is
    never shuffled and there are no false negatives.
    """
    df = df.withColumn(name, F.lit(False))
    for bloom_df, might_contain in map(_build_bloom_filter, key_dfs):
        df = df.join(bloom_df, might_contain, "left")
        df = df.withColumn(name, F.col(name) | F.isnotnull("_word")).drop(
            *bloom_df.columns
        )
    return df


def prune_by_batch_keys(
    stored: DataFrame, batch: DataFrame, column: str, *extra_cols: str
) -> DataFrame:
    """Return all ``stored`` rows whose key is in ``batch``, plus a few false positives."""
    return split_by_batch_keys(stored, batch, column, *extra_cols)[0]


def without(stored: DataFrame, batch: DataFrame, row_id: str) -> DataFrame:
    """Return the exact anti join of ``stored`` and ``batch``, shuffling only candidate matches."""
    candidates, unmatched = split_by_batch_keys(stored, batch, row_id)
    return unmatched.unionByName(
        candidates.join(batch.select(row_id), row_id, "left_anti")
    )


def build_range_predicate(batch: DataFrame, column: str) -> str:
    """Build a SQL predicate of a few ranges covering every id in a bigint ``column`` of ``batch``.

    The ranges exclude wide gaps between clusters of ids, and outliers do not widen them. Uniformly
    distributed ids produce a single range. Eagerly scans ``batch`` twice.
    """
    cell_exprs = [f"shiftright({column}, {bits})" for bits in _CELL_BITS]
    counts = batch.selectExpr(
        *(f"approx_count_distinct({expr}, 0.2)" for expr in cell_exprs)
    ).first()
    cell_expr = next(expr for expr, n in zip(cell_exprs, counts) if n <= _FILLED_CELLS)
    cell_stats = batch.groupBy(F.expr(cell_expr).alias("cell")).agg(
        F.min(column), F.max(column)
    )
    cell_stats = cell_stats.orderBy("cell").limit(MAX_LISTED_KEYS + 1).collect()
    if len(cell_stats) > MAX_LISTED_KEYS:
        return "true"
    bounds = {cell: (low, high) for cell, low, high in cell_stats if cell is not None}
    lows = (low for cell, (low, _) in bounds.items() if cell - 1 not in bounds)
    highs = (high for cell, (_, high) in bounds.items() if cell + 1 not in bounds)
    ranges = [
        f"{column} >= {low}L AND {column} <= {high}L" for low, high in zip(lows, highs)
    ]
    return _combine_with_or(
        ranges + [f"{column} IS NULL"] * (len(cell_stats) - len(bounds))
    )


def build_equality_predicate(column: str, values: Sequence[int | str | None]) -> str:
    """Build an OR of null-safe equalities, since Parquet uses only the min/max of an IN list."""
    return _combine_with_or(
        [f"{column} <=> {_to_sql_literal(value)}" for value in values]
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``keys`` as 64-bit words, and the join condition that probes it."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    index = F.expr(f"pmod({key_hash}, {_FILTER_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    bloom_df = keys.groupBy(index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return F.broadcast(bloom_df), (index == F.col("_word")) & F.expr(
        f"_bits & ({mask}) = ({mask})"
    )


def _combine_with_or(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` into a balanced OR tree, shallow enough for Spark to parse."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_combine_with_or(conditions[:mid])} OR {_combine_with_or(conditions[mid:])})"


def _to_sql_literal(value: int | str | None) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return "NULL" if value is None else f"{value}L"
