"""Closed intervals (spans) of days or years, stored as integer columns ``first`` and ``last``.

Spans are joined on *cells*: dyadic intervals of 1, 2, 4, ... days, aligned to a multiple of their
length. A span decomposes into at most two cells per level, and a day belongs to one cell per level.
A span therefore shares exactly one cell with each day it contains, and none with any other day.
This turns a range join into an equi-join, at a cost logarithmic in the span's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.skew import (
    skew_join,
    semi_join,
    split_by_group_size,
    union_by_name,
)

OPEN_END = 2**31 - 2
# Up to this many spans, comparing a day with each is cheaper than shuffling a row per cell level.
_SMALL_GROUP_MAX_SPANS = 32


def end_day_number(end_col: str) -> Column:
    """Convert an inclusive end date to days since the epoch, or ``OPEN_END`` if it is null."""
    return F.coalesce(F.unix_date(end_col), F.lit(OPEN_END))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key; ``n_spans`` is the number of spans merged.

    Spans are pre-aggregated to one row per start, so each window partition is bounded by the number
    of distinct dates, regardless of how many spans a key has.
    """
    starts = spans.groupBy(*keys, "first").agg(
        F.max("last").alias("last"), F.count("*").alias("n_spans")
    )
    window = Window.partitionBy(*keys).orderBy("first")
    prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = F.when(
        F.coalesce(F.col("first") > prev_end + 1, F.lit(True)), F.col("first")
    )
    return (
        starts.withColumn("_opening", island_start)
        .withColumn("first", F.max("_opening").over(window))
        .groupBy(*keys, "first")
        .agg(F.max("last").alias("last"), F.sum("n_spans").alias("n_spans"))
    )


def get_max_cell_level(*span_dfs: DataFrame) -> int:
    """Return the highest cell level needed: floor(log2) of the longest span's length."""
    lengths = union_by_name(
        df.selectExpr("bigint(last) - first + 1 AS length") for df in span_dfs
    )
    return max(lengths.agg(F.max("length")).first()[0] or 1, 1).bit_length() - 1


def explode_containing_cells(df: DataFrame, day: str, max_level: int) -> DataFrame:
    """Explode each row into one row per ``cell`` containing ``day``, up to ``max_level``."""
    levels = df.filter(f"{day} IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS _level"
    )
    return levels.selectExpr(
        "* EXCEPT (_level)", f"shiftright(bigint({day}), _level) * 64 + _level AS cell"
    )


def explode_covering_cells(
    df: DataFrame, first: str, last: str, max_level: int
) -> DataFrame:
    """Explode each row into the minimal set of cells that exactly covers ``first`` to ``last``."""
    levels = df.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS _level"
    ).selectExpr(
        "*",
        f"-shiftright(-bigint({first}), _level) AS _from",
        f"shiftright(bigint({last}) + 1, _level) AS _to",
    )
    # Interior cells merge pairwise into the next level, so keep only unpaired boundary cells.
    boundaries = (
        "stack(2, _from, _from % 2 <> 0, _to - 1, _to % 2 <> 0) AS (_index, _left_over)"
    )
    cells = (
        levels.filter("_from < _to").selectExpr("*", boundaries).filter("_left_over")
    )
    return cells.select(*df.columns, F.expr("_index * 64 + _level AS cell"))


def explode_overlap_cells(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides so that overlapping spans share exactly one ``cell`` and others share none.

    Two spans overlap if the right span contains the left span's first day, or starts on one of its
    later days.
    """
    max_level = get_max_cell_level(left, right)

    def union_cases(covers_first: DataFrame, starts_later: DataFrame) -> DataFrame:
        cases = enumerate([covers_first, starts_later])
        return union_by_name(
            df.withColumn("cell", F.col("cell") * 2 + case) for case, df in cases
        )

    return (
        union_cases(
            explode_containing_cells(left, "first", max_level),
            explode_covering_cells(left, "first + 1L", "last", max_level),
        ),
        union_cases(
            explode_covering_cells(right, "first", "last", max_level),
            explode_containing_cells(right, "first", max_level),
        ),
    )


def get_version_as_of(
    days: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``version`` in effect for each key and ``day`` (an as-of join with expiry).

    Among the spans containing the day, the latest start wins, with ties broken by the highest
    ``version``. Older spans apply again when a newer one expires, so the latest start alone is not
    sufficient. Keys with few spans use a direct range join; the rest use an equi-join on cells.
    """
    small_df, large_df = split_by_group_size(
        versions, keys, limit=_SMALL_GROUP_MAX_SPANS
    )
    lookups = days.select(*keys, "day").distinct()
    matches = skew_join(
        lookups, small_df, keys, "inner", where="day BETWEEN first AND last"
    )
    matches = matches.select(*keys, "day", F.struct("first", "version").alias("best"))
    if large_df is not None:
        matches = matches.unionByName(
            _get_best_span_per_cell(semi_join(lookups, large_df, keys), large_df, keys)
        )
    return matches.groupBy(*keys, "day").agg(F.max("best")["version"].alias("version"))


def _get_best_span_per_cell(
    days: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key and ``day``, return the ``best`` span of every cell containing that day."""
    min_day, max_day = (
        day or 0 for day in days.agg(F.min("day"), F.max("day")).first()
    )
    max_level = (max_day - min_day + 1).bit_length() - 1
    cells = explode_covering_cells(
        versions.filter("first <= last"),
        f"greatest(first, {min_day})",
        f"least(last, {max_day})",
        max_level,
    )
    best_spans = cells.groupBy(*keys, "cell").agg(
        F.max(F.struct("first", "version")).alias("best")
    )
    day_cells = explode_containing_cells(days, "day", max_level)
    return skew_join(day_cells, best_spans, [*keys, "cell"], "inner").select(
        *keys, "day", "best"
    )
