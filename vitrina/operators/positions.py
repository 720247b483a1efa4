"""Ordered lists stored with a ``position`` column, where an insert shifts later entries by one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.replay import replay, with_wave
from vitrina.operators.running import with_running_aggregates, with_row_number
from vitrina.operators.skew import union_by_name
from vitrina.sources.scratch import checkpoint


def resolve_insert_positions(
    inserts: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Compute final positions after applying each insert at its ``position``, in ``row_id`` order.

    A run of consecutive inserts affects earlier entries only through its final positions, so
    task-sized runs are resolved independently and adjacent runs are then merged pairwise.
    Returns the keys, ``row_id`` and the final ``position``.
    """
    runs, n_runs = with_wave(inserts.select(*keys, row_id, "position"), keys, [row_id])
    run_keys = [*keys, "wave"]
    resolved = checkpoint(
        replay(runs, run_keys, [row_id], _resolve_run_positions, runs.schema)
    )
    while n_runs > 1:
        earlier, later = (
            resolved.filter(f"wave % 2 = {parity}").withColumn(
                "wave", F.expr("wave DIV 2")
            )
            for parity in (0, 1)
        )
        resolved = checkpoint(
            shift_positions_for_inserts(earlier, later, run_keys, row_id).unionByName(
                later
            )
        )
        n_runs = (n_runs + 1) // 2
    return resolved.drop("wave")


def get_insertion_points(inserted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the inserts immediately before each original ``position`` as ``n_inserts``.

    ``inserted`` holds final positions. An insert preceded by n other inserts goes immediately
    before the entry originally at ``position - n``.
    """
    return (
        with_row_number(inserted.select(*keys, "position"), keys, ["position"], "_nth")
        .groupBy(*keys, F.expr("position - _nth + 1").alias("position"))
        .agg(F.count("*").alias("n_inserts"))
    )


def shift_positions_for_inserts(
    entries: DataFrame, inserted: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Shift ``entries`` to make room for the ``inserted`` rows at their final positions."""
    combined = union_by_name([entries, get_insertion_points(inserted, keys)])
    order = ["position", F.desc_nulls_last("n_inserts"), row_id]
    return (
        with_running_aggregates(combined, keys, order, _shift=(F.sum, "n_inserts"))
        .filter("n_inserts IS NULL")
        .withColumn("position", F.expr("position + coalesce(_shift, 0)"))
        .select(*entries.columns)
    )


def _resolve_run_positions(run: Iterator) -> Iterator[tuple]:
    inserts = list(run)
    positions = _compute_final_positions(
        np.array([insert.position for insert in inserts], dtype=np.int64)
    )
    for insert, position in zip(inserts, positions.tolist()):
        yield insert._replace(position=position)


def _compute_final_positions(requested: np.ndarray) -> np.ndarray:
    if len(requested) == 1:
        return requested
    mid = len(requested) // 2
    earlier = _compute_final_positions(requested[:mid])
    later = _compute_final_positions(requested[mid:])
    thresholds = np.sort(later) - np.arange(len(later))
    return np.concatenate(
        [earlier + np.searchsorted(thresholds, earlier, side="right"), later]
    )
