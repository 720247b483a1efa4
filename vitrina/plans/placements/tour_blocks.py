"""Store tours too large for one task as blocks of stops between waves (batches) of moves.

A stop has only an offset within its block rather than an absolute rank, and a small directory
records each block's start position and size. A wave therefore unpacks only the blocks where it
inserts or removes a stop, and later stops shift without being rewritten. Rebuilt blocks are
appended to the store, and the blocks they replace are only removed from the directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.positions import shift_positions_for_inserts
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.running import (
    with_running_aggregates,
    with_row_number,
    with_previous_row,
)
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.plans.placements.ranks import MUSEUM
from vitrina.sources.scratch import checkpoint

POSITIONED_STOP_COLUMNS = [MUSEUM, "position", "seq", "id_obra"]

_MAX_LAYERS = 4

# A block id packs the wave that created it with the seq of its first stop, which is below 2^40.
# ``first_run`` is null if all stops in the block belong to the same work.
_DIRECTORY_ENTRY_EXPRS = {
    "block": "shiftleft(bigint(wave), 40) + stops[0].seq",
    "n_stops": "size(stops)",
    "first_work": "stops[0].id_obra",
    "first_run": "stops[0].run_left",
    "last_work": "element_at(stops, -1).id_obra",
}


@dataclass(frozen=True)
class TourBlockStore:
    """Blocks of fewer than ``2 * block_stops`` stops, with a ``directory`` of the active blocks.

    The first of the ``layers`` holds the original blocks and is never rewritten. Each wave appends
    a delta layer, and the delta layers are compacted periodically.
    """

    layers: tuple[DataFrame, ...]
    directory: DataFrame
    block_stops: int
    n_waves: int = 0

    @classmethod
    def of(cls, stops: DataFrame, block_stops: int) -> TourBlockStore:
        """Build a store from stops whose positions are consecutive from 1 in each museum."""
        blocks = _split_into_blocks(stops, block_stops, wave=0)
        return cls(
            (blocks.select("block", "stops"),),
            _with_next_run_start(blocks.drop("stops")),
            block_stops,
        )

    def at(self, positions: DataFrame) -> DataFrame:
        """Look up the stop and ``block`` at each position, dropping any outside the museum's tour.

        ``next_run`` is the first position after the run of consecutive stops for that stop's work.
        """
        cell_width = self.block_stops
        cells_expr = (
            f"sequence(start DIV {cell_width}, (start + n_stops - 1) DIV {cell_width})"
        )
        block_offsets = skew_join(
            positions.withColumn("cell", F.expr(f"position DIV {cell_width}")),
            self.directory.withColumn("cell", F.explode(F.expr(cells_expr))),
            [MUSEUM, "cell"],
            "inner",
            where="position >= start AND position < start + n_stops",
        )
        block_offsets = checkpoint(
            block_offsets.withColumn("offset", F.expr("int(position - start)"))
        )
        next_run_expr = "coalesce(position + run_left, run_after) AS next_run"
        matched = block_offsets.join(self._opened(block_offsets), ["block", "offset"])
        return checkpoint(
            matched.selectExpr(
                *positions.columns, "seq", "id_obra", "block", next_run_expr
            )
        )

    def exchanging(self, removed: DataFrame, inserted: DataFrame) -> TourBlockStore:
        """Return a new store without ``removed`` and with ``inserted`` stops at their positions.

        ``removed`` must come from ``at``. A stop may be inserted only in or next to a block from
        which one was removed.
        """
        unpacked_stops = self.directory.join(removed, "block", "left_semi").join(
            self._opened(removed), "block"
        )
        remaining_stops = unpacked_stops.join(removed, "seq", "left_anti").selectExpr(
            MUSEUM, "start + offset AS start", "1 AS n_stops", "seq", "id_obra"
        )
        segments = checkpoint(
            union_by_name(
                [self.directory.join(removed, "block", "left_anti"), remaining_stops]
            )
        )
        segments = with_running_aggregates(
            segments, [MUSEUM], ["start"], position=(F.sum, "n_stops")
        )
        segments = checkpoint(
            segments.withColumn("position", F.expr("coalesce(position, 0) + 1"))
        )
        segments = checkpoint(
            shift_positions_for_inserts(segments, inserted, [MUSEUM], "start")
        )

        stops = union_by_name(
            df.select(*POSITIONED_STOP_COLUMNS)
            for df in (segments.filter("block IS NULL"), inserted)
        )
        wave = self.n_waves + 1
        new_blocks = _split_into_blocks(stops, self.block_stops, wave)
        shifted_entries = segments.filter("block IS NOT NULL").selectExpr(
            MUSEUM, "position AS start", *_DIRECTORY_ENTRY_EXPRS
        )
        directory = _with_next_run_start(
            shifted_entries.unionByName(new_blocks.drop("stops"))
        )
        base_layer, *delta_layers = *self.layers, new_blocks.select("block", "stops")
        if len(delta_layers) >= _MAX_LAYERS:
            delta_layers = [
                checkpoint(
                    union_by_name(delta_layers).join(directory, "block", "left_semi")
                )
            ]
        return TourBlockStore(
            (base_layer, *delta_layers), directory, self.block_stops, wave
        )

    def stops(self) -> DataFrame:
        active_blocks = union_by_name(self.layers).join(self.directory, "block")
        active_blocks = active_blocks.select(
            MUSEUM, "start", F.posexplode("stops").alias("offset", "stop")
        )
        return active_blocks.selectExpr(
            MUSEUM, "start + offset AS position", "stop.seq", "stop.id_obra"
        )

    def _opened(self, block_keys: DataFrame) -> DataFrame:
        """Explode the blocks in ``block_keys`` into stops. May include a few extra blocks."""
        stops = F.posexplode("stops").alias("offset", "stop")
        blocks = prune_by_batch_keys(union_by_name(self.layers), block_keys, "block")
        return blocks.select("block", stops).select("block", "offset", "stop.*")


def _split_into_blocks(stops: DataFrame, block_stops: int, wave: int) -> DataFrame:
    """Split each range of consecutive positions into blocks, adding any remainder to the last."""
    stops = with_row_number(stops, [MUSEUM], ["position"], "nth")
    stops = checkpoint(
        stops.selectExpr(*POSITIONED_STOP_COLUMNS, "position - nth AS stretch")
    )
    position_ranges = stops.groupBy(MUSEUM, "stretch").agg(
        F.min("position").alias("first"),
        F.expr(f"greatest(count(*) DIV {block_stops}, 1) AS n_blocks"),
    )
    block_index = F.expr(f"least((position - first) DIV {block_stops}, n_blocks - 1)")
    stops = skew_join(stops, position_ranges, [MUSEUM, "stretch"])
    stops = stops.withColumn("start", F.col("first") + block_index * block_stops)

    block_window = Window.partitionBy(MUSEUM, "start")
    is_run_start = F.col("id_obra") != F.lag("id_obra").over(
        block_window.orderBy("position")
    )
    following_window = block_window.orderBy(F.desc("position")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stops = stops.withColumn("run_start", F.when(is_run_start, F.col("position")))
    stops = stops.withColumn(
        "run_left", F.min("run_start").over(following_window) - F.col("position")
    )
    sorted_stops_expr = """transform(sort_array(collect_list(struct(position, seq, id_obra, run_left))),
        stop -> struct(stop.seq, stop.id_obra, stop.run_left)) AS stops"""
    blocks = stops.groupBy(MUSEUM, "start").agg(
        F.expr(sorted_stops_expr), F.lit(wave).alias("wave")
    )
    blocks = blocks.withColumns(
        {name: F.expr(expr) for name, expr in _DIRECTORY_ENTRY_EXPRS.items()}
    )
    return checkpoint(blocks.drop("wave"))


def _with_next_run_start(directory: DataFrame) -> DataFrame:
    """Add ``run_after``: the start of the first run after each block, or one past the tour's end."""
    entries = checkpoint(
        with_previous_row(directory, [MUSEUM], ["start"], ["last_work"])
    )
    entries = with_running_aggregates(
        entries,
        [MUSEUM],
        [F.desc("start")],
        next_start=(
            F.min,
            "if(first_work = previous.last_work, start + first_run, start)",
        ),
        line_end=(F.max, "start + n_stops"),
    )
    run_after_expr = "coalesce(next_start, line_end, start + n_stops) AS run_after"
    return checkpoint(entries.selectExpr(*directory.columns, run_after_expr))
