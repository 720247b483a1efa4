"""Maintain each museum's viewing order by clamping, shifting and compacting ranks after each move.

A move's final rank depends on all earlier moves in its museum, so moves are replayed in order.
A museum that fits in one task is replayed in memory. Larger museums stay distributed and their
moves are applied in bounded batches: a task loads a few placements per move, while the rest stay
in blocks of known size that shift as a unit. If a move needs an unloaded placement, it and all
later moves are deferred to the next batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest
from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.positions import get_insertion_points, resolve_insert_positions
from vitrina.operators.reach import prune_by_batch_keys, without
from vitrina.operators.replay import replay
from vitrina.operators.running import (
    with_running_aggregates,
    with_row_number,
    with_sequential_id,
)
from vitrina.operators.skew import (
    broadcast_if_small,
    skew_join,
    semi_join,
    max_group_rows,
    split_by_group_size,
    union_by_name,
)
from vitrina.plans.placements.ranks import (
    MUSEUM,
    RANK,
    clamped,
    compacted,
    consecutive_rank_runs,
)
from vitrina.plans.placements.tour_blocks import TourBlockStore
from vitrina.plans.placements.tour_state import (
    MAX_RANK_GAIN,
    StopNotLoadedError,
    Tour,
    initialize_tour,
)
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint, checkpoint_with_count, output_folder
from vitrina.sources.snapshot import Tables, publish

_STOP_COLUMNS = ["seq", MUSEUM, "id_obra", RANK]
_STOP_SCHEMA = ", ".join(f"{name} long" for name in _STOP_COLUMNS)
_RANKED_PLACEMENTS = "ranked_placements"
_MUSEUM_WORK_KEY = [MUSEUM, "id_obra"]

# Each move loads about four rows into its task, and roughly twenty in the worst case.
_ROWS_PER_MOVE = 4
_MIN_WAVE_MOVES = 16
_MAX_BLOCK_STOPS = 128


@dataclass(frozen=True)
class _PartitionedTours:
    """Large tours in normalized form: rank lists (``lines``) and overflow stops (``crowds``).

    ``shapes`` holds each museum's ``top`` rank, ``size`` and number of applied moves (``done``).
    """

    lines: TourBlockStore
    crowds: DataFrame
    shapes: DataFrame


def replay_tour_ranks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all pending placements without validation, then write and return every rank.

    A rank beyond the end of the tour is clamped. Requesting another work's rank creates a tie, with
    the older placement first; requesting a rank held by the same work shifts existing placements
    back. Ranks in museums with no requests are unchanged.
    """
    db = Dataset(spark, source)

    def build_tables() -> Tables:
        ranked = rerank_placements(
            db.rows(PLACEMENTS), db.stored(PLACEMENTS), db.pending(PLACEMENTS)
        )
        return {_RANKED_PLACEMENTS: ranked}

    folder = output_folder(spark, output, "replay_tour_ranks")
    return _stops(
        publish(spark, folder, build_tables, parameters={"source": db.folder}).read(
            _RANKED_PLACEMENTS
        )
    )


def rerank_placements(
    placements: DataFrame, stored: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return ``placements`` with the ranks that result from applying ``moves`` to ``stored``."""
    moves = _stops(moves)
    stored = semi_join(_stops(stored), moves, [MUSEUM])
    small_groups, large_groups = split_by_group_size(
        union_by_name([stored, _with_replay_order(moves)]), [MUSEUM]
    )
    ranks = replay(small_groups, [MUSEUM], ["turn"], _replay_full_tour, _STOP_SCHEMA)
    if large_groups is not None:
        ranks = ranks.unionByName(_replay_distributed(checkpoint(large_groups)))
    return (
        placements.join(ranks.selectExpr("seq", f"{RANK} AS new_rank"), "seq", "left")
        .withColumn(RANK, F.coalesce("new_rank", RANK))
        .select(*placements.columns)
    )


def _stops(placements: DataFrame) -> DataFrame:
    return placements.select(*_STOP_COLUMNS).dropna(subset=[MUSEUM, "id_obra"])


def _with_replay_order(moves: DataFrame) -> DataFrame:
    """Add the ``turn`` sort key. It is null for stored placements, so they sort before moves."""
    return moves.withColumn("turn", F.col("seq"))


def _replay_distributed(df: DataFrame) -> DataFrame:
    """Replay large tours in batches, using temporary contiguous IDs so each block is an ID range."""
    max_rows = max_group_rows(df.sparkSession)
    df = with_sequential_id(
        df.withColumnRenamed("seq", "arrival"), [MUSEUM, "arrival"], "seq"
    )
    moves = with_row_number(
        df.filter("turn IS NOT NULL").select(*_STOP_COLUMNS), [MUSEUM], ["seq"], "nth"
    )
    moves, n_pending = checkpoint_with_count(moves, "nth > 1")
    stored = df.filter("turn IS NULL")
    first_moves = moves.filter("nth = 1")
    stops = checkpoint(
        _apply_one_move_per_museum(
            stored.select(*_STOP_COLUMNS), first_moves.select(*_STOP_COLUMNS)
        )
    )

    if n_pending:
        tours = _partition_tours(stops, min(isqrt(max_rows), _MAX_BLOCK_STOPS))
        batch_size = max(max_rows // _ROWS_PER_MOVE, _MIN_WAVE_MOVES)
        while n_pending:
            batch = skew_join(moves, tours.shapes, [MUSEUM])
            tours, n_applied = _add_wave(
                tours, batch.filter(f"nth - done BETWEEN 1 AND {batch_size}")
            )
            n_pending -= n_applied
        overflow = skew_join(tours.crowds, tours.shapes, [MUSEUM]).withColumnRenamed(
            "top", "position"
        )
        stops = union_by_name([tours.lines.stops(), overflow]).withColumnRenamed(
            "position", RANK
        )
    stops = stops.join(df.select("seq", "arrival"), "seq")
    return stops.withColumn("seq", F.col("arrival")).select(*_STOP_COLUMNS)


def _apply_one_move_per_museum(stored: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply one move per museum (clamp, shift, compact), leaving its tour in normalized form."""
    moves = checkpoint(clamped(moves, stored))
    conflicts = moves.join(
        consecutive_rank_runs(stored, moves), [MUSEUM, "id_obra", RANK]
    ).selectExpr(MUSEUM, "id_obra AS mover", f"{RANK} AS wanted", "run_end")
    rank_shift = f"""CASE WHEN id_obra = mover AND {RANK} BETWEEN wanted AND run_end THEN 2
                    WHEN {RANK} >= wanted THEN 1 ELSE 0 END"""
    shifted = skew_join(stored, conflicts, [MUSEUM]).withColumn(
        RANK, F.expr(f"{RANK} + {rank_shift}")
    )
    return compacted(
        checkpoint(shifted.select(*_STOP_COLUMNS).unionByName(moves)), ties=["seq"]
    )


def _partition_tours(stops: DataFrame, block_size: int) -> _PartitionedTours:
    tour_stats = stops.groupBy(MUSEUM).agg(
        F.max(RANK).alias("top"), F.count("*").alias("size"), F.lit(1).alias("done")
    )
    tour_stats = broadcast_if_small(*checkpoint_with_count(tour_stats))
    stops = skew_join(stops, tour_stats, [MUSEUM]).withColumnRenamed(RANK, "position")
    block_store = TourBlockStore.of(stops.filter("position < top"), block_size)
    return _PartitionedTours(
        block_store,
        checkpoint(stops.filter("position = top").select("seq", *_MUSEUM_WORK_KEY)),
        tour_stats,
    )


def _add_wave(
    tours: _PartitionedTours, moves: DataFrame
) -> tuple[_PartitionedTours, int]:
    """Apply a batch of ``moves`` and return the updated tours and the number of moves applied."""
    moves = checkpoint(_with_replay_order(moves))
    move_counts = checkpoint(
        moves.groupBy(MUSEUM, "top").agg(F.count("*").alias("n_moves"))
    )
    ranked_moves = skew_join(moves, move_counts.drop("top"), [MUSEUM]).filter(
        f"{RANK} <= size + n_moves"
    )
    positions = [
        _positions_near_targets(tours.lines, ranked_moves),
        move_counts.selectExpr(MUSEUM, "top - 1 AS position"),
    ]
    rank_list_stops = tours.lines.at(union_by_name(positions).distinct())
    overflow_stops = _overflow_candidates(tours, move_counts, ranked_moves)

    replay_inputs = [
        rank_list_stops.withColumnRenamed("position", RANK).select(
            *_STOP_COLUMNS, "next_run"
        ),
        skew_join(overflow_stops, move_counts, [MUSEUM])
        .withColumnRenamed("top", RANK)
        .select(*_STOP_COLUMNS),
        moves,
    ]
    schema = f"{_STOP_SCHEMA}, new_top long, n_played long"
    replayed = replay(
        union_by_name(replay_inputs),
        [MUSEUM],
        ["turn", RANK],
        _replay_partial_tour,
        schema,
    )
    replayed = checkpoint(replayed.withColumnRenamed(RANK, "position"))

    progress = replayed.select(MUSEUM, "new_top", "n_played").distinct()
    tour_stats = tours.shapes.join(progress, MUSEUM, "left").selectExpr(
        MUSEUM,
        "coalesce(new_top, top) AS top",
        "size + coalesce(n_played, 0) AS size",
        "done + coalesce(n_played, 0) AS done",
    )
    new_overflow = replayed.filter("position >= new_top").select(
        "seq", *_MUSEUM_WORK_KEY
    )
    tours = _PartitionedTours(
        tours.lines.exchanging(rank_list_stops, replayed.filter("position < new_top")),
        checkpoint(
            without(tours.crowds, overflow_stops, "seq").unionByName(new_overflow)
        ),
        broadcast_if_small(*checkpoint_with_count(tour_stats)),
    )
    return tours, progress.agg(F.sum("n_played")).first()[0]


def _positions_near_targets(block_store: TourBlockStore, moves: DataFrame) -> DataFrame:
    """Return the rank list positions around each move's target and the end of the run there.

    These pre-batch positions are derived from the requested ranks alone. An isolated move needs two
    stops at each location. Moves with nearby targets can displace one another, so they get wider
    ranges, and overlapping ranges are shifted to be consecutive.
    """
    requested = checkpoint(
        moves.selectExpr(MUSEUM, "seq", f"greatest({RANK}, 1) AS position")
    )
    targets = block_store.at(
        get_insertion_points(
            resolve_insert_positions(requested, [MUSEUM], "seq"), [MUSEUM]
        )
    )
    prev_run_boundary = F.lag("next_run").over(
        Window.partitionBy(MUSEUM).orderBy("position")
    )
    ranges = targets.withColumn("reach", prev_run_boundary).selectExpr(
        MUSEUM,
        """stack(2, 'aim', position - 1, 2 * n_inserts, 'end', next_run - n_inserts,
            if(n_inserts > 1 OR position <= reach + 1, 6, 2) * n_inserts)
            AS (kind, start, length)""",
    )
    running_window = Window.partitionBy(MUSEUM, "kind").orderBy("start", "length")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("laid", F.sum("length").over(running_window))
    ranges = ranges.withColumn(
        "end",
        F.col("laid") + F.max(F.expr("start - laid + length")).over(running_window),
    )
    return ranges.selectExpr(
        MUSEUM, "explode(sequence(end - length, end - 1)) AS position"
    )


def _overflow_candidates(
    tours: _PartitionedTours, move_counts: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return the overflow stops that the batch may promote, even if one work is skipped.

    Twice the maximum number of promotions is loaded, so skipping a work can leave too few
    candidates only if it accounts for more than half of them. Each moved work's latest stop is also
    included, to indicate whether that work still has stops in the overflow queue.
    """
    quotas = move_counts.selectExpr(MUSEUM, f"{2 * MAX_RANK_GAIN} * n_moves AS quota")
    candidates = [
        _oldest_overflow_stops(tours, quotas.selectExpr("*", "bigint(NULL) AS spared"))
    ]
    work_counts = (
        candidates[0]
        .groupBy(MUSEUM, F.col("id_obra").alias("spared"))
        .count()
        .join(quotas, MUSEUM)
    )
    candidates.append(
        _oldest_overflow_stops(
            tours, work_counts.filter("2 * count > quota").drop("count")
        )
    )
    moved_work_stops = semi_join(
        prune_by_batch_keys(tours.crowds, moves, "id_obra", MUSEUM),
        moves,
        _MUSEUM_WORK_KEY,
    )
    candidates.append(
        moved_work_stops.groupBy(*_MUSEUM_WORK_KEY).agg(F.max("seq").alias("seq"))
    )
    return checkpoint(union_by_name(candidates).distinct())


def _oldest_overflow_stops(tours: _PartitionedTours, quotas: DataFrame) -> DataFrame:
    """Return the oldest ``quota`` overflow stops per listed museum, excluding the work ``spared``.

    Stops are counted per block first, so only the leading blocks are shuffled.
    """
    quotas, n_museums = checkpoint_with_count(quotas)
    if n_museums == 0:
        return tours.crowds.limit(0)
    stops = skew_join(
        tours.crowds, broadcast_if_small(quotas, n_museums), [MUSEUM], "inner"
    )
    stops = stops.filter("id_obra IS DISTINCT FROM spared")
    stops = stops.withColumn("block", F.expr(f"seq DIV {tours.lines.block_stops}"))
    counts = checkpoint(stops.groupBy(MUSEUM, "quota", "block").count())
    counts = with_running_aggregates(
        counts, [MUSEUM], ["block"], ahead=(F.sum, "count")
    )
    candidates = prune_by_batch_keys(
        stops, checkpoint(counts.filter("coalesce(ahead, 0) < quota")), "block"
    )
    candidates = with_row_number(checkpoint(candidates), [MUSEUM], ["seq"], "nth")
    return checkpoint(candidates.filter("nth <= quota").select(*tours.crowds.columns))


def _replay_full_tour(rows: Iterator) -> Iterator[tuple]:
    stored, first_move = _split_at_first_move(rows)
    stops = [(row.orden_recomendado, (row.seq, row.id_obra)) for row in stored]
    tour = initialize_tour(
        stops, (first_move.seq, first_move.id_obra), first_move.orden_recomendado
    )
    for move in rows:
        tour.add((move.seq, move.id_obra), move.orden_recomendado)
    return (
        (seq, first_move.id_museo_coleccion, work_id, rank)
        for rank, (seq, work_id) in tour
    )


def _replay_partial_tour(rows: Iterator) -> Iterator[tuple]:
    """Apply moves until one needs an unloaded stop. The first move's stops are always loaded."""
    stored, first_move = _split_at_first_move(rows)
    loaded = list(_with_unloaded_ranges(stored, first_move.top))
    moves = [first_move, *rows]
    while True:
        tour, n_applied = Tour(loaded, first_move.top, first_move.size), 0
        try:
            for move in moves:
                tour.add((move.seq, move.id_obra), move.orden_recomendado)
                n_applied += 1
            break
        except StopNotLoadedError:
            if n_applied == 0:
                raise
            del moves[n_applied:]
    museum_id = first_move.id_museo_coleccion
    return (
        (seq, museum_id, work_id, rank, tour.top, n_applied)
        for rank, (seq, work_id) in tour
    )


def _with_unloaded_ranges(stored: list, top: int) -> Iterator[tuple]:
    """Yield the loaded stops in rank order, with a placeholder for each unloaded range."""
    if stored[0].orden_recomendado > 1:
        yield 1, (None, None)
    ranks = [row.orden_recomendado for row in stored]
    for row, rank, next_rank in zip_longest(stored, ranks, ranks[1:], fillvalue=top):
        yield rank, (row.seq, row.id_obra)
        if next_rank > rank + 1:
            yield rank + 1, (None, row.id_obra if row.next_run >= next_rank else None)


def _split_at_first_move(rows: Iterator) -> tuple[list, tuple]:
    stored = []
    while (row := next(rows)).turn is None:
        stored.append(row)
    return stored, row
