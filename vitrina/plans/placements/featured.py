"""Validate moves against the constraint that each room can feature only one work.

A move frees one room and may claim another by featuring its work there, so its acceptance can
depend on a chain of earlier moves across works, rooms and museums. Most moves have no such
dependencies and are resolved with joins. The rest form independent clusters (connected components)
of works and rooms, which are replayed in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.graph import connected_components
from vitrina.operators.history import MIN_SEQ, extend_history, flag_back_dated
from vitrina.operators.replay import replay
from vitrina.operators.running import with_running_aggregates, with_sequential_id
from vitrina.operators.skew import (
    skew_join,
    semi_join,
    split_by_group_size,
    union_by_name,
)
from vitrina.plans.views import IS_FEATURED, ROOM_KEY
from vitrina.sources.scratch import checkpoint

MOVE_COLUMNS = ["seq", "id_obra", "fecha_inicio", "fecha_fin", "destacada", *ROOM_KEY]
IS_CURRENTLY_FEATURED = f"{IS_FEATURED} AND fecha_fin IS NULL"

# Node ids for the graph of works and rooms. A hash collision harmlessly merges two clusters.
_WORK_NODE = "xxhash64('work', id_obra)"
_ROOM_NODE = f"xxhash64('room', {', '.join(ROOM_KEY)})"


def select_accepted_moves(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``candidates`` that are accepted when applied to ``history`` in ``seq`` order.

    Candidates must already pass every rule that does not depend on other requests. Clusters too
    large for one task are split in half by ``seq``. Each half has fewer edges, so it tends to break
    into small clusters, and the later half is pruned using the results of the earlier one.
    """
    history = history.select(*MOVE_COLUMNS)
    accepted, unresolved = _resolve_small_clusters(
        candidates.select(*MOVE_COLUMNS), history
    )
    accepted, batches = checkpoint(accepted), []
    if unresolved is not None:
        # Keep history only for the large clusters' works and those featured in the claimed rooms.
        works = union_by_name(
            [
                unresolved,
                _current_featured_works(history, unresolved.filter(IS_FEATURED)),
            ]
        )
        history = checkpoint(semi_join(history, works, ["id_obra"]))
        batches = _split_in_half(unresolved)[::-1]
    accepted_from_batches = accepted.limit(0)
    while batches:
        current_history = checkpoint(
            extend_history(history, accepted_from_batches, "id_obra", close_open=True)
        )
        newly_accepted, unresolved = _resolve_small_clusters(
            batches.pop().select(*MOVE_COLUMNS), current_history
        )
        accepted_from_batches = checkpoint(
            accepted_from_batches.unionByName(newly_accepted)
        )
        if unresolved is not None:
            batches += reversed(_split_in_half(unresolved))
    return accepted.unionByName(accepted_from_batches)


def find_featured_conflicts(
    requests: DataFrame, accepted: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ``seq`` of each request that claims a room while it features another work.

    The accepted moves determine when featured works enter and leave each room. A running count
    gives the number of featured works, and a running XOR of their ids identifies the work when
    there is only one.
    """
    currently_featured = (
        history.filter(IS_CURRENTLY_FEATURED).select(*ROOM_KEY, "id_obra").distinct()
    )
    first_moves = accepted.groupBy("id_obra").agg(F.min("seq").alias("until"))
    next_move_seq = F.lead("seq").over(Window.partitionBy("id_obra").orderBy("seq"))
    featured_intervals = [
        skew_join(currently_featured, first_moves, ["id_obra"]).withColumn(
            "seq", F.lit(MIN_SEQ)
        ),
        accepted.withColumn("until", next_move_seq).filter(IS_CURRENTLY_FEATURED),
    ]
    # A null work id never matches the requesting work, so count it twice to force a conflict.
    changes = union_by_name(featured_intervals).selectExpr(
        *ROOM_KEY,
        "id_obra AS holder",
        "stack(2, seq, if(id_obra IS NULL, 2L, 1L), until, -1L) AS (seq, change)",
    )
    featured_requests = requests.filter(IS_FEATURED).select(*ROOM_KEY, "seq", "id_obra")
    timeline = checkpoint(
        union_by_name([changes, featured_requests]).dropna(subset=[*ROOM_KEY, "seq"])
    )
    order_columns = ["seq", "change", "holder"]
    return (
        with_running_aggregates(
            timeline,
            ROOM_KEY,
            order_columns,
            holders=(F.sum, "change"),
            sole=(F.bit_xor, "holder"),
        )
        .filter(
            "change IS NULL AND (holders > 1 OR holders = 1 AND sole IS DISTINCT FROM id_obra)"
        )
        .select("seq")
    )


def _resolve_small_clusters(
    moves: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the accepted moves and the unresolved moves of oversized clusters, if any."""
    moves = checkpoint(_prune_infeasible_moves(moves, history))
    featured_requests = moves.filter(IS_FEATURED)
    edges = union_by_name(
        [featured_requests, _current_featured_works(history, featured_requests)]
    )
    clusters = connected_components(
        edges.selectExpr(f"{_WORK_NODE} AS src", f"{_ROOM_NODE} AS dst")
    )
    moves = skew_join(moves.withColumn("node", F.expr(_WORK_NODE)), clusters, ["node"])

    small_clusters, large_clusters = split_by_group_size(
        moves.filter("component IS NOT NULL"), ["component"]
    )
    featured_works = _current_featured_works(
        history, small_clusters.filter(IS_FEATURED)
    ).withColumn("node", F.expr(_ROOM_NODE))
    featured_works = skew_join(featured_works, clusters, ["node"], "inner")
    accepted = replay(
        union_by_name([small_clusters, featured_works]),
        ["component"],
        ["seq"],
        _replay_cluster_moves,
        small_clusters.schema,
    )
    return (
        moves.filter("component IS NULL").unionByName(accepted).select(*MOVE_COLUMNS),
        large_clusters,
    )


def _split_in_half(moves: DataFrame) -> list[DataFrame]:
    """Split ``moves`` into an earlier and a later half by ``seq``."""
    numbered = with_sequential_id(moves, ["seq"], "nth")
    is_first_half = F.col("nth") <= numbered.count() // 2
    return [numbered.filter(is_first_half), numbered.filter(~is_first_half)]


def _prune_infeasible_moves(moves: DataFrame, history: DataFrame) -> DataFrame:
    """Drop back-dated moves and moves that claim a room whose featured work cannot have left yet.

    Featured moves may still be rejected, so only non-featured moves count when checking later ones
    for back-dating. If a work has no featured moves, all its remaining moves are therefore accepted.
    """
    first_moves = moves.groupBy("id_obra").agg(F.min("seq").alias("may_leave"))
    room_availability = (
        skew_join(history.filter(IS_CURRENTLY_FEATURED), first_moves, ["id_obra"])
        .groupBy(*ROOM_KEY, "destacada")
        .agg(
            F.expr("max(may_leave) AS may_be_free"),
            F.expr("any(may_leave IS NULL) AS for_good"),
        )
    )
    return (
        skew_join(
            flag_back_dated(moves, history, "id_obra", counts=f"NOT {IS_FEATURED}"),
            room_availability,
            [*ROOM_KEY, "destacada"],
        )
        .filter("NOT back_dated AND (for_good OR seq < may_be_free) IS NOT TRUE")
        .select(*moves.columns)
    )


def _current_featured_works(
    history: DataFrame, featured_requests: DataFrame
) -> DataFrame:
    """Return the works currently featured in the requested rooms."""
    featured_works = semi_join(
        history.filter(IS_CURRENTLY_FEATURED), featured_requests, ROOM_KEY
    )
    return featured_works.select(*ROOM_KEY, "id_obra", "destacada").distinct()


def _replay_cluster_moves(cluster: Iterator) -> Iterator[tuple]:
    """Yield accepted moves. ``cluster`` lists currently featured works first, with null ``seq``."""
    works_by_room = defaultdict(set)
    rooms_by_work = defaultdict(list)
    latest_start = {}
    for move in cluster:
        work = move.id_obra
        room = (move.id_museo_sala, move.id_estructura_fisica, move.id_sala)
        is_featured = move.destacada == "si"
        if move.seq is not None:
            n_conflicts = (
                len(works_by_room[room]) - (work in works_by_room[room])
                if is_featured
                else 0
            )
            if n_conflicts or (
                work in latest_start and move.fecha_inicio <= latest_start[work]
            ):
                continue
            latest_start[work] = move.fecha_inicio
            for vacated_room in rooms_by_work.pop(work, ()):
                works_by_room[vacated_room].discard(work)
            yield move
        if is_featured and move.fecha_fin is None:
            works_by_room[room].add(work)
            rooms_by_work[work].append(room)
