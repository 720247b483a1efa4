"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents are first sorted by link and split evenly across shards. Each pass then proposes
moving them to the shard with most of their neighbours, and a quota per shard pair limits the moves
so that no shard exceeds its capacity (Ugander and Backstrom, "Balanced label propagation for
partitioning massive graphs", 2013). Unlinked documents fill the remaining slots.

A link can connect any number of documents. Neighbours are counted per link and shard, never
enumerated, so a link covering a third of the corpus costs no more than the same number of
documents linked in pairs.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import nest_columns, count_below, long_array, unnest_columns
from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import broadcast_if_small, skew_join
from vitrina.sources.scratch import checkpoint_with_count, checkpoint_with_metric

# Bounds the data collected to the driver: one count per shard pair in each pass.
MAX_SHARDS = 1024
_ROWS_PER_TASK = 500_000
_MAX_STALLED_PASSES = 2

ShardPair = tuple[int, int]

_log = logging.getLogger(__name__)


def links_by_key(docs: DataFrame, key: str | Column) -> DataFrame:
    """Link all documents that have the same ``key``. Null keys do not link documents."""
    return docs.select(
        "doc_id", (F.col(key) if isinstance(key, str) else key).alias("link")
    )


def links_from_pairs(pairs: DataFrame) -> DataFrame:
    """Create an undirected link for each (``src``, ``dst``) pair of document ids."""
    return pairs.selectExpr(
        "explode(array(src, dst)) AS doc_id",
        "struct(least(src, dst) AS low, greatest(src, dst) AS high) AS link",
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, *, max_passes: int = 12
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. ``links`` has ``doc_id`` and ``link`` columns; documents
    that share a link are neighbours. Iteration stops early when two consecutive passes fail to
    reduce the cut size (the number of neighbour pairs in different shards). ``docs`` is scanned
    several times, so keep it narrow. Each row has equal weight regardless of text length.

    Every row gets its own slot, including duplicates. Rows with a null or duplicated ``doc_id``
    are treated as unlinked, and links to unknown ids are ignored. Ties are broken by hashes of ids
    and links, so the result does not depend on partitioning. Empty input gives empty output, and
    existing ``shard`` and ``slot`` columns are overwritten.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    capacities = _round_robin_counts(docs.count(), n_shards)
    assignments, loads = _propagate_labels(
        _get_link_memberships(docs, links), capacities, max_passes
    )
    nested_df = nest_columns(docs, doc_id=F.col("doc_id"))
    nested_df = skew_join(
        nested_df, broadcast_if_small(assignments, sum(loads)), ["doc_id"]
    )
    return unnest_columns(
        _assign_shard_slots(nested_df, loads, capacities), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write each shard to its own subfolder in slot order. Large shards span several files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def allocate_move_quotas(
    requested: Mapping[ShardPair, int], free_slots: Sequence[int]
) -> dict[ShardPair, int]:
    """Return how many of the requested moves are allowed for each (source, target) shard pair.

    Pairwise swaps are allocated first, followed by longer cycles. Free slots, including those
    vacated by outgoing moves, are then allocated to shard pairs in the order of ``requested``.
    """
    free_slots = list(free_slots)
    quotas = {
        pair: min(count, requested.get(pair[::-1], 0))
        for pair, count in requested.items()
    }
    _allocate_cycle_quotas(requested, quotas)
    for _ in free_slots:
        n_moved = 0
        for (source, target), count in requested.items():
            extra = min(count - quotas[source, target], free_slots[target])
            quotas[source, target] += extra
            free_slots[target] -= extra
            free_slots[source] += extra
            n_moved += extra
        if not n_moved:
            break
    return quotas


def _allocate_cycle_quotas(
    requested: Mapping[ShardPair, int], quotas: dict[ShardPair, int]
) -> None:
    """Find cycles of unmet requests depth-first and add their bottleneck flow to ``quotas``."""
    adjacency = defaultdict(list)
    for source, target in reversed(list(requested)):
        adjacency[source].append(target)
    for path in ([start] for start in list(adjacency)):
        while path:
            targets = adjacency[path[-1]]
            edge = (path[-1], targets[-1]) if targets else None
            if edge is None:
                path.pop()
            elif quotas[edge] == requested[edge] or not adjacency[edge[1]]:
                targets.pop()
            elif edge[1] not in path:
                path.append(edge[1])
            else:
                cycle = list(pairwise([*path[path.index(edge[1]) :], edge[1]]))
                bottleneck = min(requested[pair] - quotas[pair] for pair in cycle)
                quotas.update({pair: quotas[pair] + bottleneck for pair in cycle})
                del path[path.index(edge[1]) + 1 :]


def _round_robin_counts(n_rows: int, n_shards: int) -> list[int]:
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _get_link_memberships(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and hashed ``link`` of each document in ``docs`` that shares a link."""
    links = (
        links.select("doc_id", "link").dropna().withColumn("link", F.xxhash64("link"))
    )
    shared_links = links.groupBy("link").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    shared_links = broadcast_if_small(
        *_checkpoint_and_count(shared_links.filter("is_shared").select("link"))
    )
    members, n_members = _checkpoint_and_count(
        skew_join(links, shared_links, ["link"], "left_semi").distinct()
    )
    known_members = docs.select("doc_id").join(
        broadcast_if_small(members, n_members), "doc_id"
    )
    return (
        known_members.groupBy("doc_id", "link")
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _propagate_labels(
    members: DataFrame, capacities: list[int], max_passes: int
) -> tuple[DataFrame, list[int]]:
    """Return the lowest-cut shard assignment found for linked documents, and each shard's load."""
    n_shards = len(capacities)
    members, n_members = _checkpoint_and_count(members)
    linked_docs, n_linked = _checkpoint_and_count(
        members.groupBy("doc_id").agg(F.min("link").alias("link"))
    )
    loads = _round_robin_counts(n_linked, n_shards)
    numbered_df = _coalesce_by_row_count(
        with_sequential_id(linked_docs, ["link", *_hash_sort_keys()], "turn"), n_linked
    )
    assignments = numbered_df.select(
        "doc_id", count_below("turn", list(accumulate(loads))).alias("shard")
    )

    best_result = (assignments, loads)
    best_cut_size = float("inf")
    best_pass = 0
    for pass_index in range(max_passes + 1):
        free_slots = [capacity - load for capacity, load in zip(capacities, loads)]
        member_shards = skew_join(
            members, broadcast_if_small(assignments, n_linked), ["doc_id"], "inner"
        )
        link_counts, cut_size = checkpoint_with_metric(
            _count_link_members(member_shards, free_slots, pass_index),
            "coalesce(sum(cut), 0)",
        )
        _log.info(
            "%.0f pairs of neighbours are apart after %d passes", cut_size, pass_index
        )
        if cut_size < best_cut_size:
            best_result = (assignments, loads)
            best_cut_size = cut_size
            best_pass = pass_index
        if cut_size == 0 or pass_index in (max_passes, best_pass + _MAX_STALLED_PASSES):
            break
        link_counts = broadcast_if_small(
            _coalesce_by_row_count(link_counts, n_members), n_members
        )
        proposals, n_proposals = _checkpoint_and_count(
            _propose_moves(member_shards, link_counts, capacities[0], pass_index)
        )
        moves, quotas = _select_moves_within_quota(proposals, free_slots)
        if not any(quotas.values()):
            break
        assignments = skew_join(
            assignments,
            broadcast_if_small(_coalesce_by_row_count(moves, n_proposals), n_proposals),
            ["doc_id"],
        )
        assignments, _ = _checkpoint_and_count(
            assignments.selectExpr("doc_id", "coalesce(target, shard) AS shard")
        )
        loads = list(loads)
        for (source, target), count in quotas.items():
            loads[source] -= count
            loads[target] += count
    return best_result


def _count_link_members(
    member_shards: DataFrame, free_slots: list[int], seed: int
) -> DataFrame:
    """Count each link's members per shard and its cross-shard pairs (``cut``).

    Shards with free slots sort first, then by descending member count.
    """
    counts = member_shards.groupBy("link", "shard").agg(F.count("*").alias("n"))
    counts = counts.withColumns(
        {
            "open": long_array(free_slots)[F.col("shard")] > 0,
            "draw": F.xxhash64("link", "shard", F.lit(seed)),
        }
    )
    return counts.groupBy("link").agg(
        F.expr(
            "sort_array(collect_list(struct(open, n, draw, shard)), false) AS shards"
        ),
        F.expr("sum(if(open, n, 0)) AS unsettled"),
        F.expr("(pow(sum(n), 2) - sum(pow(n, 2))) / 2 AS cut"),
    )


def _propose_moves(
    member_shards: DataFrame, link_counts: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Return a ``target`` shard and ``gain`` for each document that gains neighbours by moving.

    A link too large for one shard spreads its members over as many shards as it can fill. When two
    shards have equal member counts, a hash tie-breaker (``draw``) lets only one side move;
    otherwise the members would just swap shards.
    """
    target_index = (
        f"pmod(xxhash64(doc_id, {seed}), greatest(1, unsettled DIV {capacity}))"
    )
    candidates = skew_join(member_shards, link_counts, ["link"], "inner").selectExpr(
        "doc_id",
        "shard",
        "filter(shards, each -> each.shard = shard)[0] AS home",
        f"get(filter(shards, each -> each.shard <> shard), int({target_index})) AS away",
    )
    target_scores = candidates.groupBy(
        "doc_id", "shard", F.col("away.shard").alias("target")
    ).agg(
        F.sum("away.n").alias("pull"),
        F.expr("sum(home.n - 1) AS hold"),
        F.expr("bool_or(away.draw > home.draw) AS drawn"),
    )
    best_targets = target_scores.groupBy("doc_id", "shard").agg(
        F.expr("max(struct(pull, drawn, xxhash64(doc_id, target), target)) AS best"),
        F.sum("hold").alias("hold"),
    )
    proposals = best_targets.selectExpr("*", "best.target", "best.pull - hold AS gain")
    return proposals.filter("gain > 1 OR gain = 1 AND best.drawn").drop("best", "hold")


def _select_moves_within_quota(
    proposals: DataFrame, free_slots: list[int]
) -> tuple[DataFrame, dict[ShardPair, int]]:
    """Return the highest-gain moves (``doc_id``, ``target``) within each quota, and the quotas."""
    demand = (
        proposals.groupBy("shard", "target").agg(F.count("*"), F.avg("gain")).collect()
    )
    demand.sort(key=lambda row: (-row[3], row[0], row[1]))
    requested = {(source, target): count for source, target, count, _ in demand}
    quotas = allocate_move_quotas(requested, free_slots)
    if quotas == requested or not any(quotas.values()):
        return (
            proposals.select("doc_id", "target").filter(F.lit(quotas == requested)),
            quotas,
        )

    shard_pairs = list(product(range(len(free_slots)), repeat=2))
    offsets = accumulate((requested.get(pair, 0) for pair in shard_pairs), initial=0)
    rank_cutoffs = long_array(
        start + quotas.get(pair, 0) for pair, start in zip(shard_pairs, offsets)
    )
    ranked_df = with_sequential_id(
        proposals, ["shard", "target", F.desc("gain"), *_hash_sort_keys()], "turn"
    )
    pair_index = F.col("shard") * len(free_slots) + F.col("target")
    return (
        ranked_df.filter(F.col("turn") <= rank_cutoffs[pair_index]).select(
            "doc_id", "target"
        ),
        quotas,
    )


def _assign_shard_slots(
    df: DataFrame, loads: list[int], capacities: list[int]
) -> DataFrame:
    """Number rows in shard order, unlinked rows last, and map row numbers to shards and slots."""
    n_shards = len(capacities)
    free_slots = [capacity - load for capacity, load in zip(capacities, loads)]
    range_ends = list(accumulate(loads + free_slots))
    last_slots = [size - 1 for size in loads + capacities]
    numbered_df = with_sequential_id(
        df, [F.asc_nulls_last("shard"), *_hash_sort_keys()], "turn"
    )
    numbered_df = numbered_df.withColumn("run", count_below("turn", range_ends))
    slot_offsets = long_array(slot - end for slot, end in zip(last_slots, range_ends))
    return numbered_df.withColumns(
        {
            "shard": F.col("run") % n_shards,
            "slot": F.col("turn") + slot_offsets[F.col("run")],
        }
    )


def _checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, n_rows = checkpoint_with_count(df)
    return _coalesce_by_row_count(checkpointed_df, n_rows), n_rows


def _coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a checkpoint so its partition count reflects its own size, not the corpus size."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, n_rows // _ROWS_PER_TASK))


def _hash_sort_keys() -> list[Column]:
    return [F.xxhash64("doc_id"), F.col("doc_id")]
