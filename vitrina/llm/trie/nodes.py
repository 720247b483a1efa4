"""Build the trie's nodes and their subtree aggregates.

Conversations are hash-partitioned into shards, so common prefixes cause no skew. Each shard stores
its conversations' prefixes in flat arrays indexed by a minimal perfect hash, and aggregates them
bottom-up. A node itself is counted only by its member with the smallest ``conv_id``, so the partial
aggregates can be summed across shards.

A conversation longer than one *band* (a fixed range of depths) is partitioned by band. A boundary
row at the end of each band carries the totals for the rest of the conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tasks import Columns, map_tiles
from vitrina.llm.trie.perfect_hash import ABSENT, PerfectHash
from vitrina.llm.trie.prefixes import build_prefix_visits
from vitrina.operators.skew import skew_join
from vitrina.sources.scratch import checkpoint_with_metric

SHARD_ROWS = 250_000

_BANDS_PER_SHARD = 16
_DIGEST_FIELDS = ("high", "low")
_SUBTREE_TOTALS = ("n_leaves", "saved_bytes")
_TOTALS = ("n_convs", "n_children", *_SUBTREE_TOTALS)
_LABELS = ("conv_id", "depth", "parent_conv_id")
_SHARD_NODES_SCHEMA = ", ".join(
    [
        "node struct<high: long, low: long>",
        *(f"{name} long" for name in _LABELS + _TOTALS),
    ]
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has a digest (``node``), a ``depth``, the smallest ``conv_id`` among its members and
    among its parent's (``parent_conv_id``), a member count (``n_convs``) and ``n_children``.
    Two columns cover its subtree, including the node itself: ``n_leaves`` is the leaf count, and
    ``saved_bytes`` is the text size saved by storing each turn once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    shard_rows: int = SHARD_ROWS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, and its members are the conversations that start with
    it. ``conversations`` may list additional ``conv_id`` values with no turns; these belong only to
    the root. Each task holds about ``shard_rows`` turns, excluding their text.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as repeated turns. A null role or text is treated as empty, texts are never truncated, and
    rows with a null ``conv_id`` are dropped. With no conversations, the trie has no nodes, not even
    a root. Other columns are ignored.
    """
    visits, (n_visits, max_depth) = checkpoint_with_metric(
        build_prefix_visits(turns, conversations),
        "array(count(*), coalesce(max(depth), 0))",
    )
    band_size = max(2, shard_rows // _BANDS_PER_SHARD)
    contribs = _compute_visit_contributions(visits).withColumn(
        "band", F.expr(f"depth DIV {band_size}")
    )
    if max_depth >= band_size:
        contribs = contribs.unionByName(_build_boundary_rows(contribs))

    n_shards = max(
        n_visits // shard_rows + 1, turns.sparkSession.sparkContext.defaultParallelism
    )
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(n_shards))
    partials = map_tiles(
        contribs.withColumn("shard", shard),
        ["band", "shard"],
        _aggregate_shard_nodes,
        _SHARD_NODES_SCHEMA,
    )
    nodes = partials.groupBy("node").agg(
        *(F.min(name).alias(name) for name in _LABELS),
        *(F.sum(name).alias(name) for name in _TOTALS),
    )
    return PrefixTrie(nodes, visits.filter("NOT goes_on").select("node", "conv_id"))


def _compute_visit_contributions(visits: DataFrame) -> DataFrame:
    """Compute each visit's contribution to its node, whose ``owner`` is its minimum ``conv_id``."""
    node_stats = visits.groupBy("node").agg(
        F.count("*").alias("n"),
        F.min("conv_id").alias("owner"),
        F.max("goes_on").alias("branches"),
    )
    joined = skew_join(visits, node_stats.filter("n > 1"), ["node"])
    return joined.withColumn("owner", F.coalesce("owner", "conv_id")).selectExpr(
        "conv_id",
        "depth",
        "node",
        "parent",
        "owner",
        "1L AS n_convs",
        "bigint(conv_id = owner AND NOT coalesce(branches, goes_on)) AS n_leaves",
        "if(conv_id = owner, 0L, n_bytes) AS saved_bytes",
    )


def _build_boundary_rows(contribs: DataFrame) -> DataFrame:
    """Copy each band's first visit to the previous band, with its conversation's remaining totals."""
    first_visit = F.min(F.struct("depth", "node", "parent", "owner")).alias("top")
    bands = contribs.filter("band > 0").groupBy("conv_id", "band")
    bands = bands.agg(
        first_visit, *(F.sum(name).alias(name) for name in _SUBTREE_TOTALS)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    suffix_sums = (
        F.sum(name).over(suffix_window).alias(name) for name in _SUBTREE_TOTALS
    )
    boundary_rows = bands.select("conv_id", "band", "top.*", *suffix_sums)
    return boundary_rows.withColumns({"band": F.col("band") - 1, "n_convs": F.lit(0)})


def _aggregate_shard_nodes(visits: pa.Table) -> Columns:
    """Compute partial aggregates for every node visited in one shard."""
    table = PerfectHash(_digests_to_numpy(visits["node"]))
    slots = table.slots(_digests_to_numpy(visits["node"]))

    def scatter(values: np.ndarray) -> np.ndarray:
        result = np.empty(table.size, np.int64)
        result[slots] = values
        return result

    def scatter_add(values: np.ndarray) -> np.ndarray:
        result = np.zeros(table.size, np.int64)
        np.add.at(result, slots, values)
        return result

    depths, owners = (scatter(visits[name].to_numpy()) for name in ("depth", "owner"))
    parents = np.where(
        depths > 0, scatter(table.slots(_digests_to_numpy(visits["parent"]))), ABSENT
    )
    n_convs = scatter_add(visits["n_convs"].to_numpy())
    is_owned = (
        scatter_add(visits["conv_id"].to_numpy() == visits["owner"].to_numpy()) > 0
    )
    n_children = np.bincount(
        parents[is_owned & (parents != ABSENT)], minlength=table.size
    )

    totals = np.column_stack(
        [scatter_add(visits[name].to_numpy()) for name in _SUBTREE_TOTALS]
    )
    children = np.flatnonzero(parents != ABSENT)
    children = children[np.argsort(-depths[children], kind="stable")]
    for level in np.split(children, np.flatnonzero(np.diff(depths[children])) + 1):
        np.add.at(totals, parents[level], totals[level])
    # A boundary row's own totals are reported by the band that contains the original visit.
    totals[n_convs == 0] = 0

    node = pa.StructArray.from_arrays(list(table.digests.T), _DIGEST_FIELDS)
    parent_owners = pa.array(owners[parents], mask=parents == ABSENT)
    return node, owners, depths, parent_owners, n_convs, n_children, *totals.T


def _digests_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return np.column_stack(
        [pc.struct_field(column, name).fill_null(0) for name in _DIGEST_FIELDS]
    )
