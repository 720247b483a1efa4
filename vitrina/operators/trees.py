"""Operators for hierarchies stored as adjacency lists: a unique ``node`` and a nullable ``parent``.

Pointer jumping doubles the distance covered in each iteration, so the number of iterations is
logarithmic in the depth. Any depth is supported, and parent links may form cycles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.skew import skew_join, semi_join, union_by_name
from vitrina.sources.scratch import checkpoint, checkpoint_with_count

_HAS_PARENT = "parent IS NOT NULL"


def compute_subtree_totals(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum ``value_columns`` over each ``node`` and all of its descendants."""
    nodes, n_active = checkpoint_with_count(
        nodes.select("node", "parent", *value_columns), _HAS_PARENT
    )
    totals, n_unrooted = _propagate_to_ancestors(nodes, n_active, value_columns)
    if not n_unrooted:
        return totals.drop("parent")

    # All members of a cycle share a subtree. Reparent them to one member and copy its totals.
    unrooted = nodes.join(totals.filter(_HAS_PARENT), "node", "left_semi")
    cycles = _find_cycles(unrooted.select("node", "parent"), n_unrooted)
    acyclic = unrooted.join(cycles, "node", "left").selectExpr(
        "node", "if(head IS NULL, parent, nullif(head, node)) AS parent", *value_columns
    )
    acyclic, _ = _propagate_to_ancestors(
        *checkpoint_with_count(acyclic, _HAS_PARENT), value_columns
    )
    members = skew_join(
        cycles, acyclic.withColumnRenamed("node", "head"), ["head"], "inner"
    )
    parts = [
        totals.filter("parent IS NULL"),
        acyclic.join(cycles, "node", "left_anti"),
        members,
    ]
    return union_by_name(part.select("node", *value_columns) for part in parts)


def build_ancestor_paths(nodes: DataFrame, label: str) -> DataFrame:
    """Return each ``node`` with its ancestor path as ids (``chain``) and ``labels``.

    A path starts at the node itself and ends at a root, or just before it would repeat a node.
    """
    initial = nodes.selectExpr(
        "node", "parent", "array(node) AS chain", f"array({label}) AS labels"
    )
    paths, n_active = checkpoint_with_count(initial, _HAS_PARENT)
    while n_active:
        ancestors = paths.selectExpr(
            "node AS parent", "struct(parent, chain, labels) AS above"
        )
        extended = (
            skew_join(paths.filter(_HAS_PARENT), ancestors, ["parent"], "inner")
            .withColumn("joined", F.array_union("chain", "above.chain"))
            .selectExpr(
                "node",
                "if(size(joined) = size(chain) + size(above.chain), above.parent, NULL) AS parent",
                "joined AS chain",
                "slice(concat(labels, above.labels), 1, size(joined)) AS labels",
            )
        )
        finished = paths.filter("parent IS NULL")
        paths, n_active = checkpoint_with_count(
            finished.unionByName(extended), _HAS_PARENT
        )
    return paths.drop("parent")


def _propagate_to_ancestors(
    totals: DataFrame, n_active: int, value_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Propagate totals to ancestors and count the nodes that never reach a root.

    In an acyclic tree, at least one active node reaches the root in every iteration. If an
    iteration makes no progress, all remaining nodes must therefore lead to cycles.
    """
    while n_active:
        active = totals.filter(_HAS_PARENT)
        ancestors = active.selectExpr("node AS parent", "parent AS above")
        next_parents = skew_join(active, ancestors, ["parent"], "inner").selectExpr(
            "node", "above AS parent"
        )
        contributions = active.selectExpr("parent AS node", *value_columns)
        summed = (
            union_by_name([next_parents, contributions, totals.drop("parent")])
            .groupBy("node")
            .agg(
                F.max("parent").alias("parent"),
                *(F.sum(name).alias(name) for name in value_columns),
            )
        )
        n_active_before = n_active
        totals, n_active = checkpoint_with_count(summed, _HAS_PARENT)
        if n_active == n_active_before:
            break
    return totals, n_active


def _find_cycles(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's lowest id as ``head``.

    Every input node must lead to a cycle.
    """

    def filter_referenced_nodes(walks: DataFrame) -> DataFrame:
        return semi_join(walks, walks.selectExpr("parent AS node"), ["node"])

    walks, distance = nodes.withColumn("head", F.col("node")), 1
    while distance < n_nodes:
        ancestors = walks.selectExpr("node AS parent", "struct(parent, head) AS above")
        extended = skew_join(
            filter_referenced_nodes(walks), ancestors, ["parent"], "inner"
        ).selectExpr("node", "above.parent", "least(head, above.head) AS head")
        walks, n_nodes = checkpoint_with_count(extended)
        distance *= 2
    return checkpoint(filter_referenced_nodes(walks).select("node", "head"))
