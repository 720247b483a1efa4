"""Connected components and PageRank over edge lists with bigint ``src`` and ``dst`` columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.replay import replay
from vitrina.operators.skew import broadcast_if_small, skew_join, max_group_rows
from vitrina.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metric,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    This shrinks any graph, even a long chain, by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once the edge count is small enough for a
    single task, union-find processes the remaining edges.
    """
    max_edges = max_group_rows(edges.sparkSession)
    mappings = []
    edges, n_edges = checkpoint_with_count(_to_undirected_edges(edges))
    while n_edges > max_edges:
        mapping = checkpoint(_select_representatives(edges, seed=len(mappings)))
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = checkpoint_with_count(_to_undirected_edges(edges))
        mappings.append(mapping)

    remaining_edges = edges.withColumn("graph", F.lit(0))
    labels = replay(
        remaining_edges, ["graph"], [], _union_find, "node long, component long"
    )
    for mapping in reversed(mappings):
        labelled = skew_join(
            mapping, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return checkpoint(labels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after a fixed number of iterations.

    Scores are initialised uniformly. Each node distributes its score in proportion to the
    ``weight`` of its outgoing edges; dangling nodes distribute theirs evenly across all nodes.
    Both endpoints of every edge must be in ``nodes``.
    """
    n_nodes = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = skew_join(edges, out_weights, ["src"], "inner")
    transitions = checkpoint(
        transitions.selectExpr("src AS node", "dst", "weight / outflow AS share")
    )

    # A score is the sum of incoming contributions plus a uniform term that makes scores sum to 1.
    contributions = nodes.limit(0).selectExpr("node", "0D AS arrived")
    score = F.lit(1 / n_nodes)
    for _ in range(iterations):
        incoming = skew_join(transitions, contributions, ["node"]).groupBy(
            F.col("dst").alias("node")
        )
        incoming = incoming.agg(
            F.sum(score * F.col("share") * damping).alias("arrived")
        )
        contributions, total = checkpoint_with_metric(
            incoming, "coalesce(sum(arrived), 0)"
        )
        contributions = broadcast_if_small(contributions, n_nodes)
        score = F.coalesce("arrived", F.lit(0.0)) + (1 - total) / n_nodes
    return skew_join(nodes, contributions, ["node"]).select(
        "node", score.alias("score")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter("src <> dst")
    return non_loops.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> str:
        return f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS leader)"

    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node",
        f"least({sort_key('src')}, {sort_key('dst')}) AS offer",
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _union_find(edges: Iterator) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted((find_root(edge.src), find_root(edge.dst)))
        parents[high] = low
    return ((node, find_root(node)) for node in list(parents))
