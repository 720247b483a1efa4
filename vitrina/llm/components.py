"""Group duplicate pairs into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.graph import connected_components
from vitrina.operators.skew import skew_join
from vitrina.sources.scratch import Save


def find_duplicate_groups(edges: DataFrame, save: Save) -> DataFrame:
    """Return ``node`` and ``component`` (a member's id) for every ``src`` and ``dst``.

    Duplicate pairs mostly form star graphs around their smallest member. Contracting each node
    into its smallest neighbour resolves those in one step, so only the rest need iteration.
    """
    edges = save(edges.select("src", "dst").distinct())
    hub_candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", "least(src, dst) AS hub"
    )
    hubs = save(hub_candidates.groupBy("node").agg(F.min("hub").alias("hub")))
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, hubs.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = edges.drop(endpoint).withColumnRenamed("hub", endpoint)
    hub_components = connected_components(edges).withColumnRenamed("node", "hub")
    labelled = skew_join(hubs, hub_components, ["hub"])
    return labelled.select("node", F.coalesce("component", "hub").alias("component"))
