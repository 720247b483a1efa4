"""Reports that traverse the stored hierarchies to any depth, regardless of declared node levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.skew import skew_join, union_by_name
from vitrina.operators.trees import build_ancestor_paths, compute_subtree_totals
from vitrina.plans.structure.hierarchy import PARENT_KEY_ALIASES, PARENT_KEY
from vitrina.schema.tables import (
    COLLECTIONS,
    IS_SPACE,
    IS_UNIT,
    ROOMS,
    STINTS,
    STRUCTURE,
)
from vitrina.sources.dataset import Dataset, Source


def org_unit_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the units, current stints and collections in each unit's subtree, including the unit."""
    db = Dataset(spark, source)
    units = db.stored(STRUCTURE).filter(IS_UNIT)
    unit_key = ["id_museo", "id_estructura_org AS node"]
    members = [
        db.stored(STINTS)
        .filter("fecha_fin IS NULL")
        .selectExpr(*unit_key, "true AS stint"),
        db.stored(COLLECTIONS).selectExpr(*unit_key, "true AS collection"),
    ]
    direct_counts = (
        union_by_name(members)
        .groupBy("id_museo", "node")
        .agg(
            F.count("stint").alias("n_stints"),
            F.count("collection").alias("n_colecciones"),
        )
    )
    count_columns = ["n_units", "n_stints", "n_colecciones"]
    nodes = (
        with_parent_links(units)
        .selectExpr("*", "1L AS n_units")
        .join(direct_counts, ["id_museo", "node"], "left")
    )
    totals = compute_subtree_totals(nodes.fillna(0, count_columns), count_columns)
    return units.select("id_estructura", "id_museo").join(
        totals.withColumnRenamed("node", "id_estructura"), "id_estructura"
    )


def room_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each room's path from its building down to its own space, with the building's address."""
    db = Dataset(spark, source)
    spaces = db.stored(STRUCTURE).filter(IS_SPACE)
    paths = (
        build_ancestor_paths(with_parent_links(spaces), label="nombre")
        .selectExpr(
            "node AS id_estructura_fisica",
            "size(chain) AS depth",
            "element_at(chain, -1) AS root_id",
            "array_join(reverse(labels), ' > ', '') AS path",
        )
        .join(spaces.selectExpr("id_estructura AS root_id", "direccion"), "root_id")
        .join(
            spaces.selectExpr("id_estructura AS id_estructura_fisica", "id_museo"),
            "id_estructura_fisica",
        )
    )
    return skew_join(
        db.stored(ROOMS), paths, ["id_museo", "id_estructura_fisica"]
    ).selectExpr(
        *ROOMS.key, "coalesce(depth, 0) AS depth", "root_id", "direccion", "path"
    )


def with_parent_links(nodes: DataFrame) -> DataFrame:
    """Add ``node`` and ``parent``; ``parent`` is null unless its museum and id both match a node."""
    parents = nodes.selectExpr(*PARENT_KEY_ALIASES, "id_estructura AS parent")
    return nodes.join(parents, PARENT_KEY, "left").withColumn(
        "node", F.col("id_estructura")
    )
