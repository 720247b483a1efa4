"""Transfers of works between museums, derived from the stored placement history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.money import sum_amount
from vitrina.functions.rules import sql_list
from vitrina.operators.graph import connected_components, page_rank
from vitrina.operators.running import with_previous_row
from vitrina.operators.skew import skew_join
from vitrina.schema.domains import PURCHASE_TYPES
from vitrina.schema.tables import MUSEUMS, PLACEMENTS
from vitrina.sources.dataset import Dataset, Source


def work_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return transfer, work and purchase counts and total value per origin and destination."""
    route_key = ["from_museo", "to_museo"]
    return (
        _transfers(Dataset(spark, source), "tipo_obtencion", "valor_obra")
        .groupBy(*route_key)
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct("id_obra").alias("n_obras"),
            F.expr(
                f"count_if(tipo_obtencion IN {sql_list(PURCHASE_TYPES)}) AS n_bought"
            ),
            sum_amount("valor_obra").alias("valor_total"),
        )
    )


def museum_exchange_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the transfer graph's connected components, each identified by its lowest museum id."""
    db = Dataset(spark, source)
    components = connected_components(_transfer_edges(db)).withColumnRenamed(
        "node", "id_museo"
    )
    members = db.stored(MUSEUMS).join(components, "id_museo", "left")
    members = members.selectExpr(
        "id_museo", "coalesce(component, id_museo) AS component"
    )
    groups = members.groupBy("component").agg(
        F.min("id_museo").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"], "inner").drop("component")


def museum_exchange_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score museums by PageRank over the transfer graph."""
    db = Dataset(spark, source)
    museums = db.stored(MUSEUMS).selectExpr("id_museo AS node")
    scores = page_rank(museums, _transfer_edges(db), iterations, damping)
    return scores.withColumnRenamed("node", "id_museo")


def _transfers(db: Dataset, *extra_columns: str) -> DataFrame:
    """Return placements that moved a work to another museum, including their ``extra_columns``."""
    order_by = ["fecha_inicio", "seq"]
    placements = db.stored(PLACEMENTS).selectExpr(
        "id_obra", *order_by, "id_museo_sala to_museo", *extra_columns
    )
    placements = placements.dropna(subset=["id_obra", "fecha_inicio", "to_museo"])
    return (
        with_previous_row(placements, ["id_obra"], order_by, ["to_museo"])
        .withColumn("from_museo", F.col("previous.to_museo"))
        .filter("from_museo <> to_museo")
    )


def _transfer_edges(db: Dataset) -> DataFrame:
    """Return edges between known museums, weighted by transfer count."""
    transfers = _transfers(db).selectExpr("from_museo AS src", "to_museo AS dst")
    edges = transfers.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            db.stored(MUSEUMS).selectExpr(f"id_museo AS {endpoint}"), endpoint
        )
    return edges
