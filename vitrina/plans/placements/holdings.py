"""Aggregate each museum's holdings from the stored placement history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.defaults import REPORT_YEAR
from vitrina.functions.dates import last_completed_year
from vitrina.functions.money import sum_amount
from vitrina.plans.views import IS_FEATURED
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset, Source


def holdings_value_by_year(
    spark: SparkSession, source: Source, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Return the count and value of the works in each museum's collections at every year end.

    A work with several placements active on 31 December counts once, using the latest. Only
    overlapping placements are deduplicated per year; the others are aggregated directly.
    """
    placements = Dataset(spark, source).stored(PLACEMENTS)
    spans = placements.dropna(subset=["id_obra", "id_museo_coleccion"]).withColumns(
        {
            "first": F.year("fecha_inicio"),
            "last": last_completed_year("fecha_fin", last_year),
        }
    )
    work_window = Window.partitionBy("id_obra").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        work_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_previous_end >= F.col("first")) | (
        F.lead("first").over(work_window) <= F.col("last")
    )
    placement_years = (
        _latest_per_work(spans.filter("first <= last"), "first", "last")
        .withColumn("contested", F.coalesce(has_overlap, F.lit(False)))
        .withColumn("anio", F.explode(F.sequence("first", "last")))
    )
    return (
        placement_years.filter("NOT contested")
        .unionByName(_latest_per_work(placement_years.filter("contested"), "anio"))
        .groupBy("id_museo_coleccion", "anio")
        .agg(
            F.count("*").alias("n_obras"),
            F.expr(f"count_if({IS_FEATURED}) AS n_destacadas"),
            sum_amount("valor_obra").alias("valor_total"),
        )
    )


def _latest_per_work(placements: DataFrame, *year_columns: str) -> DataFrame:
    """Return the latest placement per work and ``year_columns``.

    Spark drops the other rows before the shuffle.
    """
    latest_first = Window.partitionBy("id_obra", *year_columns).orderBy(
        F.desc("fecha_inicio"), F.desc("seq")
    )
    ranked = placements.withColumn("nth", F.row_number().over(latest_first))
    return ranked.filter("nth = 1").drop("nth")
