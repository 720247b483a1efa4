"""Headcount, turnover and language coverage reports, computed from stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.defaults import REPORT_YEAR
from vitrina.functions.dates import last_completed_year, completed_years_between
from vitrina.operators.skew import skew_join
from vitrina.operators.spans import merge_spans
from vitrina.plans.views import only
from vitrina.schema.tables import EMPLOYEES, MUSEUMS, STINTS
from vitrina.sources.dataset import Dataset, Source


def staff_turnover(
    spark: SparkSession, source: Source, museum_id: int | None = None
) -> DataFrame:
    """Classify each museum by the mean length, in whole years, of its employees' latest closed stints.

    ``rotacion`` is 1 (low) above ten years, 2 from five to ten, and 3 (high) below five.
    """
    db = Dataset(spark, source)
    latest_first = Window.partitionBy("id_museo", "id_empleado").orderBy(
        F.desc("fecha_inicio"), F.desc("seq")
    )
    tenure = (
        only(db.stored(STINTS), id_museo=museum_id)
        .dropna(subset=["id_empleado", "fecha_inicio", "fecha_fin"])
        .withColumn("nth", F.row_number().over(latest_first))
        .filter("nth = 1")
        .groupBy("id_museo")
        .agg(
            F.count("*").alias("n"),
            F.avg(completed_years_between("fecha_inicio", "fecha_fin")).alias("mean"),
        )
    )
    museums = only(db.stored(MUSEUMS), id_museo=museum_id)
    return museums.join(tenure, "id_museo", "left").selectExpr(
        "id_museo",
        "coalesce(n, 0) AS n_empleados",
        "mean AS promedio_anios",
        "CASE WHEN mean > 10 THEN 1 WHEN mean >= 5 THEN 2 WHEN mean < 5 THEN 3 END AS rotacion",
    )


def staff_headcount_by_year(
    spark: SparkSession, source: Source, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Return year-end headcount per museum and role, with joiners and leavers since the prior year."""
    group_key = ["id_museo", "rol_empleado"]
    stints = (
        Dataset(spark, source).stored(STINTS).dropna(subset=[*group_key, "id_empleado"])
    )
    year_spans = stints.withColumns(
        {
            "first": F.year("fecha_inicio"),
            "last": last_completed_year("fecha_fin", last_year),
        }
    )
    years = F.sequence("first", F.least(F.col("last") + 1, F.lit(last_year)))
    return (
        merge_spans(year_spans.filter("first <= last"), [*group_key, "id_empleado"])
        .withColumn("anio", F.explode(years))
        .groupBy(*group_key, "anio")
        .agg(
            F.expr("count_if(anio <= last) AS headcount"),
            F.expr("count_if(anio = first) AS n_joined"),
            F.expr("count_if(anio > last) AS n_left"),
        )
    )


def staff_language_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return speaker count, curator count and speakers' share of current staff per museum and language."""
    db = Dataset(spark, source)
    current_staff = (
        db.stored(STINTS)
        .filter("fecha_fin IS NULL AND id_museo IS NOT NULL")
        .groupBy("id_museo", F.col("id_empleado").alias("id_empleado_prof"))
        .agg(F.expr("any(rol_empleado = 'curador') AS curator"))
    )
    # Add a null language to every employee so that the null group gives the total headcount.
    languages = (
        "explode(array_union(coalesce(idiomas, array()), array(NULL))) AS id_idioma"
    )
    speakers = (
        current_staff.join(db.stored(EMPLOYEES), "id_empleado_prof")
        .selectExpr("id_museo", "curator", languages)
        .groupBy("id_museo", "id_idioma")
        .agg(
            F.count("*").alias("n_speakers"), F.count_if("curator").alias("n_curators")
        )
    )
    headcount = speakers.filter("id_idioma IS NULL").selectExpr(
        "id_museo", "n_speakers AS n_staff"
    )
    return skew_join(
        speakers.filter("id_idioma IS NOT NULL"), headcount, ["id_museo"], "inner"
    ).selectExpr(*speakers.columns, "n_speakers / n_staff AS share")
