"""Museum visit counts and rankings, computed from stored rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.defaults import REPORT_YEAR
from vitrina.functions.dates import in_period
from vitrina.functions.money import sum_amount
from vitrina.operators.running import with_running_aggregates
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.plans.views import distinct_periods, active_placements, only
from vitrina.schema.tables import EVENTS, MUSEUMS, STINTS, TICKETS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint


def annual_visits(
    spark: SparkSession,
    source: Source,
    museum_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Count visits per museum and year: tickets sold plus attendees of events starting that year.

    If ``year`` is None, every museum gets a row for each year in which any museum was active.
    """
    db = Dataset(spark, source)
    yearly_visits = (
        _visits(db, year)
        .groupBy("id_museo", F.year("fecha").alias("anio"))
        .agg(F.sum("visits").alias("visits"))
    )
    if year is None:
        yearly_visits = checkpoint(yearly_visits)
        years = distinct_periods(yearly_visits, "anio")
    else:
        years = F.array(F.lit(year))
    return (
        only(db.stored(MUSEUMS), id_museo=museum_id)
        .select("id_museo", F.explode(years).alias("anio"))
        .join(yearly_visits, ["id_museo", "anio"], "left")
        .selectExpr("id_museo", "anio", "coalesce(visits, 0) AS total_visitas")
    )


def museum_scorecard(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each museum's annual revenue and visits, displayed work and staff counts, and ranks.

    Museums are ranked by visits, within their country and overall; ties share a rank.
    """
    db = Dataset(spark, source)
    facts = [
        _visits(db, year),
        active_placements(db)
        .selectExpr("id_museo_sala AS id_museo", "id_obra")
        .distinct(),
        db.stored(STINTS)
        .filter("fecha_fin IS NULL")
        .select("id_museo", "id_empleado")
        .distinct(),
        db.stored(MUSEUMS).select("id_museo"),
    ]
    metrics = (
        union_by_name(facts)
        .groupBy("id_museo")
        .agg(
            sum_amount("precio").alias("total_ingresos"),
            F.expr("coalesce(sum(visits), 0) AS total_visitas"),
            F.count("id_obra").alias("n_obras"),
            F.count("id_empleado").alias("n_empleados"),
        )
    )
    museums = db.stored(MUSEUMS).select("id_museo", "nombre", "pais")
    scorecards = checkpoint(museums.join(metrics, "id_museo"))

    # Rank each museum in two groups, country and overall, using each group's distinct visit totals.
    rank_groups_sql = "explode(array(struct(false AS overall, pais), struct(true AS overall, '' AS pais)))"
    group_members = scorecards.selectExpr(
        "id_museo", "total_visitas", f"{rank_groups_sql} AS league"
    )
    score_counts = group_members.groupBy("league", "total_visitas").count()
    score_counts = with_running_aggregates(
        score_counts, ["league"], [F.desc("total_visitas")], ahead=(F.sum, "count")
    )
    ranks = (
        skew_join(group_members, score_counts, ["league", "total_visitas"], "inner")
        .groupBy("id_museo")
        .agg(
            F.expr(
                "coalesce(max(ahead) FILTER (WHERE NOT league.overall), 0) + 1 rank_in_country"
            ),
            F.expr(
                "coalesce(max(ahead) FILTER (WHERE league.overall), 0) + 1 rank_overall"
            ),
        )
    )
    return scorecards.join(ranks, "id_museo")


def _visits(db: Dataset, year: int | None) -> DataFrame:
    tickets = db.stored(TICKETS) if year is None else db.stored_in_year(TICKETS, year)
    tickets = tickets.selectExpr(
        "id_museo", "fecha_hora_ticket AS fecha", "1L AS visits", "precio"
    )
    events = db.stored(EVENTS).selectExpr(
        "id_museo", "fecha_inicio_evento AS fecha", "cantidad_asistentes AS visits"
    )
    visits = union_by_name([tickets, events])
    return visits if year is None else visits.filter(in_period("fecha", year))
