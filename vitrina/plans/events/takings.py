"""Event revenue and the impact of events on ticket sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.money import TOTAL_TYPE, sum_amount
from vitrina.operators.skew import skew_join, spread, union_by_name
from vitrina.plans.events.calendar import END, START
from vitrina.plans.tickets.revenue import daily_sales
from vitrina.schema.tables import EVENTS, TICKETS
from vitrina.sources.dataset import Dataset, Source


def event_ticket_sales(
    spark: SparkSession, source: Source, days_back: int = 28
) -> DataFrame:
    """Return each stored event's fee revenue and its museum's ticket sales during the event.

    Tickets sold in the same date range ``days_back`` days earlier are included for comparison.
    Sales in a range are the difference of two running totals, so each event needs four lookups
    regardless of its duration or how many other events overlap it.
    """
    db = Dataset(spark, source)
    events = db.stored(EVENTS)
    tickets = db.stored(TICKETS)
    boundaries_sql = f"""stack(4,
        {END}, 1, 0,
        {START} - 1, -1, 0,
        {END} - {days_back:d}, 0, 1,
        {START} - {days_back:d} - 1, 0, -1) AS (fecha, during, before)"""
    boundaries = events.filter(f"{START} <= {END}").selectExpr(
        "seq", "id_museo", boundaries_sql
    )

    running_window = Window.partitionBy("id_museo").orderBy("fecha")
    boundary_dates = boundaries.selectExpr(
        "id_museo", "fecha", "true AS probed"
    ).distinct()
    ticket_sales = tickets.select("id_museo", "fecha_hora_ticket", "precio")
    daily_totals = daily_sales(
        spread(ticket_sales, ["id_museo", "fecha_hora_ticket"], tickets)
    )
    running_totals = (
        spread(union_by_name([daily_totals, boundary_dates]), ["id_museo"], tickets)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("n_tickets", "total_ingresos")
            }
        )
        .filter("probed")
    )
    event_sales = (
        skew_join(boundaries, running_totals, ["id_museo", "fecha"], "inner")
        .groupBy("seq")
        .agg(
            F.expr("sum(during * n_tickets) AS sold"),
            sum_amount("during * total_ingresos").alias("taken"),
            F.expr("sum(before * n_tickets) AS sold_before"),
        )
    )
    return events.join(event_sales, "seq", "left").selectExpr(
        "seq",
        "id_museo",
        "id_evento",
        "coalesce(sold, 0) AS n_tickets",
        f"CAST(coalesce(taken, 0) AS {TOTAL_TYPE}) AS total_ingresos",
        "coalesce(sold_before, 0) AS n_tickets_before",
        "CAST(cantidad_asistentes * costo_persona AS decimal(38,2)) AS ingresos_evento",
    )
