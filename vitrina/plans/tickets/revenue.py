"""Ticket revenue by museum, period and location. Event fees are excluded.

Every report aggregates tickets before joining, so a high-volume museum is reduced to a few rows
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.defaults import REPORT_YEAR
from vitrina.functions.dates import in_period
from vitrina.functions.money import sum_amount
from vitrina.plans.tickets.terms import museum_closures
from vitrina.plans.views import distinct_periods, only
from vitrina.schema.tables import MUSEUMS, TICKETS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_SALE_TIMESTAMP = "fecha_hora_ticket"


def ticket_revenue(
    spark: SparkSession, source: Source, museum_id: int | None = None
) -> DataFrame:
    """Return all-time ticket revenue for each museum with at least one sale."""
    db = Dataset(spark, source)
    tickets = only(db.stored(TICKETS), id_museo=museum_id)
    revenue = tickets.groupBy("id_museo").agg(
        sum_amount("precio").alias("ganancias_totales_por_ticket")
    )
    museums = db.stored(MUSEUMS).selectExpr("id_museo", "nombre AS nombre_museo")
    return museums.join(revenue, "id_museo")


def revenue_by_period(
    spark: SparkSession,
    source: Source,
    mode: str = "dia",
    year: int = REPORT_YEAR,
    month: int | None = None,
    day: int | None = None,
    museum_id: int | None = None,
) -> DataFrame:
    """Return a year's revenue per museum and period, optionally filtered by month or day of month.

    Modes 'dia' and 'mes' group by day and 'año' by month. Any other mode yields a single
    null period.
    """
    tickets = only(
        Dataset(spark, source).stored_in_year(TICKETS, year), id_museo=museum_id
    )
    return (
        tickets.filter(in_period(_SALE_TIMESTAMP, year, month, day))
        .groupBy("id_museo", _period(mode).alias("periodo"))
        .agg(sum_amount("precio").alias("total_ingresos"))
        .orderBy("id_museo", "periodo")
    )


def revenue_summary(
    spark: SparkSession,
    source: Source,
    mode: str | None = None,
    year: int = REPORT_YEAR,
    month: int | None = 7,
    day: int | None = 1,
    museum_id: int | None = None,
) -> DataFrame:
    """Return revenue for one day ('dia'), its month by day ('mes') or its year by month ('año').

    If ``mode`` is None, all three drill-down levels are computed in a single scan.
    """
    date_parts_by_mode = {
        "dia": (year, month, day),
        "mes": (year, month),
        "año": (year,),
    }
    if mode is not None and mode not in date_parts_by_mode:
        raise ValueError(
            f"Unknown mode {mode!r}: use one of {', '.join(date_parts_by_mode)}"
        )
    mode_structs = [
        F.struct(
            F.lit(mode_name).alias("modo"),
            _period(mode_name).alias("periodo"),
            in_period(_SALE_TIMESTAMP, *date_parts).alias("in_scope"),
        )
        for mode_name, date_parts in date_parts_by_mode.items()
        if mode in (None, mode_name)
    ]
    tickets = only(
        Dataset(spark, source).stored_in_year(TICKETS, year), id_museo=museum_id
    )
    return (
        tickets.filter(in_period(_SALE_TIMESTAMP, *date_parts_by_mode[mode or "año"]))
        .select("id_museo", "precio", F.inline(F.array(*mode_structs)))
        .filter("in_scope")
        .groupBy("modo", "id_museo", "periodo")
        .agg(sum_amount("precio").alias("total_ingresos"))
    )


def revenue_by_place(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly revenue from museum to city, country and grand total."""
    db = Dataset(spark, source)
    yearly_sales = _aggregate_sales(
        db.stored(TICKETS), F.year(_SALE_TIMESTAMP).alias("anio")
    )
    group_cols = ["anio", "pais", "ciudad", "id_museo"]
    level_sql = """CASE WHEN grouping(pais) = 1 THEN 'total' WHEN grouping(ciudad) = 1 THEN 'pais'
                    WHEN grouping(id_museo) = 1 THEN 'ciudad' ELSE 'museo' END"""
    return (
        yearly_sales.join(db.stored(MUSEUMS), "id_museo")
        .groupingSets([group_cols[:depth] for depth in (1, 2, 3, 4)], *group_cols)
        .agg(
            F.expr(level_sql).alias("level"),
            F.sum("n_tickets").alias("n_tickets"),
            sum_amount("total_ingresos").alias("total_ingresos"),
        )
        .select("level", *group_cols, "n_tickets", "total_ingresos")
    )


def revenue_per_open_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return days open, days lost to closures and revenue per open day, by museum and month.

    Every museum gets a row for every month in which any ticket was sold.
    """
    db = Dataset(spark, source)
    monthly_sales = checkpoint(
        _aggregate_sales(
            db.stored(TICKETS), F.trunc(_SALE_TIMESTAMP, "month").alias("mes")
        )
    )
    valid_hours_sql = "h.dia BETWEEN 1 AND 7 AND h.hora_apertura <= h.hora_cierre"
    closure_days_sql = _scheduled_day_count_sql(
        "greatest(shut.first, first)", "least(shut.last, last)"
    )
    days_lost_sql = f"""aggregate(filter(closures, shut -> shut.first <= last AND first <= shut.last),
        0L, (lost, shut) -> lost + {closure_days_sql})"""
    calendar = (
        db.stored(MUSEUMS)
        .withColumn(
            "weekdays",
            F.expr(f"array_distinct(filter(horario, h -> {valid_hours_sql}).dia)"),
        )
        .join(museum_closures(db), "id_museo", "left")
        .withColumn("mes", F.explode(distinct_periods(monthly_sales, "mes")))
        .withColumns(
            {"first": F.unix_date("mes"), "last": F.unix_date(F.last_day("mes"))}
        )
        .selectExpr(
            "*",
            f"{_scheduled_day_count_sql('first', 'last')} AS scheduled",
            f"{days_lost_sql} AS days_lost",
        )
        .fillna(0, ["scheduled", "days_lost"])
        .selectExpr(
            "id_museo", "mes", "scheduled - days_lost AS days_open", "days_lost"
        )
    )
    return (
        calendar.join(monthly_sales.drop("n_tickets"), ["id_museo", "mes"], "left")
        .withColumn("total_ingresos", F.expr("coalesce(total_ingresos, 0)"))
        .withColumn(
            "ingresos_por_dia", F.expr("try_divide(double(total_ingresos), days_open)")
        )
    )


def revenue_spikes(
    spark: SparkSession,
    source: Source,
    factor: int = 3,
    weeks: int = 8,
    min_weeks: int = 4,
) -> DataFrame:
    """Return the days on which a museum's revenue exceeded ``factor`` times its weekday baseline.

    The baseline is the lower median of revenue on the same weekday over the preceding ``weeks``,
    counting only days with sales. At least ``min_weeks`` such days are required.
    """
    lookback_window = (
        Window.partitionBy("id_museo", F.weekday("fecha"))
        .orderBy(F.unix_date("fecha"))
        .rangeBetween(-7 * weeks, -7)
    )
    return (
        daily_sales(Dataset(spark, source).stored(TICKETS))
        .withColumn("earlier", F.collect_list("total_ingresos").over(lookback_window))
        .filter(F.size("earlier") >= min_weeks)
        .withColumn(
            "usual", F.expr("get(sort_array(earlier), int((size(earlier) - 1) DIV 2))")
        )
        .filter(
            (F.col("usual") > 0) & (F.col("total_ingresos") > F.col("usual") * factor)
        )
        .drop("earlier")
    )


def daily_sales(tickets: DataFrame) -> DataFrame:
    """Aggregate ``n_tickets`` and ``total_ingresos`` by ``id_museo`` and ``fecha``."""
    return _aggregate_sales(tickets, F.col(_SALE_TIMESTAMP).cast("date").alias("fecha"))


def _aggregate_sales(tickets: DataFrame, period: Column) -> DataFrame:
    return tickets.groupBy("id_museo", period).agg(
        F.count("*").alias("n_tickets"), sum_amount("precio").alias("total_ingresos")
    )


def _scheduled_day_count_sql(start_day: str, end_day: str) -> str:
    """Build SQL that counts the days falling on ``weekdays`` in an inclusive range of epoch days.

    Epoch day 0 is a Thursday (ISO weekday 4).
    """
    occurrences_sql = (
        f"floor(({end_day} + 4 - dia) / 7) - floor(({start_day} + 3 - dia) / 7)"
    )
    return f"aggregate(weekdays, 0L, (days, dia) -> days + {occurrences_sql})"


def _period(mode: str) -> Column:
    if mode in ("dia", "mes"):
        return F.col(_SALE_TIMESTAMP)
    return (
        F.trunc(_SALE_TIMESTAMP, "month") if mode == "año" else F.lit(None).cast("date")
    )
