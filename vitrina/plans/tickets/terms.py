"""Ticket sale terms for each museum: opening hours, closures and list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.rules import first_failure_code
from vitrina.operators.skew import skew_join
from vitrina.operators.spans import OPEN_END, end_day_number, merge_spans
from vitrina.schema.tables import MUSEUMS, ROOMS, TICKET_REQUESTS, TICKETS
from vitrina.sources.dataset import Dataset, Source

_PRICE_LIST_KEY = ["id_museo", "tipo_ticket"]


def price_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten overlapping price versions into constant-price intervals per museum and ticket type.

    ``hasta`` is null for an open-ended interval. Dates without a price are omitted.
    """
    return _price_intervals(Dataset(spark, source))


def closure_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each museum's closure periods with the number of ticket requests in each."""
    db = Dataset(spark, source)
    periods = closures(db)
    closure_condition = "unix_date(date(fecha_hora_ticket)) BETWEEN first AND last"
    request_counts = (
        skew_join(
            db.read(TICKET_REQUESTS.name),
            periods,
            ["id_museo"],
            "inner",
            where=closure_condition,
        )
        .groupBy("id_museo", "first")
        .agg(F.count_distinct("seq").alias("n_requests"))
    )
    return periods.join(request_counts, ["id_museo", "first"], "left").selectExpr(
        "id_museo",
        "date_from_unix_date(first) AS desde",
        f"date_from_unix_date(nullif(last, {OPEN_END})) AS hasta",
        "n_spans AS n_salas",
        "coalesce(n_requests, 0) AS n_requests",
    )


def audit_ticket_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return sold tickets whose price differs from the list price in effect on their date."""
    db = Dataset(spark, source)
    issue_code = first_failure_code(
        ("no_price", "precio_tarifa IS NULL"),
        ("overcharged", "precio > precio_tarifa"),
        ("undercharged", "precio < precio_tarifa"),
    )
    return (
        with_list_price(db.stored(TICKETS), db, "fecha_hora_ticket")
        .filter("precio IS DISTINCT FROM precio_tarifa")
        .select(*TICKETS.columns, "precio_tarifa", issue_code.alias("issue"))
    )


def closures(db: Dataset) -> DataFrame:
    """Return each museum's merged closure intervals. A museum is closed if any of its rooms is."""
    closed_rooms = db.stored(ROOMS).select(
        "id_museo",
        F.unix_date("fecha_ini_cierre").alias("first"),
        end_day_number("fecha_fin_cierre").alias("last"),
    )
    return merge_spans(closed_rooms.filter("first <= last"), ["id_museo"])


def museum_closures(db: Dataset) -> DataFrame:
    """Collect each museum's merged ``closures`` into an array.

    The array size is bounded by the number of calendar days, regardless of the number of rooms.
    """
    return (
        closures(db)
        .groupBy("id_museo")
        .agg(F.expr("collect_list((first, last)) AS closures"))
    )


def opening_hours(db: Dataset) -> DataFrame:
    """Split each scheduled weekday into ``[since, until)`` intervals at its opening times.

    ``closing`` is the latest closing time among the entries that open at or before ``since``. Each
    time of day falls in exactly one interval, and the museum is open if that time is at or before
    the interval's ``closing``.
    """
    boundaries_sql = (
        "stack(2, hora_apertura, hora_cierre, 0L, NULL) AS (since, closing)"
    )
    opening_window = Window.partitionBy("id_museo", "dia").orderBy("since")
    return (
        db.stored(MUSEUMS)
        .select("id_museo", F.inline("horario"))
        .selectExpr("id_museo", "dia", boundaries_sql)
        .dropna(subset=["dia", "since"])
        .withColumn("closing", F.max("closing").over(opening_window))
        .withColumn("until", F.lead("since").over(opening_window))
    )


def with_terms(
    df: DataFrame, terms: DataFrame, match_col: str, condition: str
) -> DataFrame:
    """Join ``terms`` to ``df`` on museum, ``match_col`` and a SQL ``condition``.

    Each museum has few terms, so ``match_col`` is compared with a range predicate to keep it out of
    the join key. The hours, closure and price joins can then share one shuffle and sort by museum.
    """
    terms = terms.withColumnRenamed(match_col, "_kind")
    join_condition = f"{match_col} >= _kind AND {match_col} <= _kind AND ({condition})"
    return skew_join(df, terms, ["id_museo"], where=join_condition).drop("_kind")


def with_list_price(df: DataFrame, db: Dataset, date_col: str) -> DataFrame:
    """Add ``precio_tarifa``, the price in effect on ``date_col`` for the row's museum and type."""
    prices = _price_intervals(db).withColumnRenamed("precio", "precio_tarifa")
    date_condition = f"desde <= {date_col} AND (hasta IS NULL OR {date_col} <= hasta)"
    return with_terms(df, prices, "tipo_ticket", date_condition).drop("desde", "hasta")


def _price_intervals(db: Dataset) -> DataFrame:
    """Return ``id_museo, tipo_ticket, desde, hasta, precio`` for each constant-price interval.

    A date's effective price comes from the latest-starting unexpired version that began by 00:00 on
    that date, with ties broken by highest price. An older price therefore applies again when a
    promotion ends. The price can change only on a version's first full day or the day after it
    ends, so it is evaluated only on those dates.
    """
    versions_sql = (
        "filter(tarifas, v -> v.tipo_ticket = tipo_ticket AND v.precio IS NOT NULL)"
    )
    change_dates_sql = """array_distinct(array_compact(flatten(transform(versions,
        v -> array(date(v.fecha_inicio - INTERVAL 1 MICROSECOND) + 1, v.fecha_fin + 1)))))"""
    # Version structs are compared in field order: start time first, then price.
    effective_price_sql = """array_max(filter(versions, v -> v.fecha_inicio <= CAST(desde AS TIMESTAMP_NTZ)
        AND coalesce(v.fecha_fin >= desde, true))).precio"""
    date_window = Window.partitionBy(*_PRICE_LIST_KEY).orderBy("desde")
    return (
        db.stored(MUSEUMS)
        .withColumn("tipo_ticket", F.explode(F.array_distinct("tarifas.tipo_ticket")))
        .selectExpr(*_PRICE_LIST_KEY, f"{versions_sql} AS versions")
        .withColumn("desde", F.explode(F.expr(change_dates_sql)))
        .selectExpr(*_PRICE_LIST_KEY, "desde", f"{effective_price_sql} AS precio")
        .withColumn("before", F.lag("precio").over(date_window))
        .filter("precio IS DISTINCT FROM before")
        .select(
            *_PRICE_LIST_KEY,
            "desde",
            (F.lead("desde").over(date_window) - 1).alias("hasta"),
            "precio",
        )
        .filter("precio IS NOT NULL")
    )
