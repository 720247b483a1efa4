"""Forecasting ticket sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans.tickets.revenue import daily_sales
from vitrina.plans.tickets.terms import museum_closures
from vitrina.schema.tables import TICKETS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_YEAR_DAYS = 364
_RECENT_DAYS = 14

# Weekly exponential decay factor for observation weights, giving a half-life of one year.
_WEEKLY_DECAY = 0.5 ** (1 / 52)

# Smoothing prior, in tickets, that shrinks a museum's seasonal factor toward 1 when data is sparse.
_SEASON_PRIOR_TICKETS = 20

_DECAY_WEIGHT = f"pow({_WEEKLY_DECAY}D, -floor(offset / 7))"
_IS_CLOSED = "(exists(closures, c -> offset BETWEEN c.first AND c.last) IS TRUE)"


def forecast_daily_tickets(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each museum's daily ticket sales from ``first_day``, using only earlier sales.

    The forecast is the museum's recency-weighted mean for that weekday over its whole history,
    excluding closures, multiplied by a seasonal factor. The factor is the ratio of actual to
    expected sales over the last two weeks and the same days of every previous year. Closed days are
    forecast as 0. ``actual`` and the constant ``baseline`` (last year's daily mean) are included
    for comparison.
    """
    db = Dataset(spark, source)
    start_epoch_day = (first_day - date(1970, 1, 1)).days
    daily_tickets = daily_sales(db.stored(TICKETS)).selectExpr(
        "id_museo", f"unix_date(fecha) - {start_epoch_day} AS offset", "n_tickets"
    )
    closures = museum_closures(db).selectExpr(
        "id_museo",
        f"""transform(closures, c ->
            struct(c.first - {start_epoch_day}L AS first, c.last - {start_epoch_day}L AS last)) AS closures""",
    )
    daily_tickets = checkpoint(daily_tickets)
    baselines = _baseline_sales(
        daily_tickets.filter("offset < 0").join(closures, "id_museo", "left")
    )

    # Generate only the days needed for the forecast and its seasonal factor. The row count grows
    # with years of history, not with sales volume.
    seasonal_offsets_sql = f"""transform(sequence(0, floor(since / {_YEAR_DAYS})), year ->
        sequence(year * {_YEAR_DAYS}, year * {_YEAR_DAYS} + {days:d} - 1))"""
    day_offsets = F.expr(
        f"array_union(sequence(-{_RECENT_DAYS}L, -1L), flatten({seasonal_offsets_sql}))"
    )
    calendar = (
        baselines.withColumn("offset", F.explode(day_offsets))
        .filter("offset >= since")
        .join(daily_tickets, ["id_museo", "offset"], "left")
        .selectExpr(
            "id_museo",
            "offset",
            "baseline",
            "coalesce(n_tickets, 0) AS actual",
            "usual[int(pmod(offset, 7))] AS usual",
            f"{_IS_CLOSED} AS closed",
            f"if(offset < 0 AND NOT {_IS_CLOSED}, {_DECAY_WEIGHT}, 0) AS weight",
        )
    )
    museum_window = Window.partitionBy("id_museo")
    actual_sales, expected_sales = (
        F.sum(F.col("weight") * F.col(name)).over(museum_window) + _SEASON_PRIOR_TICKETS
        for name in ("actual", "usual")
    )
    return (
        calendar.withColumn("season", actual_sales / expected_sales)
        .filter("offset >= 0")
        .selectExpr(
            "id_museo",
            f"date_from_unix_date(int(offset + {start_epoch_day})) AS fecha",
            "if(closed, 0, coalesce(usual * season, baseline)) AS forecast",
            "baseline",
            "actual",
        )
    )


def _baseline_sales(history: DataFrame) -> DataFrame:
    """Return each museum's weekday means (``usual``), first sale offset (``since``) and baseline.

    Days with no sales count toward the weighted means. Their weights are summed as a geometric
    series, so no rows need to be generated for them.
    """
    weighted_sales = (
        F.expr(
            f"sum(if(pmod(offset, 7) = {weekday} AND NOT {_IS_CLOSED}, n_tickets * {_DECAY_WEIGHT}, 0))"
        )
        for weekday in range(7)
    )
    museum_stats = history.groupBy("id_museo").agg(
        F.first("closures").alias("closures"),
        F.min("offset").alias("since"),
        F.array(*weighted_sales).alias("sold"),
        F.expr(
            f"sum(if(offset >= -{_YEAR_DAYS}, n_tickets, 0)) / {_YEAR_DAYS} AS baseline"
        ),
    )

    def sum_weights_before(offset: str) -> str:
        """Build SQL for the weekday's total weight before ``offset``, clamped to the history."""
        weeks_sql = f"ceil((least(greatest({offset}, since), 0) - weekday) / 7)"
        return f"pow({_WEEKLY_DECAY}D, 1 - {weeks_sql}) / {1 - _WEEKLY_DECAY}D"

    closure_weight = (
        f"{sum_weights_before('c.last + 1')} - {sum_weights_before('c.first')}"
    )
    total_closed_weight = (
        f"coalesce(aggregate(closures, 0D, (total, c) -> total + {closure_weight}), 0)"
    )
    total_open_weight = f"round({sum_weights_before('0')} - {sum_weights_before('since')} - {total_closed_weight}, 9)"
    weekday_means_sql = f"transform(sold, (tickets, weekday) -> try_divide(tickets, {total_open_weight})) AS usual"
    return museum_stats.selectExpr("* EXCEPT (sold)", weekday_means_sql)
