"""Compute the end dates that would result from applying pending moves without validation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.history import MIN_SEQ
from vitrina.operators.replay import replay
from vitrina.operators.running import with_running_aggregates
from vitrina.operators.skew import skew_join, semi_join, union_by_name
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_WORK_DAY_KEY = ["id_obra", "day"]


def close_open_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored placements, closing the open ones of works that have pending moves.

    Each placement is returned in two variants. With ``gap_days`` 0, newly closed placements end on
    the work's earliest pending start date and lose their rank; with 1, they end the day before and
    keep it.
    """
    db = Dataset(spark, source)
    earliest_moves = (
        db.pending(PLACEMENTS)
        .groupBy("id_obra")
        .agg(F.min("fecha_inicio").alias("moves_on"))
    )
    return (
        skew_join(
            db.stored(PLACEMENTS),
            earliest_moves,
            ["id_obra"],
            where="fecha_fin IS NULL",
        )
        .withColumn("gap_days", F.expr("explode(array(0, 1))"))
        .selectExpr(
            "gap_days",
            "seq",
            "id_obra",
            "coalesce(fecha_fin, moves_on - gap_days) AS fecha_fin",
            "if(moves_on IS NULL OR gap_days > 0, orden_recomendado, NULL) AS orden_recomendado",
        )
    )


def chain_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Return all placements after each request, in ``seq`` order, closes its predecessor.

    The predecessor is the work's latest placement with an earlier start date among those present
    when the request arrives, so a back-dated request can itself stay open. If a work's requests
    arrive in start date order, the predecessor is the previous row and a window function is enough.
    Other works are handled separately.
    """
    placements = Dataset(spark, source).rows(PLACEMENTS)
    starts = placements.selectExpr(
        "id_obra",
        "unix_date(fecha_inicio) AS day",
        f"if(pendiente, seq, {MIN_SEQ}L) AS arrival",
        "seq",
    )
    starts = starts.dropna(subset=_WORK_DAY_KEY)
    affected_starts = semi_join(
        starts, starts.filter(F.col("arrival") > MIN_SEQ), ["id_obra"]
    )

    # Aggregate first so each window partition is bounded by the work's number of distinct dates.
    days = affected_starts.groupBy(*_WORK_DAY_KEY).agg(
        F.min("arrival").alias("arrival"),
        F.max("arrival").alias("last"),
        F.max("seq").alias("seq"),
    )
    work_window = Window.partitionBy("id_obra")
    days = days.withColumn(
        "next", F.lead(F.struct("day", "arrival")).over(work_window.orderBy("day"))
    )
    is_out_of_order = F.expr("last > arrival OR (next.arrival < arrival) IS TRUE")
    days = checkpoint(
        days.withColumn("tangled", F.bool_or(is_out_of_order).over(work_window))
    )

    in_order_days = days.filter(~F.col("tangled") & (F.col("next.arrival") > MIN_SEQ))
    out_of_order_days = days.filter("tangled").select(*_WORK_DAY_KEY, "arrival")
    new_end_dates = in_order_days.selectExpr(
        "seq", "date_from_unix_date(next.day) AS new_end"
    ).unionByName(
        _out_of_order_end_dates(
            checkpoint(semi_join(starts, out_of_order_days, ["id_obra"])),
            out_of_order_days,
        )
    )
    return placements.join(new_end_dates, "seq", "left").selectExpr(
        "seq", "id_obra", "fecha_inicio", "coalesce(new_end, fecha_fin) AS fecha_fin"
    )


def _out_of_order_end_dates(starts: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Return ``new_end`` for each closed ``seq`` of works with back-dated or tied requests.

    The placement a request closes is found in two steps: look up the preceding start date, then
    take the highest ``seq`` for that date as of the request's arrival.
    """
    requests = starts.filter(F.col("arrival") > MIN_SEQ)
    schema = "id_obra long, day int, day_before int, since long, until long"
    predecessors = replay(
        first_arrivals, ["id_obra"], ["day"], _predecessor_intervals, schema
    )
    valid_at_arrival = "since < arrival AND (until IS NULL OR arrival < until)"
    close_events = skew_join(
        requests, predecessors, _WORK_DAY_KEY, "inner", where=valid_at_arrival
    ).selectExpr(
        "id_obra", "day_before AS day", "arrival", "date_from_unix_date(day) AS new_end"
    )

    timeline = union_by_name([starts, checkpoint(close_events)])
    return (
        with_running_aggregates(
            timeline, _WORK_DAY_KEY, ["arrival", "seq"], ended=(F.max, "seq")
        )
        .filter("new_end IS NOT NULL")
        .groupBy(F.col("ended").alias("seq"))
        .agg(F.max_by("new_end", "arrival").alias("new_end"))
    )


def _predecessor_intervals(days: Iterator) -> Iterator[tuple]:
    """Yield each start date's predecessors and the arrival interval in which each one applies.

    ``days`` holds one work's start dates in ascending order. A date is popped from the monotonic
    stack once a later date is found that arrived no later, giving amortized constant time per date.
    """
    stack = []
    for current in days:
        until = None
        while stack:
            predecessor = stack[-1]
            yield current.id_obra, current.day, predecessor.day, predecessor.arrival, until
            if predecessor.arrival < current.arrival:
                break
            until = stack.pop().arrival
        stack.append(current)
