"""Guard coverage of rooms that contain artworks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.money import sum_amount
from vitrina.operators.skew import skew_join, spread, union_by_name
from vitrina.operators.trees import build_ancestor_paths
from vitrina.plans.structure.rollups import with_parent_links
from vitrina.plans.views import distinct_periods
from vitrina.schema.domains import SHIFTS
from vitrina.schema.tables import ASSIGNMENTS, IS_SPACE, PLACEMENTS, ROOMS, STRUCTURE
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_SPACE_KEY = ["id_museo", "id_estructura_fisica"]


def guard_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report rooms with artworks, unguarded rooms and unguarded value per museum, month and shift.

    Every month on the roster is reported, using the placements active on its first day. A guard
    assigned to a building, floor or area covers all rooms inside it.
    """
    db = Dataset(spark, source)
    roster = db.stored(ASSIGNMENTS).withColumn("mes", F.trunc("mes_ano", "month"))
    months = distinct_periods(checkpoint(roster.select("mes").distinct()), "mes")
    active_months = (
        "filter(months, mes -> fecha_inicio <= mes AND (fecha_fin <= mes) IS NOT TRUE)"
    )
    placements = db.stored(PLACEMENTS)
    rooms = db.stored(ROOMS).select(*ROOMS.key)
    room_values = (
        placements.withColumns({"months": months, "id_museo": F.col("id_museo_sala")})
        .groupBy(*ROOMS.key, F.expr(active_months).alias("months"))
        .agg(sum_amount("valor_obra").alias("valor"))
        .join(rooms, list(ROOMS.key), "left_semi")
    )
    # Keep months as arrays through the shuffle; explode only after partitioning by room.
    facts = union_by_name(
        [
            room_values,
            skew_join(rooms, _guarded_shifts(db, roster), _SPACE_KEY, "inner"),
        ]
    )
    guarded_flags = (F.expr(f"any(turno <=> '{shift}') AS {shift}") for shift in SHIFTS)
    occupied_rooms = (
        spread(facts, ROOMS.key, placements)
        .withColumn("mes", F.explode_outer("months"))
        .groupBy(*ROOMS.key, "mes")
        .agg(F.sum("valor").alias("valor"), *guarded_flags)
        .filter("mes IS NOT NULL AND valor IS NOT NULL")
    )
    shift_metrics = (
        F.struct(
            F.lit(shift).alias("turno"),
            F.expr(f"count_if(NOT {shift}) AS n_unguarded"),
            sum_amount(f"if({shift}, NULL, valor)").alias("valor_unguarded"),
        )
        for shift in SHIFTS
    )
    museum_totals = occupied_rooms.groupBy("id_museo", "mes").agg(
        F.count("*").alias("n_salas"), F.array(*shift_metrics).alias("shifts")
    )
    return museum_totals.select("*", F.inline("shifts")).select(
        "id_museo", "mes", "turno", "n_salas", "n_unguarded", "valor_unguarded"
    )


def _guarded_shifts(db: Dataset, roster: DataFrame) -> DataFrame:
    """Return the guarded ``months`` per space, ``turno`` and guard post in that space or an ancestor."""
    spaces = db.stored(STRUCTURE).filter(IS_SPACE)
    ancestors = build_ancestor_paths(
        with_parent_links(spaces), label="id_museo"
    ).selectExpr(
        "labels[0] AS id_museo",
        "node AS id_estructura_fisica",
        "inline(arrays_zip(labels, chain)) AS (post_museum, post_space)",
    )
    guard_posts = roster.filter(
        (F.col("tipo") == "vigilancia") & F.col("turno").isin(*SHIFTS)
    )
    guard_posts = guard_posts.selectExpr(
        "id_museo AS post_museum", "id_estructura_fisica AS post_space", "mes", "turno"
    )
    post_key = ["post_museum", "post_space"]
    guarded_months = guard_posts.groupBy(*post_key, "turno").agg(
        F.collect_set("mes").alias("months")
    )
    return skew_join(ancestors, guarded_months, post_key, "inner").drop(*post_key)
