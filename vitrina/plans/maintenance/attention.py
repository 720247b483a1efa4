"""Reports on displayed works that need maintenance or a responsible employee, from stored rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.defaults import HISTORY_END
from vitrina.operators.skew import skew_join
from vitrina.plans.maintenance.records import PLAN_KEY
from vitrina.plans.views import active_placements
from vitrina.schema.tables import MAINTENANCE, STINTS
from vitrina.sources.dataset import Dataset, Source

_MAX_INTERVAL_DAYS = 36_500


def maintenance_due(
    spark: SparkSession, source: Source, as_of: date = HISTORY_END
) -> DataFrame:
    """Return the last maintenance date, due date and days overdue per plan of a displayed work.

    A plan with no maintenance history is measured from the placement's start date. A plan with a
    missing or out-of-range frequency has no due date.
    """
    db = Dataset(spark, source)
    maintenance_stats = (
        db.stored(MAINTENANCE, *PLAN_KEY, "fecha_inicio")
        .filter(F.col("fecha_inicio") <= as_of)
        .groupBy(*PLAN_KEY)
        .agg(F.count("*").alias("n_done"), F.max("fecha_inicio").alias("last_done"))
    )
    plans = (
        active_placements(db)
        .selectExpr("*", "posexplode(planes) AS (position, plan)")
        .filter("plan IS NOT NULL")
        .select("seq", "position", *PLAN_KEY[:2], "fecha_inicio", "plan.*")
    )
    due_date_sql = f"""CASE WHEN frecuencia BETWEEN 1 AND {_MAX_INTERVAL_DAYS}
                   THEN coalesce(last_done, fecha_inicio) + int(frecuencia) END"""
    return (
        skew_join(plans, maintenance_stats, PLAN_KEY)
        .withColumn("due_date", F.expr(due_date_sql))
        .withColumn("late", F.datediff(F.lit(as_of), "due_date"))
        .selectExpr(
            "seq",
            "position + 1 AS entry_no",
            "id_obra",
            "id_mantenimiento_obra",
            "coalesce(n_done, 0) AS n_done",
            "last_done",
            "due_date",
            "if(late < 0, 0, late) AS days_overdue",
        )
    )


def works_without_keeper(
    spark: SparkSession, source: Source, as_of: date = HISTORY_END
) -> DataFrame:
    """Return displayed works whose responsible employee has no active stint in that museum."""
    db = Dataset(spark, source)
    has_ended = F.coalesce(F.col("fecha_fin") < as_of, F.lit(False))
    employment = (
        db.stored(STINTS)
        .groupBy("id_empleado", F.col("id_museo").alias("id_museo_empleado"))
        .agg(
            F.bool_or((F.col("fecha_inicio") <= as_of) & ~has_ended).alias("employed"),
            F.max(F.when(has_ended, F.col("fecha_fin"))).alias("left_on"),
        )
    )
    return (
        skew_join(
            active_placements(db), employment, ["id_empleado", "id_museo_empleado"]
        )
        .filter("employed IS NOT TRUE")
        .select(
            "seq", "id_obra", "id_museo_sala", "id_empleado", "valor_obra", "left_on"
        )
    )
