"""Read-only checks: standalone rules for placement requests and an audit of the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import any_of, first_failure_code
from vitrina.operators.history import get_latest_start_dates
from vitrina.operators.running import (
    with_running_aggregates,
    with_previous_row,
    with_sequential_id,
)
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.plans.views import IS_FEATURED, ROOM_KEY, active_placements
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset, Source

PLACEMENT_ID = "id_historico_obra_movimiento"

ROW_DATE_RULES = (
    ("rank_on_closed", "fecha_fin IS NOT NULL AND orden_recomendado IS NOT NULL"),
    ("end_not_after_start", "fecha_fin <= fecha_inicio"),
)


def check_featured_slot(spark: SparkSession, source: Source) -> DataFrame:
    """Flag featured requests for rooms that already have an active, stored featured placement."""
    db = Dataset(spark, source)
    slot_key = [*ROOM_KEY, "destacada"]
    occupied_slots = (
        active_placements(db)
        .filter(IS_FEATURED)
        .groupBy(*slot_key)
        .agg(F.min("seq").alias("holder_seq"))
    )
    reject_code = first_failure_code(("featured_taken", "holder_seq IS NOT NULL"))
    requests = skew_join(db.pending(PLACEMENTS), occupied_slots, slot_key)
    return requests.select("seq", reject_code.alias("reject_code"), "holder_seq")


def check_reused_placement_id(spark: SparkSession, source: Source) -> DataFrame:
    """Flag requests that reuse any work's stored placement id without a later start date."""
    db = Dataset(spark, source)
    latest_starts = get_latest_start_dates(db.stored(PLACEMENTS), PLACEMENT_ID)
    latest_starts = latest_starts.selectExpr(
        PLACEMENT_ID, "fecha_inicio AS stored_start"
    )
    reject_code = first_failure_code(
        ("reused_id_not_later", "fecha_inicio <= stored_start")
    )
    requests = skew_join(db.pending(PLACEMENTS), latest_starts, [PLACEMENT_ID])
    return requests.select(
        "seq", PLACEMENT_ID, "stored_start", reject_code.alias("reject_code")
    )


def check_placement_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each work's requests have valid dates and arrive in start date order.

    ``latest_start`` is the maximum start date of the work's stored rows and earlier valid requests.
    """
    db = Dataset(spark, source)
    requests = db.pending(PLACEMENTS).select(
        "seq", "id_obra", "fecha_inicio", "fecha_fin", "orden_recomendado", "pendiente"
    )
    timeline = union_by_name(
        [requests, get_latest_start_dates(db.stored(PLACEMENTS), "id_obra")]
    )
    is_invalid = any_of(condition for _, condition in ROW_DATE_RULES)
    valid_start_sql = f"if(id_obra IS NULL OR {is_invalid}, NULL, fecha_inicio)"
    reject_code = first_failure_code(
        *ROW_DATE_RULES, ("start_not_latest", "fecha_inicio <= latest_start")
    )
    return (
        with_running_aggregates(
            timeline, ["id_obra"], ["seq"], latest_start=(F.max, valid_start_sql)
        )
        .filter("pendiente")
        .select("seq", "id_obra", "latest_start", reject_code.alias("reject_code"))
    )


def assign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the next consecutive placement ids, in ``seq`` order, to requests that have none."""
    db = Dataset(spark, source)
    requests = db.pending(PLACEMENTS).selectExpr(
        "seq", PLACEMENT_ID, f"{PLACEMENT_ID} IS NULL AS assigned"
    )
    last_id = db.last_id(PLACEMENTS.name)
    with_new_ids = with_sequential_id(
        requests.filter("assigned"), ["seq"], PLACEMENT_ID, after=last_id
    )
    return with_new_ids.unionByName(requests.filter("NOT assigned"))


def audit_placement_history(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored placements whose end date differs from the start of the work's next placement."""
    placements = Dataset(spark, source).stored(PLACEMENTS)
    intervals = placements.select("id_obra", "fecha_inicio", "seq", "fecha_fin")
    intervals = intervals.dropna(subset=["id_obra", "fecha_inicio"])
    issue = first_failure_code(
        ("left_open", "previous.fecha_fin IS NULL"),
        ("gap", "previous.fecha_fin < fecha_inicio"),
        ("overlap", "previous.fecha_fin > fecha_inicio"),
    )
    return (
        with_previous_row(
            intervals, ["id_obra"], ["fecha_inicio", "seq"], ["fecha_fin"]
        )
        .filter(
            "previous IS NOT NULL AND previous.fecha_fin IS DISTINCT FROM fecha_inicio"
        )
        .select(
            "previous.seq",
            "id_obra",
            F.col("seq").alias("next_seq"),
            issue.alias("issue"),
            F.expr("abs(datediff(fecha_inicio, previous.fecha_fin)) AS n_days"),
        )
    )
