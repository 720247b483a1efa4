"""Maintenance records: each must match a plan and an employee with the required role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.rules import ACCEPTED, first_failure_code, sql_list, too_long
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import skew_join, semi_join
from vitrina.operators.spans import get_version_as_of, end_day_number
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.schema.domains import MAINTENANCE_ROLES
from vitrina.schema.tables import MAINTENANCE, PLACEMENTS, STINTS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

PLAN_KEY = ["id_obra", "id_historico_obra_movimiento", "id_mantenimiento_obra"]
_EMPLOYEE_UNIT_KEY = ["id_empleado", "id_museo", "id_estructura_org"]
_STINT_START = "fecha_inicio_hist_empleado"

_ROLE_RULES = (
    ("stint_missing", "rol_empleado IS NULL"),
    ("role_not_allowed", f"rol_empleado NOT IN {sql_list(MAINTENANCE_ROLES)}"),
    ("plan_missing", "tipo_resposable IS NULL"),
    ("role_mismatch", "rol_empleado <> tipo_resposable"),
)


def register_maintenance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate and store pending maintenance records, linking each to its plan and employee stint.

    Returns each request's verdict and, if accepted, the start date of that stint.
    """
    verdicts = run_job(spark, REGISTER_MAINTENANCE, source, output, inbox).verdicts()
    return verdicts.select("id_historico_mant_re", "reject_code", _STINT_START)


def check_maintenance_role(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each stored record's stint has a curator or restorer role matching its plan."""
    db = Dataset(spark, source)
    roles = (
        db.stored(STINTS)
        .groupBy(*_EMPLOYEE_UNIT_KEY, F.col("fecha_inicio").alias(_STINT_START))
        .agg(F.max_by("rol_empleado", "seq").alias("rol_empleado"))
    )
    stint_key = [*_EMPLOYEE_UNIT_KEY, _STINT_START]
    records = skew_join(db.stored(MAINTENANCE, *stint_key, *PLAN_KEY), roles, stint_key)
    return skew_join(
        records, _get_maintenance_plans(db.stored(PLACEMENTS)), PLAN_KEY
    ).select(
        "id_historico_mant_re",
        "rol_empleado",
        "tipo_resposable",
        first_failure_code(*_ROLE_RULES).alias("reject_code"),
    )


def _get_maintenance_plans(placements: DataFrame) -> DataFrame:
    """Deduplicate plans: keep the latest placement per key, then its first entry per plan id."""
    latest_first_window = Window.partitionBy(*PLAN_KEY[:2]).orderBy(F.desc("seq"))
    distinct_plans_sql = """filter(planes, (plan, i) ->
        array_position(planes.id_mantenimiento_obra, plan.id_mantenimiento_obra) = i + 1)"""
    return (
        placements.withColumn("nth", F.row_number().over(latest_first_window))
        .filter("nth = 1")
        .selectExpr(*PLAN_KEY[:2], f"inline({distinct_plans_sql})")
        .selectExpr(*PLAN_KEY, "tipo_resposable", "true AS planned")
    )


def _with_stint(requests: DataFrame, stints: DataFrame) -> DataFrame:
    """Add the role and start of the employee's stint in that unit as of the maintenance date."""
    requests = requests.withColumn("day", F.unix_date("fecha_inicio"))
    versions = semi_join(stints, requests, _EMPLOYEE_UNIT_KEY).select(
        *_EMPLOYEE_UNIT_KEY,
        F.unix_date("fecha_inicio").alias("first"),
        end_day_number("fecha_fin").alias("last"),
        F.expr("struct(seq, rol_empleado, fecha_inicio AS stint_start) AS version"),
    )
    active_stints = get_version_as_of(requests, versions, _EMPLOYEE_UNIT_KEY).select(
        *_EMPLOYEE_UNIT_KEY, "day", "version.*"
    )
    return skew_join(requests, active_stints, [*_EMPLOYEE_UNIT_KEY, "day"])


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    reject_code = first_failure_code(
        ("plan_missing", "planned IS NULL"),
        ("employee_inactive", "stint_start IS NULL"),
        ("end_before_start", "fecha_fin < fecha_inicio"),
        ("too_long", too_long(MAINTENANCE)),
        *_ROLE_RULES,
        ("required", "observaciones IS NULL"),
    )
    requests = checkpoint(requests)
    stints = prune_by_batch_keys(db.stored(STINTS), requests, *_EMPLOYEE_UNIT_KEY)
    plans = _get_maintenance_plans(
        prune_by_batch_keys(db.stored(PLACEMENTS), requests, *PLACEMENTS.key)
    )
    verdicts = checkpoint(
        skew_join(_with_stint(requests, stints), plans, PLAN_KEY)
        .withColumn("reject_code", reject_code)
        .withColumn(_STINT_START, F.expr(f"if({ACCEPTED}, stint_start, NULL)"))
        .select(*MAINTENANCE.columns, "reject_code")
    )
    return Outcome(verdicts, {MAINTENANCE.name: to_stored_rows(verdicts, MAINTENANCE)})


REGISTER_MAINTENANCE = Job("register_maintenance", MAINTENANCE, _process_requests)
