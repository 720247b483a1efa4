"""Upsert pending shifts for guards and maintenance workers into the monthly roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    REJECTED,
    any_of,
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.history import MIN_SEQ
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.running import with_previous_row
from vitrina.operators.skew import skew_join, semi_join, union_by_name
from vitrina.plans.database.relational import unreferenced_table_name
from vitrina.plans.intake import Job, Outcome, run_job
from vitrina.schema.relational import WORKERS
from vitrina.schema.tables import ASSIGNMENTS, WORKER_DETAILS, WORKER_ID
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint

_ASSIGNMENT_KEY = list(ASSIGNMENTS.key)
_DETAILS_STRUCT = f"struct({', '.join(WORKER_DETAILS)})"
_HAS_DETAILS = any_of(f"{name} IS NOT NULL" for name in WORKER_DETAILS)
_HAS_VALID_DETAILS = f"NOT {any_of(rule(WORKERS) for rule in (too_long, has_missing_required, violates_domain))}"


def register_assignments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert pending shifts into the roster in ``seq`` order.

    A request for an unknown worker must include valid details, and registers that worker. An
    existing worker's details never change. An update overwrites the shift, even with null, on every
    stored row with the same museum, space, worker and month. Returns each request's validation
    result, its action (``inserted`` or ``updated``) and the previous shift.
    """
    results = run_job(spark, REGISTER_ASSIGNMENTS, source, output, inbox).verdicts()
    return results.select("seq", "reject_code", "action", "previous_turno")


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    stored = checkpoint(
        prune_by_batch_keys(db.stored(ASSIGNMENTS), requests, WORKER_ID)
    )
    violation_code = first_failure_code(
        ("too_long", too_long(ASSIGNMENTS)),
        ("required", has_missing_required(ASSIGNMENTS)),
        ("domain", violates_domain(ASSIGNMENTS)),
        ("orphan", "orphan"),
    )
    checked = flag_orphans(requests, ASSIGNMENTS, db.targets(ASSIGNMENTS, requests))
    checked = checkpoint(
        checked.select(*ASSIGNMENTS.columns, violation_code.alias("fault"))
    )
    workers = checkpoint(_resolve_worker_details(db, stored, checked))

    unknown_worker_code = first_failure_code(
        ("unknown_worker", "(known_since <= seq) IS NOT TRUE")
    )
    validated = skew_join(checked, workers, [WORKER_ID]).select(
        *ASSIGNMENTS.columns,
        F.coalesce("fault", unknown_worker_code).alias("reject_code"),
    )
    accepted = _with_actions(checkpoint(validated.filter(ACCEPTED)), stored)
    results = checkpoint(union_by_name([accepted, validated.filter(REJECTED)]))
    return Outcome(
        results,
        {ASSIGNMENTS.name: _upsert_roster(stored, results.filter(ACCEPTED), workers)},
    )


def _resolve_worker_details(
    db: Dataset, stored: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each worker's ``details`` and the ``seq`` from which the worker is registered.

    If stored rows have conflicting details for a worker, the latest row takes precedence.
    """
    existing = [stored.filter(_HAS_DETAILS)]
    if db.has(unreferenced_table_name(WORKERS.name)):
        existing.append(
            prune_by_batch_keys(
                db.read(unreferenced_table_name(WORKERS.name)), requests, WORKER_ID
            )
        )
    registrations = requests.filter(f"fault IS NULL AND {_HAS_VALID_DETAILS}")
    candidates = [df.withColumn("since", F.lit(MIN_SEQ)) for df in existing]
    candidates.append(registrations.withColumn("since", F.col("seq")))
    return (
        union_by_name(candidates)
        .groupBy(WORKER_ID)
        .agg(
            F.min("since").alias("known_since"),
            F.expr(f"min_by({_DETAILS_STRUCT}, struct(since, ~seq)) AS details"),
        )
    )


def _with_actions(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``action`` and ``previous_turno`` from the previous request or stored row for the key."""
    latest_stored = stored.groupBy(*_ASSIGNMENT_KEY).agg(
        F.max_by("turno", "seq").alias("turno"), F.lit(MIN_SEQ).alias("turn")
    )
    history = union_by_name([accepted.withColumn("turn", F.col("seq")), latest_stored])
    return (
        with_previous_row(history, _ASSIGNMENT_KEY, ["turn"], ["turno"])
        .filter("seq IS NOT NULL")
        .selectExpr(
            *accepted.columns,
            "if(previous IS NULL, 'inserted', 'updated') AS action",
            "previous.turno AS previous_turno",
        )
    )


def _upsert_roster(
    stored: DataFrame, accepted: DataFrame, workers: DataFrame
) -> DataFrame:
    """Return the ``stored`` rows with updated shifts, plus a row for each new assignment.

    Rows without worker details are backfilled if that worker has an accepted request.
    """
    latest_shifts = accepted.groupBy(*_ASSIGNMENT_KEY).agg(
        F.max(F.struct("seq", "turno")).alias("last")
    )
    inserts = accepted.filter("action = 'inserted'").selectExpr(
        "seq", *_ASSIGNMENT_KEY, "false AS pendiente"
    )
    affected_workers = semi_join(workers, accepted, [WORKER_ID])
    roster = skew_join(
        skew_join(union_by_name([stored, inserts]), latest_shifts, _ASSIGNMENT_KEY),
        affected_workers,
        [WORKER_ID],
    )
    details = {
        name: F.expr(f"if({_HAS_DETAILS}, {name}, details.{name})")
        for name in WORKER_DETAILS
    }
    shift = F.expr("if(last IS NULL, turno, last.turno)")
    return roster.withColumns({"turno": shift, **details}).select(*ASSIGNMENTS.columns)


REGISTER_ASSIGNMENTS = Job(
    "register_assignments",
    ASSIGNMENTS,
    _process_requests,
    updates=("turno", *WORKER_DETAILS),
)
