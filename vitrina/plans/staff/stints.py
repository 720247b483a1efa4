"""Maintain employment history: one stint per employee, unit and role, closed when the next starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.rules import (
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.history import extend_history, flag_back_dated
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.schema.tables import STINTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint


def append_stints(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge job changes into the employment history, in ``seq`` order.

    A new stint must start after all of the employee's other stints, in any museum, and its start
    date becomes the previous stint's end date. Returns every row with its reject code and final
    end date.
    """
    merged = run_job(spark, APPEND_STINTS, source, output, inbox).merged("fecha_fin")
    return merged.select(
        "seq", "id_empleado", "fecha_inicio", "reject_code", "fecha_fin"
    )


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    stored = prune_by_batch_keys(db.stored(STINTS), requests, "id_empleado")
    requests = flag_orphans(requests, STINTS, db.targets(STINTS, requests))
    is_valid = f"NOT ({too_long(STINTS)} OR {has_missing_required(STINTS)} OR {violates_domain(STINTS)} OR orphan)"
    reject_code = first_failure_code(
        ("too_long", too_long(STINTS)),
        ("start_not_latest", "back_dated"),
        ("required", has_missing_required(STINTS)),
        ("domain", violates_domain(STINTS)),
        ("orphan", "orphan"),
    )
    flagged = flag_back_dated(requests, stored, "id_empleado", counts=is_valid)
    validated = checkpoint(
        flagged.select(*STINTS.columns, reject_code.alias("reject_code"))
    )
    history = extend_history(stored, to_stored_rows(validated, STINTS), "id_empleado")
    return Outcome(validated, {STINTS.name: history})


APPEND_STINTS = Job("append_stints", STINTS, _process_requests, updates=("fecha_fin",))
