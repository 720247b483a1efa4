"""Maintain the monthly roster that assigns guards and maintenance workers to spaces and shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    REJECTED,
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.schema.relational import ROSTER, WORKERS
from vitrina.sources.journal import Journal
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Tables


def upsert_shifts(
    assignments: DataFrame,
    spaces: DataFrame,
    workers: DataFrame,
    output: str | None = None,
) -> DataFrame:
    """Upsert valid ``assignments`` into the roster and quarantine the invalid ones.

    Assignments have the roster's columns and a unique ``seq`` that orders them; each is applied at
    most once per ``output``. Each must reference a row in ``spaces`` (``id_museo``,
    ``id_estructura_fisica``) and in ``workers`` (``id_empleado_mantenimiento_vigilancia``). A null
    shift is valid and overwrites an earlier one. Returns the roster with each entry's update count.
    """
    spark = assignments.sparkSession
    folder = output_folder(spark, output, "upsert_shifts")
    journal = Journal(spark, folder, keys={ROSTER.name: list(ROSTER.key)})
    reject_code = first_failure_code(
        ("too_long", too_long(ROSTER)),
        ("required", has_missing_required(ROSTER)),
        ("domain", violates_domain(ROSTER)),
        ("orphan", "orphan"),
    )

    def upsert_batch(batch: DataFrame) -> Tables:
        flagged = flag_orphans(
            batch, ROSTER, {"estructura_fisica": spaces, WORKERS.name: workers}
        )
        validated = checkpoint(
            flagged.select("seq", *ROSTER.columns, reject_code.alias("reject_code"))
        )
        accepted = validated.filter(ACCEPTED).selectExpr(
            "seq", *ROSTER.columns, "1L AS n_assignments"
        )
        roster = _merge_assignments(
            journal.with_stored(ROSTER.name, _merge_assignments(accepted))
        )
        return {ROSTER.name: roster, "quarantine": validated.filter(REJECTED)}

    journal.apply_unseen(assignments, "seq", upsert_batch)
    return journal.read(ROSTER.name).selectExpr(
        *ROSTER.columns, "n_assignments - 1 AS n_updates"
    )


def _merge_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*ROSTER.key).agg(
        F.max_by("turno", "seq").alias("turno"),
        F.max("seq").alias("seq"),
        F.sum("n_assignments").alias("n_assignments"),
    )
