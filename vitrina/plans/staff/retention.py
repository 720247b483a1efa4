"""Purge the records of former employees who are past the retention cutoff."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.defaults import INTAKE_DATE
from vitrina.functions.rules import first_failure_code
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import skew_join, semi_join, union_by_name, anti_join
from vitrina.plans.staff.degrees import source_degrees
from vitrina.plans.staff.employees import build_employee_intake_job
from vitrina.plans.staff.stints import APPEND_STINTS
from vitrina.plans.views import language_links
from vitrina.schema.layouts import LAYOUTS
from vitrina.schema.relational import DEGREES
from vitrina.schema.spec import Table
from vitrina.schema.tables import EMPLOYEES, MAINTENANCE, PLACEMENTS, STINTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import Parts
from vitrina.sources.revisions import find_matching_files
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Revision, publish

_EMPLOYEE_ID = "id_empleado_prof"
_REPORT_TABLE = "purge_report"
# Maps each child table to the function that derives its rows from employee rows.
_CHILD_TABLE_BUILDERS = {"emp_idi": language_links, DEGREES.name: source_degrees}
# Maps each log containing personal data to its person identifier and request id columns.
_LOG_ID_COLUMNS = {
    log: (person_column, job.feed.row_id)
    for person_column, job in {
        "doc_identidad": build_employee_intake_job(INTAKE_DATE),
        "id_empleado": APPEND_STINTS,
    }.items()
    for log in (job.accepted, job.quarantine)
}


def purge_former_staff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2020, 12, 31),
) -> DataFrame:
    """Publish the dataset without the employees whose stints had all ended by ``cutoff``.

    The delete cascades to their stints, languages and degrees. An employee is retained if a
    placement or maintenance record still references one of their stints. Returns every stored
    employee's outcome, with stint and reference counts. A deleted employee's logged requests are
    redacted to their id and reject code, which are kept to prevent reprocessing.

    Only files containing a deleted employee's data are rewritten, including those with processed
    requests, so their personal data is absent from the new snapshot. ``source`` is not modified;
    the manifest lists the replaced files, which must be removed separately.
    """
    db = Dataset(spark, source, verify=True)
    snapshot = publish(
        spark,
        output_folder(spark, output, "purge_former_staff"),
        lambda: _build_purge_revisions(db, checkpoint(_retention_outcomes(db, cutoff))),
        carried=[(name, db.parts(name)) for name in db.names if name != _REPORT_TABLE],
        parameters={"source": db.folder, "cutoff": cutoff.isoformat()},
        layouts=LAYOUTS,
    )
    return snapshot.read(_REPORT_TABLE)


def _retention_outcomes(db: Dataset, cutoff: date) -> DataFrame:
    stints = db.stored(STINTS)
    is_recent = F.coalesce(F.col("fecha_fin") > cutoff, F.lit(True))
    partial_counts = [
        stints.select(
            "id_empleado",
            F.lit(1).alias("n_stints"),
            is_recent.cast("int").alias("n_recent"),
        ),
        _count_stint_references(db, PLACEMENTS, "n_placements"),
        _count_stint_references(db, MAINTENANCE, "n_maintenance"),
    ]
    count_columns = ("n_stints", "n_placements", "n_maintenance")
    totals = union_by_name(partial_counts).groupBy(
        F.col("id_empleado").alias(_EMPLOYEE_ID)
    )
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in (*count_columns, "n_recent"))
    )
    outcome = first_failure_code(
        ("not_due", "n_stints = 0 OR n_recent > 0"),
        ("referenced", "n_placements + n_maintenance > 0"),
        ("deleted", "true"),
    )
    employees = (
        db.stored(EMPLOYEES)
        .select(_EMPLOYEE_ID)
        .join(totals, _EMPLOYEE_ID, "left")
        .fillna(0)
    )
    return employees.select(_EMPLOYEE_ID, outcome.alias("outcome"), *count_columns)


def _count_stint_references(db: Dataset, table: Table, name: str) -> DataFrame:
    """Count the stored rows of ``table`` that reference each stored stint."""
    (foreign_key,) = (key for key in table.foreign_keys if key.target == STINTS.name)
    key_columns = (
        F.col(column).alias(target) for column, target in foreign_key.columns.items()
    )
    counts = (
        db.stored(table, *foreign_key.columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias(name))
    )
    return semi_join(counts, db.stored(STINTS), STINTS.key).select("id_empleado", name)


def _build_purge_revisions(
    db: Dataset, report: DataFrame
) -> dict[str, DataFrame | Revision]:
    deleted_ids = report.filter("outcome = 'deleted'").select(_EMPLOYEE_ID)
    people = semi_join(
        prune_by_batch_keys(db.stored(EMPLOYEES), deleted_ids, _EMPLOYEE_ID),
        deleted_ids,
        [_EMPLOYEE_ID],
    )
    people = checkpoint(
        people.selectExpr(
            _EMPLOYEE_ID, f"{_EMPLOYEE_ID} AS id_empleado", "doc_identidad"
        )
    )
    purge_functions = {
        EMPLOYEES.name: _purge_employees,
        STINTS.name: _purge_stints,
        **{name: partial(_purge_child_rows, name) for name in _CHILD_TABLE_BUILDERS},
        **{name: partial(_purge_log, name) for name in filter(db.has, _LOG_ID_COLUMNS)},
    }
    revisions = map_concurrently(
        db.spark, lambda purge: purge(db, people), purge_functions.values()
    )
    return {_REPORT_TABLE: report, **dict(zip(purge_functions, revisions))}


def _files_referencing_employees(
    db: Dataset, name: str, people: DataFrame, *columns: str
) -> Parts:
    """Find the table's files that reference any of ``people`` in any of ``columns``."""
    return find_matching_files(db.spark, db.parts(name), *map(people.select, columns))


def _purge_employees(db: Dataset, people: DataFrame) -> Revision:
    # Match on identity document too: a rejected request's file still contains it under another id.
    affected_files = _files_referencing_employees(
        db, EMPLOYEES.name, people, _EMPLOYEE_ID, "doc_identidad"
    )
    return Revision(
        anti_join(affected_files.read(db.spark), people, [_EMPLOYEE_ID]),
        affected_files.paths,
    )


def _purge_stints(db: Dataset, people: DataFrame) -> Revision:
    affected_files = _files_referencing_employees(
        db, STINTS.name, people, "id_empleado"
    )
    delete_keys = people.selectExpr("id_empleado", "false AS pendiente")
    return Revision(
        anti_join(affected_files.read(db.spark), delete_keys, delete_keys.columns),
        affected_files.paths,
    )


def _purge_child_rows(name: str, db: Dataset, people: DataFrame) -> Revision:
    """Purge a child table, materialising rows still embedded in employees to keep their ids stable."""
    employees = db.stored(EMPLOYEES)
    build_child_rows = _CHILD_TABLE_BUILDERS[name]
    if not db.has(name):
        return Revision(anti_join(build_child_rows(employees), people, [_EMPLOYEE_ID]))
    affected_files = _files_referencing_employees(db, name, people, _EMPLOYEE_ID)
    embedded_rows = build_child_rows(
        anti_join(employees, db.read(name), [_EMPLOYEE_ID])
    )
    rows = affected_files.read(db.spark).unionByName(embedded_rows)
    return Revision(anti_join(rows, people, [_EMPLOYEE_ID]), affected_files.paths)


def _purge_log(name: str, db: Dataset, people: DataFrame) -> Revision:
    person_column, row_id = _LOG_ID_COLUMNS[name]
    affected_files = _files_referencing_employees(db, name, people, person_column)
    log = affected_files.read(db.spark)
    flagged = skew_join(
        log,
        people.selectExpr(person_column, "true AS is_deleted").distinct(),
        [person_column],
    )
    pii_columns = (
        column for column in log.columns if column not in (row_id, "reject_code")
    )
    redacted = {
        column: F.when(F.col("is_deleted").isNull(), F.col(column))
        for column in pii_columns
    }
    return Revision(
        flagged.withColumns(redacted).drop("is_deleted"), affected_files.paths
    )
