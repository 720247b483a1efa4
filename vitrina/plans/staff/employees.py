"""Register employees together with their languages and degrees."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.defaults import INTAKE_DATE
from vitrina.functions.rules import (
    ACCEPTED,
    first_entry_failure,
    first_failure_code,
    has_missing_required,
    too_long,
)
from vitrina.operators.constraints import flag_duplicates
from vitrina.operators.skew import semi_join
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.plans.staff.degrees import (
    DECLARED_RULES,
    INVALID_DATE_RULE,
    degree_rows,
    last_degree_id,
    with_degrees,
)
from vitrina.plans.views import language_links, languages
from vitrina.schema.relational import DEGREES
from vitrina.schema.tables import EMPLOYEES
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint

_EMPLOYEE_ID = "id_empleado_prof"


def register_employees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    as_of: date = INTAKE_DATE,
) -> DataFrame:
    """Validate pending employees and normalise them into employee, language link and degree rows.

    One invalid language or degree, such as a degree awarded after ``as_of``, rejects the whole
    request. Only the first valid request per identity document is accepted. Languages are checked
    against the ``idioma`` table, or the codes 1 to 24 if the dataset has no such table. Returns each
    request's reject code with the number of languages and degrees stored.
    """
    validated = run_job(
        spark, build_employee_intake_job(as_of), source, output, inbox
    ).verdicts()
    return validated.selectExpr(
        _EMPLOYEE_ID,
        "reject_code",
        f"if({ACCEPTED}, coalesce(array_size(idiomas), 0), 0L) AS n_idiomas",
        f"if({ACCEPTED}, coalesce(array_size(degrees), 0), 0L) AS n_formaciones",
    )


def build_employee_intake_job(as_of: date) -> Job:
    process = partial(_process_requests, as_of=as_of)
    return Job(
        "register_employees",
        EMPLOYEES,
        process,
        parameters={"as_of": as_of.isoformat()},
    )


def _with_known_languages(requests: DataFrame, db: Dataset) -> DataFrame:
    """Add ``known``, an array of the request's language ids that exist in the reference data."""
    links = semi_join(language_links(requests), languages(db), ["id_idioma"])
    return requests.join(
        links.groupBy(_EMPLOYEE_ID).agg(F.collect_set("id_idioma").alias("known")),
        _EMPLOYEE_ID,
        "left",
    )


def _row_reject_code(as_of: date) -> Column:
    """Return the code of a request's first failed rule, excluding the duplicate document check."""
    return F.coalesce(
        first_failure_code(
            ("too_long", too_long(EMPLOYEES)),
            ("required", has_missing_required(EMPLOYEES)),
        ),
        first_entry_failure(
            "idiomas",
            ("required", "entry IS NULL"),
            ("duplicate_key", "array_position(idiomas, entry) <= index"),
            ("orphan", "array_contains(known, entry) IS NOT TRUE"),
        ),
        first_failure_code(("bad_type", "formaciones IS NOT NULL AND degrees IS NULL")),
        first_entry_failure(
            "degrees",
            INVALID_DATE_RULE,
            ("future_degree", f"entry.ano > DATE '{as_of.isoformat()}'"),
            *DECLARED_RULES,
        ),
    )


def _process_requests(db: Dataset, requests: DataFrame, as_of: date) -> Outcome:
    stored = db.stored(EMPLOYEES)
    requests = _with_known_languages(requests, db)
    parsed = checkpoint(
        with_degrees(requests).withColumn("fault", _row_reject_code(as_of))
    )
    flagged = flag_duplicates(
        parsed, stored, ["doc_identidad"], _EMPLOYEE_ID, valid="fault IS NULL"
    )
    reject_code = "if(duplicate, 'duplicate_document', fault) AS reject_code"
    validated = checkpoint(
        flagged.selectExpr(*EMPLOYEES.columns, "degrees", reject_code)
    )

    tables = {
        EMPLOYEES.name: to_stored_rows(validated, EMPLOYEES),
        "emp_idi": language_links(validated.filter(ACCEPTED)),
        DEGREES.name: degree_rows(validated.filter(ACCEPTED), last_degree_id(db)),
    }
    return Outcome(validated, tables)
