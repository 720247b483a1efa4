"""Parse employee degrees from ``formaciones``, a JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import first_failure_code, has_missing_required, too_long
from vitrina.operators.running import with_sequential_id
from vitrina.schema.relational import DEGREES
from vitrina.schema.tables import EMPLOYEES
from vitrina.sources.dataset import Dataset, Source

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DEGREE_JSON_SCHEMA = "titulo string, ano string, especialidad string"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_EMPLOYEE_ID = "id_empleado_prof"
_ENTRY_SPEC = DEGREES.without(*DEGREES.key).inside("entry")

# Validation rules for a single parsed ``entry``.
INVALID_DATE_RULE = ("bad_type", "entry.bad_date")
DECLARED_RULES = (
    ("too_long", too_long(_ENTRY_SPEC)),
    ("required", has_missing_required(_ENTRY_SPEC)),
)


def conform_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Return all employee degrees as typed rows, with a reject code for schema violations.

    Text that is not a valid JSON array produces one row with ``entry_no`` 0.
    """
    reject_code = first_failure_code(
        ("bad_type", "entry IS NULL"), INVALID_DATE_RULE, *DECLARED_RULES
    )
    entries = degree_entries(Dataset(spark, source).rows(EMPLOYEES))
    return entries.select(
        _EMPLOYEE_ID, "entry_no", *_ENTRY_SPEC.columns, reject_code.alias("reject_code")
    )


def degree_entries(employees: DataFrame) -> DataFrame:
    """Explode degrees into one row per parsed ``entry``, with a 1-based ``entry_no``.

    Unparseable text produces a null entry with ``entry_no`` 0.
    """
    return (
        with_degrees(employees.filter("formaciones IS NOT NULL"))
        .selectExpr(
            _EMPLOYEE_ID,
            "posexplode(coalesce(degrees, array(NULL))) AS (position, entry)",
        )
        .selectExpr(
            _EMPLOYEE_ID, "if(entry IS NULL, 0, position + 1) AS entry_no", "entry"
        )
    )


def with_degrees(employees: DataFrame) -> DataFrame:
    """Add the parsed ``degrees`` array, which is null unless the text is exactly one JSON array.

    Each entry has ``nombre_titulo``, ``ano`` and ``descripcion_especialidad`` (null if missing or
    unparseable), plus the flags ``is_object`` and ``bad_date``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an outer array and parsed twice, once alone and once with a sentinel element appended: only a
    single well-formed value yields sizes one and two. The second parse also masks any brace at the
    start of a string, to distinguish real objects from strings that contain JSON.
    """
    masked_json = F.regexp_replace("formaciones", r'"(\{|\\u007[bB])', '" ')
    parsed = employees.withColumns(
        {
            "alone": _parse_wrapped_json(F.col("formaciones"), "]"),
            "followed": _parse_wrapped_json(masked_json, ",[]]"),
        }
    )
    objects = F.zip_with(
        F.col("alone")[0],
        F.col("followed")[0],
        lambda element, masked: F.from_json(
            F.when(masked.startswith("{"), element), _DEGREE_JSON_SCHEMA
        ),
    )
    is_well_formed = F.expr("size(alone) = 1 AND size(followed) = 2")
    degrees = F.when(is_well_formed, F.transform(objects, _cast_degree))
    return parsed.select(*employees.columns, degrees.alias("degrees"))


def degree_rows(employees: DataFrame, last_id: int = 0) -> DataFrame:
    """Return one row per object in ``degrees``, with sequential ids in employee and array order."""
    entries = employees.select(
        _EMPLOYEE_ID, F.posexplode_outer("degrees").alias("position", "entry")
    )
    degrees = entries.filter("entry.is_object").select(
        _EMPLOYEE_ID, "position", *_ENTRY_SPEC.columns
    )
    numbered = with_sequential_id(
        degrees, [_EMPLOYEE_ID, "position"], "id_formacion", after=last_id
    )
    return numbered.select(*DEGREES.columns)


def stored_degrees(db: Dataset) -> DataFrame:
    """Return one row per degree entry of the stored employees, with ids stable across runs.

    Ids that a job has assigned or restored are read from ``formacion_profesional``. Degrees embedded
    in the source employee rows are numbered from 1, in employee and array order.
    """
    if not db.has(DEGREES.name):
        return source_degrees(db.stored(EMPLOYEES))
    existing_degrees = db.read(DEGREES.name)
    unmatched_employees = db.stored(EMPLOYEES).join(
        existing_degrees, _EMPLOYEE_ID, "left_anti"
    )
    return existing_degrees.unionByName(source_degrees(unmatched_employees))


def last_degree_id(db: Dataset) -> int:
    """Return the highest id in ``stored_degrees``, or 0 if there are none."""
    last_assigned_id = db.last_id(DEGREES.name) if db.has(DEGREES.name) else 0
    return last_assigned_id or degree_entries(db.stored(EMPLOYEES)).count()


def source_degrees(employees: DataFrame) -> DataFrame:
    """Return one row per degree entry in ``employees``, with ids from 1 in employee and array order."""
    entries = degree_entries(employees).select(
        _EMPLOYEE_ID, "entry_no", *_ENTRY_SPEC.columns
    )
    return with_sequential_id(
        entries, [_EMPLOYEE_ID, "entry_no"], "id_formacion"
    ).select(*DEGREES.columns)


def _parse_wrapped_json(text: Column, suffix: str) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(suffix))
    return F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)


def _cast_degree(degree: Column) -> Column:
    raw_date = degree["ano"]
    award_date = F.when(raw_date.rlike(_DATE_PATTERN), raw_date.try_cast("date"))
    return F.struct(
        degree["titulo"].alias("nombre_titulo"),
        award_date.alias("ano"),
        degree["especialidad"].alias("descripcion_especialidad"),
        degree.isNotNull().alias("is_object"),
        (raw_date.isNotNull() & award_date.isNull()).alias("bad_date"),
    )
