"""Row-level validation of schema constraints in plain Python."""

import json
import re
from datetime import date

from vitrina.schema.tables import ALL_TABLES, IS_SPACE, IS_UNIT

_CLASS_BY_CONDITION = {IS_UNIT: "organizacional", IS_SPACE: "fisica"}


def distinct(rows):
    return list({repr(row): row for row in rows}.values())


def stored(tables, name):
    return [dict(row) for row in distinct(tables[name]) if not row.get("pendiente")]


def pending(tables, name):
    requests = [
        dict(row) for row in distinct(tables[name]) if row.get("pendiente", True)
    ]
    return sorted(requests, key=lambda row: row[ALL_TABLES[name].row_id])


def select_columns(row, *columns, **extra):
    return {**{name: row.get(name) for name in columns}, **extra}


def first(**violations):
    """Return the reject code of the first violated rule, or None if all rules pass."""
    return next((code for code, is_violated in violations.items() if is_violated), None)


def sql_equals(left, right):
    return left is not None and left == right


def differs(left, right):
    return left is not None and right is not None and left != right


def is_non_decreasing(*values):
    """Return whether the values are non-decreasing. As in a SQL filter, a null fails the check."""
    return None not in values and list(values) == sorted(values)


def too_long(table, row):
    bounded_fields = (
        field for field in _get_applicable_rules(table, row) if field.max_length
    )
    return any(
        len(row[field.name] or "") > field.max_length for field in bounded_fields
    )


def find_missing_fields(table, row):
    return sorted(
        f.name
        for f in _get_applicable_rules(table, row)
        if not f.optional and row[f.name] is None
    )


def violates_domain(table, row):
    return any(
        f.allowed and row[f.name] not in (None, *f.allowed)
        for f in _get_applicable_rules(table, row)
    )


def make_orphan_finder(tables, table):
    """Return a function that lists the parent tables where a row's foreign keys have no match."""
    fk_lookup = {}
    for fk in table.foreign_keys:
        if fk.target not in tables:
            continue
        rows = [
            row for row in stored(tables, fk.target) if _matches_class(row, fk.where)
        ]
        columns = list(fk.columns.values())
        if "planes" in columns[-1]:
            rows = [
                {**row, **plan} for row in rows for plan in row["planes"] or () if plan
            ]
            columns[-1] = "id_mantenimiento_obra"
        fk_lookup[fk.target] = fk.columns, {
            tuple(row[name] for name in columns) for row in rows
        }

    def find_fk_violations(row):
        fk_values = {
            target: tuple(row[name] for name in fk_columns)
            for target, (fk_columns, _) in fk_lookup.items()
        }
        return [
            t
            for t, key in fk_values.items()
            if None not in key and key not in fk_lookup[t][1]
        ]

    return find_fk_violations


def parse_json_array(text):
    """Parse a JSON array strictly, returning None for invalid JSON or a non-array value."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def parse_degree(element):
    """Parse a JSON element into its title, award date, speciality and an invalid-date flag."""
    values = element if isinstance(element, dict) else {}
    title, raw_date, speciality = (
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in map(values.get, ("titulo", "ano", "especialidad"))
    )
    date_match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", raw_date or "")
    try:
        award_date = date_match and date(*map(int, date_match.groups()))
    except ValueError:
        award_date = None
    return title, award_date, speciality, raw_date is not None and award_date is None


def get_degree_reject_code(element, as_of=date.max):
    title, award_date, speciality, has_invalid_date = parse_degree(element)
    return first(
        bad_type=has_invalid_date,
        future_degree=award_date and award_date > as_of,
        too_long=len(title or "") > 100 or len(speciality or "") > 200,
        required=None in (title, award_date, speciality),
    )


def _get_applicable_rules(table, row):
    return [field for field in table.rules if _matches_class(row, field.when)]


def _matches_class(row, condition):
    return (
        condition not in _CLASS_BY_CONDITION
        or row["clase"] == _CLASS_BY_CONDITION[condition]
    )
