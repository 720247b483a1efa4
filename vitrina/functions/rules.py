"""Build SQL conditions from declared validation rules and derive each row's reject code.

A condition is true when a row violates the rule. Following SQL semantics, a condition that
evaluates to null is not a violation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.schema.spec import Field, Table

ACCEPTED = "reject_code IS NULL"
REJECTED = "reject_code IS NOT NULL"

Rule = tuple[str, str]


def first_failure_code(*rules: Rule) -> Column:
    """Return the code of the first ``(code, condition)`` whose condition is true, or null."""
    return F.expr(_build_case_expr(rules))


def first_entry_failure(entries: str, *rules: Rule) -> Column:
    """Return the first failure code in an array, or null.

    Conditions can reference ``entry`` and its zero-based ``index``.
    """
    return F.expr(
        f"get(array_compact(transform({entries}, (entry, index) -> {_build_case_expr(rules)})), 0)"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, treating a null result as false."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"


def too_long(table: Table) -> str:
    """Build a condition that is true if any string exceeds its maximum length in code points."""
    return any_of(
        _apply_field_condition(field, f"char_length({field.name}) > {field.max_length}")
        for field in table.rules
        if field.max_length is not None
    )


def has_missing_required(table: Table) -> str:
    """Build a condition that is true if any required column is null."""
    return any_of(is_missing(field) for field in table.rules if not field.optional)


def violates_domain(table: Table) -> str:
    """Build a condition that is true if any column has a value outside its allowed set."""
    return any_of(is_out_of_domain(field) for field in table.rules if field.allowed)


def is_missing(field: Field) -> str:
    return _apply_field_condition(field, f"{field.name} IS NULL")


def is_out_of_domain(field: Field) -> str:
    return _apply_field_condition(
        field, f"{field.name} NOT IN {sql_list(field.allowed)}"
    )


def sql_list(values: Iterable[str | int]) -> str:
    """Format declared values as a SQL ``IN`` list."""
    return f"({', '.join(map(repr, values))})"


def _build_case_expr(rules: Iterable[Rule]) -> str:
    branches = " ".join(f"WHEN {condition} THEN '{code}'" for code, condition in rules)
    return f"CASE {branches} END"


def _apply_field_condition(field: Field, condition: str) -> str:
    return condition if field.when is None else f"{field.when} AND {condition}"
