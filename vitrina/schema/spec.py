"""Classes and helpers for declaring table schemas and validation rules.

Parquet does not enforce these declarations. The types are used to read files, and the rules are
checked by the intake and data quality jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column and its validation rules, optionally limited to rows matching the SQL in ``when``."""

    name: str
    type: DataType
    optional: bool = False
    max_length: int | None = None
    allowed: tuple[str | int, ...] = ()
    when: str | None = None
    entry: tuple[Field, ...] = ()
    is_clock: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must reference a stored row of ``target``.

    ``columns`` maps each referencing column to a SQL expression over the target table, and
    ``where`` filters the target rows that can be referenced.
    """

    target: str
    columns: dict[str, str]
    where: str = "true"


@dataclass(frozen=True)
class Table:
    """A table definition with its primary key and validation rules.

    ``row_id`` is the column that identifies a row in reports. ``redelivered`` means the input may
    contain exact duplicate rows, and ``requests_only`` means it has only requests, no stored rows.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    conditional_rules: tuple[Field, ...] = ()
    row_id: str | None = None
    redelivered: bool = False
    requests_only: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    @property
    def rules(self) -> tuple[Field, ...]:
        return self.fields + self.conditional_rules

    @property
    def has_requests(self) -> bool:
        return self.requests_only or "pendiente" in self.columns

    @property
    def is_pending(self) -> str:
        """The SQL predicate that is true for pending requests and false for stored rows."""
        return "pendiente" if "pendiente" in self.columns else str(self.requests_only)

    @property
    def identity(self) -> list[str]:
        """Columns that uniquely identify a row: ``key`` if it includes ``row_id``, else ``row_id``."""
        return list(self.key) if self.row_id in self.key else [self.row_id]

    def without(self, *names: str) -> Table:
        """Return a copy of this definition without the named columns."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )

    def inside(self, struct_col: str) -> Table:
        """Return a copy of this definition with field names qualified by ``struct_col``."""
        fields = tuple(
            replace(field, name=f"{struct_col}.{field.name}") for field in self.fields
        )
        return replace(self, fields=fields)


def number(name: str, **rules) -> Field:
    return Field(name, LongType(), **rules)


def text(name: str, max_length: int | None = None, **rules) -> Field:
    return Field(name, StringType(), max_length=max_length, **rules)


def money(name: str, **rules) -> Field:
    return Field(name, DecimalType(18, 2), **rules)


def day(name: str, **rules) -> Field:
    return Field(name, DateType(), **rules)


def timestamp(name: str, **rules) -> Field:
    """Define a timestamp field without a time zone."""
    return Field(name, TimestampNTZType(), **rules)


def time_of_day(name: str, **rules) -> Field:
    """Define a time-of-day field, stored as microseconds since midnight."""
    return Field(name, LongType(), is_clock=True, **rules)


def entries(name: str, *fields: Field) -> Field:
    """Define an optional array of structs holding child records nested in the parent row."""
    return Field(name, ArrayType(_to_struct_type(fields)), optional=True, entry=fields)


def foreign_key(
    target: str, *columns: str, where: str = "true", **column_mapping: str
) -> ForeignKey:
    """Define a foreign key to ``target``.

    ``columns`` have the same name in both tables. ``column_mapping`` maps any other referencing
    columns to their target expressions.
    """
    return ForeignKey(
        target, {**{name: name for name in columns}, **column_mapping}, where
    )


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])
