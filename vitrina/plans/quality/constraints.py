"""Violation reports for the constraints declared in ``vitrina.schema``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    any_of,
    first_failure_code,
    has_missing_required,
    is_missing,
    is_out_of_domain,
)
from vitrina.operators.constraints import (
    count_violations,
    flag_duplicates,
    flag_orphans,
)
from vitrina.operators.skew import union_by_name
from vitrina.schema.spec import Field, Table
from vitrina.schema.tables import PLACEMENTS, STINTS, TABLES
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.parallel import map_concurrently


def check_required(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests in any feed that lack required values, listing the missing columns."""
    db = Dataset(spark, source)

    def find_incomplete_requests(table: Table) -> DataFrame:
        required_fields = sorted(
            (f for f in table.rules if not f.optional), key=lambda f: f.name
        )
        missing_columns = ", ".join(
            f"if({is_missing(field)}, '{field.name}', NULL)"
            for field in required_fields
        )
        requests = db.pending(table).filter(has_missing_required(table))
        return requests.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.row_id} AS row_id",
            "clase" if "clase" in table.columns else "string(NULL) AS clase",
            f"concat_ws(',', {missing_columns}) AS missing",
        )

    return union_by_name(
        find_incomplete_requests(table)
        for table in TABLES.values()
        if table.has_requests
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count each value outside its column's allowed set, across stored rows and requests."""
    db = Dataset(spark, source)
    violations = (
        df.withColumn("table_name", F.lit(name))
        for name, table in TABLES.items()
        if any(f.allowed for field in table.rules for f in (field, *field.entry))
        for df in _domain_violations(db.read(name), table.rules)
    )
    return (
        union_by_name(violations)
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("violations"))
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check pending stints and placements for incomplete or duplicate primary keys.

    A placement may omit its ID, since one would be generated for it.
    """
    db = Dataset(spark, source)

    def check_table(table: Table) -> DataFrame:
        required_key_fields = [
            f for f in table.fields if f.name in table.key and not f.optional
        ]
        reject_code = first_failure_code(
            ("required", any_of(map(is_missing, required_key_fields))),
            ("duplicate_key", "duplicate"),
        )
        return flag_duplicates(
            db.pending(table), db.stored(table), table.key, "seq"
        ).select(
            F.lit(table.name).alias("table_name"),
            "seq",
            reject_code.alias("reject_code"),
            F.least("stored_holder", "earlier_holder").alias("duplicate_of"),
        )

    return union_by_name(map(check_table, (STINTS, PLACEMENTS)))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return every stored or pending row with a foreign key that has no matching target row."""
    db = Dataset(spark, source)

    def find_orphans(table: Table) -> DataFrame:
        missing_targets = ", ".join(
            f"if(no_{fk.target}, '{fk.target}', NULL)" for fk in table.foreign_keys
        )
        flagged = flag_orphans(db.read(table.name), table, db.targets(table))
        orphans = flagged.filter("orphan").selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.row_id} AS row_id",
            f"explode(array_compact(array({missing_targets}))) AS target_table",
        )
        return orphans.distinct() if table.redelivered else orphans

    return union_by_name(
        find_orphans(table) for table in TABLES.values() if table.foreign_keys
    )


def audit_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each constraint type in each of the twelve tables."""
    db = Dataset(spark, source, verify=True)
    tables = zip(TABLES.values(), map_concurrently(spark, db.read, TABLES))
    return union_by_name(
        count_violations(df, table, db.targets(table)) for table, df in tables
    )


def _domain_violations(
    df: DataFrame, fields: tuple[Field, ...], prefix: str = ""
) -> Iterator[DataFrame]:
    """Yield ``column_name`` and ``bad_value`` (null if valid) for ``df`` and its nested arrays."""
    if enum_fields := [field for field in fields if field.allowed]:
        stack_args = ", ".join(
            f"'{prefix}{field.name}', if({is_out_of_domain(field)}, string({field.name}), NULL)"
            for field in enum_fields
        )
        invalid = df.filter(" OR ".join(map(is_out_of_domain, enum_fields)))
        yield invalid.selectExpr(
            f"stack({len(enum_fields)}, {stack_args}) AS (column_name, bad_value)"
        )
    for field in fields:
        if any(child.allowed for child in field.entry):
            entries = df.select(F.inline(field.name))
            yield from _domain_violations(entries, field.entry, f"{field.name}.")
