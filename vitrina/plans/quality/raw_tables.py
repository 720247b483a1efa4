"""Cast raw text tables to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.rules import ACCEPTED, REJECTED, first_failure_code, too_long
from vitrina.operators.constraints import conform_to_schema
from vitrina.schema.relational import RELATIONAL_TABLES
from vitrina.sources.delimited import MALFORMED_COLUMN, read_csv
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables, publish


def load_table(
    spark: SparkSession, source: str, table: str, output: str | None = None
) -> DataFrame:
    """Load any of the 26 relational tables from CSV files, such as a dump of another database.

    Rows that satisfy the declared types and lengths are cast, written and returned. Invalid rows
    are written to ``quarantine`` with their raw values and a ``reject_code``.
    """
    if table not in RELATIONAL_TABLES:
        raise ValueError(
            f"Unknown table {table!r}: use one of {', '.join(RELATIONAL_TABLES)}"
        )
    columns = RELATIONAL_TABLES[table].columns

    def build_tables() -> Tables:
        df = conform_text(read_csv(spark, source, columns), table)
        return {
            table: df.filter(ACCEPTED).select(*columns),
            "quarantine": df.filter(REJECTED).select("raw.*", "reject_code"),
        }

    folder = output_folder(spark, output, "load_table")
    parameters = {"source": str(source), "table": table}
    return publish(spark, folder, build_tables, parameters=parameters).read(table)


def conform_text(raw: DataFrame, table: str) -> DataFrame:
    """Cast text rows to the schema of ``table``, adding their ``raw`` values and a ``reject_code``.

    Values are never rounded or truncated: a fractional ID is rejected as ``bad_type``, and a name
    over the length limit as ``too_long``.
    """
    table_spec = RELATIONAL_TABLES[table]
    reject_code = first_failure_code(
        (
            "malformed",
            (
                f"raw.{MALFORMED_COLUMN} IS NOT NULL"
                if MALFORMED_COLUMN in raw.columns
                else "false"
            ),
        ),
        ("bad_type", "bad_type"),
        ("too_long", too_long(table_spec)),
    )
    return (
        conform_to_schema(raw, table_spec)
        .withColumn("reject_code", reject_code)
        .drop("bad_type")
    )
