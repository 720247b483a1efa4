"""Export and load the catalogue as CSV files, for exchange with systems that use plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.rules import first_failure_code, too_long
from vitrina.functions.text import parse_strict_integer
from vitrina.operators.constraints import conform_to_schema
from vitrina.schema.tables import WORKS
from vitrina.sources.dataset import Dataset
from vitrina.sources.delimited import MALFORMED_COLUMN, read_csv, write_csv
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables, publish

WORK_FILES = WORKS.without("artistas")


def export_work_files(
    spark: SparkSession, source: str, output: str | None = None
) -> str:
    """Export all stored and pending works to CSV, without artists, and return the output folder."""
    folder = output_folder(spark, output, "work_files")
    write_csv(Dataset(spark, source).rows(WORKS).select(*WORK_FILES.columns), folder)
    return folder


def load_work_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a folder of catalogue CSV files, flagging invalid values instead of failing on them.

    ``ano_creacion`` is parsed from the period when it is a plain year. Flagged rows are kept
    untruncated in the typed table ``obra`` and are also written to ``flagged`` with their raw text.
    """

    def load() -> Tables:
        flag = first_failure_code(
            ("malformed", f"raw.{MALFORMED_COLUMN} IS NOT NULL"),
            (
                "bad_type",
                "bad_type OR (fecha_periodo IS NOT NULL AND ano_creacion IS NULL)",
            ),
            ("too_long", too_long(WORK_FILES)),
        )
        works = (
            conform_to_schema(read_csv(spark, source, WORK_FILES.columns), WORK_FILES)
            .withColumn("ano_creacion", parse_strict_integer("fecha_periodo"))
            .withColumn("flag", flag)
        )
        return {
            WORKS.name: works.drop("raw", "bad_type"),
            "flagged": works.filter("flag IS NOT NULL").select("raw.*", "flag"),
        }

    folder = output_folder(spark, output, "load_work_files")
    works = publish(spark, folder, load, parameters={"source": str(source)}).read(
        WORKS.name
    )
    return works.select(
        "id_obra", "nombre_obra", "tipo_obra", "ano_creacion", "pendiente", "flag"
    )
