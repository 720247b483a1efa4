"""Restore a dataset by denormalising the tables of a relational dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import skew_join, union_by_name, anti_join
from vitrina.plans.database.importing import Reader, dump_reader
from vitrina.plans.database.relational import (
    MUSEUM_PLACES,
    PLACES,
    row_counts,
    unreferenced_table_name,
)
from vitrina.schema import tables
from vitrina.schema.layouts import ARTIST_INDEX, LAYOUTS
from vitrina.schema.relational import (
    ARTISTS,
    COLLECTION_ROOMS,
    DEGREES,
    ROSTER,
    WORKERS,
)
from vitrina.schema.spec import Table
from vitrina.sources import files
from vitrina.sources.parts import Parts
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables, publish

# Restored rows get large negative sequence numbers to avoid collisions with later requests.
_FIRST_SEQ = -(2**62)


def restore_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert a consistent dump into a snapshot that all jobs can read, and return its row counts.

    Run an unvalidated dump through ``import_database`` first. All rows are marked as stored. Data
    that does not fit the dataset's schema goes to auxiliary tables, which later runs carry forward:
    places and degrees with their ids, all room links, artists without works and workers without
    shifts. A round trip through ``dump_database`` is therefore lossless.
    """
    read = dump_reader(spark, source)
    snapshot = publish(
        spark,
        output_folder(spark, output, "restore_database"),
        lambda: _denormalise_tables(read),
        carried=[
            (tables.TICKET_REQUESTS.name, Parts(tables.TICKET_REQUESTS.schema, ()))
        ],
        parameters={"source": files.resolve_existing_path(spark, source)},
        layouts=LAYOUTS,
    )
    return row_counts(snapshot)


def _denormalise_tables(read: Reader) -> Tables:
    def read_with_seq(table: Table) -> DataFrame:
        return with_sequential_id(
            read(table.name), table.key[::-1], "seq", after=_FIRST_SEQ
        )

    work_artists = read("artista").join(read("art_obra"), "id_artista")
    roster = skew_join(
        read_with_seq(tables.ASSIGNMENTS), read(WORKERS.name), WORKERS.key
    )
    denormalised_tables = [
        (tables.MUSEUMS, _denormalise_museums(read)),
        (tables.TICKETS, read("ticket")),
        (tables.EVENTS, read_with_seq(tables.EVENTS)),
        (
            tables.WORKS,
            _with_child_array(read("obra"), "artistas", work_artists, ["id_obra"]),
        ),
        (
            tables.PLACEMENTS,
            _with_child_array(
                read_with_seq(tables.PLACEMENTS),
                "planes",
                read("mantenimiento_obra"),
                tables.PLACEMENTS.key,
            ),
        ),
        (tables.MAINTENANCE, read("historico_mantenimiento_realizado")),
        (tables.EMPLOYEES, _denormalise_employees(read)),
        (tables.STINTS, read_with_seq(tables.STINTS)),
        (tables.STRUCTURE, _denormalise_structure(read)),
        (tables.ROOMS, _denormalise_rooms(read)),
        (tables.COLLECTIONS, read("coleccion_permanente")),
        (tables.LANGUAGES, read("idioma")),
        (tables.HISTORY_NOTES, read("resumen_hist")),
        (tables.ASSIGNMENTS, roster),
    ]
    stored_tables = {
        table.name: df.withColumn("pendiente", F.lit(False)).select(*table.columns)
        for table, df in denormalised_tables
    }
    return {
        **stored_tables,
        PLACES: read("lugar"),
        MUSEUM_PLACES: read("museo").select("id_museo", "id_lugar"),
        DEGREES.name: read(DEGREES.name),
        ARTIST_INDEX: read("art_obra"),
        COLLECTION_ROOMS.name: read(COLLECTION_ROOMS.name),
        unreferenced_table_name(ARTISTS.name): anti_join(
            read(ARTISTS.name), read("art_obra"), ARTISTS.key
        ),
        unreferenced_table_name(WORKERS.name): anti_join(
            read(WORKERS.name), read(ROSTER.name), WORKERS.key
        ),
    }


def _denormalise_museums(read: Reader) -> DataFrame:
    cities = read("lugar").selectExpr(
        "id_lugar", "nombre_lugar AS ciudad", "id_jerarquia"
    )
    countries = read("lugar").selectExpr(
        "id_lugar AS id_jerarquia", "nombre_lugar AS pais"
    )
    museums = (
        read("museo")
        .join(cities, "id_lugar", "left")
        .join(countries, "id_jerarquia", "left")
    )
    museums = _with_child_array(museums, "horario", read("horario"), ["id_museo"])
    return _with_child_array(
        museums, "tarifas", read("tipo_ticket_historico"), ["id_museo"]
    )


def _denormalise_employees(read: Reader) -> DataFrame:
    join_key = tables.EMPLOYEES.key
    employees = _with_child_array(
        read("empleado_profesional"), "languages", read("emp_idi"), join_key
    )
    employees = _with_child_array(
        employees, "degrees", read("formacion_profesional"), join_key
    )
    degrees_json_expr = """to_json(transform(degrees, d ->
        struct(d.nombre_titulo AS titulo, d.ano, d.descripcion_especialidad AS especialidad)))"""
    return employees.selectExpr(
        "*", "languages.id_idioma AS idiomas", f"{degrees_json_expr} AS formaciones"
    )


def _denormalise_structure(read: Reader) -> DataFrame:
    units = read("estructura_organizacional").selectExpr(
        "*", "'organizacional' AS clase", "id_estructura_org AS id_estructura"
    )
    spaces = read("estructura_fisica").selectExpr(
        "*",
        "'fisica' AS clase",
        "id_estructura_fisica AS id_estructura",
        "tipo_estructura AS tipo",
    )
    return union_by_name([units, spaces])


def _denormalise_rooms(read: Reader) -> DataFrame:
    """Join each room to its closure and its primary link, the one with the lowest collection id."""
    join_key = list(tables.ROOMS.key)
    closures = read("hist_cierre").withColumnsRenamed(
        {"fecha_ini": "fecha_ini_cierre", "fecha_fin": "fecha_fin_cierre"}
    )
    link = F.struct(
        "id_coleccion", "id_museo_coleccion", "id_estructura_org", "orden_recorrido"
    )
    links = read("col_sal").withColumnRenamed("id_museo_sala", "id_museo")
    primary_links = (
        links.groupBy(*join_key)
        .agg(F.min(link).alias("link"))
        .select(*join_key, "link.*")
    )
    return (
        read("sala_exposicion")
        .join(closures, join_key, "left")
        .join(primary_links, join_key, "left")
    )


def _with_child_array(
    parent_df: DataFrame, array_col: str, child_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Add each parent's child rows as the sorted array of structs that its schema declares."""
    child_struct = F.struct(
        *(column for column in child_df.columns if column not in join_key)
    )
    child_arrays = child_df.groupBy(*join_key).agg(
        F.sort_array(F.collect_list(child_struct)).alias(array_col)
    )
    return parent_df.join(child_arrays, list(join_key), "left")
