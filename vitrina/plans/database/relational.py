"""Normalise the stored rows into a relational database, with nested records in child tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.constraints import count_violations
from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import union_by_name
from vitrina.plans.catalogue.artists import get_artist_versions, get_latest_versions
from vitrina.plans.staff.degrees import degree_rows, stored_degrees, with_degrees
from vitrina.plans.views import artist_links, language_links, languages, room_links
from vitrina.schema import tables
from vitrina.schema.relational import RELATIONAL_TABLES, WORKERS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Snapshot, Tables, publish

# A restored dataset keeps its places with their ids, and the museum-to-place mapping.
PLACES = "restored_lugar"
MUSEUM_PLACES = "restored_museo_lugar"

# Maps (dataset table, column) to the relational tables derived row by row from that table. The
# column is part of each derived table's key.
SOURCE_TABLE_LINEAGE = {
    (tables.MUSEUMS.name, "id_museo"): ("horario", "tipo_ticket_historico"),
    (tables.TICKETS.name, "id_ticket"): ("ticket",),
    (tables.EVENTS.name, "id_evento"): ("evento",),
    (tables.HISTORY_NOTES.name, "id_museo"): ("resumen_hist",),
    (tables.STRUCTURE.name, "id_museo"): (
        "estructura_organizacional",
        "estructura_fisica",
    ),
    (tables.ROOMS.name, "id_sala"): ("sala_exposicion", "hist_cierre"),
    (tables.COLLECTIONS.name, "id_coleccion"): ("coleccion_permanente",),
    (tables.EMPLOYEES.name, "id_empleado_prof"): ("empleado_profesional", "emp_idi"),
    (tables.STINTS.name, "id_empleado"): ("historico_empleado",),
    (tables.ASSIGNMENTS.name, tables.WORKER_ID): ("asignacion_mensual",),
    (tables.WORKS.name, "id_obra"): ("obra", "art_obra"),
    (tables.PLACEMENTS.name, "id_obra"): (
        "historico_obra_movimiento",
        "mantenimiento_obra",
    ),
    (tables.MAINTENANCE.name, "id_historico_mant_re"): (
        "historico_mantenimiento_realizado",
    ),
}


def build_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the twelve dataset tables as 22 relational tables, and return their row counts.

    Rows are loaded as they are stored, without validation. The tables are published atomically,
    and the job fails if an input does not match its declared schema.
    """
    db = Dataset(spark, source, verify=True)
    folder = output_folder(spark, output, "build_database")
    snapshot = publish(
        spark, folder, lambda: normalise_tables(db), parameters={"source": db.folder}
    )
    return row_counts(snapshot)


def dump_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all 26 relational tables exactly as they are stored, and return their row counts.

    Unlike ``build_database``, this keeps every array element, and includes languages, historical
    notes, the roster with its workers, and all room links. ``restore_database`` is its inverse.
    """
    db = Dataset(spark, source, verify=True)
    folder = output_folder(spark, output, "dump_database")
    snapshot = publish(
        spark,
        folder,
        lambda: to_relational_tables(db),
        parameters={"source": db.folder},
    )
    return row_counts(snapshot)


def audit_database(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate the constraints of each normalised table.

    Unlike ``audit_dataset``, this covers hours, prices, plans, artists, languages and degrees,
    including their duplicate, null and malformed entries, and it excludes requests.
    """
    database = to_relational_tables(Dataset(spark, source, verify=True))
    return union_by_name(
        count_violations(df, RELATIONAL_TABLES[name], database)
        for name, df in database.items()
    )


def row_counts(snapshot: Snapshot) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, read back from the snapshot."""
    return union_by_name(
        snapshot.read(name).selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in snapshot.tables
    )


def to_relational_tables(db: Dataset) -> Tables:
    """Return all 26 relational tables with their declared columns, without cleaning or filtering."""
    normalisers = (
        _normalise_museums,
        _normalise_structure,
        _normalise_staff,
        _normalise_catalogue,
    )
    database = {}
    for domain_tables in map_concurrently(
        db.spark, lambda normalise: normalise(db), normalisers
    ):
        for name, df in domain_tables.items():
            database[name] = df.select(*RELATIONAL_TABLES[name].columns)
            if unreferenced_table_name(name) in db.names:
                database[name] = (
                    database[name]
                    .unionByName(db.read(unreferenced_table_name(name)))
                    .distinct()
                )
    return database


def unreferenced_table_name(name: str) -> str:
    """Return the name of the table that stores artists or workers referenced by no dataset row."""
    return f"unattached_{name}"


def normalise_tables(db: Dataset) -> Tables:
    """Normalise the twelve dataset tables, dropping null, duplicate or malformed array elements."""
    works = db.stored(tables.WORKS)
    employees = db.stored(tables.EMPLOYEES)
    museums = db.stored(tables.MUSEUMS)
    placements = db.stored(tables.PLACEMENTS)
    database = {
        **_normalise_museums(db),
        **_normalise_structure(db),
        **_normalise_catalogue(db),
        "horario": _explode_children(museums, F.array_compact("horario"), "id_museo"),
        "tipo_ticket_historico": _explode_children(
            museums, F.array_compact("tarifas"), "id_museo"
        ),
        "col_sal": room_links(db, further=False),
        "empleado_profesional": employees,
        "emp_idi": language_links(employees),
        "formacion_profesional": degree_rows(with_degrees(employees)),
        "historico_empleado": db.stored(tables.STINTS),
        "artista": get_latest_versions(get_artist_versions(works)),
        "art_obra": artist_links(works),
        "mantenimiento_obra": _explode_children(
            placements, F.array_compact("planes"), *tables.PLACEMENTS.key
        ),
    }
    del database[tables.HISTORY_NOTES.name]
    return {
        name: df.select(*RELATIONAL_TABLES[name].columns)
        for name, df in database.items()
    }


def _places(db: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the places (cities and countries), and the museums with their ``id_lugar``."""
    museums = db.stored(tables.MUSEUMS)
    if db.has(PLACES):
        return db.read(PLACES), museums.join(db.read(MUSEUM_PLACES), "id_museo", "left")
    museums = museums.withColumn("place", F.struct("pais", "ciudad"))
    country_expr = "struct(pais, string(NULL) AS ciudad)"
    places = museums.selectExpr(
        f"explode(array(place, {country_expr})) AS place"
    ).distinct()
    places = places.filter("coalesce(place.pais, place.ciudad) IS NOT NULL")
    places = with_sequential_id(places, ["place"], "id_lugar").select(
        "id_lugar", "place", "place.*"
    )
    countries = places.filter("ciudad IS NULL").selectExpr(
        "pais", "id_lugar AS id_jerarquia"
    )
    place_hierarchy = places.join(countries, "pais", "left").selectExpr(
        "id_lugar",
        "coalesce(ciudad, pais) AS nombre_lugar",
        "if(ciudad IS NULL, 'pais', 'ciudad') AS tipo",
        "nullif(id_jerarquia, id_lugar) AS id_jerarquia",
    )
    return place_hierarchy, museums.join(places, "place")


def _normalise_museums(db: Dataset) -> Tables:
    museums, (places, museums_with_place_id) = db.stored(tables.MUSEUMS), _places(db)
    return {
        "lugar": places,
        "museo": museums_with_place_id,
        "horario": _explode_children(museums, "horario", "id_museo"),
        "tipo_ticket_historico": _explode_children(museums, "tarifas", "id_museo"),
        "ticket": db.stored(tables.TICKETS),
        "evento": db.stored(tables.EVENTS),
        "resumen_hist": db.stored(tables.HISTORY_NOTES),
    }


def _normalise_structure(db: Dataset) -> Tables:
    nodes = db.stored(tables.STRUCTURE)
    rooms = db.stored(tables.ROOMS)
    return {
        "estructura_organizacional": nodes.filter(tables.IS_UNIT).withColumnRenamed(
            "id_estructura", "id_estructura_org"
        ),
        "estructura_fisica": nodes.filter(tables.IS_SPACE).withColumnsRenamed(
            {"id_estructura": "id_estructura_fisica", "tipo": "tipo_estructura"}
        ),
        "sala_exposicion": rooms,
        "hist_cierre": rooms.filter("fecha_ini_cierre IS NOT NULL").withColumnsRenamed(
            {"fecha_ini_cierre": "fecha_ini", "fecha_fin_cierre": "fecha_fin"}
        ),
        "col_sal": room_links(db),
        "coleccion_permanente": db.stored(tables.COLLECTIONS),
    }


def _normalise_staff(db: Dataset) -> Tables:
    employees = db.stored(tables.EMPLOYEES)
    roster = db.stored(tables.ASSIGNMENTS)
    workers = roster.dropna(how="all", subset=list(tables.WORKER_DETAILS))
    return {
        "empleado_profesional": employees,
        "idioma": languages(db),
        "emp_idi": employees.withColumn("id_idioma", F.explode("idiomas")),
        "formacion_profesional": stored_degrees(db),
        "historico_empleado": db.stored(tables.STINTS),
        WORKERS.name: workers.select(*WORKERS.columns).distinct(),
        "asignacion_mensual": roster,
    }


def _normalise_catalogue(db: Dataset) -> Tables:
    works = db.stored(tables.WORKS)
    placements = db.stored(tables.PLACEMENTS)
    return {
        "obra": works,
        "artista": _explode_children(works, F.array_compact("artistas")).distinct(),
        "art_obra": _explode_children(works, "artistas", "id_obra"),
        "historico_obra_movimiento": placements,
        "mantenimiento_obra": _explode_children(
            placements, "planes", *tables.PLACEMENTS.key
        ),
        "historico_mantenimiento_realizado": db.stored(tables.MAINTENANCE),
    }


def _explode_children(
    parent_df: DataFrame, array_col: str | Column, *key: str
) -> DataFrame:
    return parent_df.select(*key, F.explode(array_col).alias("entry")).select(
        *key, "entry.*"
    )
