"""Fact sheets and cards for artists and works, built from stored rows.

When filtered to one artist, title or work, these jobs find the matching works first and look up
everything else by key. On a compacted or restored snapshot, this reads a few row groups per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import parse_strict_integer, concat_with_space
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.skew import pad_missing_children
from vitrina.plans.catalogue import names
from vitrina.plans.views import (
    COLLECTION_KEY,
    ROOM_KEY,
    authorships,
    active_placements,
    only,
)
from vitrina.schema.layouts import ARTIST_INDEX
from vitrina.schema.tables import EMPLOYEES, PLACEMENTS, STINTS, WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_MUSEUM_COLLECTION_KEY = ["id_museo_coleccion", "id_coleccion"]


def artist_sheet(
    spark: SparkSession, source: Source, artist_id: int | None = None
) -> DataFrame:
    """Return each artist's works ordered by title, with their current museum and collection.

    Works that are not on display are included with a null museum and collection.
    """
    db = Dataset(spark, source)
    works = db.stored(WORKS)
    if artist_id is not None and db.has(ARTIST_INDEX):
        works = prune_by_batch_keys(
            works, only(db.read(ARTIST_INDEX), id_artista=artist_id), "id_obra"
        )
    works = only(authorships(works), id_artista=artist_id)
    placements = _get_work_placements(
        works,
        active_placements(db),
        (names.get_museum_names(db), ["id_museo_sala"]),
        (names.get_collection_names(db), _MUSEUM_COLLECTION_KEY),
        few=artist_id is not None,
    )
    return (
        works.join(placements, "id_obra")
        .select(
            "id_artista",
            "nombre_artista",
            "apellido_artista",
            "fecha_nacimiento",
            "fecha_muerte",
            "apodo_artista",
            "descripcion_estilo_tecnicas",
            "id_obra",
            "nombre_obra",
            "dimensiones",
            "estilo_descripcion",
            "nombre_coleccion",
            "nombre_museo",
        )
        .orderBy("id_artista", F.asc_nulls_last("nombre_obra"), "id_obra")
    )


def artwork_sheet(
    spark: SparkSession, source: Source, title: str | None = None
) -> DataFrame:
    """Return each work's provenance, newest first, one row per artist and open or closed placement.

    Rooms, collections and stints are joined within their museum, regardless of space or unit.
    Works without artists or placements are included with nulls in those columns.
    """
    db = Dataset(spark, source)
    works = only(db.stored(WORKS), nombre_obra=title)
    stint_key = ["id_empleado", "id_museo_empleado", "fecha_inicio_empleado"]
    provenance = _get_work_placements(
        works,
        db.stored(PLACEMENTS),
        (names.get_museum_names(db), ["id_museo_sala"]),
        (names.get_room_names(db), ["id_museo_sala", "id_sala"]),
        (names.get_collection_names(db), _MUSEUM_COLLECTION_KEY),
        (_get_responsible_employees(db), stint_key),
        few=title is not None,
    )
    return (
        authorships(works, keep_anonymous=True)
        .join(provenance, "id_obra")
        .selectExpr(
            "id_obra",
            "nombre_obra",
            "tipo_obra",
            "fecha_periodo",
            "dimensiones",
            "estilo_descripcion",
            "descripcion_materiales_tecnicas",
            "nombre_artista || ' ' || apellido_artista AS nombre_completo_artista",
            "apodo_artista",
            "fecha_inicio AS fecha_inicio_movimiento",
            "fecha_fin AS fecha_fin_movimiento",
            "tipo_obtencion",
            "valor_obra",
            "destacada",
            "nombre_museo",
            "nombre_sala",
            "nombre_coleccion",
            "nombre_curador_responsable",
        )
        .orderBy("id_obra", F.desc_nulls_first("fecha_inicio_movimiento"))
    )


def artwork_card(
    spark: SparkSession, source: Source, work_id: int | None = None
) -> DataFrame:
    """Return one card per work and artist, with year, technique, current value and location."""
    db = Dataset(spark, source)
    works = only(db.stored(WORKS), id_obra=work_id)
    placements = _get_work_placements(
        works,
        active_placements(db),
        (names.get_museum_names(db), ["id_museo_sala"]),
        (names.get_space_names(db), ["id_museo_sala", "id_estructura_fisica"]),
        (names.get_room_names(db), ROOM_KEY),
        (names.get_collection_names(db), COLLECTION_KEY),
        few=work_id is not None,
    )
    cards = authorships(works).join(placements, "id_obra")
    return cards.select(
        "id_obra",
        "nombre_obra",
        F.col("descripcion_materiales_tecnicas").alias("tecnica"),
        parse_strict_integer("fecha_periodo").alias("ano_creacion"),
        F.col("valor_obra").alias("valor"),
        concat_with_space("nombre_artista", "apellido_artista").alias("artista"),
        F.col("nombre_museo").alias("museo"),
        F.col("nombre_sala").alias("sala"),
        F.col("nombre_espacio").alias("ubicacion_fisica"),
        F.col("nombre_coleccion").alias("coleccion"),
        "destacada",
    )


def _get_work_placements(
    works: DataFrame,
    placements: DataFrame,
    *lookups: tuple[DataFrame, list[str]],
    few: bool,
) -> DataFrame:
    """Return placements to join to ``works``, with a null-padded row for each work that has none.

    Each table in ``lookups`` is joined to these narrow rows on its key, so the long text columns
    of ``works`` are shuffled only once.
    """
    if few:
        placements = prune_by_batch_keys(placements, works, "id_obra").join(
            works, "id_obra", "left_semi"
        )
        placements = checkpoint(placements)
    enriched = pad_missing_children(placements, works, "id_obra")
    for lookup, join_key in lookups:
        enriched = enriched.join(
            prune_by_batch_keys(lookup, placements, join_key[0]) if few else lookup,
            join_key,
            "left",
        )
    return enriched


def _get_responsible_employees(db: Dataset) -> DataFrame:
    stints = db.stored(STINTS).selectExpr(
        "id_empleado",
        "id_museo AS id_museo_empleado",
        "fecha_inicio AS fecha_inicio_empleado",
    )
    employees = db.stored(EMPLOYEES).selectExpr(
        "id_empleado_prof AS id_empleado",
        "primer_nombre || ' ' || primer_apellido AS nombre_curador_responsable",
    )
    return stints.join(employees, "id_empleado", "left")
