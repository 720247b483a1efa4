"""Visitor itineraries for the works and collections currently on display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import contains_ignoring_case, concat_with_space
from vitrina.plans.catalogue import names
from vitrina.plans.views import (
    IS_FEATURED,
    ROOM_KEY,
    authorships,
    active_placements,
    only,
    room_links,
)
from vitrina.schema.tables import COLLECTIONS, MUSEUMS, ROOMS, WORKS
from vitrina.sources.dataset import Dataset, Source


def featured_itinerary(
    spark: SparkSession, source: Source, search: str | None = "arte"
) -> DataFrame:
    """Return featured works on display, by rank, in museums whose name contains ``search``.

    Matching is case-insensitive, and ``%`` and ``_`` are wildcards. If ``search`` is empty or None,
    every museum matches.
    """
    db = Dataset(spark, source)
    museums = names.get_museum_names(db).filter(
        contains_ignoring_case("nombre_museo", search or "")
    )
    rooms = names.get_room_names(db).join(museums, "id_museo_sala", "left_semi")
    return (
        active_placements(db)
        .filter("destacada IN ('si', 'Si', 'sI', 'SI')")
        .join(rooms, ROOM_KEY)
        .join(db.stored(WORKS), "id_obra")
        .select("nombre_obra", "nombre_sala", "orden_recomendado")
        .distinct()
        .orderBy(F.asc_nulls_last("orden_recomendado"), "nombre_obra", "nombre_sala")
    )


def collection_itinerary(
    spark: SparkSession,
    source: Source,
    search: str | None = "arte",
    further_links: bool = False,
) -> DataFrame:
    """Return collections and their rooms in tour order, for museums whose name contains ``search``.

    Matching is case-insensitive, and ``%`` and ``_`` are wildcards. If ``search`` is empty or None,
    no museum matches. The filter applies to the room's museum, which differs from the collection's
    for a loan. An imported or merged link table is always read in full; without one,
    ``further_links`` adds the links in ``sala_coleccion`` to each room's own.
    """
    db = Dataset(spark, source)
    matches_search = (
        contains_ignoring_case("nombre", search) if search else F.lit(False)
    )
    museums = db.stored(MUSEUMS).filter(matches_search).select("id_museo", "nombre")
    links = room_links(db, further=further_links).withColumnsRenamed(
        {"id_museo_sala": "id_museo", "orden_recorrido": "orden_recorrido_sala"}
    )
    rooms = links.join(
        db.stored(ROOMS).select(*ROOMS.key, "nombre_sala"), list(ROOMS.key)
    )
    collections = db.stored(COLLECTIONS).withColumnsRenamed(
        {
            "id_museo": "id_museo_coleccion",
            "orden_recorrido": "orden_recorrido_coleccion",
        }
    )
    return (
        rooms.join(museums, "id_museo")
        .join(collections, ["id_museo_coleccion", "id_estructura_org", "id_coleccion"])
        .select(
            "nombre_coleccion",
            "descripcion_caracteristica",
            "orden_recorrido_coleccion",
            "nombre_sala",
            "orden_recorrido_sala",
            "nombre",
        )
        .distinct()
        .orderBy(
            F.asc_nulls_last("orden_recorrido_coleccion"),
            F.asc_nulls_last("orden_recorrido_sala"),
            "nombre_coleccion",
            "nombre_sala",
        )
    )


def collection_itinerary_all_links(
    spark: SparkSession, source: Source, search: str | None = "arte"
) -> DataFrame:
    """Return the collection itinerary with all linked rooms, so a room may be on several tours.

    ``search`` works as in ``collection_itinerary``. A link repeated with a different position
    produces a separate row.
    """
    return collection_itinerary(spark, source, search, further_links=True)


def room_tour(
    spark: SparkSession,
    source: Source,
    museum_id: int | None = None,
    room_id: int | None = None,
) -> DataFrame:
    """Return the works currently in each room in viewing order, one row per artist."""
    db = Dataset(spark, source)
    placements = only(active_placements(db), id_museo_sala=museum_id, id_sala=room_id)
    return (
        placements.dropna(subset=["id_museo_sala", "id_sala"])
        .join(_get_artist_credits(db), "id_obra")
        .selectExpr(
            "id_museo_sala AS id_museo",
            "id_sala",
            "orden_recomendado AS orden",
            "nombre_obra",
            "artista",
            "destacada",
        )
        .orderBy("id_museo", "id_sala", F.asc_nulls_last("orden"), "nombre_obra")
    )


def current_featured_works(spark: SparkSession, source: Source) -> DataFrame:
    """Return featured works on display with their museum, space and room, one row per artist."""
    db = Dataset(spark, source)
    return (
        active_placements(db)
        .filter(IS_FEATURED)
        .join(names.get_museum_names(db), "id_museo_sala")
        .join(names.get_space_names(db), ["id_museo_sala", "id_estructura_fisica"])
        .join(names.get_room_names(db), ROOM_KEY)
        .join(_get_artist_credits(db), "id_obra")
        .selectExpr(
            "nombre_obra",
            "artista",
            "nombre_museo AS museo",
            "nombre_espacio AS estructura_fisica",
            "nombre_sala AS sala",
        )
    )


def _get_artist_credits(db: Dataset) -> DataFrame:
    artist = concat_with_space("nombre_artista", "apellido_artista").alias("artista")
    return authorships(db.stored(WORKS)).select("id_obra", "nombre_obra", artist)
