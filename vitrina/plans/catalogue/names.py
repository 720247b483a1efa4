"""Name lookup tables for stored locations, keyed by the foreign key columns of a placement."""

from pyspark.sql import DataFrame

from vitrina.schema.tables import COLLECTIONS, IS_SPACE, MUSEUMS, ROOMS, STRUCTURE
from vitrina.sources.dataset import Dataset


def get_museum_names(db: Dataset) -> DataFrame:
    return db.stored(MUSEUMS).selectExpr(
        "id_museo AS id_museo_sala", "nombre AS nombre_museo"
    )


def get_space_names(db: Dataset) -> DataFrame:
    spaces = db.stored(STRUCTURE).filter(IS_SPACE)
    return spaces.selectExpr(
        "id_museo AS id_museo_sala",
        "id_estructura AS id_estructura_fisica",
        "nombre AS nombre_espacio",
    )


def get_room_names(db: Dataset) -> DataFrame:
    return db.stored(ROOMS).selectExpr(
        "id_museo AS id_museo_sala", "id_estructura_fisica", "id_sala", "nombre_sala"
    )


def get_collection_names(db: Dataset) -> DataFrame:
    return db.stored(COLLECTIONS).selectExpr(
        "id_museo AS id_museo_coleccion",
        "id_estructura_org AS id_estructura_org_coleccion",
        "id_coleccion",
        "nombre_coleccion",
    )
