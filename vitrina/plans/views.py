"""Views over stored tables, shared by jobs across domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.schema.domains import LANGUAGE_CODES
from vitrina.schema.relational import COLLECTION_ROOMS
from vitrina.schema.tables import LANGUAGES, PLACEMENTS, ROOM_LINKS, ROOMS
from vitrina.sources.dataset import Dataset

# Foreign key columns from a placement to its room and its collection.
ROOM_KEY = ["id_museo_sala", "id_estructura_fisica", "id_sala"]
COLLECTION_KEY = ["id_museo_coleccion", "id_estructura_org_coleccion", "id_coleccion"]

IS_FEATURED = "destacada = 'si'"


def active_placements(db: Dataset) -> DataFrame:
    """Return stored placements with no end date."""
    return db.stored(PLACEMENTS).filter("fecha_fin IS NULL")


def authorships(works: DataFrame, *, keep_anonymous: bool = False) -> DataFrame:
    """Explode to one row per work and artist, keeping the artist's first entry in that work."""
    deduplicated_artists_sql = """filter(artistas,
        (artist, i) -> array_position(artistas.id_artista, artist.id_artista) = i + 1)"""
    inline_function = "inline_outer" if keep_anonymous else "inline"
    return works.selectExpr(
        "* EXCEPT (artistas)", f"{inline_function}({deduplicated_artists_sql})"
    )


def artist_links(works: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct ``(id_artista, id_obra)`` pairs with the work's ``extra_cols``."""
    artist_id = F.explode(F.array_distinct("artistas.id_artista")).alias("id_artista")
    return works.select(artist_id, "id_obra", *extra_cols).filter(
        "id_artista IS NOT NULL"
    )


def language_links(employees: DataFrame) -> DataFrame:
    """Return distinct ``(id_idioma, id_empleado_prof)`` pairs."""
    language_id = F.explode(F.array_distinct("idiomas")).alias("id_idioma")
    return employees.select(language_id, "id_empleado_prof").filter(
        "id_idioma IS NOT NULL"
    )


def languages(db: Dataset) -> DataFrame:
    """Return the languages table, falling back to the standard codes if it is missing."""
    if db.has(LANGUAGES.name):
        return db.stored(LANGUAGES)
    codes = db.spark.range(LANGUAGE_CODES.start, LANGUAGE_CODES.stop, numPartitions=1)
    return codes.selectExpr("id AS id_idioma", "concat('idioma ', id) AS nombre")


def room_links(db: Dataset, *, further: bool = True) -> DataFrame:
    """Return room-to-collection links, with ``seq`` set for additional (``further``) links.

    Once a job has published ``col_sal``, that table contains every link. Until then, a room's
    primary link is stored in its own row and additional links are stored in ``sala_coleccion``.
    """
    link_cols = COLLECTION_ROOMS.columns
    if COLLECTION_ROOMS.name in db.names:
        return db.read(COLLECTION_ROOMS.name).selectExpr(
            *link_cols, "bigint(NULL) AS seq"
        )
    primary_links = db.stored(ROOMS).filter("id_coleccion IS NOT NULL")
    primary_links = primary_links.withColumnRenamed(
        "id_museo", "id_museo_sala"
    ).selectExpr(*link_cols, "bigint(NULL) AS seq")
    return (
        primary_links.unionByName(db.stored(ROOM_LINKS, *link_cols))
        if further
        else primary_links
    )


def only(df: DataFrame, **filters: int | str | None) -> DataFrame:
    """Apply column equality filters, skipping any whose value is None."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def distinct_periods(df: DataFrame, period_col: str) -> Column:
    """Return the distinct months or years in ``df`` as an array. Low cardinality keeps it small.

    This runs as a separate scalar subquery, so checkpoint ``df`` to avoid recomputing it.
    """
    return df.agg(F.collect_set(period_col)).scalar()
