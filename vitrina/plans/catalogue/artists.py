"""Maintain the artist table from the artist entries in catalogue records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    REJECTED,
    first_failure_code,
    has_missing_required,
    too_long,
)
from vitrina.schema.relational import ARTISTS
from vitrina.schema.tables import WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.journal import Journal
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables

_LIFESPAN_RULES = (
    ("birth_required", "fecha_muerte IS NOT NULL AND fecha_nacimiento IS NULL"),
    ("death_not_after_birth", "fecha_muerte <= fecha_nacimiento"),
)


def check_artist_lifespan(spark: SparkSession, source: Source) -> DataFrame:
    """Return artist entries with invalid birth or death dates, from stored and pending works."""
    return (
        _explode_artist_entries(Dataset(spark, source).rows(WORKS))
        .select("id_obra", "entry_no", "id_artista", "fecha_nacimiento", "fecha_muerte")
        .withColumn("reject_code", first_failure_code(*_LIFESPAN_RULES))
        .filter(REJECTED)
    )


def upsert_artists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert artists from catalogue records and quarantine invalid entries.

    Each entry is treated as a version of its artist. Stored works are applied before pending ones,
    each ordered by id and array position, and no work is applied twice to the same ``output``.
    Returns the artist table with counts of applied and rejected versions.
    """
    db = Dataset(spark, source)
    folder = output_folder(spark, output, "upsert_artists")
    journal = Journal(spark, folder, keys={ARTISTS.name: ["id_artista"]})
    reject_code = first_failure_code(
        *_LIFESPAN_RULES,
        ("too_long", too_long(ARTISTS)),
        ("required", has_missing_required(ARTISTS)),
    )

    def upsert(works: DataFrame) -> Tables:
        versions = get_artist_versions(works).withColumn("reject_code", reject_code)
        valid = get_latest_versions(versions.filter(ACCEPTED))
        return {
            ARTISTS.name: get_latest_versions(journal.with_stored(ARTISTS.name, valid)),
            "quarantine": versions.filter(REJECTED).drop("version", "n_applied"),
        }

    for works in (db.stored(WORKS), db.pending(WORKS)):
        journal.apply_unseen(works, "id_obra", upsert)

    reject_counts = journal.read("quarantine").groupBy("id_artista").count()
    artists = journal.read(ARTISTS.name).join(reject_counts, "id_artista", "left")
    return artists.selectExpr(
        *ARTISTS.columns, "n_applied", "coalesce(count, 0) AS n_refused"
    )


def get_artist_versions(works: DataFrame) -> DataFrame:
    """Return entries that have an artist id, with a ``version`` that defines the upsert order."""
    return (
        _explode_artist_entries(works)
        .filter("id_artista IS NOT NULL")
        .selectExpr(
            "*", "struct(pendiente, id_obra, entry_no) AS version", "1L AS n_applied"
        )
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each artist, including its null values."""
    attribute_columns = [name for name in ARTISTS.columns if name != "id_artista"]
    artists = versions.groupBy("id_artista").agg(
        F.max_by(F.struct(*attribute_columns, "version"), "version").alias("latest"),
        F.sum("n_applied").alias("n_applied"),
    )
    return artists.select("id_artista", "latest.*", "n_applied")


def _explode_artist_entries(works: DataFrame) -> DataFrame:
    exploded = works.selectExpr(
        "pendiente", "id_obra", "posexplode(artistas) AS (position, entry)"
    )
    return exploded.selectExpr(
        "pendiente", "id_obra", "position + 1 AS entry_no", "entry.*"
    )
