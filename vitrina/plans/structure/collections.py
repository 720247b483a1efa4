"""Insert collections into a museum's tour order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import first_failure_code, has_missing_required, too_long
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.positions import (
    shift_positions_for_inserts,
    resolve_insert_positions,
)
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.schema.tables import COLLECTIONS
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint

_ID, _POSITION = "id_coleccion", "orden_recorrido"


def insert_collections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Insert pending collections, in id order, at their requested tour positions.

    Each insert increments the museum's positions at or after the requested one. Gaps and ties among
    stored positions are preserved. Returns every collection with its reject code and final position.
    """
    merged = run_job(spark, INSERT_COLLECTIONS, source, output, inbox).merged(_POSITION)
    return merged.select(_ID, "id_museo", "reject_code", _POSITION)


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    reject_code = first_failure_code(
        ("too_long", too_long(COLLECTIONS)),
        ("required", has_missing_required(COLLECTIONS)),
        ("orphan", "orphan"),
    )
    flagged = flag_orphans(requests, COLLECTIONS, db.targets(COLLECTIONS, requests))
    validated = checkpoint(
        flagged.select(*COLLECTIONS.columns, reject_code.alias("reject_code"))
    )
    accepted = to_stored_rows(validated, COLLECTIONS)
    stored = prune_by_batch_keys(db.stored(COLLECTIONS), accepted, "id_museo")

    inserted = resolve_insert_positions(
        _collection_positions(accepted), ["id_museo"], _ID
    )
    positions = shift_positions_for_inserts(
        _collection_positions(stored), inserted, ["id_museo"], _ID
    ).unionByName(inserted)
    collections = (
        stored.unionByName(accepted)
        .join(positions.select(_ID, "position"), _ID, "left")
        .withColumn(_POSITION, F.coalesce("position", _POSITION))
    )
    return Outcome(
        validated, {COLLECTIONS.name: collections.select(*COLLECTIONS.columns)}
    )


def _collection_positions(collections: DataFrame) -> DataFrame:
    return collections.selectExpr("id_museo", _ID, f"{_POSITION} AS position").dropna()


INSERT_COLLECTIONS = Job(
    "insert_collections", COLLECTIONS, _process_requests, updates=(_POSITION,)
)
