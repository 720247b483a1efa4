"""Maintain room-collection links. A room can show several collections, each at a tour position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    any_of,
    first_failure_code,
    violates_domain,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.history import MIN_SEQ
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.running import with_running_aggregates
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.plans.intake import Job, Outcome, run_jobs
from vitrina.plans.views import ROOM_KEY, active_placements, room_links
from vitrina.schema.relational import COLLECTION_ROOMS
from vitrina.schema.tables import COLLECTIONS, ROOM_LINKS, ROOMS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.revisions import find_matching_files
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Revision

_LINK_KEY = list(ROOM_LINKS.key)
_ROOM_FIRST_KEY = list(dict.fromkeys(["id_sala", *_LINK_KEY]))
_POSITION = "orden_recorrido"
_HAS_NULL_KEY = any_of(f"{name} IS NULL" for name in _LINK_KEY)


def merge_room_collections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Insert (``alta``), reposition (``cambio``) and delete (``baja``) links, in ``seq`` order.

    The snapshot's ``col_sal`` table then contains every link, and later runs rewrite only the files
    with changed links. Returns each link that exists or was ever requested, with its current
    ``linked`` flag, its position, and counts of applied and rejected requests.
    """
    job = MERGE_ROOM_COLLECTIONS
    snapshot, _ = run_jobs(
        spark, [job], source, output_folder(spark, output, job.name), inbox
    )
    links = snapshot.read(COLLECTION_ROOMS.name).withColumn("linked", F.lit(True))
    validated = union_by_name(
        map(snapshot.read, (job.accepted, job.quarantine))
    ).dropna(subset=_LINK_KEY)
    validated = validated.selectExpr(
        *_LINK_KEY, f"{ACCEPTED} AS applied", "false AS linked"
    )
    return (
        union_by_name([links, validated])
        .groupBy(*_LINK_KEY)
        .agg(
            F.bool_or("linked").alias("linked"),
            F.max(_POSITION).alias(_POSITION),
            F.expr("count_if(applied) AS n_applied"),
            F.expr("count_if(NOT applied) AS n_refused"),
        )
    )


def reconcile_room_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile room-collection links against active artwork placements.

    A room-collection pair is ``shown`` if it has both a link and artworks on display, ``empty`` if
    it has a link but no artworks, or ``unlisted`` if it has artworks but no link.
    """
    db = Dataset(spark, source)
    links = room_links(db).selectExpr(*_LINK_KEY, _POSITION, "true AS listed")
    placements = active_placements(db).withColumnRenamed(
        "id_estructura_org_coleccion", "id_estructura_org"
    )
    pairs = (
        union_by_name([links, placements.select(*_LINK_KEY, "id_obra").distinct()])
        .dropna(subset=_LINK_KEY)
        .groupBy(*_LINK_KEY)
        .agg(
            F.min(_POSITION).alias(_POSITION),
            F.count("id_obra").alias("n_obras"),
            F.bool_or("listed").alias("listed"),
        )
    )
    rooms = db.stored(ROOMS).withColumnRenamed("id_museo", "id_museo_sala")
    collections = db.stored(COLLECTIONS).withColumnRenamed(
        "id_museo", "id_museo_coleccion"
    )
    collection_key = [name for name in _LINK_KEY if name not in ROOM_KEY]
    pairs = skew_join(pairs, rooms.select(*ROOM_KEY, "nombre_sala"), ROOM_KEY)
    pairs = skew_join(
        pairs, collections.select(*collection_key, "nombre_coleccion"), collection_key
    )
    status = "if(listed, if(n_obras = 0, 'empty', 'shown'), 'unlisted')"
    return pairs.selectExpr(
        *_LINK_KEY,
        "nombre_sala",
        "nombre_coleccion",
        _POSITION,
        "n_obras",
        f"{status} AS status",
    )


def _validate_requests(db: Dataset, requests: DataFrame, links: DataFrame) -> DataFrame:
    """Return the requests with their ``reject_code``, given the initial ``links``.

    A link exists after any valid ``alta`` and is absent after any ``baja``, whether the request was
    applied or rejected. The latest such request therefore determines its state, without a replay.
    """
    row_reject_code = first_failure_code(
        ("required", f"{_HAS_NULL_KEY} OR operacion IS NULL"),
        ("domain", violates_domain(ROOM_LINKS)),
        ("required", f"{_POSITION} IS NULL AND operacion <> 'baja'"),
    )
    flagged = flag_orphans(requests, ROOM_LINKS, db.targets(ROOM_LINKS, requests))
    flagged = flagged.withColumn("fault", row_reject_code)
    flagged = checkpoint(
        skew_join(flagged, links.selectExpr(*_LINK_KEY, "true AS stored"), _LINK_KEY)
    )
    determines_state = (
        "fault IS NULL AND (operacion = 'baja' OR operacion = 'alta' AND NOT orphan)"
    )
    state = f"if({determines_state}, struct(seq, operacion = 'alta' AS exists), NULL)"
    link_exists = "coalesce(last.exists, stored, false)"
    state_reject_code = first_failure_code(
        ("duplicate_key", f"operacion = 'alta' AND {link_exists}"),
        ("orphan", "operacion = 'alta' AND orphan"),
        ("link_missing", f"operacion <> 'alta' AND NOT {link_exists}"),
    )
    with_state = with_running_aggregates(
        flagged, _LINK_KEY, ["seq"], last=(F.max, state)
    )
    return with_state.select(
        *ROOM_LINKS.columns, F.coalesce("fault", state_reject_code).alias("reject_code")
    )


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    stored = room_links(db)
    table_name = COLLECTION_ROOMS.name
    valid_links = stored.dropna(subset=_LINK_KEY)
    if db.has(table_name):
        valid_links = prune_by_batch_keys(valid_links, requests, *_ROOM_FIRST_KEY)
    latest_position = F.max_by(_POSITION, F.coalesce("seq", F.lit(MIN_SEQ))).alias(
        _POSITION
    )
    initial_links = checkpoint(valid_links.groupBy(*_LINK_KEY).agg(latest_position))
    validated = checkpoint(_validate_requests(db, requests, initial_links))

    accepted = validated.filter(ACCEPTED)
    replaced_paths = ()
    if db.has(table_name):
        changed_keys = accepted.select(*_ROOM_FIRST_KEY)
        affected_files = find_matching_files(
            db.spark, db.parts(table_name), changed_keys, or_where=_HAS_NULL_KEY
        )
        initial_links = affected_files.read(db.spark).dropna(subset=_LINK_KEY)
        replaced_paths = affected_files.paths
    revision = Revision(_apply_link_changes(initial_links, accepted), replaced_paths)
    null_key_links = stored.filter(_HAS_NULL_KEY).withColumn(
        "reject_code", F.lit("required")
    )
    return Outcome(
        validated, {table_name: revision, f"quarantine_{table_name}": null_key_links}
    )


def _apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``links`` after applying the inserts, updates and deletes in ``changes``."""
    grouped = union_by_name([links, changes]).groupBy(*_LINK_KEY)
    latest = grouped.agg(F.max(F.struct("seq", "operacion", _POSITION)).alias("last"))
    return latest.filter("last.operacion IS DISTINCT FROM 'baja'").select(
        *_LINK_KEY, f"last.{_POSITION}"
    )


MERGE_ROOM_COLLECTIONS = Job("merge_room_collections", ROOM_LINKS, _process_requests)
