"""Validate and apply requests to move works between rooms and museums."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    any_of,
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.history import extend_history, flag_back_dated
from vitrina.operators.reach import prune_by_batch_keys, split_by_batch_keys
from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import union_by_name
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.plans.placements.checks import ROW_DATE_RULES, PLACEMENT_ID
from vitrina.plans.placements.featured import (
    IS_CURRENTLY_FEATURED,
    MOVE_COLUMNS,
    select_accepted_moves,
    find_featured_conflicts,
)
from vitrina.plans.placements.ranks import MUSEUM, RANK
from vitrina.plans.placements.tours import rerank_placements
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.revisions import IS_STORED, patch
from vitrina.sources.scratch import checkpoint

# Row-level validation rules, which do not depend on other requests.
_ROW_RULES = {
    "too_long": too_long(PLACEMENTS),
    **dict(ROW_DATE_RULES),
    "required": has_missing_required(PLACEMENTS),
    "domain": violates_domain(PLACEMENTS),
    "orphan": "orphan",
}
_RULE_PRECEDENCE = (
    "too_long",
    "featured_taken",
    "rank_on_closed",
    "end_not_after_start",
    "start_not_latest",
    "required",
    "domain",
    "orphan",
)
# The only columns needed to compute placement end dates and ranks.
_PLACEMENT_COLUMNS = ["seq", "id_obra", "fecha_inicio", "fecha_fin", MUSEUM, RANK]


def register_placements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate pending moves in ``seq`` order and merge the accepted ones into the history.

    An accepted move closes the work's open placements and its latest one, gets the next placement
    id and is inserted into the museum's tour. Returns every row with its ``reject_code`` and final
    end date.
    """
    merged = run_job(spark, REGISTER_PLACEMENTS, source, output, inbox).merged(
        "fecha_fin"
    )
    return merged.select("seq", "id_obra", "reject_code", "fecha_fin")


def validate_moves(
    requests: DataFrame,
    history: DataFrame,
    targets: Mapping[str, DataFrame],
    last_id: int,
) -> DataFrame:
    """Add ``reject_code`` to the requests and assign ids after ``last_id`` to the accepted ones."""
    flag_exprs = [f"{violation} AS {code}" for code, violation in _ROW_RULES.items()]
    flagged = checkpoint(
        flag_orphans(requests, PLACEMENTS, targets).selectExpr(
            *MOVE_COLUMNS, *flag_exprs
        )
    )
    accepted = select_accepted_moves(
        flagged.filter(f"NOT {any_of(_ROW_RULES)}"), history
    )

    status_flags = [
        accepted.selectExpr("seq", "true AS accepted"),
        find_featured_conflicts(flagged, accepted, history).selectExpr(
            "seq", "true AS featured_taken"
        ),
    ]
    validated = flagged.join(union_by_name(status_flags), "seq", "left")
    validated = flag_back_dated(validated, history, "id_obra", counts="accepted")
    reject_codes = validated.withColumnRenamed("back_dated", "start_not_latest").select(
        "seq",
        first_failure_code(*((code, code) for code in _RULE_PRECEDENCE)).alias(
            "reject_code"
        ),
    )
    new_ids = with_sequential_id(
        accepted.select("seq"), ["seq"], "new_id", after=last_id
    )
    return checkpoint(
        requests.join(reject_codes, "seq")
        .join(new_ids, "seq", "left")
        .withColumn(PLACEMENT_ID, F.coalesce("new_id", PLACEMENT_ID))
        .select(*PLACEMENTS.columns, "reject_code")
    )


def apply_moves(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Append the accepted moves to ``history`` and update the affected end dates and ranks.

    Both are computed on a narrow projection, so full rows are shuffled only once.
    """
    accepted = to_stored_rows(validated, PLACEMENTS)
    end_dates = extend_history(
        history.select(*MOVE_COLUMNS), accepted, "id_obra", close_open=True
    )
    merged = history.unionByName(accepted).drop("fecha_fin")
    merged = merged.join(end_dates.select("seq", "fecha_fin"), "seq").select(
        *PLACEMENTS.columns
    )
    return rerank_placements(merged, history, accepted)


def _relevant_placements(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return placements that share a request's tour or work, or are currently featured in its room.

    The result may include a few false positives. Excluded placements neither affect the requests
    nor are changed by them.
    """
    same_tour, remaining = split_by_batch_keys(history, requests, MUSEUM)
    same_work, remaining = split_by_batch_keys(remaining, requests, "id_obra")
    same_room = prune_by_batch_keys(
        remaining.filter(IS_CURRENTLY_FEATURED), requests, "id_sala"
    )
    return checkpoint(union_by_name([same_tour, same_work, same_room]))


def _build_patch_rows(
    db: Dataset, validated: DataFrame, relevant_history: DataFrame
) -> DataFrame:
    """Build the rows of ``apply_moves``, filling in only what ``patch`` needs for rows on disk."""
    unwritten = accepted = to_stored_rows(validated, PLACEMENTS)
    if (incoming := db.arrivals(PLACEMENTS.name)) is not None:
        unwritten = accepted.unionByName(incoming.filter(IS_STORED))
    placements = extend_history(
        relevant_history.select(*_PLACEMENT_COLUMNS),
        accepted,
        "id_obra",
        close_open=True,
    )
    placements = rerank_placements(
        placements.drop("fecha_inicio"), relevant_history, accepted
    )
    details = unwritten.drop(*placements.drop("seq").columns)
    return placements.join(details, "seq", "left").select(*PLACEMENTS.columns)


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    relevant_history = _relevant_placements(
        db.stored(PLACEMENTS).select(*MOVE_COLUMNS, MUSEUM, RANK), requests
    )
    targets = db.targets(PLACEMENTS, requests)
    validated = validate_moves(
        requests, relevant_history, targets, db.last_id(PLACEMENTS.name)
    )
    return Outcome(
        validated, {PLACEMENTS.name: _build_patch_rows(db, validated, relevant_history)}
    )


REGISTER_PLACEMENTS = Job(
    "register_placements",
    PLACEMENTS,
    _process_requests,
    updates=("fecha_fin", RANK),
    revising=patch,
)
