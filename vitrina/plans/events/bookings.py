"""Book new events on a first-come, first-served basis."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    ACCEPTED,
    first_failure_code,
    has_missing_required,
    too_long,
)
from vitrina.operators.constraints import flag_orphans
from vitrina.operators.history import MIN_SEQ
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.replay import split_next_wave, replay
from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import semi_join
from vitrina.plans.events.calendar import (
    END,
    SLOT_COLUMNS,
    START,
    get_booked_slots,
    with_slot,
    with_first_conflict,
)
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.schema.tables import EVENTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint

END_BEFORE_START = ("end_before_start", f"{END} < {START}")
OVERLAP = ("overlap", "overlap")
TOO_SHORT = ("too_short", f"{END} = {START}")


def register_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Book pending events in ``seq`` order, so that no two events of a museum share a day.

    Accepted events get sequential ids after the highest stored id, and a null venue. Requests with
    an ``id_evento`` are date changes and stay pending. Returns each booking's verdict.
    """
    verdicts = run_job(spark, REGISTER_EVENTS, source, output, inbox).verdicts()
    return verdicts.select("seq", "id_museo", "reject_code", "id_evento")


def flag_overlaps(
    requests: DataFrame, booked: DataFrame, valid_condition: str = "true"
) -> DataFrame:
    """Add an ``overlap`` flag for conflicts with a ``booked`` event or an earlier accepted request.

    A request is accepted if it meets ``valid_condition``, lasts more than a day and has no overlap,
    so rejected requests block nothing. Only the first valid request for the same dates can be
    accepted and is replayed, so the work per museum is bounded by the number of distinct date
    ranges rather than the number of requests.
    """
    requests_with_slot = with_slot(requests)
    candidates = checkpoint(
        requests_with_slot.filter(
            f"id_museo IS NOT NULL AND {START} < {END} AND {valid_condition}"
        )
        .groupBy(*SLOT_COLUMNS)
        .agg(F.min("seq").alias("seq"))
    )
    booked_slots = get_booked_slots(
        _get_blocked_spans(semi_join(booked, requests, ["id_museo"]))
    )
    while candidates is not None:
        wave, candidates = split_next_wave(candidates, ["id_museo"], ["seq"])
        slots = booked_slots.unionByName(wave)
        booked_slots = checkpoint(
            replay(
                slots,
                ["id_museo"],
                ["seq", "first"],
                _accept_non_overlapping_slots,
                slots.schema,
            )
        )
        if candidates is not None:
            non_conflicting = with_first_conflict(candidates, booked_slots).filter(
                "taken_by IS NULL"
            )
            candidates = checkpoint(non_conflicting.drop("taken_by"))
    return with_first_conflict(requests_with_slot, booked_slots).selectExpr(
        *requests.columns, "taken_by < seq AS overlap"
    )


def _get_blocked_spans(events: DataFrame) -> DataFrame:
    """Return the spans each event blocks: its full range if ``solid``, otherwise only its two dates."""
    spans_expr = """if(solid, array(struct(first, last)),
        array(struct(first, first AS last), struct(last AS first, last)))"""
    return (
        with_slot(events)
        .selectExpr("id_museo", "solid", f"inline({spans_expr})")
        .dropna()
    )


def _accept_non_overlapping_slots(slots: Iterator) -> Iterator[tuple]:
    """Yield a museum's stored slots, then each requested slot that overlaps none already yielded.

    Stored slots must come first in the input, sorted by date.
    """
    starts: list[int] = []
    ends: list[int] = []
    for slot in slots:
        index = bisect_right(starts, slot.last)
        if index == 0 or ends[index - 1] < slot.first:
            starts.insert(index, slot.first)
            ends.insert(index, slot.last)
            yield slot
        elif slot.seq == MIN_SEQ:
            ends[index - 1] = max(ends[index - 1], slot.last)
            yield slot


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    stored = prune_by_batch_keys(db.stored(EVENTS), requests, "id_museo")
    requests = requests.withColumn("lugar_exposicion", F.lit(None).cast("string"))
    requests = flag_orphans(requests, EVENTS, db.targets(EVENTS, requests))
    valid_condition = (
        f"NOT ({too_long(EVENTS)} OR {has_missing_required(EVENTS)} OR orphan)"
    )
    reject_code = first_failure_code(
        END_BEFORE_START,
        OVERLAP,
        ("too_long", too_long(EVENTS)),
        TOO_SHORT,
        ("required", has_missing_required(EVENTS)),
        ("orphan", "orphan"),
    )
    verdicts = with_sequential_id(
        flag_overlaps(requests, stored, valid_condition).select(
            *EVENTS.columns, reject_code.alias("reject_code")
        ),
        ["seq"],
        "id_evento",
        after=db.last_id(EVENTS.name),
        where=ACCEPTED,
    )
    return Outcome(verdicts, {EVENTS.name: to_stored_rows(verdicts, EVENTS)})


REGISTER_EVENTS = Job(
    "register_events", EVENTS, _process_requests, scope="id_evento IS NULL"
)
