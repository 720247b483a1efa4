"""Reschedule stored events."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import first_failure_code
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.operators.replay import split_next_wave, replay
from vitrina.operators.skew import skew_join, semi_join, union_by_name, anti_join
from vitrina.plans.events.bookings import REGISTER_EVENTS
from vitrina.plans.events.calendar import (
    END,
    SLOT_COLUMNS,
    START,
    get_booked_slots,
    with_slot,
    with_first_conflict,
)
from vitrina.plans.intake import Job, Outcome, run_job
from vitrina.schema.tables import EVENTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.scratch import checkpoint

_EVENT_KEY = ["id_museo", "id_evento"]
_TOO_SHORT = f"{START} >= {END}"


def reschedule_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply date changes in ``seq`` order, rejecting any that would make two events overlap.

    An accepted change frees its event's previous dates for later changes. Returns the stored events
    with their final dates, and each change with its verdict.
    """
    result = run_job(spark, RESCHEDULE_EVENTS, source, output, inbox)
    combined_df = union_by_name([result.stored(), result.verdicts()])
    return combined_df.select("seq", *_EVENT_KEY, "reject_code", START, END)


def _process_requests(
    db: Dataset, requests: DataFrame, booked: DataFrame | None
) -> Outcome:
    """Process date changes. Events ``booked`` in this run block dates but cannot be rescheduled."""
    stored = prune_by_batch_keys(db.stored(EVENTS), requests, "id_museo")
    booked = stored.limit(0) if booked is None else booked.select(*stored.columns)
    targets = stored.groupBy(*_EVENT_KEY).agg(F.max("seq").alias("target"))
    changes = checkpoint(with_slot(skew_join(requests, targets, _EVENT_KEY)))
    pending = changes.dropna(subset=["target", "first"]).filter(
        f"({_TOO_SHORT}) IS NOT TRUE"
    )

    events, non_conflicting = stored, changes.limit(0)
    while pending is not None:
        calendar = events.unionByName(booked)
        candidates = checkpoint(_drop_fixed_event_conflicts(pending, calendar))
        wave, pending = split_next_wave(candidates, ["id_museo"], ["seq"])
        wave_non_conflicting = wave.join(
            _find_non_conflicting_changes(calendar, wave), "seq", "left_semi"
        )
        non_conflicting = checkpoint(non_conflicting.unionByName(wave_non_conflicting))
        events = _apply_date_changes(stored, non_conflicting.filter("solid"))

    reject_code = first_failure_code(
        ("event_missing", "target IS NULL"),
        ("too_short", _TOO_SHORT),
        ("overlap", "first IS NOT NULL AND fits IS NULL"),
        ("required", "NOT solid"),
    )
    verdicts = changes.join(
        non_conflicting.selectExpr("seq", "true AS fits"), "seq", "left"
    )
    verdicts = checkpoint(
        verdicts.select(*EVENTS.columns, reject_code.alias("reject_code"))
    )
    return Outcome(verdicts, {EVENTS.name: events})


def _drop_fixed_event_conflicts(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the changes that conflict with an event not targeted by any of ``changes``."""
    fixed_spans = _get_blocked_spans(
        anti_join(events, changes.selectExpr("target AS seq"), ["seq"])
    )
    return (
        with_first_conflict(changes, get_booked_slots(fixed_spans))
        .filter("taken_by IS NULL")
        .drop("taken_by")
    )


def _apply_date_changes(stored: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Update each stored event with the dates of its latest accepted change."""
    latest_changes = accepted_changes.groupBy("target").agg(
        F.max_by(START, "seq").alias("new_start"), F.max_by(END, "seq").alias("new_end")
    )
    return (
        stored.join(latest_changes.withColumnRenamed("target", "seq"), "seq", "left")
        .withColumns(
            {START: F.coalesce("new_start", START), END: F.coalesce("new_end", END)}
        )
        .select(*stored.columns)
    )


def _get_blocked_spans(events: DataFrame) -> DataFrame:
    """Return the span each event blocks: its full range if ``solid``, otherwise only its start date."""
    span_exprs = [
        f"unix_date({START}) AS first",
        f"unix_date(if(solid, {END}, {START})) AS last",
    ]
    return (
        with_slot(events).selectExpr("seq", "id_museo", "solid", *span_exprs).dropna()
    )


def _find_non_conflicting_changes(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``seq`` of each change that has no conflict when changes are replayed in order.

    Each museum's task receives the changes and the per-day deltas in the number of active events,
    rather than the events themselves.
    """
    blocked_spans = _get_blocked_spans(events)
    occupancy_deltas = (
        semi_join(blocked_spans, changes, ["id_museo"])
        .selectExpr(
            "id_museo", "solid", "stack(2, first, 1, last + 1, -1) AS (first, step)"
        )
        .groupBy("id_museo", "solid", "first")
        .agg(F.sum("step").alias("step"))
    )
    old_spans = blocked_spans.selectExpr(
        "seq AS target", "first AS old_first", "last AS old_last", "solid AS old_solid"
    )
    changes_with_old_span = skew_join(
        changes.select("seq", "target", *SLOT_COLUMNS), old_spans, ["target"]
    )
    return replay(
        union_by_name([occupancy_deltas, changes_with_old_span]),
        ["id_museo"],
        ["seq"],
        _replay_date_changes,
        "seq long",
    )


def _replay_date_changes(group: Iterator) -> Iterator[tuple[int]]:
    """Apply a museum's changes in order, yielding the ``seq`` of each whose new dates are free.

    The event's own span is excluded from the check. A change with one date missing can pass, but
    does not move its event.
    """
    rows = list(group)
    changes = [row for row in rows if row.seq is not None]
    boundaries = {row.first for row in rows} | {change.last + 1 for change in changes}
    day_index = {day: position for position, day in enumerate(sorted(boundaries))}

    # occupancy[1] counts the ``solid`` events in each interval between boundaries, occupancy[0] the rest.
    occupancy = np.zeros((2, len(day_index)), dtype=np.int64)
    for row in rows:
        if row.seq is None:
            occupancy[int(row.solid), day_index[row.first]] += row.step
    occupancy = occupancy.cumsum(axis=1)

    def get_occupancy_view(
        solid: bool | None, first: int | None, last: int | None
    ) -> np.ndarray:
        return (
            occupancy[0, :0]
            if first is None
            else occupancy[int(solid), day_index[first] : day_index[last + 1]]
        )

    updated_spans: dict[int, tuple] = {}
    for change in changes:
        current_view = get_occupancy_view(
            *updated_spans.get(
                change.target, (change.old_solid, change.old_first, change.old_last)
            )
        )
        current_view -= 1
        requested_view = get_occupancy_view(True, change.first, change.last)
        if not requested_view.any() and not (
            change.solid and get_occupancy_view(False, change.first, change.last).any()
        ):
            yield (change.seq,)
            if change.solid:
                updated_spans[change.target], current_view = (
                    True,
                    change.first,
                    change.last,
                ), requested_view
        current_view += 1


RESCHEDULE_EVENTS = Job(
    "reschedule_events",
    EVENTS,
    _process_requests,
    scope="id_evento IS NOT NULL",
    updates=(START, END),
    follows=REGISTER_EVENTS.name,
)
