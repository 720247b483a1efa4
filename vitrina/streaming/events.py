"""Streaming job for event bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.rules import ACCEPTED, any_of, first_failure_code
from vitrina.plans.events.bookings import (
    END_BEFORE_START,
    OVERLAP,
    TOO_SHORT,
    flag_overlaps,
)
from vitrina.plans.events.calendar import END, START
from vitrina.schema.tables import EVENTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import Journal
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Tables
from vitrina.streaming.feed import read_feed, run_stream

_BOOKING_COLUMNS = ["id_museo", START, END]
_CALENDAR_TABLE = "calendar"


def stream_event_bookings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Book calendar slots first come, first served, validating only the museum and dates.

    The calendar is initialized from the stored events, and files must arrive in ``seq`` order. Each
    validation result is appended to ``verdicts`` once and never updated. A batch reads only the
    calendars of the museums it references.
    """
    db = Dataset(spark, source)
    folder = output_folder(spark, output, "stream_event_bookings")
    journal = Journal(spark, folder, owners={_CALENDAR_TABLE: "id_museo"})
    missing_required = any_of(f"{name} IS NULL" for name in _BOOKING_COLUMNS)
    reject_code = first_failure_code(
        END_BEFORE_START, OVERLAP, TOO_SHORT, ("required", missing_required)
    )

    def process_batch(requests_df: DataFrame) -> Tables:
        flagged_df = flag_overlaps(
            requests_df, journal.read_for(_CALENDAR_TABLE, requests_df)
        )
        validated_df = checkpoint(
            flagged_df.select(
                "seq", *_BOOKING_COLUMNS, reject_code.alias("reject_code")
            )
        )
        return {
            "verdicts": validated_df,
            _CALENDAR_TABLE: validated_df.filter(ACCEPTED).select(*_BOOKING_COLUMNS),
        }

    stored_df = db.stored(EVENTS).selectExpr(
        "seq", *_BOOKING_COLUMNS, "string(NULL) AS reject_code"
    )
    journal.commit(
        0,
        lambda: {
            "verdicts": stored_df.limit(0),
            _CALENDAR_TABLE: stored_df.select(*_BOOKING_COLUMNS),
        },
    )
    requests_df = read_feed(db, EVENTS, files_per_batch).filter(
        "pendiente AND id_evento IS NULL"
    )
    run_stream(
        requests_df.select("seq", *_BOOKING_COLUMNS), journal, process_batch, every
    )
    return journal.read("verdicts").select("seq", "id_museo", "reject_code")
