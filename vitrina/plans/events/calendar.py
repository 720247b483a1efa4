"""Detect overlapping events. Both dates are inclusive, so a single shared day is a conflict.

An event is flagged ``solid`` when both dates are present and in order. An event with missing or
reversed dates covers no range, but its individual dates can still fall within a ``solid`` event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.rules import first_failure_code
from vitrina.operators.history import MIN_SEQ
from vitrina.operators.skew import (
    skew_join,
    semi_join,
    max_compared_rows,
    split_by_group_size,
    union_by_name,
)
from vitrina.operators.spans import merge_spans, explode_overlap_cells
from vitrina.schema.tables import EVENTS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

START = "fecha_inicio_evento"
END = "fecha_fin_evento"
SLOT_COLUMNS = ["id_museo", "first", "last", "solid"]
_CELL_KEY = ["id_museo", "cell"]
_PROBE_COLUMNS = [*SLOT_COLUMNS, "id_evento"]


def check_event_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Check each event request against stored events only, and count its conflicts.

    A change never conflicts with the event that it updates. Requests are compared pairwise only
    for museums with at most a few hundred events. For larger calendars, conflicts are counted
    without enumerating the pairs. Event duration has little effect on the cost of either strategy.
    """
    db = Dataset(spark, source)
    requests = with_slot(db.pending(EVENTS)).withColumn(
        "probe", F.struct(*_PROBE_COLUMNS)
    )
    # A stored event that is not ``solid`` conflicts only on its start date, and only with ``solid`` requests.
    stored = with_slot(db.stored(EVENTS).dropna(subset=["id_museo", START])).selectExpr(
        "seq",
        "id_museo",
        "id_evento",
        f"unix_date({START}) AS first",
        f"unix_date(if(solid, {END}, {START})) AS last",
        "solid",
    )
    probes = requests.select("probe", *_PROBE_COLUMNS).distinct()
    small_groups, large_groups = split_by_group_size(
        stored, ["id_museo"], limit=max_compared_rows(spark)
    )
    conflicts = _count_conflicts_pairwise(probes, small_groups)
    if large_groups is not None:
        cell_conflicts = _count_conflicts_by_cell(
            semi_join(probes, large_groups, ["id_museo"]), large_groups
        )
        conflicts = conflicts.unionByName(cell_conflicts)
    reject_code = first_failure_code(
        ("too_short", f"{START} >= {END}"), ("overlap", "n > 0")
    )
    return skew_join(requests, conflicts, ["probe"]).select(
        "seq",
        reject_code.alias("reject_code"),
        F.expr("coalesce(n, 0) AS n_conflicts"),
        "first_conflict_seq",
    )


def with_slot(events: DataFrame) -> DataFrame:
    """Add the ``solid`` flag, and the earlier and later date in epoch days as ``first`` and ``last``."""
    return events.selectExpr(
        "*",
        f"unix_date(least({START}, {END})) AS first",
        f"unix_date(greatest({START}, {END})) AS last",
        f"coalesce({START} <= {END}, false) AS solid",
    )


def get_booked_slots(slots: DataFrame) -> DataFrame:
    """Merge the slots of stored events and assign them a ``seq`` that precedes every request."""
    merged = merge_spans(slots, ["id_museo", "solid"])
    return merged.select(*SLOT_COLUMNS, F.lit(MIN_SEQ).alias("seq"))


def with_first_conflict(requests: DataFrame, booked_slots: DataFrame) -> DataFrame:
    """Add ``taken_by``: the lowest ``seq`` of the ``booked_slots`` that conflict with each request.

    Slots are compared pairwise for museums with few booked slots, and joined by cell otherwise.
    """
    slots = requests.select(*SLOT_COLUMNS).distinct()
    booked_slots = booked_slots.withColumnRenamed("solid", "other_solid")
    small_groups, large_groups = split_by_group_size(
        booked_slots, ["id_museo"], limit=max_compared_rows(booked_slots.sparkSession)
    )
    small_groups = small_groups.withColumnsRenamed(
        {"first": "other_first", "last": "other_last"}
    )
    conflict_condition = (
        "(solid OR other_solid) AND first <= other_last AND other_first <= last"
    )
    conflicts = skew_join(
        slots, small_groups, ["id_museo"], "inner", where=conflict_condition
    ).select(*SLOT_COLUMNS, "seq")
    if large_groups is not None:
        slots, large_groups = explode_overlap_cells(
            semi_join(slots, large_groups, ["id_museo"]), large_groups
        )
        earliest_by_cell = large_groups.groupBy(*_CELL_KEY, "other_solid").agg(
            F.min("seq").alias("seq")
        )
        cell_conflicts = skew_join(
            slots, earliest_by_cell, _CELL_KEY, "inner", where="solid OR other_solid"
        )
        conflicts = conflicts.unionByName(cell_conflicts.select(*SLOT_COLUMNS, "seq"))
    return skew_join(
        requests,
        conflicts.groupBy(*SLOT_COLUMNS).agg(F.min("seq").alias("taken_by")),
        SLOT_COLUMNS,
    )


def _count_conflicts_pairwise(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """For each ``probe``, the number ``n`` of events in its way and the ``first_conflict_seq``."""
    conflict_condition = """(id_evento = probe.id_evento) IS NOT TRUE AND if(probe.solid,
        first <= probe.last AND probe.first <= last,
        solid AND (probe.first BETWEEN first AND last OR probe.last BETWEEN first AND last))"""
    pairs = skew_join(
        probes.select("probe", "id_museo"),
        stored,
        ["id_museo"],
        "inner",
        conflict_condition,
    )
    return pairs.groupBy("probe").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_conflict_seq")
    )


def _count_conflicts_by_cell(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """Count conflicts like ``_count_conflicts_pairwise``, at a cost independent of their number.

    An event shares one cell with each probe that it overlaps. If the probe is not ``solid``, the
    event must also last until ``day``: whichever of the probe's two dates the cell represents.
    Running totals per cell, in descending ``day`` order, therefore give each probe's conflict count.
    The totals are also computed per event id (``own``) and subtracted to exclude self-conflicts.
    """
    probes, stored = explode_overlap_cells(checkpoint(probes), checkpoint(stored))
    scopes_expr = "explode(array_distinct(array(NULL, id_evento))) AS own"
    probe_day_expr = (
        "CASE WHEN solid THEN NULL WHEN cell % 2 = 0 THEN first ELSE last END AS day"
    )
    probes = probes.selectExpr("probe", *_CELL_KEY, probe_day_expr, scopes_expr)
    stored = stored.selectExpr("*", "if(solid, last, NULL) AS day")

    counts = (
        stored.selectExpr(*_CELL_KEY, "day", scopes_expr)
        .groupBy(*_CELL_KEY, "day", "own")
        .count()
    )
    earliest_by_event = stored.groupBy(*_CELL_KEY, "day", "id_evento").agg(
        F.min("seq").alias("seq")
    )
    seq_rank = F.row_number().over(Window.partitionBy(*_CELL_KEY, "day").orderBy("seq"))
    candidates = earliest_by_event.withColumn("nth", seq_rank).filter("nth <= 2")

    day_window = Window.partitionBy(*_CELL_KEY, "own").orderBy(
        F.desc("day"), F.isnotnull("probe"), "seq"
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.expr("if(seq IS NULL, NULL, struct(seq, id_evento))")
    runner_up_seq = F.expr(
        "if(id_evento <=> leader.id_evento, NULL, if(seq < leader.seq, leader.seq, seq))"
    )
    probe_totals = (
        union_by_name([probes, counts, candidates])
        .withColumns(
            {
                "n": F.sum("count").over(preceding_window),
                "leader": F.min(candidate).over(preceding_window),
            }
        )
        .withColumn(
            "runner_up",
            F.min(F.when(F.isnotnull("leader"), runner_up_seq)).over(preceding_window),
        )
        .filter("probe IS NOT NULL")
    )
    return probe_totals.groupBy("probe").agg(
        F.expr("sum(if(own IS NULL, n, -n)) AS n"),
        F.min(
            F.expr("if(leader.id_evento = probe.id_evento, runner_up, leader.seq)")
        ).alias("first_conflict_seq"),
    )
