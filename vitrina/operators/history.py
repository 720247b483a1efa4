"""Effective-dated (SCD type 2) histories with ``seq``, ``fecha_inicio`` and ``fecha_fin``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.skew import skew_join

# Sentinel sequence number for stored rows, so that they sort before every request.
MIN_SEQ = -(2**63)


def get_latest_start_dates(stored: DataFrame, key: str) -> DataFrame:
    """Return the latest ``fecha_inicio`` per key, with a ``seq`` that precedes every request."""
    return (
        stored.dropna(subset=[key, "fecha_inicio"])
        .groupBy(key)
        .agg(F.max("fecha_inicio").alias("fecha_inicio"), F.lit(MIN_SEQ).alias("seq"))
    )


def flag_back_dated(
    requests: DataFrame, stored: DataFrame, key: str, counts: str
) -> DataFrame:
    """Flag requests as ``back_dated`` if they start no later than a stored row or earlier request.

    Only earlier requests matching the SQL predicate ``counts`` are considered. Those that are
    themselves back-dated need not be excluded, since they cannot advance the latest start date.
    The window runs over each key's distinct dates rather than all its rows.
    """
    starts = requests.selectExpr(
        key, "fecha_inicio", f"CASE WHEN {counts} THEN seq END AS seq"
    )
    dates = (
        starts.dropna(subset=[key, "fecha_inicio"])
        .unionByName(get_latest_start_dates(stored, key))
        .groupBy(key, "fecha_inicio")
        .agg(F.min("seq").alias("_reached"))
    )
    same_or_later_window = Window.partitionBy(key).orderBy(F.desc("fecha_inicio"))
    dates = dates.withColumn("_reached", F.min("_reached").over(same_or_later_window))
    return (
        skew_join(requests, dates, [key, "fecha_inicio"])
        .withColumn("back_dated", F.expr("coalesce(_reached < seq, false)"))
        .drop("_reached")
    )


def extend_history(
    stored: DataFrame, accepted: DataFrame, key: str, *, close_open: bool = False
) -> DataFrame:
    """Append ``accepted`` rows to the history, each one closing the previous version.

    The end date of each key's latest stored row is overwritten with the key's first new start date.
    With ``close_open``, all its open rows are closed on that date too. Accepted start dates must be
    strictly increasing per key, which also limits each window partition to one row per date.
    """
    accepted = accepted.select(*stored.columns)
    stored_versions = stored.filter("fecha_inicio IS NOT NULL").selectExpr(
        key, "struct(fecha_inicio, seq) AS _latest"
    )
    close_dates = (
        accepted.selectExpr(key, "fecha_inicio AS _handover")
        .unionByName(stored_versions, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.min("_handover").alias("_handover"), F.max("_latest").alias("_latest"))
        .filter("_handover IS NOT NULL")
    )
    should_close = (
        "seq = _latest.seq OR fecha_fin IS NULL" if close_open else "seq = _latest.seq"
    )
    updated = skew_join(stored, close_dates, [key]).withColumn(
        "fecha_fin", F.expr(f"if({should_close}, _handover, fecha_fin)")
    )
    next_start = F.lead("fecha_inicio").over(
        Window.partitionBy(key).orderBy("fecha_inicio")
    )
    new_versions = accepted.withColumn("fecha_fin", F.coalesce(next_start, "fecha_fin"))
    return updated.select(*stored.columns).unionByName(new_versions)
