"""Standalone versions of the rules that maintain a museum's tour order: clamp, shift and compact.

A rank is a placement's position in the recommended tour of the museum that owns its collection.
Both open and closed placements have ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.running import Order, with_running_aggregates, with_row_number
from vitrina.operators.skew import skew_join, semi_join
from vitrina.plans.placements.checks import PLACEMENT_ID
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

MUSEUM = "id_museo_coleccion"
RANK = "orden_recomendado"


def clamp_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Cap each requested rank at its museum's maximum stored rank plus one."""
    db = Dataset(spark, source)
    requests = db.pending(PLACEMENTS).selectExpr(
        "seq", MUSEUM, f"{RANK} AS requested_rank", RANK
    )
    return clamped(requests, db.stored(PLACEMENTS))


def shift_rank_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored placements each request would shift if its work already has that rank.

    The work's run of consecutive ranks starting at the requested rank is incremented by two, and
    the museum's other ranks from that point on by one. Each request is evaluated independently.
    """
    db = Dataset(spark, source)
    requests = db.pending(PLACEMENTS)
    ranked = db.stored(PLACEMENTS).dropna(subset=[MUSEUM, RANK])
    rank_counts = checkpoint(ranked.groupBy(MUSEUM, RANK).count())
    cumulative_counts = with_running_aggregates(
        rank_counts, [MUSEUM], [F.desc(RANK)], higher=(F.sum, "count")
    ).selectExpr(MUSEUM, RANK, "count + coalesce(higher, 0) AS n_moved")
    requests = skew_join(
        requests, consecutive_rank_runs(ranked, requests), [MUSEUM, "id_obra", RANK]
    )
    return skew_join(requests, cumulative_counts, [MUSEUM, RANK]).selectExpr(
        "seq",
        "run_end IS NOT NULL AS conflict",
        "run_end",
        "coalesce(n_in_run, 0) AS n_moved_twice",
        "coalesce(n_moved - n_in_run, 0) AS n_moved_once",
    )


def compact_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Renumber each museum's stored placements, closing gaps and filling in null ranks."""
    stored = Dataset(spark, source).stored(PLACEMENTS).dropna(subset=[MUSEUM])
    stored = stored.selectExpr("seq", MUSEUM, f"{RANK} AS old_rank", RANK, PLACEMENT_ID)
    return compacted(stored, ties=[F.asc_nulls_last(PLACEMENT_ID), "seq"]).drop(
        PLACEMENT_ID
    )


def clamped(requests: DataFrame, placements: DataFrame) -> DataFrame:
    """Cap requested ranks at the museum's maximum plus one; in an unranked tour, default to 1."""
    rank_expr = f"""CASE WHEN top IS NULL THEN coalesce({RANK}, 1)
                    WHEN {RANK} > top THEN top + 1 ELSE {RANK} END"""
    requests = skew_join(requests, _max_ranks(placements), [MUSEUM])
    return requests.withColumn(RANK, F.expr(rank_expr)).drop("top")


def compacted(placements: DataFrame, ties: Order) -> DataFrame:
    """Renumber ``placements`` from 1 per museum, capped at its previous maximum rank plus one."""
    numbered = with_row_number(
        placements, [MUSEUM], [F.asc_nulls_last(RANK), *ties], "nth"
    )
    rank_expr = "least(nth - 1, coalesce(top, 0)) + 1"
    return (
        skew_join(numbered, _max_ranks(placements), [MUSEUM])
        .withColumn(RANK, F.expr(rank_expr))
        .drop("nth", "top")
    )


def consecutive_rank_runs(placements: DataFrame, requests: DataFrame) -> DataFrame:
    """For each rank of a requested work, return its run's end and the row count up to that end.

    Uses gaps and islands: when a work's distinct ranks are numbered in descending order, rank plus
    row number is constant within a run of consecutive ranks and differs between runs.
    """
    work_key = [MUSEUM, "id_obra"]
    work_ranks = semi_join(
        placements.dropna(subset=[RANK]), requests.dropna(subset=[RANK]), work_key
    )
    work_ranks = checkpoint(work_ranks.groupBy(*work_key, RANK).count())
    work_ranks = with_running_aggregates(
        work_ranks,
        work_key,
        [F.desc(RANK)],
        ranks_above=(F.sum, "1L"),
        above=(F.sum, "count"),
    )
    work_ranks = work_ranks.fillna(0).withColumn(
        "run", F.col(RANK) + F.col("ranks_above")
    )
    runs = work_ranks.groupBy(*work_key, "run").agg(
        F.max(RANK).alias("run_end"), F.min("above").alias("past")
    )
    return skew_join(work_ranks, runs, [*work_key, "run"], "inner").selectExpr(
        *work_key, RANK, "run_end", "count + above - past AS n_in_run"
    )


def _max_ranks(placements: DataFrame) -> DataFrame:
    return placements.groupBy(MUSEUM).agg(F.max(RANK).alias("top"))
