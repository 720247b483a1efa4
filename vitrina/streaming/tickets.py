"""Streaming ticket sales and demand, independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.money import sum_amount
from vitrina.functions.rules import ACCEPTED, REJECTED, sql_list
from vitrina.operators.skew import skew_join, union_by_name
from vitrina.plans.tickets.sales import SALE_COLUMNS, price_requests
from vitrina.schema.domains import REDUCED_TICKET_TYPES
from vitrina.schema.tables import TICKET_REQUESTS, TICKETS
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import BatchProcessor, Journal
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Tables
from vitrina.streaming.feed import read_feed, run_stream

_EVENT_TIME = "fecha_hora_ticket"
_BURST_GAP = "10 minutes"


def stream_issue_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process each ticket request exactly once, writing it to ``sold`` or ``rejected``."""
    db = Dataset(spark, source)
    journal = Journal(spark, output_folder(spark, output, "stream_issue_tickets"))

    def process_batch(requests_df: DataFrame) -> Tables:
        validated_df = checkpoint(price_requests(requests_df, db))
        return {
            "sold": validated_df.filter(ACCEPTED),
            "rejected": validated_df.filter(REJECTED),
        }

    _run_deduplicated_stream(db, journal, process_batch, files_per_batch, every)
    return (
        journal.read("sold").unionByName(journal.read("rejected")).select(*SALE_COLUMNS)
    )


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate revenue by museum, month and ticket type, with no cutoff for late data."""
    table = "monthly_revenue"
    key_columns = ["id_museo", "periodo", "tipo_ticket"]
    journal = Journal(
        spark,
        output_folder(spark, output, "stream_monthly_revenue"),
        {table: key_columns},
    )
    totals_df = (
        read_feed(Dataset(spark, source), TICKETS, files_per_batch)
        .withColumn("periodo", F.trunc(_EVENT_TIME, "month"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_tickets"),
            sum_amount("precio").alias("total_ingresos"),
        )
    )
    run_stream(totals_df, journal, lambda changed_df: {table: changed_df}, every)
    return journal.read(table)


def stream_hourly_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count each museum's requests in one-hour windows that slide every 30 minutes."""
    table = "hourly_demand"
    key_columns = ["id_museo", "window_start"]
    journal = Journal(
        spark,
        output_folder(spark, output, "stream_hourly_demand"),
        {table: key_columns},
    )
    count_columns = ("n_requests", "n_reduced")

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def process_batch(requests_df: DataFrame) -> Tables:
        windowed_df = requests_df.filter("id_museo IS NOT NULL").selectExpr(
            "id_museo",
            f"window({_EVENT_TIME}, '1 hour', '30 minutes').start AS window_start",
            "1L AS n_requests",
            f"if(tipo_ticket IN {sql_list(REDUCED_TICKET_TYPES)}, 1L, 0L) AS n_reduced",
        )
        return {table: sum_counts(journal.with_stored(table, sum_counts(windowed_df)))}

    _run_deduplicated_stream(
        Dataset(spark, source), journal, process_batch, files_per_batch, every
    )
    return journal.read(table)


def stream_sales_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each museum's requests into bursts with no gap longer than ten minutes.

    A late request can extend a burst or merge two. Session windows would have to drop it or process
    a whole museum in one task. Instead, each batch is pre-aggregated into ten-minute tumbling
    windows, which are too short to span two bursts, and merged with the stored bursts it may affect.
    """
    table = "bursts"
    key_columns = ["id_museo", "first_at"]
    journal = Journal(
        spark,
        output_folder(spark, output, "stream_sales_bursts"),
        keys={table: key_columns},
        owners={table: "id_museo"},
        alive={table: "n_requests > 0"},
    )

    def process_batch(requests_df: DataFrame) -> Tables:
        requests_df = requests_df.dropna(subset=["id_museo", _EVENT_TIME])
        windowed_df = requests_df.groupBy(
            "id_museo", F.window(_EVENT_TIME, _BURST_GAP)
        ).agg(
            F.min(_EVENT_TIME).alias("first_at"),
            F.max(_EVENT_TIME).alias("last_at"),
            F.count("*").alias("n_requests"),
        )
        fragment_dfs = [windowed_df.drop("window").withColumn("stored", F.lit(False))]
        if journal.has(table):
            stored_df = _bursts_near_requests(
                journal.read_for(table, requests_df), requests_df
            )
            fragment_dfs.append(stored_df.withColumn("stored", F.lit(True)))
        return {table: _merge_burst_fragments(union_by_name(fragment_dfs))}

    _run_deduplicated_stream(
        Dataset(spark, source), journal, process_batch, files_per_batch, every
    )
    return journal.read(table)


def _run_deduplicated_stream(
    db: Dataset,
    journal: Journal,
    process_batch: BatchProcessor,
    files_per_batch: int | None,
    every: str | None,
) -> None:
    """Run ``process_batch`` on the request stream, deduplicating within and across batches.

    A request can be redelivered at any time, so no watermark could safely evict it from streaming
    state. Processed ids are stored in the journal instead, and committed atomically with the output.
    """

    def deduplicate_and_process(batch_df: DataFrame) -> Tables:
        return journal.once_each(
            batch_df, "seq", lambda requests_df: process_batch(requests_df.distinct())
        )

    run_stream(
        read_feed(db, TICKET_REQUESTS, files_per_batch),
        journal,
        deduplicate_and_process,
        every,
    )


def _bursts_near_requests(bursts_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    time_bounds_df = requests_df.groupBy("id_museo").agg(
        F.expr(f"min({_EVENT_TIME}) - INTERVAL {_BURST_GAP} AS earliest"),
        F.expr(f"max({_EVENT_TIME}) + INTERVAL {_BURST_GAP} AS latest"),
    )
    overlap_condition = "last_at >= earliest AND first_at <= latest"
    return skew_join(
        bursts_df, time_bounds_df, ["id_museo"], "left_semi", where=overlap_condition
    )


def _merge_burst_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into bursts, emitting a zero-count tombstone for each superseded burst."""
    museum_window = Window.partitionBy("id_museo").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        museum_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = F.expr(
        f"if(first_at <= reach + INTERVAL {_BURST_GAP}, NULL, first_at)"
    )
    stack_expr = """stack(2, burst, last_at, n_requests, true, first_at, NULL, 0L, stored)
        AS (first_at, last_at, n_requests, needed)"""
    return (
        fragments_df.withColumn("reach", previous_max_end)
        .withColumn("burst", F.max(burst_start).over(museum_window))
        .selectExpr("id_museo", stack_expr)
        .filter("needed")
        .groupBy("id_museo", "first_at")
        .agg(F.max("last_at").alias("last_at"), F.sum("n_requests").alias("n_requests"))
    )
