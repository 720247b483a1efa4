"""Ticket request processing and incremental daily revenue updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import iso_weekday, micros_of_day
from vitrina.functions.money import sum_amount
from vitrina.functions.rules import ACCEPTED, first_failure_code
from vitrina.operators.running import with_sequential_id
from vitrina.operators.skew import skew_join, semi_join, union_by_name
from vitrina.plans.intake import (
    Job,
    Outcome,
    to_stored_rows,
    read_previous_verdicts,
    run_job,
)
from vitrina.plans.tickets.revenue import daily_sales
from vitrina.plans.tickets.terms import (
    closures,
    opening_hours,
    with_list_price,
    with_terms,
)
from vitrina.schema.tables import TICKET_REQUESTS, TICKETS
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import Journal, filter_unseen_requests
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Tables

SALE_COLUMNS = ["seq", "id_museo", "tipo_ticket", "fecha", "reject_code", "precio"]
_DAILY_REVENUE = "daily_revenue"
_EXPECTED_SALES = "expected_sales"


def issue_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate ticket requests against opening hours and closures, then assign prices and IDs.

    Sold tickets are appended to ``ticket`` with sequential IDs that follow its current maximum, in
    ``seq`` order. Returns each request's verdict.
    """
    verdicts = run_job(spark, ISSUE_TICKETS, source, output, inbox).verdicts()
    return verdicts.select(*SALE_COLUMNS, "id_ticket")


def merge_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update a table of revenue per museum and day, including late-arriving sales.

    The first run into ``output`` aggregates the stored tickets. Every run then merges in
    unprocessed sales, rewriting only the affected days. These include both sales recorded by
    ``issue_tickets`` in the lineage of ``source`` and pending requests that would be accepted. If
    such a request's price or verdict later changes, the delta is merged in.
    """
    db = Dataset(spark, source, inbox=inbox)
    output_dir = output_folder(spark, output, "merge_daily_revenue")
    key_cols = ["id_museo", "fecha"]
    journal = Journal(
        spark,
        output_dir,
        keys={_DAILY_REVENUE: key_cols, _EXPECTED_SALES: ["seq"]},
        alive={_DAILY_REVENUE: "n_tickets > 0", _EXPECTED_SALES: "waiting"},
    )
    sales = _actual_and_expected_sales(db)

    def build_initial_totals(_: DataFrame) -> Tables:
        return {
            _DAILY_REVENUE: daily_sales(db.stored(TICKETS)).selectExpr(
                "*", "0L AS n_new"
            )
        }

    def merge_batch(batch: DataFrame) -> Tables:
        retracted = batch.limit(0)
        if journal.has(_EXPECTED_SALES):
            previous = journal.read(_EXPECTED_SALES).select(*sales.columns)
            updated = checkpoint(semi_join(sales, previous, ["seq"]).subtract(previous))
            batch = batch.unionByName(updated)
            retracted = semi_join(previous, updated, ["seq"])
        signed_sales = union_by_name(
            [
                batch.selectExpr("*", "1 AS sign"),
                retracted.selectExpr("*", "-1 AS sign"),
            ]
        )
        deltas = signed_sales.filter("precio IS NOT NULL").selectExpr(
            *key_cols,
            "sign AS n_tickets",
            "sign * precio AS total_ingresos",
            "sign AS n_new",
        )
        deltas = _aggregate_by_day(deltas).filter(
            "n_tickets <> 0 OR total_ingresos <> 0"
        )
        merged = _aggregate_by_day(journal.with_stored(_DAILY_REVENUE, deltas))
        return {_DAILY_REVENUE: merged, _EXPECTED_SALES: batch}

    # Sales made before the first run are already in the stored tickets, so avoid double-counting.
    journal.commit(
        0,
        lambda: journal.once_each(
            sales.filter("NOT waiting"), "seq", build_initial_totals
        ),
    )
    journal.apply_unseen(sales, "seq", merge_batch)
    return journal.read(_DAILY_REVENUE).select(
        *key_cols, "n_tickets", "n_new", "total_ingresos"
    )


def price_requests(requests: DataFrame, db: Dataset) -> DataFrame:
    """Add ``fecha``, ``reject_code`` and, for accepted requests, ``precio``.

    Hours, closures and prices are first flattened to non-overlapping intervals, so each of the
    three joins matches at most one row and no per-request ranking is needed.
    """
    enriched = requests.withColumns(
        {
            "fecha": F.col("fecha_hora_ticket").cast("date"),
            "dia": iso_weekday("fecha_hora_ticket").cast("long"),
            "time": micros_of_day("fecha_hora_ticket"),
        }
    )
    hours_condition = "since <= time AND (until IS NULL OR time < until)"
    closure_condition = "unix_date(fecha) BETWEEN first AND last"
    enriched = with_terms(enriched, opening_hours(db), "dia", hours_condition)
    enriched = skew_join(enriched, closures(db), ["id_museo"], where=closure_condition)
    reject_code = first_failure_code(
        ("no_schedule", "since IS NULL"),
        ("outside_hours", "closing IS NULL OR time > closing"),
        ("closed", "first IS NOT NULL"),
        ("no_price", "precio_tarifa IS NULL"),
    )
    price_sql = f"if({ACCEPTED}, precio_tarifa, NULL) AS precio"
    validated = with_list_price(enriched, db, "fecha").withColumn(
        "reject_code", reject_code
    )
    return validated.selectExpr(*requests.columns, "fecha", "reject_code", price_sql)


def _actual_and_expected_sales(db: Dataset) -> DataFrame:
    """Return all processed and pending (``waiting``) requests, with ``precio`` null if rejected."""
    pending = db.pending(TICKET_REQUESTS)
    processed = read_previous_verdicts(db, ISSUE_TICKETS)
    sale_cols = ["seq", "id_museo", "fecha", "precio"]
    if processed is None:
        return price_requests(pending, db).selectExpr(*sale_cols, "true AS waiting")
    actual = processed.selectExpr(*sale_cols, "false AS waiting")
    expected = price_requests(filter_unseen_requests(pending, processed, "seq"), db)
    return actual.unionByName(expected.selectExpr(*sale_cols, "true AS waiting"))


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("id_museo", "fecha").agg(
        F.sum("n_tickets").alias("n_tickets"),
        sum_amount("total_ingresos").alias("total_ingresos"),
        F.sum("n_new").alias("n_new"),
    )


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    verdicts = with_sequential_id(
        price_requests(requests, db),
        ["seq"],
        "id_ticket",
        after=db.last_id(TICKETS.name),
        where=ACCEPTED,
    )
    sold_tickets = to_stored_rows(
        verdicts.withColumn("fecha_hora_ticket", F.col("fecha")), TICKETS
    )
    return Outcome(verdicts, {TICKETS.name: sold_tickets})


ISSUE_TICKETS = Job("issue_tickets", TICKET_REQUESTS, _process_requests)
