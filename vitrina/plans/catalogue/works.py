"""Register works in the catalogue, enforcing unique titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import (
    first_failure_code,
    has_missing_required,
    violates_domain,
    too_long,
)
from vitrina.functions.text import normalize_text
from vitrina.operators.constraints import flag_duplicates
from vitrina.plans.intake import Job, Outcome, to_stored_rows, run_job
from vitrina.plans.views import artist_links
from vitrina.schema.layouts import ARTIST_INDEX
from vitrina.schema.tables import WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_DUPLICATE_OF = """if(reject_code = 'duplicate_title',
    coalesce(stored_holder, earlier_holder), NULL) AS duplicate_of"""


def register_works(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Insert pending works and their artist links, rejecting duplicate titles.

    The first otherwise valid request for a new title is accepted. Returns each request's validation
    result and, for a duplicate, the id of the work that already has its title.
    """
    results = run_job(spark, REGISTER_WORKS, source, output, inbox).verdicts()
    return results.select("id_obra", "reject_code", "duplicate_of")


def check_duplicate_works(spark: SparkSession, source: Source) -> DataFrame:
    """Flag pending works whose title exactly matches a stored work or any earlier request.

    No other validation rules are applied and nothing is written.
    """
    db = Dataset(spark, source)
    return (
        flag_duplicates(db.pending(WORKS), db.stored(WORKS), ["nombre_obra"], "id_obra")
        .withColumn("reject_code", first_failure_code(("duplicate_title", "duplicate")))
        .selectExpr("id_obra", "reject_code", _DUPLICATE_OF)
    )


def find_title_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored or pending titles that differ only in case, whitespace or accents."""
    works = Dataset(spark, source).rows(WORKS)
    spellings = works.groupBy("nombre_obra").agg(
        F.count("*").alias("n_obras"), F.min("id_obra").alias("id_obra")
    )
    return (
        spellings.groupBy(normalize_text("nombre_obra").alias("title_key")).agg(
            F.sum("n_obras").alias("n_obras"),
            F.count("*").alias("n_spellings"),
            F.min("id_obra").alias("first_id_obra"),
        )
        # Use a single condition so predicate pushdown does not repeat normalization for every work.
        .filter("CASE WHEN n_spellings > 1 THEN title_key <> '' END")
    )


def _process_requests(db: Dataset, requests: DataFrame) -> Outcome:
    stored = db.stored(WORKS)
    is_valid = f"NOT ({too_long(WORKS)} OR {has_missing_required(WORKS)} OR {violates_domain(WORKS)})"
    reject_code = first_failure_code(
        ("too_long", too_long(WORKS)),
        ("duplicate_title", "duplicate"),
        ("required", has_missing_required(WORKS)),
        ("domain", violates_domain(WORKS)),
    )
    results = checkpoint(
        flag_duplicates(requests, stored, ["nombre_obra"], "id_obra", is_valid)
        .withColumn("reject_code", reject_code)
        .selectExpr(*WORKS.columns, "reject_code", _DUPLICATE_OF)
    )
    accepted = to_stored_rows(results, WORKS)
    tables = {WORKS.name: accepted, "art_obra": artist_links(accepted)}
    if db.has(ARTIST_INDEX):
        tables[ARTIST_INDEX] = tables["art_obra"]
    return Outcome(results, tables)


REGISTER_WORKS = Job("register_works", WORKS, _process_requests)
