"""Tests for intake job output, failure recovery, idempotency and incremental batches."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import one_by_one
from tests.support.relational import to_relational_tables
from tests.support.row_rules import pending, select_columns, stored
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    records,
    run_sql,
    write_table,
    write_tables,
)
from vitrina import jobs
from vitrina.defaults import INTAKE_DATE
from vitrina.equivalent_sql import equivalent_sql
from vitrina.operators.skew import union_by_name
from vitrina.plans.database.intake_run import intake_jobs
from vitrina.plans.intake import run_jobs
from vitrina.schema.tables import EVENTS, PLACEMENTS, STINTS, TABLES
from vitrina.sources.dataset import Dataset
from vitrina.sources.snapshot import find_snapshot

JOBS = {job.name: job for job in intake_jobs(INTAKE_DATE)}


def expected_rows(job_name, folder):
    if hasattr(one_by_one, job_name):
        return list(getattr(one_by_one, job_name)(read_tables(folder)))
    return run_sql(equivalent_sql()[job_name], folder)


def calendar_after_both_jobs(folder):
    """Apply accepted bookings, then reschedules. New bookings have no ID to reschedule by."""
    tables = read_tables(folder)
    accepted = {
        row["seq"]
        for row in one_by_one.register_events(tables)
        if not row["reject_code"]
    }
    for event in tables["evento"]:
        event["pendiente"] &= event["seq"] not in accepted
    return list(one_by_one.reschedule_events(tables))


def expected_verdicts(job, folder):
    request_ids = {
        row[job.feed.row_id] for row in pending(read_tables(folder), job.feed.name)
    }
    if job.name == "reschedule_events":
        rows = [
            row
            for row in calendar_after_both_jobs(folder)
            if row["id_evento"] is not None
        ]
    else:
        rows = expected_rows(job.name, folder)
    return [row for row in rows if row[job.feed.row_id] in request_ids]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def source(folder_of):
    return folder_of("messy-3")


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory):
    """Return the output folder of an intake run that failed mid-write and was then resumed."""
    folder = str(tmp_path_factory.mktemp("intake"))

    def inject_write_failure(db, requests):
        outcome = JOBS["register_works"].decide(db, requests)
        failing_df = outcome.verdicts.selectExpr(
            "string(raise_error('executor lost')) AS id_obra"
        )
        return replace(outcome, tables={**outcome.tables, "art_obra": failing_df})

    patched_jobs = {
        **JOBS,
        "register_works": replace(JOBS["register_works"], decide=inject_write_failure),
    }
    source_mtimes = get_file_mtimes(source)
    with pytest.raises(Exception, match="executor lost"):
        run_jobs(spark, list(patched_jobs.values()), source, folder, inbox=None)
    assert find_snapshot(spark, folder) is None
    assert find_snapshot(spark, f"{folder}/register_works") is None

    completed_job_mtimes = get_file_mtimes(f"{folder}/issue_tickets")
    jobs.run_intake(spark, source, folder)
    assert get_file_mtimes(f"{folder}/issue_tickets") == completed_job_mtimes
    assert get_file_mtimes(source) == source_mtimes
    return folder


def test_report_counts_each_request_once(spark, source, output):
    counts = Counter(
        (name, row["reject_code"] or "accepted")
        for name, job in JOBS.items()
        for row in expected_verdicts(job, source)
    )
    expected = [
        {"job": job, "outcome": code, "n_requests": n}
        for (job, code), n in counts.items()
    ]
    output_mtimes = get_file_mtimes(output)
    assert_same_rows(records(jobs.run_intake(spark, source, output)), expected)
    assert get_file_mtimes(output) == output_mtimes


@pytest.mark.parametrize("name", JOBS)
def test_rejected_requests_are_quarantined(spark, source, output, name):
    job = JOBS[name]
    columns = (job.feed.row_id, "reject_code")
    expected = [
        select_columns(row, *columns)
        for row in expected_verdicts(job, source)
        if row["reject_code"]
    ]
    quarantine_df = Dataset(spark, output).read(job.quarantine)
    assert_same_rows(records(quarantine_df.select(*columns)), expected)


@pytest.mark.parametrize("name", sorted(set(TABLES) - {"solicitud_ticket"}))
def test_output_snapshot_contains_stored_and_accepted_rows(spark, source, output, name):
    feed = "solicitud_ticket" if name == "ticket" else name
    n_accepted = sum(
        row["reject_code"] is None
        for job in JOBS.values()
        if job.feed.name == feed and job.name != "reschedule_events"
        for row in expected_verdicts(job, source)
    )
    stored_df = Dataset(spark, output, verify=True).stored(TABLES[name])
    assert stored_df.count() == len(stored(read_tables(source), name)) + n_accepted


def test_intake_clears_pending_requests_and_applies_bookings_and_reschedules(
    spark, source, output
):
    db = Dataset(spark, output)
    assert all(
        db.pending(table).isEmpty() for table in TABLES.values() if table.has_requests
    )
    change_seqs = {
        row["seq"] for row in pending(read_tables(source), "evento") if row["id_evento"]
    }
    columns = ("seq", "fecha_inicio_evento", "fecha_fin_evento")
    events = [
        row for row in calendar_after_both_jobs(source) if row["seq"] not in change_seqs
    ]
    expected = [select_columns(row, *columns) for row in events]
    assert_same_rows(records(db.stored(EVENTS).select(*columns)), expected)


@pytest.mark.parametrize(
    "name", ["register_works", "register_employees", "register_maintenance"]
)
def test_append_only_jobs_write_only_new_rows(spark, source, output, name):
    written_df = find_snapshot(spark, f"{output}/{name}").read(JOBS[name].feed.name)
    assert written_df.count() == sum(
        not row["reject_code"] for row in expected_rows(name, source)
    )


def test_merged_history_has_updated_ids_end_dates_and_ranks(spark, source, output):
    columns = ("seq", "id_historico_obra_movimiento", "fecha_fin", "orden_recomendado")
    rows = one_by_one.stream_placements(read_tables(source))
    expected = [select_columns(row, *columns) for row in rows if not row["reject_code"]]
    assert_same_rows(
        records(Dataset(spark, output).stored(PLACEMENTS).select(*columns)), expected
    )


def test_child_rows_are_written_for_accepted_requests_only(spark, source, output):
    db = Dataset(spark, output)
    employees = expected_rows("register_employees", source)
    employee_ids = [
        row["id_empleado_prof"]
        for row in employees
        for _ in range(row["n_formaciones"])
    ]
    degrees_df = db.read("formacion_profesional").select(
        "id_formacion", "id_empleado_prof"
    )
    n_existing_degrees = len(
        to_relational_tables(read_tables(source))["formacion_profesional"]
    )
    assert sorted(degrees_df.collect()) == list(
        enumerate(employee_ids, n_existing_degrees + 1)
    )
    assert db.read("emp_idi").count() == sum(row["n_idiomas"] for row in employees)

    work_ids = {
        r["id_obra"]
        for r in expected_rows("register_works", source)
        if not r["reject_code"]
    }
    expected_links = {
        (artist["id_artista"], work["id_obra"])
        for work in read_tables(source)["obra"]
        for artist in work["artistas"] or ()
        if work["id_obra"] in work_ids and artist and artist["id_artista"]
    }
    assert sorted(db.read("art_obra").collect()) == sorted(expected_links)


def test_reports_and_streams_read_stored_and_new_tickets_from_snapshot(
    spark, source, output
):
    prices = [row["precio"] for row in read_tables(source)["ticket"]]
    prices += [row["precio"] or 0 for row in expected_rows("issue_tickets", source)]
    yearly_dfs = [
        jobs.revenue_by_period(spark, output, year=year) for year in (2024, 2025, 2026)
    ]
    for totals_df in (
        union_by_name(yearly_dfs),
        jobs.stream_monthly_revenue(spark, output),
    ):
        assert sum(row.total_ingresos for row in totals_df.collect()) == sum(prices)


def test_resume_with_different_arguments_raises_value_error(spark, source, output):
    with pytest.raises(ValueError, match="as_of"):
        jobs.run_intake(spark, source, output, as_of=date(2020, 1, 1))


def test_two_batches_match_single_batch_despite_redelivered_requests(
    spark, source, tmp_path
):
    tables = read_tables(source)
    requests = pending(tables, STINTS.name)
    first_batch = stored(tables, STINTS.name) + requests[: len(requests) // 2]
    source_dir = write_tables(
        tmp_path / "start", **{**tables, STINTS.name: first_batch}
    )
    write_table(
        tmp_path / "inbox" / f"{STINTS.name}.parquet", STINTS.name, requests * 2
    )

    jobs.append_stints(spark, source_dir, tmp_path / "first")
    jobs.append_stints(
        spark, tmp_path / "first", tmp_path / "second", inbox=tmp_path / "inbox"
    )

    db = Dataset(spark, tmp_path / "second")
    expected = expected_rows("append_stints", source)
    assert_same_rows(
        records(db.stored(STINTS).select("seq", "fecha_fin")),
        [
            select_columns(row, "seq", "fecha_fin")
            for row in expected
            if not row["reject_code"]
        ],
    )
    assert_same_rows(
        records(db.read("quarantine_append_stints").select("seq", "reject_code")),
        [
            select_columns(row, "seq", "reject_code")
            for row in expected
            if row["reject_code"]
        ],
    )


def test_snapshot_has_no_duplicates_and_ignores_later_inbox_or_source_changes(
    spark, tmp_path
):
    def write_request(folder, filename, seq):
        path = tmp_path / folder / f"{PLACEMENTS.name}.parquet" / filename
        write_table(path, PLACEMENTS.name, [{"seq": seq, "pendiente": True}])

    for name in TABLES.keys() - {PLACEMENTS.name}:
        write_table(tmp_path / "the start" / f"{name}.parquet", name, [])
    write_request("the start", "a.parquet", 1)
    write_request("inbox", "a.parquet", 2)
    source_dir, first, second = (
        tmp_path / name for name in ("the start", "first", "second")
    )
    jobs.issue_tickets(spark, source_dir, first, inbox=tmp_path / "inbox")
    jobs.register_works(spark, first, second, inbox=tmp_path / "inbox")
    write_request("inbox", "a.parquet", 7)
    write_request("the start", "b.parquet", 8)

    for snapshot in (first, second):
        assert sorted(
            row.seq for row in jobs.assign_keys(spark, snapshot).collect()
        ) == [1, 2]
