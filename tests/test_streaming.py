"""Tests for streaming jobs across multiple micro-batches, with failures injected around commits."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.support.row_rules import pending, stored
from tests.support.tables import read_tables, records, write_table
from vitrina import jobs
from vitrina.equivalent_sql import equivalent_sql
from vitrina.sources.journal import Journal

UNORDERED_FEEDS = {
    "stream_issue_tickets": "solicitud_ticket",
    "stream_hourly_demand": "solicitud_ticket",
    "stream_sales_bursts": "solicitud_ticket",
    "stream_monthly_revenue": "ticket",
    "stream_work_locations": "historico_obra_movimiento",
}
ORDERED_FEEDS = {
    "stream_placements": "historico_obra_movimiento",
    "stream_event_bookings": "evento",
    "stream_stint_history": "historico_empleado",
}
FEEDS = ORDERED_FEEDS | UNORDERED_FEEDS


class PowerCut(Exception):
    pass


def split_into_micro_batches(job, tables):
    rows = pending(tables, FEEDS[job]) if job in ORDERED_FEEDS else tables[FEEDS[job]]
    initial_rows = stored(tables, FEEDS[job]) if job in ORDERED_FEEDS else []
    size = len(rows) // 3
    return [initial_rows + rows[:size], rows[size : 2 * size], rows[2 * size :]]


@pytest.fixture(scope="module")
def interrupted(spark, folder_of, tmp_path_factory):
    """Return a future of each stream's result after one pre-commit and one post-commit failure."""
    tables = read_tables(folder_of("messy-3"))
    root = tmp_path_factory.mktemp("streams")
    original_commit, attempted = Journal.commit, set()

    def failing_commit(journal, batch_id, build):
        should_fail = batch_id in (2, 3) and (journal.folder, batch_id) not in attempted
        attempted.add((journal.folder, batch_id))
        if not (should_fail and batch_id == 2):
            original_commit(journal, batch_id, build)
        if should_fail:
            raise PowerCut

    def run_stream(job):
        source = root / job / "source"
        output = root / job / "output"
        for name in tables.keys() - {FEEDS[job]}:
            write_table(source / f"{name}.parquet", name, tables[name])
        for index, rows in enumerate(split_into_micro_batches(job, tables)):
            write_table(
                source / f"{FEEDS[job]}.parquet" / f"{index}.parquet", FEEDS[job], rows
            )
            if index:
                with pytest.raises(Exception, match="PowerCut"):
                    getattr(jobs, job)(spark, source, output)
            result = getattr(jobs, job)(spark, source, output)
        return records(result)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(FEEDS)) as pool:
        patch.setattr(Journal, "commit", failing_commit)
        return {job: pool.submit(run_stream, job) for job in FEEDS}


def test_resume_fails_when_journal_has_no_stream_progress(spark, folder_of, tmp_path):
    Journal(spark, tmp_path).commit(1, lambda: {"monthly_revenue": spark.range(1)})
    with pytest.raises(FileNotFoundError, match="progress"):
        jobs.stream_monthly_revenue(spark, folder_of("messy-3"), tmp_path)


def test_stream_can_start_with_empty_source(spark, folder_of, tmp_path):
    feed = Path(tmp_path, "ticket.parquet")
    output = tmp_path / "output"
    feed.mkdir()
    assert jobs.stream_monthly_revenue(spark, tmp_path, output).isEmpty()

    tickets = read_tables(folder_of("messy-3"))["ticket"]
    for index in (0, 1):
        write_table(feed / f"{index}.parquet", "ticket", tickets[index::2])
    totals = jobs.stream_monthly_revenue(spark, tmp_path, output, files_per_batch=1)

    assert sum(row.n_tickets for row in totals.collect()) == len(tickets)
    assert Journal(spark, output).last_commit == 2
