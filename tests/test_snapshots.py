"""Tests for compacting, diffing and auditing successive snapshots."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import one_by_one
from tests.support.relational import to_relational_tables
from tests.support.row_rules import pending, stored
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    records,
    write_table,
    write_tables,
)
from vitrina import jobs
from vitrina.plans.database import compaction
from vitrina.plans.database.changes import compare_table
from vitrina.plans.database.relational import SOURCE_TABLE_LINEAGE
from vitrina.plans.events.rescheduling import RESCHEDULE_EVENTS
from vitrina.plans.intake import run_jobs
from vitrina.plans.staff.assignments import REGISTER_ASSIGNMENTS
from vitrina.plans.staff.stints import APPEND_STINTS
from vitrina.plans.structure.collections import INSERT_COLLECTIONS
from vitrina.schema.relational import COLLECTION_ROOMS, RELATIONAL_TABLES
from vitrina.schema.tables import (
    ALL_TABLES,
    EMPLOYEES,
    HISTORY_NOTES,
    ROOM_LINKS,
    STINTS,
    TABLES,
)
from vitrina.sources.dataset import Dataset
from vitrina.sources.parts import FILE_ROWS_CONF, partition_year
from vitrina.sources.snapshot import find_snapshot, publish

CHANGE_TYPES = ("inserted", "deleted", "updated", "unchanged")


def rows_by_key(rows, table):
    row_counts = defaultdict(Counter)
    for row in rows:
        row_counts[tuple(map(row.get, table.key))][
            tuple(map(row.get, table.columns))
        ] += 1
    return row_counts


def read_rows(spark, folder, name):
    return records(Dataset(spark, folder).read(name))


@pytest.fixture(scope="module")
def grown(spark, folder_of, tmp_path_factory):
    """Build a ticket table from 100 source files, then append to it in two intake runs."""
    root = tmp_path_factory.mktemp("grown")
    tables = read_tables(folder_of("messy-3"))
    tickets = tables.pop("ticket")
    requests = tables["solicitud_ticket"]
    for name, rows in {**tables, "solicitud_ticket": requests[:100]}.items():
        write_table(root / "start" / f"{name}.parquet", name, rows)
    for part in range(100):
        write_table(
            root / "start" / "ticket.parquet" / f"{part}.parquet",
            "ticket",
            tickets[part::100],
        )
    write_table(
        root / "inbox" / "solicitud_ticket.parquet", "solicitud_ticket", requests
    )
    jobs.issue_tickets(spark, root / "start", root / "first")
    jobs.issue_tickets(spark, root / "first", root / "second", root / "inbox")
    return root


def test_compaction_retry_merges_files_and_preserves_rows_and_logs(
    spark, grown, monkeypatch
):
    names = ["ticket", "obra", "accepted_issue_tickets", "quarantine_issue_tickets"]
    source = grown / "second"
    output = grown / "compact"
    compact = compaction._compacted
    settings = {"tables": ",".join(names), "file_rows": 25}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            compaction,
            "_compacted",
            lambda *args: 1 / 0 if args[1] == "obra" else compact(*args),
        )
        jobs.compact_snapshot(spark, source, output, **settings)
    assert find_snapshot(spark, output) is None

    report = {
        row.table_name: row
        for row in jobs.compact_snapshot(spark, source, output, **settings).collect()
    }
    for name in names:
        assert_same_rows(read_rows(spark, output, name), read_rows(spark, source, name))
    years = Counter(
        row["fecha_hora_ticket"].year for row in read_rows(spark, source, "ticket")
    )
    assert report["ticket"].n_parts_before > 100 and report["ticket"].n_parts == len(
        years
    )
    assert report["accepted_issue_tickets"].n_parts == 1
    for folder in Dataset(spark, output).parts("ticket").paths:
        files = [
            pq.read_table(path)
            for path in Path(folder.removeprefix("file:")).glob("*.parquet")
        ]
        assert {ts.as_py().year for file in files for ts in file[4]} == {
            partition_year(folder)
        }
        assert max(map(len, files)) <= 25 and len(files) <= 2 * ceil(
            years[partition_year(folder)] / 25
        )

    assert jobs.issue_tickets(spark, output, inbox=grown / "inbox").collect() == []
    jobs.compact_snapshot(spark, output, grown / "again", **settings)
    assert (
        find_snapshot(spark, grown / "again").tables
        == find_snapshot(spark, output).tables
    )


def test_update_results_are_independent_of_file_layout(spark, folder_of, tmp_path):
    """A small batch leaves most files untouched; rewritten event files contain pending bookings."""
    update_jobs = [
        APPEND_STINTS,
        INSERT_COLLECTIONS,
        REGISTER_ASSIGNMENTS,
        RESCHEDULE_EVENTS,
    ]
    tables = read_tables(folder_of("messy-3"))
    names = [job.feed.name for job in update_jobs]
    sampled = {
        name: stored(tables, name) + pending(tables, name)[::4] for name in names
    }
    unsplit = write_tables(tmp_path / "whole", **tables | sampled)
    split = tmp_path / "cut 100% + más"
    jobs.compact_snapshot(spark, unsplit, split, ",".join(names), file_rows=6)

    expected, _ = run_jobs(spark, update_jobs, unsplit, f"{unsplit}/next", inbox=None)
    actual, results = run_jobs(spark, update_jobs, split, f"{split}/next", inbox=None)
    for name, result in zip(names, results):
        assert_same_rows(records(actual.read(name)), records(expected.read(name)))
        n_files = len(Dataset(spark, split).read(name).inputFiles())
        assert 0 < len(result.written.tables[name].replaces) < n_files, name


@pytest.fixture(scope="module")
def small_files(spark):
    """Return a session configured to write four rows per file."""
    session = spark.newSession()
    session.conf.set(FILE_ROWS_CONF, 4)
    return session


def test_incremental_link_merge_matches_full_merge(small_files, folder_of, tmp_path):
    tables = read_tables(folder_of("messy-3"))
    name = ROOM_LINKS.name
    requests = pending(tables, name)
    initial_rows = stored(tables, name) + requests[: len(requests) // 2]
    source = write_tables(tmp_path / "source", **tables | {name: initial_rows})
    write_table(tmp_path / "inbox" / f"{name}.parquet", name, requests)
    jobs.merge_room_collections(small_files, source, tmp_path / "first")

    # Between runs, inject a separate file containing a link with a mostly null key.
    db = Dataset(small_files, tmp_path / "first")
    invalid_df = small_files.createDataFrame(
        [{"id_sala": -7}], COLLECTION_ROOMS.schema
    ).coalesce(1)
    carried = [(table_name, db.parts(table_name)) for table_name in db.names]
    publish(
        small_files,
        tmp_path / "spoilt",
        lambda: {"col_sal": invalid_df},
        carried=carried,
    )

    output = tmp_path / "second"
    inbox = tmp_path / "inbox"
    actual_df = jobs.merge_room_collections(
        small_files, tmp_path / "spoilt", output, inbox
    )
    expected = list(one_by_one.merge_room_collections(tables))
    assert_same_rows(records(actual_df), expected)
    assert len(read_rows(small_files, output, "col_sal")) == sum(
        row["linked"] for row in expected
    )
    quarantined = read_rows(small_files, output, "quarantine_col_sal")
    assert [row["id_sala"] for row in quarantined].count(-7) == 1


def test_repeated_purges_preserve_degree_ids_and_reference_no_purged_data(
    small_files, tmp_path
):
    def make_employee(employee_id, doc_id, is_pending):
        # Synthetic data. Names and degree titles embed the document ID to identify the person.
        degree = (
            f'{{"titulo": "who-{doc_id}-", "ano": "1999-1-1", "especialidad": "Óleo"}}'
        )
        name_columns = ["primer_nombre", "primer_apellido", "segundo_apellido"]
        return {
            **dict.fromkeys(name_columns, f"who-{doc_id}-"),
            **{
                "id_empleado_prof": employee_id,
                "doc_identidad": doc_id,
                "pendiente": is_pending,
            },
            **{
                "fecha_nacimiento": date(1970, 1, 1),
                "idiomas": [3],
                "formaciones": f"[{degree}]",
            },
        }

    end_years = {2: 2005, 7: 2015, 21: 2015}
    stints = [
        {
            "seq": emp_id,
            "id_empleado": emp_id,
            "fecha_fin": date(year, 1, 1),
            "pendiente": False,
        }
        for emp_id, year in end_years.items()
    ]
    rows_by_file = {
        "early": [make_employee(n, n, False) for n in range(1, 11)],
        "late": [make_employee(n, n, False) for n in range(11, 21)],
        "hires": [make_employee(21, 21, True), make_employee(22, 22, True)],
        "refused": [make_employee(23, 7, True)],
    }
    source = tmp_path / "source"
    for name in TABLES.keys() - {EMPLOYEES.name}:
        write_table(
            source / f"{name}.parquet", name, stints if name == STINTS.name else []
        )
    for file, rows in rows_by_file.items():
        write_table(
            source / f"{EMPLOYEES.name}.parquet" / f"{file}.parquet",
            EMPLOYEES.name,
            rows,
        )
    jobs.register_employees(small_files, source, tmp_path / "hired")
    jobs.purge_former_staff(
        small_files, tmp_path / "hired", tmp_path / "once", date(2010, 1, 1)
    )
    jobs.purge_former_staff(small_files, tmp_path / "once", tmp_path / "twice")

    db = Dataset(small_files, tmp_path / "twice")
    retained_ids = [n for n in range(1, 23) if n not in end_years]
    for name in (EMPLOYEES.name, "emp_idi"):
        assert (
            sorted(row.id_empleado_prof for row in db.read(name).collect())
            == retained_ids
        )
    degrees = db.read("formacion_profesional").select(
        "id_empleado_prof", "id_formacion"
    )
    assert sorted(degrees.collect()) == [(n, n) for n in retained_ids]
    assert len(db.parts("formacion_profesional").replaces) == 2
    assert [Path(path).stem for path in db.parts(EMPLOYEES.name).delivered] == ["late"]

    paths = (
        path.removeprefix("file:") for name in db.names for path in db.parts(name).paths
    )
    content = str([pq.read_table(path).to_pylist() for path in paths])
    assert [n for n in range(1, 24) if f"who-{n}-" in content] == retained_ids


def test_diff_compares_rows_per_key_as_null_safe_multisets(spark):
    def make_df(*rows):
        dated_rows = [(museum_id, date(2000, 1, 1), text) for museum_id, text in rows]
        return spark.createDataFrame(dated_rows, HISTORY_NOTES.schema)

    old = make_df(
        (1, "a"), (1, "b"), (2, "a"), (3, None), (4, "a"), (None, "a"), (6, None)
    )
    new = make_df(
        (1, "b"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, ""),
        (5, "a"),
        (None, "A"),
        (6, None),
    )
    changes, summary = compare_table(old, new, HISTORY_NOTES)
    assert sorted(summary.drop("table_name").collect()) == [
        ("deleted", "", 1),
        ("inserted", "", 1),
        ("unchanged", "", 2),
        ("updated", "ano,hechos_hist,id_museo", 1),
        ("updated", "hechos_hist", 2),
    ]
    assert set(
        changes.select("id_museo", "hechos_hist", "n_old", "n_new").collect()
    ) == {
        *[
            (2, "a", 1, 2),
            (3, None, 1, 0),
            (3, "", 0, 1),
            (4, "a", 1, 0),
            (5, "a", 0, 1),
        ],
        *[(None, "a", 1, 0), (None, "A", 0, 1)],
    }


def test_applying_diff_reproduces_target_dataset(spark, folder_of, tmp_path):
    tables, others = (read_tables(folder_of(name)) for name in ("messy-1", "messy-3"))
    overrides = {
        name: others[name] for name in ("obra", "historico_empleado", "resumen_hist")
    }
    old = folder_of("messy-1")
    new = write_tables(tmp_path / "new", **tables | overrides)
    jobs.diff_snapshots(spark, old, new, tmp_path / "changes")
    jobs.apply_changes(spark, old, tmp_path / "changes", tmp_path / "applied")
    jobs.dump_database(spark, new, tmp_path / "wanted")

    actual, expected = (
        find_snapshot(spark, tmp_path / folder).tables
        for folder in ("applied", "wanted")
    )
    for name in expected:
        paths = (
            parts[name].paths[0].removeprefix("file:") for parts in (actual, expected)
        )
        assert_same_rows(*(pq.read_table(path).to_pylist() for path in paths))


def test_diff_of_snapshots_with_shared_files_matches_full_scan(
    spark, folder_of, tmp_path
):
    """Delete a third of each table's IDs, then reinsert half of those with unrelated rows."""
    old, new = folder_of("messy-1"), tmp_path / "new"
    carried = [
        (
            name,
            Dataset(spark, folder)
            .parts(name)
            .without(f"pmod(hash({table.columns[0]}), {rule}"),
        )
        for folder, rule in [(old, "3) = 0"), (folder_of("messy-3"), "6) > 0")]
        for name, table in ALL_TABLES.items()
    ]
    publish(spark, new, dict, carried=carried)
    summary = (
        jobs.diff_snapshots(spark, old, new)
        .groupBy("table_name", "change")
        .sum("n_keys")
    )
    actual = {(name, change): n_keys for name, change, n_keys in summary.collect()}

    new_tables = {name: read_rows(spark, new, name) for name in ALL_TABLES}
    states = [to_relational_tables(tables) for tables in (read_tables(old), new_tables)]
    for (_, column), names in SOURCE_TABLE_LINEAGE.items():
        for table in map(RELATIONAL_TABLES.get, names):
            assert column in table.key
            before, after = (rows_by_key(state[table.name], table) for state in states)
            n_unchanged = sum(after.get(key) == rows for key, rows in before.items())
            assert [actual.get((table.name, change), 0) for change in CHANGE_TYPES] == [
                len(after.keys() - before.keys()),
                len(before.keys() - after.keys()),
                len(before.keys() & after.keys()) - n_unchanged,
                n_unchanged,
            ], table.name


def test_incremental_audit_matches_full_audit_after_inserts_and_deletes(
    spark, folder_of, tmp_path
):
    source = folder_of("messy-1")
    initial_audit = records(jobs.audit_snapshot(spark, source, tmp_path / "audit"))
    assert_same_rows(initial_audit, list(one_by_one.audit_dataset(read_tables(source))))

    # For each table, delete a third of the rows and append a quarter of an unrelated dataset's rows.
    carried = [
        (
            name,
            Dataset(spark, folder)
            .parts(name)
            .without(f"pmod(hash({table.row_id}), {rule}"),
        )
        for folder, rule in [(source, "3) = 0"), (folder_of("messy-3"), "4) > 0")]
        for name, table in TABLES.items()
    ]
    publish(spark, tmp_path / "next", dict, carried=carried)
    incremental_audit = jobs.audit_snapshot(
        spark, tmp_path / "next", tmp_path / "updated", earlier=tmp_path / "audit"
    )
    tables = {name: read_rows(spark, tmp_path / "next", name) for name in TABLES}
    assert_same_rows(records(incremental_audit), list(one_by_one.audit_dataset(tables)))
    orphans = records(jobs.list_orphans(spark, tmp_path / "next", tmp_path / "updated"))
    assert orphans
    assert_same_rows(
        orphans, records(jobs.check_foreign_keys(spark, tmp_path / "next"))
    )
