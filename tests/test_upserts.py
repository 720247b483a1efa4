"""Tests for tables maintained by incremental batch upserts."""

from datetime import date, datetime
from decimal import Decimal

from tests.support.row_rules import pending, stored
from tests.support.tables import (
    assert_same_rows,
    number_rows,
    read_tables,
    records,
    run_sql,
    write_table,
    write_tables,
)
from vitrina import jobs
from vitrina.equivalent_sql import equivalent_sql
from vitrina.plans.staff.shifts import upsert_shifts
from vitrina.plans.tickets.revenue import daily_sales
from vitrina.schema.tables import WORKER_DETAILS, WORKER_ID
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import Journal


def test_daily_revenue_matches_full_recompute_across_intake_runs(
    spark, folder_of, tmp_path
):
    tables = read_tables(folder_of("messy-3"))
    requests = tables.pop("solicitud_ticket")
    source = write_tables(tmp_path / "start", **tables)
    columns = ("id_museo", "fecha", "n_tickets", "total_ingresos")
    jobs.merge_daily_revenue(spark, source, tmp_path / "daily")

    for run in range(3):
        inbox = tmp_path / f"inbox-{run}"
        batch = requests[80 * run : 80 * run + 120]
        write_table(inbox / "solicitud_ticket.parquet", "solicitud_ticket", batch)
        jobs.issue_tickets(spark, source, tmp_path / f"run-{run}", inbox=inbox)
        source = tmp_path / f"run-{run}"
        expected = records(daily_sales(Dataset(spark, source).read("ticket")))
        # "daily" is initialized before any intake run, and "later" after the first run.
        for output, replay_inbox in [
            ("daily", None),
            ("daily", inbox),
            ("later", inbox),
        ]:
            merged = jobs.merge_daily_revenue(
                spark, source, tmp_path / output, inbox=replay_inbox
            )
            assert_same_rows(records(merged.select(*columns)), expected)
    assert sum(row["n_tickets"] for row in expected) > len(tables["ticket"])


def test_artist_upsert_is_idempotent_after_partial_load(spark, folder_of, tmp_path):
    source = folder_of("messy-3")
    output = tmp_path / "artists"
    tables = read_tables(source)
    subset = write_tables(
        tmp_path, obra=stored(tables, "obra") + pending(tables, "obra")[20:]
    )

    for batch in (subset, source, source):
        artists = jobs.upsert_artists(spark, batch, output)

    assert_same_rows(
        records(artists), run_sql(equivalent_sql()["upsert_artists"], source)
    )
    reject_codes = {
        row.reject_code for row in Journal(spark, output).read("quarantine").collect()
    }
    assert {"birth_required", "death_not_after_birth"} <= reject_codes


def test_shift_upsert_keeps_latest_valid_value_even_if_null(spark, tmp_path):
    july, august = date(2025, 7, 1), date(2025, 8, 1)
    assignments = spark.createDataFrame(
        [
            (1, 1, 10, 5, july, "matutino"),
            (2, 1, 10, 5, august, "vesperino"),
            (3, 1, 10, 5, july, None),
            (4, 1, 10, 5, august, "vespertino"),
            (5, 1, 10, 6, july, "nocturno"),
            (6, 2, 10, 5, july, "nocturno"),
            (7, 1, 10, 5, None, "nocturno"),
        ],
        f"seq long, id_museo long, id_estructura_fisica long, {WORKER_ID} long, mes_ano date, "
        "turno string",
    )
    spaces = spark.createDataFrame(
        [(1, 10)], "id_museo long, id_estructura_fisica long"
    )
    workers = spark.createDataFrame([(5,)], f"{WORKER_ID} long")

    for batch in (assignments.filter("seq < 3"), assignments, assignments):
        roster = upsert_shifts(batch, spaces, workers, tmp_path)

    entries = roster.select("mes_ano", "turno", "n_updates").collect()
    assert sorted(entries) == [(july, None, 1), (august, "vesperino", 0)]
    rejected = (
        Journal(spark, tmp_path)
        .read("quarantine")
        .select("seq", "reject_code")
        .collect()
    )
    assert dict(rejected) == {4: "domain", 5: "orphan", 6: "orphan", 7: "required"}


def test_daily_revenue_is_corrected_when_pending_requests_are_repriced(spark, tmp_path):
    def write_dataset(name, prices):
        hours = [
            {"dia": day, "hora_apertura": 0, "hora_cierre": 10**11}
            for day in range(1, 8)
        ]
        price_rows = [
            {
                "fecha_inicio": datetime(2020, 1, 1),
                "tipo_ticket": kind,
                "precio": Decimal(price),
            }
            for kind, price in prices.items()
        ]
        requests = [
            {
                "seq": n,
                "id_museo": 1,
                "tipo_ticket": kind,
                "fecha_hora_ticket": datetime(2026, 1, n),
            }
            for n, kind in enumerate(["adulto", "niño", "tercera edad"], 1)
        ]
        museum = {"id_museo": 1, "horario": hours, "tarifas": price_rows}
        return write_tables(tmp_path / name, museo=[museum], solicitud_ticket=requests)

    def merge_revenue(source):
        daily_rows = jobs.merge_daily_revenue(
            spark, source, tmp_path / "daily"
        ).collect()
        return {
            row.fecha.day: (row.n_tickets, row.total_ingresos) for row in daily_rows
        }

    assert merge_revenue(write_dataset("asked", {"adulto": 10, "niño": 4})) == {
        1: (1, 10),
        2: (1, 4),
    }
    jobs.issue_tickets(
        spark,
        write_dataset("repriced", {"adulto": 12, "tercera edad": 6}),
        tmp_path / "sold",
    )
    for _ in range(2):
        assert merge_revenue(tmp_path / "sold") == {1: (1, 12), 3: (1, 6)}


def test_pending_shifts_update_roster_and_guard_coverage(spark, tmp_path):
    july = date(2025, 7, 1)

    def make_shift(worker_id, shift, name=None):
        # Worker details are synthetic test data.
        details = (
            dict(zip(WORKER_DETAILS, [name, "Sol", worker_id, "vigilancia"]))
            if name
            else {}
        )
        base_row = {"id_museo": 1, "id_estructura_fisica": 1, "mes_ano": july}
        return {**base_row, WORKER_ID: worker_id, "turno": shift, **details}

    roster = [
        make_shift(1, "matutino", "Ana"),
        make_shift(1, None, "Ana"),
        make_shift(2, None),
    ]
    requests = [
        make_shift(1, "nocturno", "Otra"),
        make_shift(2, "vesperino"),
        make_shift(2, "vesperino", "Bo"),
    ]
    requests += [
        make_shift(3, "matutino", "Cy"),
        make_shift(3, None),
        make_shift(3, "tarde"),
    ]
    room = {"id_museo": 1, "id_museo_sala": 1, "id_estructura_fisica": 1, "id_sala": 1}
    source = write_tables(
        tmp_path / "source",
        asignacion_mensual=number_rows(roster, False) + number_rows(requests, True, 11),
        estructura=number_rows(
            [{"clase": "fisica", "id_museo": 1}], False, key="id_estructura"
        ),
        sala_exposicion=[room],
        historico_obra_movimiento=number_rows([{**room, "fecha_inicio": july}], False),
    )
    assert sorted(
        jobs.register_assignments(spark, source, tmp_path / "next").collect()
    ) == [
        (11, None, "updated", None),
        (12, "unknown_worker", None, None),
        (13, None, "updated", None),
        (14, None, "inserted", None),
        (15, None, "updated", "matutino"),
        (16, "domain", None, None),
    ]
    actual_df = Dataset(spark, tmp_path / "next").read("asignacion_mensual")
    assert sorted(actual_df.select("seq", "turno", "nombre_empleado_mv").collect()) == [
        (1, "nocturno", "Ana"),
        (2, "nocturno", "Ana"),
        (3, "vesperino", "Bo"),
        (14, None, "Cy"),
    ]
    coverage = jobs.guard_coverage(spark, tmp_path / "next").select(
        "turno", "n_unguarded"
    )
    assert dict(coverage.collect()) == {"matutino": 1, "vesperino": 0, "nocturno": 0}
    assert (
        jobs.register_assignments(spark, tmp_path / "next", inbox=source).collect()
        == []
    )
