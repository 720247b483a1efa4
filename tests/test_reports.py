"""Tests for the reports against hand-computed results on a small museum dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support.tables import number_rows, write_tables
from vitrina import jobs

MONDAY_HOURS = [{"dia": 1, "hora_apertura": 0, "hora_cierre": 1}]
PRICES = [
    {"fecha_inicio": datetime(2025, 1, 1), "precio": 10, "tipo_ticket": "adulto"},
    {
        "fecha_inicio": datetime(2025, 3, 9, 9),
        "fecha_fin": date(2025, 3, 12),
        "precio": 8,
        "tipo_ticket": "adulto",
    },
]


def march_date(day):
    return date(2025, 3, day)


def make_rows(columns, *rows, **defaults):
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


TABLES = {
    "museo": make_rows(
        "id_museo nombre pais ciudad horario tarifas",
        (1, "A", "P", "X", MONDAY_HOURS, PRICES),
        (2, "B", "P", "Y"),
        (3, "C", None, "X"),
    ),
    # The first museum sells one ticket on each of the five Mondays of March.
    "ticket": make_rows(
        "id_museo id_ticket precio fecha_hora_ticket",
        *((1, day, 10, march_date(day)) for day in (3, 10, 17, 24)),
        (1, 31, 31, march_date(31)),
        (2, 1, 5, march_date(1)),
        tipo_ticket="adulto",
    ),
    "solicitud_ticket": make_rows(
        "seq id_museo fecha_hora_ticket",
        *[(1, 1, datetime(2025, 3, 18, 23))] * 2,
        (2, 1, datetime(2025, 3, 19)),
    ),
    "evento": make_rows(
        "seq id_museo id_evento fecha_inicio_evento fecha_fin_evento "
        "cantidad_asistentes costo_persona",
        (1, 1, 1, march_date(24), march_date(31), 7, 2),
        (2, 3, 2, march_date(1), march_date(2), 1, None),
        pendiente=False,
    ),
    "obra": make_rows(
        "id_obra nombre_obra",
        *enumerate(["El Niño", " el  nino", "El Niño", "Mar", "Mar"], 1),
        pendiente=False,
    ),
    "historico_obra_movimiento": make_rows(
        "seq id_obra id_museo_sala id_museo_coleccion fecha_inicio fecha_fin "
        "valor_obra id_empleado",
        (1, 1, 2, 2, date(2023, 5, 1), date(2024, 12, 28), 100, 1),
        (2, 1, 1, 1, date(2024, 12, 31), None, 150, 1),
        (3, 2, 1, 2, march_date(1), None, 40, 3),
        **dict.fromkeys(["id_estructura_fisica", "id_estructura_org_coleccion"], 2),
        **{"id_sala": 1, "id_coleccion": 1, "id_museo_empleado": 1, "pendiente": False},
        **{"tipo_obtencion": "comprado", "destacada": "si"},
    ),
    "empleado_profesional": make_rows(
        "id_empleado_prof idiomas", (1, [7, 7, 8]), (2, [7]), (3, [9]), pendiente=False
    ),
    "historico_empleado": number_rows(
        make_rows(
            "id_empleado id_estructura_org rol_empleado fecha_inicio fecha_fin",
            (1, 2, "curador", date(2024, 1, 1), None),
            (2, 1, "director", march_date(1), None),
            (3, 2, "curador", date(2024, 6, 1), march_date(5)),
            id_museo=1,
        ),
        False,
    ),
    "estructura": make_rows(
        "clase id_estructura nombre id_jerarquia_estructura direccion",
        ("organizacional", 1, "Dirección"),
        ("organizacional", 2, "Pintura", 1),
        ("fisica", 1, "Sede", None, "Plaza 1"),
        ("fisica", 2, "Piso", 1),
        **{"id_museo": 1, "id_jerarquia_museo": 1, "pendiente": False},
    ),
    "sala_exposicion": make_rows(
        "id_sala nombre_sala id_estructura_fisica fecha_ini_cierre fecha_fin_cierre "
        "orden_recorrido",
        (1, "Norte", 2, march_date(15), march_date(16), 1),
        (2, "Sur", 9, march_date(17), march_date(18), 2),
        **{
            "id_museo": 1,
            "id_museo_coleccion": 1,
            "id_estructura_org": 2,
            "id_coleccion": 1,
        },
    ),
    "coleccion_permanente": make_rows(
        "id_coleccion id_museo id_estructura_org nombre_coleccion",
        (1, 1, 2, "Óleos"),
        pendiente=False,
    ),
}

EXPECTED = {
    "museum_scorecard": [
        (1, "A", "P", 71, 12, 2, 2, 1, 1),
        (2, "B", "P", 5, 1, 0, 0, 2, 2),
        (3, "C", None, 0, 1, 0, 0, 1, 2),
    ],
    "revenue_by_place": [
        ("museo", 2025, "P", "X", 1, 5, 71),
        ("museo", 2025, "P", "Y", 2, 1, 5),
        ("ciudad", 2025, "P", "X", None, 5, 71),
        ("ciudad", 2025, "P", "Y", None, 1, 5),
        ("pais", 2025, "P", None, None, 6, 76),
        ("total", 2025, None, None, None, 6, 76),
    ],
    "revenue_per_open_day": [
        (1, march_date(1), 4, 1, 71, 17.75),
        (2, march_date(1), 0, 0, 5, None),
        (3, march_date(1), 0, 0, 0, None),
    ],
    "revenue_spikes": [(1, march_date(31), 1, 31, 10)],
    "event_ticket_sales": [(1, 1, 1, 2, 41, 1, 14), (2, 3, 2, 0, 0, 0, None)],
    "find_title_variants": [("el nino", 3, 2, 1)],
    "audit_ticket_prices": [
        (1, 10, 10, "adulto", march_date(10), 8, "overcharged"),
        (1, 31, 31, "adulto", march_date(31), 10, "overcharged"),
        (2, 1, 5, "adulto", march_date(1), None, "no_price"),
    ],
    "audit_placement_history": [(1, 1, 2, "gap", 3)],
    "price_timeline": [
        (1, "adulto", date(2025, 1, 1), march_date(9), 10),
        (1, "adulto", march_date(10), march_date(12), 8),
        (1, "adulto", march_date(13), None, 10),
    ],
    "closure_periods": [(1, march_date(15), march_date(18), 2, 1)],
    "holdings_value_by_year": [
        (2, 2023, 1, 1, 100),
        (1, 2024, 1, 1, 150),
        (1, 2025, 1, 1, 150),
        (2, 2025, 1, 1, 40),
    ],
    "work_transfers": [(2, 1, 1, 1, 1, 150)],
    "works_without_keeper": [(3, 2, 1, 3, 40, march_date(5))],
    "staff_headcount_by_year": [
        (1, "curador", 2024, 2, 2, 0),
        (1, "curador", 2025, 1, 0, 1),
        (1, "director", 2025, 1, 1, 0),
    ],
    "staff_language_coverage": [(1, 7, 2, 1, 1.0), (1, 8, 1, 1, 0.5)],
    "org_unit_rollup": [(1, 1, 2, 2, 1), (2, 1, 1, 1, 1)],
    "room_paths": [
        (1, 2, 1, 2, 1, "Plaza 1", "Sede > Piso"),
        (1, 9, 2, 0, None, None, None),
    ],
    "museum_exchange_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "reconcile_room_collections": [
        (1, 2, 1, 1, 2, 1, "Norte", "Óleos", 1, 1, "shown"),
        (1, 2, 1, 2, 2, 1, "Norte", None, None, 1, "unlisted"),
        (1, 9, 2, 1, 2, 1, "Sur", "Óleos", 2, 0, "empty"),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("network"), **TABLES)

    def run_report(name):
        return getattr(jobs, name)(spark, source).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    rows = reports[name].result()
    assert set(map(tuple, rows)) == set(EXPECTED[name]) and len(rows) == len(
        EXPECTED[name]
    )
