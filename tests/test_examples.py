"""Hand-computed cases that catch mistakes shared by a job and its reference implementation."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.tables import MUSEUM, number_rows
from vitrina import jobs

MICROS_PER_HOUR = 3_600_000_000


def test_issue_tickets_handles_schedule_closure_and_price_boundaries(run):
    hours = [
        {
            "dia": day,
            "hora_apertura": 9 * MICROS_PER_HOUR,
            "hora_cierre": 17 * MICROS_PER_HOUR,
        }
        for day in (2, 3)
    ]
    prices = [
        {
            "tipo_ticket": "adulto",
            "precio": Decimal(price),
            "fecha_inicio": start,
            "fecha_fin": end,
        }
        for price, start, end in [
            (10, datetime(2025, 1, 1), None),
            (12, datetime(2025, 7, 1, 8), date(2025, 7, 2)),
        ]
    ]
    cases = [
        ("adulto", datetime(2025, 7, 1, 10), (None, 10, 1)),
        ("adulto", datetime(2025, 7, 2, 17), (None, 12, 2)),
        ("adulto", datetime(2025, 7, 2, 17, 0, 0, 1), ("outside_hours", None, None)),
        ("adulto", datetime(2025, 7, 3, 10), ("no_schedule", None, None)),
        ("adulto", datetime(2025, 7, 8, 10), ("closed", None, None)),
        ("adulto", datetime(2025, 7, 9, 10), (None, 10, 3)),
        ("niño", datetime(2025, 7, 1, 10), ("no_price", None, None)),
    ]
    closed_on = date(2025, 7, 8)
    actual = run(
        jobs.issue_tickets,
        "reject_code precio id_ticket",
        museo=[{**MUSEUM, "horario": hours, "tarifas": prices}],
        sala_exposicion=[
            {
                "id_museo": 1,
                "fecha_ini_cierre": closed_on,
                "fecha_fin_cierre": closed_on,
            }
        ],
        solicitud_ticket=[
            {
                "seq": seq,
                "id_museo": 1,
                "tipo_ticket": ticket_type,
                "fecha_hora_ticket": timestamp,
            }
            for seq, (ticket_type, timestamp, _) in enumerate(cases)
        ],
    )
    assert actual == [expected for *_, expected in cases]


def make_july_event(start_day, end_day, **overrides):
    dates = {
        "fecha_inicio_evento": date(2025, 7, start_day),
        "fecha_fin_evento": date(2025, 7, end_day),
    }
    return {"id_museo": 1, "nombre_evento": "Taller", **dates, **overrides}


def test_rejected_booking_does_not_block_later_requests(run):
    requests = [
        make_july_event(*days) for days in [(1, 5), (5, 8), (7, 9), (20, 20), (22, 21)]
    ]
    codes = run(jobs.register_events, "reject_code", evento=number_rows(requests, True))
    assert codes == [None, "overlap", None, "too_short", "end_before_start"]


def test_rescheduling_frees_original_dates_for_later_requests(run):
    events = number_rows(
        [make_july_event(1, 3, id_evento=1), make_july_event(5, 7, id_evento=2)], False
    )
    changes = [
        make_july_event(3, 6, id_evento=1),
        make_july_event(7, 9, id_evento=2),
        make_july_event(3, 6, id_evento=1),
    ]
    result = run(
        jobs.reschedule_events,
        "reject_code fecha_inicio_evento",
        evento=events + number_rows(changes, True, first=3),
    )
    actual = [(code, start.day) for code, start in result]
    assert actual == [(None, 3), (None, 7), ("overlap", 3), (None, 7), (None, 3)]


@pytest.mark.parametrize(
    ("work", "wanted", "ranks"),
    [
        (4, 2, [1, 2, 4, 3]),
        (4, 99, [1, 2, 3, 4]),
        (4, None, [1, 2, 3, 4]),
        (2, 2, [1, 3, 4, 2]),
    ],
)
def test_move_to_occupied_rank_sorts_after_other_work_but_before_same_work(
    run, work, wanted, ranks
):
    def make_placement(work_id, rank):
        return {"id_museo_coleccion": 1, "id_obra": work_id, "orden_recomendado": rank}

    rows = number_rows([make_placement(n, n) for n in (1, 2, 3)], False)
    rows += number_rows([make_placement(work, wanted)], True, first=4)
    assert (
        run(jobs.replay_tour_ranks, "orden_recomendado", historico_obra_movimiento=rows)
        == ranks
    )


def test_compaction_caps_ranks_at_max_rank_plus_one(run):
    museum_ranks = [
        (1, 1),
        (1, None),
        (1, None),
        (1, None),
        (2, 3),
        (2, 3),
        (2, 2**63 - 1),
    ]
    rows = number_rows(
        [{"id_museo_coleccion": m, "orden_recomendado": r} for m, r in museum_ranks],
        False,
    )
    ranks = run(jobs.compact_ranks, "orden_recomendado", historico_obra_movimiento=rows)
    assert ranks == [1, 2, 2, 2, 1, 2, 3]


def test_insert_collections_shifts_later_positions_and_preserves_gaps(run):
    text_fields = dict.fromkeys(
        ["nombre_coleccion", "descripcion_caracteristica", "palabra_clave"], ""
    )
    rows = [
        {
            "id_museo": 1,
            "id_estructura_org": 1,
            "orden_recorrido": position,
            **text_fields,
        }
        for position in (1, 2, 5, 2, 2, 20)
    ]
    unit = {"id_museo": 1, "clase": "organizacional"}
    positions = run(
        jobs.insert_collections,
        "orden_recorrido",
        coleccion_permanente=number_rows(rows[:3], False, 1, "id_coleccion")
        + number_rows(rows[3:], True, 4, "id_coleccion"),
        estructura=number_rows([unit], False, 1, "id_estructura"),
    )
    assert positions == [1, 4, 7, 3, 2, 20]


def test_rejection_cascades_to_all_pending_descendants(run):
    space_types = ["nave", "edificio", "piso", "area seccion", "area seccion"]
    spaces = [
        {
            **MUSEUM,
            "clase": "fisica",
            "tipo": space_type,
            "id_jerarquia_estructura": parent_id,
        }
        for parent_id, space_type in zip([None, 1, 2, 3, 4], space_types)
    ]
    requests = number_rows(spaces, True, key="id_estructura")
    codes = run(jobs.register_spaces, "reject_code", estructura=requests)
    assert codes == ["parent_required", *["parent_missing"] * 4]


def test_rejects_unit_with_null_level_when_parent_level_is_unknown(run):
    unit = {"clase": "organizacional", "id_museo": 1, "id_jerarquia_museo": 1}
    units = number_rows([{**unit, "nivel": "Nivel 0"}], False, 1, "id_estructura")
    units += number_rows(
        [{**unit, "id_jerarquia_estructura": 1}], True, 2, "id_estructura"
    )
    assert (
        run(jobs.check_org_hierarchy, "reject_code", estructura=units)[1] == "bad_level"
    )
    assert run(jobs.register_org_units, "reject_code", estructura=units) == [
        "bad_level"
    ]


def test_turnover_counts_only_completed_years(run):
    stints = [
        (date(2000, 1, 1), date(2010, 12, 31), (10, 2)),
        (date(2000, 1, 1), date(2011, 1, 1), (11, 1)),
        (date(2016, 2, 29), date(2021, 2, 28), (4, 3)),
        (date(2016, 2, 29), date(2021, 3, 1), (5, 2)),
        (date(2021, 2, 28), date(2016, 2, 29), (-4, 3)),
        (date(2016, 2, 29), None, (None, None)),
    ]
    history = [
        {"id_museo": museum, "id_empleado": 1, "fecha_inicio": start, "fecha_fin": end}
        for museum, (start, end, _) in enumerate(stints)
    ]
    actual = run(
        jobs.staff_turnover,
        "promedio_anios rotacion",
        museo=[{"id_museo": museum} for museum in range(len(stints))],
        historico_empleado=number_rows(history, False),
    )
    assert actual == [expected for *_, expected in stints]


TICKETS = [
    {
        "id_museo": 1,
        "precio": Decimal(price),
        "fecha_hora_ticket": date(2025, month, day),
    }
    for price, month, day in [(10, 7, 1), (5, 7, 1), (7, 7, 2), (3, 8, 1)]
]


@pytest.mark.parametrize(
    ("job", "parameters", "totals"),
    [
        (jobs.revenue_summary, {"mode": "dia"}, [15]),
        (jobs.revenue_summary, {"mode": "mes"}, [15, 7]),
        (jobs.revenue_summary, {"mode": "año"}, [22, 3]),
        (jobs.revenue_summary, {"mode": "dia", "month": None}, [15, 3]),
        (jobs.revenue_summary, {"museum_id": 2}, []),
        (jobs.revenue_by_period, {"mode": "año", "day": 1}, [15, 3]),
        (jobs.revenue_by_period, {"mode": "mes", "month": 7, "museum_id": 1}, [15, 7]),
        (jobs.revenue_by_period, {"mode": "semana"}, [25]),
        (jobs.revenue_by_period, {"month": 13}, []),
        (jobs.revenue_by_period, {"year": 2024}, []),
    ],
)
def test_revenue_modes_and_filters(run, job, parameters, totals):
    assert run(job, "total_ingresos", parameters, ticket=TICKETS) == totals


def test_unknown_summary_mode_raises_value_error(run):
    with pytest.raises(ValueError, match="semana"):
        run(jobs.revenue_summary, "modo", {"mode": "semana"})


@pytest.mark.parametrize(("year", "visits"), [(2025, 34), (2026, 0)])
def test_event_attendance_is_attributed_to_start_year(run, year, visits):
    dates = {
        "fecha_inicio_evento": date(2025, 12, 31),
        "fecha_fin_evento": date(2026, 1, 2),
    }
    events = number_rows([{"id_museo": 1, "cantidad_asistentes": 30, **dates}], False)
    parameters = {"museum_id": 1, "year": year}
    actual = run(
        jobs.annual_visits, "total_visitas", parameters, ticket=TICKETS, evento=events
    )
    assert actual == [visits]


@pytest.mark.parametrize(
    ("search", "featured", "collections"),
    [
        ("DE ARTE", 1, 1),
        ("m_seo%arte", 1, 1),
        ("árte", 0, 0),
        ("100\\%", 1, 1),
        ("arte\\%", 0, 0),
        ("ar\\te\\", 0, 0),
        ("", 1, 0),
        (None, 1, 0),
    ],
)
def test_itineraries_filter_by_museum_name(run, search, featured, collections):
    room = {"id_museo": 1, "id_estructura_fisica": 1, "id_sala": 1}
    collection_key = {
        "id_museo_coleccion": 1,
        "id_estructura_org": 1,
        "id_coleccion": 1,
    }
    placement = {**room, "id_museo_sala": 1, "id_obra": 1, "destacada": "Si"}
    tables = {
        "obra": number_rows([{}], False, key="id_obra"),
        "sala_exposicion": [{**room, **collection_key}],
        "coleccion_permanente": number_rows([{"id_museo": 1, **collection_key}], False),
        "historico_obra_movimiento": number_rows([placement], False),
    }
    row_counts = [
        len(run(job, "nombre_sala", {"search": search}, **tables))
        for job in (jobs.featured_itinerary, jobs.collection_itinerary)
    ]
    assert row_counts == [featured, collections]


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        (jobs.artist_sheet, {"artist_id": "id_artista"}),
        (jobs.artwork_sheet, {"title": "nombre_obra"}),
        (jobs.artwork_card, {"work_id": "id_obra"}),
        (jobs.room_tour, {"museum_id": "id_museo", "room_id": "id_sala"}),
        (jobs.ticket_revenue, {"museum_id": "id_museo"}),
        (jobs.staff_turnover, {"museum_id": "id_museo"}),
        (jobs.annual_visits, {"museum_id": "id_museo"}),
    ],
)
def test_key_filter_returns_matching_rows_of_full_report(
    spark, folder_of, job, filters
):
    all_rows = job(spark, folder_of("sf0.001")).collect()
    key_values = {column: all_rows[-1][column] for column in filters.values()}
    kwargs = {parameter: key_values[column] for parameter, column in filters.items()}
    expected = [row for row in all_rows if key_values.items() <= row.asDict().items()]
    actual = job(spark, folder_of("sf0.001"), **kwargs).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
