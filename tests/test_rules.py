"""Tests for every reject code and inclusive boundary, using hand-written expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.tables import number_rows
from vitrina import jobs

ROOM = {"id_museo_sala": 1, "id_estructura_fisica": 1, "id_sala": 1}
JOB_ASSIGNMENT = {"id_empleado": 1, "id_museo": 1, "id_estructura_org": 1}
PLAN = {"id_obra": 1, "id_historico_obra_movimiento": 1}
RANK_COLUMN = "orden_recomendado"


def may_date(day):
    return day and date(2025, 5, day)


def make_placement(start=None, end=None, **overrides):
    dates = {"fecha_inicio": may_date(start), "fecha_fin": may_date(end)}
    return {"id_obra": 1, "id_museo_coleccion": 1, **ROOM, **dates, **overrides}


def make_history(existing_rows, requests):
    return number_rows(existing_rows, False) + number_rows(requests, True, 101)


@pytest.fixture
def expect(run):
    """Return a helper that asserts the result of each request in ``cases``, given ``existing_rows``."""

    def assert_results(
        job,
        columns,
        existing_rows,
        cases,
        table="historico_obra_movimiento",
        **other_tables,
    ):
        requests, expected = zip(*cases)
        actual = run(
            job,
            columns,
            **{table: make_history(existing_rows, requests)},
            **other_tables,
        )
        assert actual[-len(cases) :] == list(expected)

    return assert_results


def make_hierarchy(structure_class, value_column, nodes):
    rows = [
        {
            "clase": structure_class,
            "id_museo": 1,
            "id_jerarquia_museo": 1,
            value_column: value,
            "id_jerarquia_estructura": parent,
            **dict(*overrides),
        }
        for value, parent, _, *overrides in nodes
    ]
    return number_rows(rows, False, key="id_estructura")


def test_org_hierarchy_rules(run):
    units = [
        ("Nivel 1", None, None),
        ("Nivel 2", 1, None),
        ("Nivel 2", 3, "self_parent"),
        ("Nivel 2", None, "parent_required"),
        ("Nivel 2", 99, "parent_missing"),
        ("Nivel 4", 2, "bad_level"),
        ("Nivel 4", 6, "bad_level"),
        ("Nivel 2", 1, None, {"id_museo": 2}),
    ]
    actual = run(
        jobs.check_org_hierarchy,
        "reject_code",
        estructura=make_hierarchy("organizacional", "nivel", units),
    )
    assert actual == [unit[2] for unit in units]


def test_space_hierarchy_rules(run):
    spaces = [
        ("edificio", None, None, {"direccion": "Calle 1"}),
        ("piso", 1, None),
        ("area seccion", 2, None),
        ("piso", 4, "self_parent"),
        ("piso", 1, "other_museum", {"id_museo": 2}),
        ("piso", None, "parent_required"),
        ("piso", 1, "address_not_allowed", {"direccion": ""}),
        ("piso", 99, "parent_missing"),
        ("area seccion", 1, "floor_expected"),
        ("piso", 2, "area_expected"),
        (None, 3, "parent_is_leaf"),
        (None, 1, None),
    ]
    actual = run(
        jobs.check_space_hierarchy,
        "reject_code",
        estructura=make_hierarchy("fisica", "tipo", spaces),
    )
    assert actual == [space[2] for space in spaces]


def test_duplicate_title_requires_exact_match(run):
    works = number_rows([{"nombre_obra": "Sol"}], False, 1, "id_obra")
    works += number_rows(
        [{"nombre_obra": title} for title in ("Sol", "sol", "sol")], True, 2, "id_obra"
    )
    codes = ["duplicate_title", None, "duplicate_title"]
    assert run(jobs.check_duplicate_works, "reject_code", obra=works) == codes


def event(start, end, id_evento=None):
    dates = {"fecha_inicio_evento": may_date(start), "fecha_fin_evento": may_date(end)}
    return {"id_museo": 1, "id_evento": id_evento, "nombre_evento": "e", **dates}


def test_event_overlap_includes_boundary_days(expect):
    cases = [
        (event(1, 9), (None, 0, None)),
        (event(1, 10), ("overlap", 1, 1)),
        (event(12, 20), ("overlap", 2, 1)),
        (event(13, 19), (None, 0, None)),
        (event(11, 11), ("too_short", 1, 1)),
        (event(12, 20, id_evento=1), ("overlap", 1, 2)),
        (event(21, 1), ("too_short", 1, 2)),
        (event(None, 22), ("overlap", 1, 2)),
    ]
    existing_rows = [event(10, 12, 1), event(20, 22, 2)]
    expect(
        jobs.check_event_overlap,
        "reject_code n_conflicts first_conflict_seq",
        existing_rows,
        cases,
        "evento",
    )


@pytest.mark.parametrize("job", [jobs.register_events, jobs.stream_event_bookings])
def test_booking_rules(expect, job):
    cases = [
        (event(3, 2), "end_before_start"),
        (event(2, 2), "too_short"),
        (event(2, 3), None),
    ]
    cases += [(event(3, 4), "overlap"), (event(10, 10), "overlap"), (event(4, 9), None)]
    expect(job, "reject_code", [event(10, 12, 1)], cases, "evento")


def test_only_open_featured_placement_occupies_featured_slot(expect):
    existing_rows = [
        make_placement(1, 2, destacada="si", id_sala=2),
        make_placement(1, destacada="si"),
    ]
    cases = [
        (make_placement(3, 4, destacada="si"), ("featured_taken", 2)),
        (make_placement(3, destacada="no"), (None, None)),
        (make_placement(3, destacada="si", id_sala=2), (None, None)),
    ]
    expect(jobs.check_featured_slot, "reject_code holder_seq", existing_rows, cases)


def test_reused_placement_id_requires_strictly_later_start(expect):
    reused = {"id_historico_obra_movimiento": 7, "id_obra": 2}
    cases = [
        (make_placement(5, **reused), "reused_id_not_later"),
        (make_placement(6, **reused), None),
        (make_placement(1), None),
    ]
    expect(
        jobs.check_reused_placement_id,
        "reject_code",
        [make_placement(5, id_historico_obra_movimiento=7)],
        cases,
    )


def test_placement_date_rules(expect):
    cases = [
        (make_placement(20, 21, orden_recomendado=1), ("rank_on_closed", may_date(5))),
        (make_placement(20, 20), ("end_not_after_start", may_date(5))),
        (make_placement(5), ("start_not_latest", may_date(5))),
        (make_placement(6, 7), (None, may_date(5))),
        (make_placement(6), ("start_not_latest", may_date(6))),
    ]
    expect(
        jobs.check_placement_dates,
        "reject_code latest_start",
        [make_placement(5)],
        cases,
    )


def test_death_date_requires_earlier_birth_date(run):
    lifespans = [(1, 2), (None, 2), (2, 2), (None, None)]
    artists = [
        None,
        *(
            {"fecha_nacimiento": may_date(born), "fecha_muerte": may_date(died)}
            for born, died in lifespans
        ),
    ]
    works = number_rows([{"artistas": artists}], False, key="id_obra")
    actual = run(jobs.check_artist_lifespan, "entry_no reject_code", obra=works)
    assert actual == [(3, "birth_required"), (4, "death_not_after_birth")]


def make_maintenance_tables(records, pending):
    roles = [
        (1, 10, "curador"),
        (10, 12, "restaurador"),
        (14, 14, "director"),
        (16, None, None),
    ]
    stints = [
        {
            **JOB_ASSIGNMENT,
            "fecha_inicio": may_date(start),
            "fecha_fin": may_date(end),
            "rol_empleado": role,
        }
        for start, end, role in roles
    ]
    plans = [
        {"id_mantenimiento_obra": 1, "tipo_resposable": "restaurador"},
        {"id_mantenimiento_obra": 2},
    ]
    maintenance_rows = [
        {
            **JOB_ASSIGNMENT,
            **PLAN,
            "id_mantenimiento_obra": 1,
            "observaciones": "",
            **row,
        }
        for row in records
    ]
    return {
        "historico_empleado": number_rows(stints, False),
        "historico_obra_movimiento": number_rows([{**PLAN, "planes": plans}], False),
        "historico_mantenimiento_realizado": number_rows(
            maintenance_rows, pending, key="id_historico_mant_re"
        ),
    }


def test_maintenance_is_matched_to_latest_stint_active_on_start_date(run):
    cases = [
        ({"fecha_inicio": may_date(9)}, ("role_mismatch", None)),
        (
            {"fecha_inicio": may_date(10), "fecha_fin": may_date(10)},
            (None, may_date(10)),
        ),
        ({"fecha_inicio": may_date(12)}, (None, may_date(10))),
        (
            {"fecha_inicio": may_date(12), "fecha_fin": may_date(11)},
            ("end_before_start", None),
        ),
        ({"fecha_inicio": may_date(13)}, ("employee_inactive", None)),
        (
            {"fecha_inicio": may_date(13), "id_mantenimiento_obra": 3},
            ("plan_missing", None),
        ),
        ({"fecha_inicio": may_date(14)}, ("role_not_allowed", None)),
        ({"fecha_inicio": date(9999, 1, 1)}, ("stint_missing", None)),
        (
            {"fecha_inicio": may_date(11), "observaciones": "o" * 250},
            (None, may_date(10)),
        ),
        (
            {"fecha_inicio": may_date(11), "observaciones": "o" * 251},
            ("too_long", None),
        ),
    ]
    tables = make_maintenance_tables([row for row, _ in cases], pending=True)
    actual = run(
        jobs.register_maintenance, "reject_code fecha_inicio_hist_empleado", **tables
    )
    assert actual == [expected for _, expected in cases]


def test_recorded_maintenance_is_validated_against_referenced_stint(run):
    cases = [(10, 1, None), (2, 1, "stint_missing"), (14, 1, "role_not_allowed")]
    cases += [(10, 2, "plan_missing"), (1, 1, "role_mismatch")]
    records = [
        {"fecha_inicio_hist_empleado": may_date(day), "id_mantenimiento_obra": plan_id}
        for day, plan_id, _ in cases
    ]
    actual = run(
        jobs.check_maintenance_role,
        "reject_code",
        **make_maintenance_tables(records, pending=False),
    )
    assert actual == [code for *_, code in cases]


@pytest.mark.parametrize(
    ("listed", "codes"), [(24, [None, "orphan"]), (25, ["orphan", None])]
)
def test_employee_rules(run, listed, codes):
    def make_employee(document_id, degree_day=5, languages=(1,)):
        degrees = (
            f'[{{"titulo": "t", "ano": "{may_date(degree_day)}", "especialidad": "e"}}]'
        )
        names = dict.fromkeys(
            ["primer_nombre", "primer_apellido", "segundo_apellido"], "n"
        )
        qualifications = {"idiomas": languages, "formaciones": degrees}
        return {
            **names,
            **qualifications,
            "fecha_nacimiento": may_date(1),
            "doc_identidad": document_id,
        }

    employees = [
        make_employee(1, degree_day=6),
        make_employee(1),
        make_employee(1),
        make_employee(2, languages=[1, 1]),
    ]
    employees += [make_employee(3, languages=[24]), make_employee(4, languages=[1, 25])]
    actual = run(
        jobs.register_employees,
        "reject_code",
        {"as_of": may_date(5)},
        empleado_profesional=number_rows(employees, True, key="id_empleado_prof"),
        idioma=[{"id_idioma": 1}, {"id_idioma": listed}],
    )
    assert actual == [
        "future_degree",
        None,
        "duplicate_document",
        "duplicate_key",
        *codes,
    ]


@pytest.mark.parametrize("job", [jobs.append_stints, jobs.stream_stint_history])
def test_new_stint_overwrites_previous_end_date(run, job):
    def make_stint(start, end=None):
        return {
            **JOB_ASSIGNMENT,
            "rol_empleado": "curador",
            "fecha_inicio": may_date(start),
            "fecha_fin": may_date(end),
        }

    unit = {"clase": "organizacional", "id_museo": 1}
    actual = run(
        job,
        "seq fecha_fin",
        historico_empleado=make_history(
            [make_stint(1, 2)], [make_stint(1), make_stint(5, 30), make_stint(9)]
        ),
        empleado_profesional=number_rows([{}], False, key="id_empleado_prof"),
        estructura=number_rows([unit], False, key="id_estructura"),
    )
    assert [row for row in actual if row != (101, None)] == [
        (1, may_date(5)),
        (102, may_date(9)),
        (103, None),
    ]


def test_backdated_placement_closes_predecessor_and_stays_open(run):
    requests = [
        make_placement(20),
        make_placement(10),
        make_placement(10),
        make_placement(4, id_obra=2),
        make_placement(6, id_obra=2),
    ]
    rows = make_history(
        [
            make_placement(1, 2),
            make_placement(1, id_obra=2),
            make_placement(1, id_obra=2),
        ],
        requests,
    )
    end_dates = run(jobs.chain_placements, "fecha_fin", historico_obra_movimiento=rows)
    assert end_dates == [
        may_date(10),
        None,
        may_date(4),
        None,
        None,
        None,
        may_date(6),
        None,
    ]


def test_move_closes_only_open_placements(run):
    rows = make_history(
        [
            make_placement(1, 2, **{RANK_COLUMN: 1}),
            make_placement(2, **{RANK_COLUMN: 2}),
        ],
        [make_placement(20), make_placement(9)],
    )
    actual = run(
        jobs.close_open_placements,
        f"gap_days fecha_fin {RANK_COLUMN}",
        historico_obra_movimiento=rows,
    )
    assert actual == [
        (0, may_date(2), 1),
        (0, may_date(9), None),
        (1, may_date(2), 1),
        (1, may_date(8), 2),
    ]


def test_rank_is_clamped_to_max_plus_one(expect):
    cases = [
        (make_placement(**{RANK_COLUMN: requested}), expected)
        for requested, expected in [(4, 4), (5, 5), (6, 5), (None, None)]
    ]
    cases += [
        (make_placement(id_museo_coleccion=2, **{RANK_COLUMN: requested}), expected)
        for requested, expected in [(None, 1), (9, 9)]
    ]
    expect(jobs.clamp_ranks, RANK_COLUMN, [make_placement(**{RANK_COLUMN: 4})], cases)


def test_rank_conflict_shifts_same_work_run_twice_and_later_ranks_once(expect):
    ranked_works = [(1, 1), (2, 1), (3, 1), (3, 2), (4, 2), (5, 1)]
    existing_rows = [
        make_placement(id_obra=work_id, **{RANK_COLUMN: rank})
        for rank, work_id in ranked_works
    ]
    cases = [
        (make_placement(**{RANK_COLUMN: 2}), (3, 2, 3)),
        (make_placement(**{RANK_COLUMN: 4}), (None, 0, 0)),
    ]
    expect(
        jobs.shift_rank_conflicts,
        "run_end n_moved_twice n_moved_once",
        existing_rows,
        cases,
    )


def test_placement_keys_are_validated_and_assigned(expect):
    def make_keyed_placement(placement_id, work_id=1):
        return make_placement(
            id_historico_obra_movimiento=placement_id, id_obra=work_id
        )

    requests = [
        make_keyed_placement(7),
        make_keyed_placement(None),
        make_keyed_placement(50),
        make_keyed_placement(50),
        make_keyed_placement(None, work_id=None),
    ]
    expected_results = [
        ("duplicate_key", 1),
        (None, None),
        (None, None),
        ("duplicate_key", 103),
        ("required", None),
    ]
    expect(
        jobs.check_primary_keys,
        "reject_code duplicate_of",
        [make_keyed_placement(7)],
        [*zip(requests, expected_results)],
    )
    expected_ids = [7, 8, 50, 50, 9]
    expect(
        jobs.assign_keys,
        "id_historico_obra_movimiento",
        [make_keyed_placement(7)],
        [*zip(requests, expected_ids)],
    )


def test_domain_check_requires_exact_match_and_allows_null(run):
    tickets = [
        {"tipo_ticket": ticket_type}
        for ticket_type in ("niño", "nino", "nino", "Adulto", None)
    ]
    museums = [{"id_museo": 1, "horario": [{"dia": day} for day in (0, 1, 7, 8)]}]
    actual = run(
        jobs.check_domains, "bad_value violations", ticket=tickets, museo=museums
    )
    assert actual == [("0", 1), ("8", 1), ("Adulto", 1), ("nino", 2)]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            jobs.artist_sheet,
            "nombre_obra nombre_museo",
            [("Colgada", "Arte"), ("Guardada", None)],
        ),
        (
            jobs.artwork_card,
            "ano_creacion artista sala",
            [(1901, "Ana ", "Norte"), (None, "Ana ", None)],
        ),
        (jobs.room_tour, "orden nombre_obra artista", [(3, "Colgada", "Ana ")]),
        (
            jobs.current_featured_works,
            "nombre_obra estructura_fisica sala",
            [("Colgada", "Ala", "Norte")],
        ),
        (
            jobs.artwork_sheet,
            "nombre_obra nombre_completo_artista fecha_fin_movimiento",
            [
                ("Colgada", None, None),
                ("Guardada", None, may_date(2)),
                ("Anónima", None, None),
            ],
        ),
    ],
)
def test_reports_handle_displayed_stored_and_anonymous_works(
    run, job, columns, expected
):
    artists = [{"id_artista": 1, "nombre_artista": "Ana"}]
    works = [
        {"nombre_obra": "Colgada", "fecha_periodo": "1901", "artistas": artists * 2},
        {"nombre_obra": "Guardada", "fecha_periodo": "c. 1900", "artistas": artists},
        {"nombre_obra": "Anónima"},
    ]
    featured = {"destacada": "si", RANK_COLUMN: 3}
    placements = [
        make_placement(1, **featured),
        make_placement(1, 2, id_obra=2, **featured),
        make_placement(1, id_obra=3, **featured),
    ]
    actual = run(
        job,
        columns,
        museo=[{"id_museo": 1, "nombre": "Arte"}],
        obra=number_rows(works, False, key="id_obra"),
        historico_obra_movimiento=number_rows(placements, False),
        sala_exposicion=[{**ROOM, "id_museo": 1, "nombre_sala": "Norte"}],
        estructura=make_hierarchy("fisica", "nombre", [("Ala", None, None)]),
    )
    assert actual == expected


def test_revenue_is_grouped_by_museum_id_and_calendar_month(run):
    sales = [
        (1, "0.10", may_date(31)),
        (1, "0.20", date(2025, 6, 1)),
        (2, "5.00", may_date(1)),
    ]
    tickets = [
        {"id_museo": museum_id, "precio": Decimal(price), "fecha_hora_ticket": day}
        for museum_id, price, day in sales
    ]
    museums = [{"id_museo": museum_id, "nombre": "Arte"} for museum_id in (1, 2, 3)]
    totals = run(
        jobs.ticket_revenue,
        "ganancias_totales_por_ticket",
        ticket=tickets,
        museo=museums,
    )
    assert totals == [Decimal("0.30"), Decimal("5.00")]
    months = run(jobs.stream_monthly_revenue, "periodo", ticket=tickets)
    assert months == [may_date(1), date(2025, 6, 1), may_date(1)]


def test_window_end_is_exclusive_and_ten_minute_session_gap_is_inclusive(run):
    times = [(10, 0, 0), (10, 10, 0), (10, 20, 1), (10, 30, 0)]
    requests = number_rows(
        [
            {"id_museo": 1, "fecha_hora_ticket": datetime(2026, 1, 1, *time_parts)}
            for time_parts in times
        ],
        True,
    )
    assert run(
        jobs.stream_hourly_demand, "n_requests", solicitud_ticket=requests * 2
    ) == [3, 4, 1]
    assert run(
        jobs.stream_sales_bursts, "n_requests", solicitud_ticket=requests * 2
    ) == [2, 2]


def test_backdated_or_same_day_placement_does_not_update_work_location(run):
    rows = make_history(
        [make_placement(1)],
        [
            make_placement(9, id_sala=2),
            make_placement(9, id_sala=3),
            make_placement(5, id_sala=4),
        ],
    )
    assert run(
        jobs.stream_work_locations, "id_sala n_reports", historico_obra_movimiento=rows
    ) == [(2, 4)]


def test_guard_assigned_to_building_covers_its_rooms_for_that_shift(run):
    assignments = [
        ("matutino", "vigilancia", 1),
        ("nocturno", "mantenimiento", 2),
        ("vespertino", "vigilancia", 2),
    ]
    roster = [
        {
            "id_museo": 1,
            "mes_ano": may_date(20),
            "turno": shift,
            "tipo": staff_type,
            "id_estructura_fisica": space_id,
        }
        for shift, staff_type, space_id in assignments
    ]
    placement_specs = [
        (may_date(1), None, 1),
        (date(2025, 4, 1), may_date(1), 20),
        (may_date(2), None, 300),
    ]
    placements = [
        make_placement(
            id_estructura_fisica=2,
            fecha_inicio=start,
            fecha_fin=end,
            valor_obra=Decimal(value),
        )
        for start, end, value in placement_specs
    ]
    actual = run(
        jobs.guard_coverage,
        "mes turno n_unguarded valor_unguarded",
        asignacion_mensual=number_rows(roster, False),
        estructura=make_hierarchy(
            "fisica", "tipo", [("edificio", None, None), ("piso", 1, None)]
        ),
        sala_exposicion=[{"id_museo": 1, "id_estructura_fisica": 2, "id_sala": 1}],
        historico_obra_movimiento=number_rows(placements, False),
    )
    assert actual == [
        (may_date(1), "matutino", 0, 0),
        (may_date(1), "nocturno", 1, 1),
        (may_date(1), "vesperino", 1, 1),
    ]
