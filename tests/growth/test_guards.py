"""Test that the guard coverage report does not shuffle one row per room and month."""

from datetime import date

from tests.support.tables import number_rows, capture_row_metrics, write_tables
from vitrina import jobs

N_ROOMS, N_MONTHS = 1_000, 60


def test_explodes_months_only_after_shuffle(session, tmp_path):
    location = {"id_museo": 1, "id_estructura_fisica": 1}
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(N_MONTHS)]
    roster = [
        {**location, "mes_ano": m, "turno": "nocturno", "tipo": "vigilancia"}
        for m in months
    ]
    rooms = [{**location, "id_sala": n} for n in range(N_ROOMS)]
    base = {"id_museo_sala": 1, "fecha_inicio": months[0]}
    placements = [
        {**room, **base, "valor_obra": 3 if room["id_sala"] else None} for room in rooms
    ]
    source = write_tables(
        tmp_path,
        estructura=[
            {"id_museo": 1, "id_estructura": 1, "clase": "fisica", "pendiente": False}
        ],
        sala_exposicion=rooms,
        asignacion_mensual=number_rows(roster, False),
        historico_obra_movimiento=number_rows(placements, False),
    )
    with capture_row_metrics(session) as metrics:
        report = jobs.guard_coverage(session, source).collect()
    unguarded_totals = (N_ROOMS, 3 * (N_ROOMS - 1))
    shifts = {
        "matutino": unguarded_totals,
        "nocturno": (0, 0),
        "vesperino": unguarded_totals,
    }
    assert sorted(report) == [
        (1, m, s, N_ROOMS, *shifts[s]) for m in months for s in shifts
    ]
    assert metrics.shuffled < N_ROOMS * N_MONTHS / 4
