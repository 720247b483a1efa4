"""Scale tests where enumerating all pairs or exploding date ranges would take hours."""

from datetime import date, timedelta

import pytest

from tests.support.tables import number_rows
from vitrina import jobs

FIRST_DAY = date(2026, 1, 1)
NEVER = date(9999, 12, 31)


def make_open_ended_events(count, **overrides):
    start_dates = (FIRST_DAY + timedelta(n) for n in range(count))
    event = {
        "id_museo": 1,
        "nombre_evento": "e",
        "fecha_fin_evento": NEVER,
        **overrides,
    }
    return [
        {"id_evento": n, "fecha_inicio_evento": day, **event}
        for n, day in enumerate(start_dates)
    ]


def test_counts_conflicts_for_fifty_thousand_overlapping_events(run):
    events = number_rows(make_open_ended_events(25_000), False) + number_rows(
        make_open_ended_events(25_000), True, 30_000
    )
    actual = run(
        jobs.check_event_overlap, "n_conflicts first_conflict_seq", evento=events
    )
    assert actual == [(24_999, 2)] + [(24_999, 1)] * 24_999


@pytest.mark.parametrize(
    ("job", "id_evento"),
    [
        (jobs.register_events, None),
        (jobs.stream_event_bookings, None),
        (jobs.reschedule_events, 7),
    ],
)
def test_rejects_requests_overlapping_open_ended_events(run, job, id_evento):
    requests = number_rows(
        make_open_ended_events(200, id_evento=id_evento), True, 1_000
    )
    codes = run(
        job,
        "reject_code",
        evento=number_rows(make_open_ended_events(200), False) + requests,
    )
    assert codes[-200:] == ["overlap"] * 200


def test_co_exhibited_artists_pairs_only_overlapping_placements_at_scale(run):
    works = [{"artistas": [{"id_artista": n}]} for n in range(20_000)]
    placements = [
        {
            **{
                "id_obra": n,
                "id_museo_sala": 1,
                "id_estructura_fisica": 1,
                "id_sala": room,
            },
            "fecha_inicio": FIRST_DAY + timedelta(n),
            "fecha_fin": FIRST_DAY + timedelta(n + 1 + (n == 500)),
        }
        for room in (1, 2, 3)
        for n in range(20_000)
    ]
    actual = run(
        jobs.co_exhibited_artists,
        "artista_a artista_b n_salas first_day",
        obra=number_rows(works, False, 0, "id_obra"),
        historico_obra_movimiento=number_rows(placements, False),
    )
    assert actual == [(500, 501, 3, FIRST_DAY + timedelta(501))]
