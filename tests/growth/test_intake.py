"""Test that intake minimizes shuffles of requests and stored rows."""

from datetime import date, datetime
from random import Random

from tests.support.tables import MUSEUM, number_rows, capture_row_metrics, write_tables
from vitrina import jobs
from vitrina.operators.spans import get_version_as_of
from vitrina.plans.events.calendar import with_first_conflict
from vitrina.plans.tickets.sales import price_requests
from vitrina.schema.tables import PLACEMENTS
from vitrina.sources.dataset import Dataset

N_ROWS = 2_000


def test_prices_ticket_requests_in_one_shuffle(session, tmp_path):
    hours = [{"dia": 1, "hora_apertura": 0, "hora_cierre": 10**10}]
    prices = [
        {"fecha_inicio": datetime(2020, 1, 1), "precio": 5, "tipo_ticket": "adulto"}
    ]
    source = write_tables(
        tmp_path, museo=[{**MUSEUM, "horario": hours, "tarifas": prices}]
    )
    requests_df = session.range(N_ROWS).selectExpr(
        "id % 2 AS id_museo",
        "if(id < 10, 'adulto', 'tercera edad') AS tipo_ticket",
        "make_timestamp_ntz(2026, 3, 2, 1, int(id % 60), 0) AS fecha_hora_ticket",
    )
    with capture_row_metrics(session) as metrics:
        priced = price_requests(requests_df, Dataset(session, source)).collect()
    assert [row.precio for row in priced if row.reject_code is None] == [5] * 5
    assert metrics.shuffled < 1.5 * N_ROWS


def test_range_lookup_with_few_spans_avoids_exploding_into_bins(session):
    df = session.range(N_ROWS).selectExpr(
        "id AS id_museo", "int(id) AS day", "true AS solid"
    )
    spans_df = df.selectExpr(
        "id_museo", "solid", "0 AS first", "999 AS last", "7L AS seq"
    )
    slots_df = df.selectExpr("id_museo", "solid", "day AS first", "day + 5 AS last")
    with capture_row_metrics(session) as metrics:
        as_of_df = get_version_as_of(
            df, spans_df.withColumnRenamed("seq", "version"), ["id_museo"]
        )
        assert sorted(row.day for row in as_of_df.collect()) == list(range(1000))
        checked_slots = with_first_conflict(slots_df, spans_df).collect()
        assert sorted(row.first for row in checked_slots if row.taken_by == 7) == list(
            range(1000)
        )
    assert metrics.shuffled < 15 * N_ROWS


def test_shuffles_full_stored_placement_rows_only_once(session, tmp_path):
    text_bytes, rng = 2_000, Random(1)
    base = {"id_museo_coleccion": 1, "fecha_inicio": date(2020, 1, 1)}
    texts = [rng.randbytes(text_bytes // 2).hex() for _ in range(N_ROWS)]
    stored = [
        {**base, "id_obra": n, "planes": [{"actividad": t}]}
        for n, t in enumerate(texts)
    ]
    rows = number_rows(stored, False) + number_rows(
        [{**base, "id_obra": 0}], True, N_ROWS + 1
    )
    source = write_tables(tmp_path / "in", **{PLACEMENTS.name: rows})
    with capture_row_metrics(session) as metrics:
        jobs.register_placements(session, source, tmp_path / "out")
    actual = (
        Dataset(session, tmp_path / "out").stored(PLACEMENTS).orderBy("seq").collect()
    )
    assert [row.planes[0].actividad for row in actual] == texts
    assert metrics.shuffled_bytes < 1.5 * N_ROWS * text_bytes
