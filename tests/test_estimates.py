"""Tests for approximate jobs: sketch error bounds and model accuracy on held-out rows."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.tables import (
    assert_same_rows,
    read_tables,
    records,
    run_sql,
    write_tables,
)
from vitrina import jobs

SUPPLIED, MESSY = "sf0.01", "messy-1"


def parametrize_job(job, *datasets):
    return pytest.mark.parametrize(
        ("job", "dataset"), [(job, dataset) for dataset in datasets]
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def assert_quantiles(rows, groups, key_columns, rank_error):
    values_by_key = {
        tuple(group[name] for name in key_columns): group["values"] for group in groups
    }
    assert {tuple(row[name] for name in key_columns): row["n"] for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in rows:
        values = values_by_key[tuple(row[name] for name in key_columns)]
        for name in row.keys() - {*key_columns, "n"}:
            quantile = int(name[1:]) / 100
            assert row[name] in values
            assert (
                sum(x < row[name] for x in values)
                <= (quantile + rank_error) * row["n"] + 1
            )
            assert (
                sum(x <= row[name] for x in values)
                >= (quantile - rank_error) * row["n"] - 1
            )


@parametrize_job("approx_value_quantiles", "sf0.1", MESSY)
def test_value_quantiles_are_within_rank_error(job, dataset, result, folder_of):
    query = """
        SELECT pais, tipo_obra, list(valor_obra) AS values
        FROM historico_obra_movimiento p
        JOIN obra o USING (id_obra) JOIN museo ON id_museo = id_museo_sala
        WHERE NOT p.pendiente AND NOT o.pendiente AND fecha_fin IS NULL AND valor_obra IS NOT NULL
        GROUP BY ALL"""
    assert_quantiles(
        result, run_sql(query, folder_of(dataset)), ["pais", "tipo_obra"], 0.005
    )


@parametrize_job("approx_arrival_times", "sf0.1", MESSY)
def test_arrival_time_quantiles_are_within_rank_error(job, dataset, result, folder_of):
    query = """
        SELECT id_museo, isodow(fecha_hora_ticket) AS dia,
               list(epoch_us(fecha_hora_ticket) // 1000000 % 86400) AS values
        FROM (SELECT DISTINCT * FROM solicitud_ticket)
        WHERE id_museo IS NOT NULL AND fecha_hora_ticket IS NOT NULL
        GROUP BY ALL"""
    assert_quantiles(
        result, run_sql(query, folder_of(dataset)), ["id_museo", "dia"], 0.01
    )


@parametrize_job("approx_distinct_artists", "sf0.1", MESSY)
def test_distinct_artist_counts_are_within_five_percent(
    job, dataset, result, folder_of
):
    query = """
        SELECT pais, id_museo, unnest(artistas).id_artista AS artist
        FROM historico_obra_movimiento p
        JOIN obra o USING (id_obra) JOIN museo ON id_museo = id_museo_sala
        WHERE NOT p.pendiente AND NOT o.pendiente"""
    artists_by_group = defaultdict(set)
    for country, museum, artist in map(dict.values, run_sql(query, folder_of(dataset))):
        for group in [
            ("museo", country, museum),
            ("pais", country, None),
            ("total", None, None),
        ]:
            if artist is not None:
                artists_by_group[group].add(artist)
    assert len(result) == len(artists_by_group)
    assert {
        (r["level"], r["pais"], r["id_museo"]): r["n_artistas"] for r in result
    } == {
        group: pytest.approx(len(artists), rel=0.05)
        for group, artists in artists_by_group.items()
    }


@parametrize_job("forecast_daily_tickets", SUPPLIED, MESSY)
def test_forecast_covers_four_weeks_per_museum(job, dataset, result, folder_of):
    query = """
        WITH days AS (
            SELECT id_museo, DATE '2025-12-04' + unnest(range(28))::INTEGER AS fecha,
                   count(*) FILTER (fecha_hora_ticket >= DATE '2025-12-04' - 364) / 364 AS baseline
            FROM ticket WHERE fecha_hora_ticket < DATE '2025-12-04' GROUP BY id_museo)
        SELECT *, (SELECT count(*) FROM ticket
                   WHERE id_museo = days.id_museo AND fecha_hora_ticket = fecha) AS actual
        FROM days"""
    actual = [{name: row[name] for name in row if name != "forecast"} for row in result]
    assert_same_rows(actual, run_sql(query, folder_of(dataset)))
    assert all(0 <= row["forecast"] < math.inf for row in result)


@parametrize_job("forecast_daily_tickets", SUPPLIED, "sf0.1")
def test_forecast_outperforms_constant_baseline(job, dataset, result):
    def total_absolute_error(column):
        return sum(abs(row[column] - row["actual"]) for row in result)

    assert total_absolute_error("forecast") <= 0.85 * total_absolute_error("baseline")


@parametrize_job("estimate_work_value", SUPPLIED)
def test_value_estimates_outperform_mean_baseline(job, dataset, result, folder_of):
    query = """
        SELECT id_obra, ln(valor_obra) AS log_value, fecha_inicio >= DATE '2024-01-01' AS recent
        FROM historico_obra_movimiento
        WHERE NOT pendiente AND fecha_inicio IS NOT NULL AND valor_obra > 0
          AND id_obra IN (SELECT id_obra FROM obra WHERE NOT pendiente)
        QUALIFY row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio DESC, seq DESC) = 1"""
    works = run_sql(query, folder_of(dataset))
    mean = np.mean([work["log_value"] for work in works if not work["recent"]])
    holdout_ids = [work["id_obra"] for work in works if work["recent"]]
    assert sorted(row["id_obra"] for row in result) == sorted(holdout_ids)
    labels = np.log([float(row["valor_obra"]) for row in result])
    assert rmse(labels - [row["log_estimate"] for row in result]) <= 0.65 * rmse(
        labels - mean
    )


@parametrize_job("predict_event_attendance", SUPPLIED)
def test_attendance_predictions_outperform_mean_baseline(
    job, dataset, result, folder_of
):
    query = """
        SELECT avg(ln(1 + cantidad_asistentes)) AS mean FROM evento
        WHERE NOT pendiente AND cantidad_asistentes >= 0 AND fecha_inicio_evento < '2025-07-01'"""
    mean = run_sql(query, folder_of(dataset))[0]["mean"]
    labeled = [row for row in result if row["cantidad_asistentes"] is not None]
    labels = np.log1p([row["cantidad_asistentes"] for row in labeled])
    assert rmse(labels - np.log1p([row["predicted"] for row in labeled])) <= 0.6 * rmse(
        labels - mean
    )


@parametrize_job("segment_museums", "sf0.001", SUPPLIED, "sf0.1")
def test_segments_explain_most_variance(job, dataset, result, folder_of):
    query = """
        SELECT id_museo, count(*) AS n, histogram(isodow(fecha_hora_ticket)) AS days,
               histogram(tipo_ticket) AS types
        FROM ticket GROUP BY id_museo ORDER BY id_museo"""
    museums = run_sql(query, folder_of(dataset))
    result = sorted(result, key=lambda row: row["id_museo"])
    assert [row["n_tickets"] for row in result] == [museum["n"] for museum in museums]
    feature_keys = [*range(1, 8), "niño", "adulto", "tercera edad"]
    features = np.array(
        [
            [(m["days"] | m["types"]).get(key, 0) / m["n"] for key in feature_keys]
            for m in museums
        ]
    )
    ids, segments, distances = (
        np.array([row[name] for row in result])
        for name in ("id_museo", "segment", "distance")
    )
    assert len(set(segments)) == 4
    for segment in set(segments):
        members = features[segments == segment]
        assert segment == ids[segments == segment].min()
        centroid_distances = np.linalg.norm(members - members.mean(axis=0), axis=1)
        assert distances[segments == segment] == pytest.approx(centroid_distances)
    assert (
        np.square(distances).sum()
        <= 0.3 * np.square(features - features.mean(axis=0)).sum()
    )


def test_identical_feature_vectors_share_a_segment_on_small_input(spark, tmp_path):
    sales = [(7, "niño"), (5, "niño"), (5, "niño"), (6, "adulto")]
    tickets = [
        {
            "id_museo": museum,
            "tipo_ticket": ticket_type,
            "fecha_hora_ticket": date(2025, 7, 1),
        }
        for museum, ticket_type in sales
    ]
    segments = jobs.segment_museums(
        spark, write_tables(tmp_path, ticket=tickets)
    ).collect()
    assert sorted(segments) == [(5, 2, 5, 0.0), (6, 1, 6, 0.0), (7, 1, 5, 0.0)]


def _with_altered_targets(tables):
    """Return a copy of the tables with only the held-out target values changed."""
    placements = [
        (
            {**row, "valor_obra": Decimal("123.45")}
            if (row["fecha_inicio"] or date.min).year >= 2024
            and (row["valor_obra"] or 0) > 0
            else row
        )
        for row in tables["historico_obra_movimiento"]
    ]
    events = [
        (
            {**row, "cantidad_asistentes": 5000}
            if (row["fecha_inicio_evento"] or date.min) >= date(2025, 7, 1)
            else row
        )
        for row in tables["evento"]
    ]
    holdout_tickets = [
        {**row, "fecha_hora_ticket": date(2025, 12, 4)} for row in tables["ticket"]
    ]
    overrides = {"evento": events, "ticket": tables["ticket"] + holdout_tickets}
    return {**tables, **overrides, "historico_obra_movimiento": placements}


@pytest.mark.parametrize(
    ("job", "dataset", "columns"),
    [
        ("estimate_work_value", MESSY, ["id_obra", "log_estimate"]),
        ("predict_event_attendance", MESSY, ["seq", "predicted"]),
        ("forecast_daily_tickets", MESSY, ["id_museo", "fecha", "forecast"]),
    ],
)
def test_estimates_are_finite_and_have_no_target_leakage(
    job, dataset, columns, result, spark, folder_of, tmp_path
):
    altered = write_tables(
        tmp_path, **_with_altered_targets(read_tables(folder_of(dataset)))
    )
    assert result and all(math.isfinite(row[columns[-1]]) for row in result)
    assert_same_rows(
        records(getattr(jobs, job)(spark, altered).select(*columns)),
        [{name: row[name] for name in columns} for row in result],
    )


def test_forecast_uses_full_ticket_history(spark, tmp_path):
    thursday = date(2025, 12, 4)
    weeks_ago = {1: [104], 2: [1, 104], 3: [1, 103, 104], 4: range(1, 105)}
    tickets = [
        {
            "id_museo": museum,
            "id_ticket": weeks,
            "fecha_hora_ticket": thursday - timedelta(7 * weeks),
        }
        for museum, ages in weeks_ago.items()
        for weeks in ages
    ]
    rows = jobs.forecast_daily_tickets(
        spark, write_tables(tmp_path, ticket=tickets), days=2
    ).collect()
    forecast = {row.id_museo: row.forecast for row in rows if row.fecha == thursday}
    assert 0 < forecast[1] < forecast[2] < forecast[3] < forecast[4] == pytest.approx(1)
    assert {row.forecast for row in rows if row.fecha != thursday} == {0}
    assert {row.baseline for row in rows if row.id_museo == 1} == {0}


def test_value_estimate_uses_all_tokens_and_artists_regardless_of_order(
    spark, tmp_path
):
    training = [("óleo sobre tabla", [1], 900), ("óleo sobre papel", [1], 100)] * 5
    training += [("bronce", [1, 2], 900), ("bronce", [1, 3], 100)] * 5
    holdout = [("tinta sobre tabla", [1]), ("tinta sobre papel", [1])]
    holdout += [("bronce", [1, 2]), ("bronce", [1, 3]), ("bronce", [3, 1])]
    works, placements = [], []
    for work_id, (materials, artists, *value) in enumerate(holdout + training):
        row = {"seq": work_id, "id_obra": work_id, "pendiente": False}
        entries = [{"id_artista": artist} for artist in artists]
        works.append(
            {**row, "descripcion_materiales_tecnicas": materials, "artistas": entries}
        )
        valued_on = date(2020 if value else 2025, 1, 1)
        placements.append(
            {**row, "fecha_inicio": valued_on, "valor_obra": Decimal(*value or [1])}
        )

    source = write_tables(tmp_path, obra=works, historico_obra_movimiento=placements)
    rows = sorted(jobs.estimate_work_value(spark, source).collect())
    on_wood, on_paper, high_value_artist, low_value_artist, reordered = (
        row.log_estimate for row in rows
    )
    assert on_wood > on_paper and high_value_artist > low_value_artist == reordered
