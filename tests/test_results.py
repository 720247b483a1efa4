"""Compare every job with an exact result to its equivalent SQL or brute-force reference."""

import pytest

from tests.support import one_by_one
from tests.support.tables import assert_same_rows, read_tables, run_sql
from vitrina import jobs
from vitrina.equivalent_sql import equivalent_sql

SQL = equivalent_sql()
BRUTE_FORCE_JOBS = [job for job in jobs.__all__ if hasattr(one_by_one, job)]
DATASETS = ["sf0.001", "messy-1"]

# Jobs that use a different code path when a group is too large for one task.
SIZE_AWARE_JOBS = {
    "audit_placement_history",
    "chain_placements",
    "check_event_overlap",
    "check_placement_dates",
    "co_exhibited_artists",
    "compact_ranks",
    "insert_collections",
    "issue_tickets",
    "merge_room_collections",
    "museum_exchange_groups",
    "register_assignments",
    "register_events",
    "replay_tour_ranks",
    "reschedule_events",
    "shift_rank_conflicts",
    "stream_placements",
    "work_transfers",
}

SORT_KEYS = {
    "artist_sheet": ["id_artista", "nombre_obra"],
    "artwork_sheet": ["id_obra", "fecha_inicio_movimiento"],
    "collection_itinerary": ["orden_recorrido_coleccion", "orden_recorrido_sala"],
    "collection_itinerary_all_links": [
        "orden_recorrido_coleccion",
        "orden_recorrido_sala",
    ],
    "featured_itinerary": ["orden_recomendado"],
    "revenue_by_period": ["id_museo", "periodo"],
    "room_tour": ["id_museo", "id_sala", "orden"],
}


def build_test_cases(job_names):
    large_group_cases = [
        (job, "extreme-2-cramped") for job in job_names if job in SIZE_AWARE_JOBS
    ]
    return large_group_cases + [
        (job, dataset) for job in job_names for dataset in DATASETS
    ]


@pytest.mark.parametrize(("job", "dataset"), build_test_cases(BRUTE_FORCE_JOBS))
def test_matches_brute_force_reference(job, dataset, result, folder_of):
    expected = getattr(one_by_one, job)(read_tables(folder_of(dataset)))
    assert_same_rows(result, list(expected))


@pytest.mark.parametrize(("job", "dataset"), build_test_cases(SQL))
def test_matches_equivalent_sql(job, dataset, result, folder_of):
    assert_same_rows(result, run_sql(SQL[job], folder_of(dataset)))


@pytest.mark.parametrize(("job", "dataset"), build_test_cases(SORT_KEYS))
def test_report_is_sorted(job, dataset, result, folder_of):
    def get_sort_keys(rows):
        return [[row[column] for column in SORT_KEYS[job]] for row in rows]

    assert get_sort_keys(result) == get_sort_keys(run_sql(SQL[job], folder_of(dataset)))
