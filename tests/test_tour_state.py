"""Test per-task tour state against a reference model that reranks the museum after every move."""

import random
import time
from itertools import takewhile
from types import SimpleNamespace

import pytest

from tests.support.one_by_one import RANK, add_to_tour
from tests.support.tables import capture_row_metrics
from vitrina.operators.skew import MAX_GROUP_ROWS
from vitrina.plans.placements import tour_blocks, tour_state, tours
from vitrina.plans.placements.tour_state import (
    StopNotLoadedError,
    Tour,
    initialize_tour,
)


@pytest.fixture(params=[2, 128])
def chunk_size(request, monkeypatch):
    monkeypatch.setattr(tour_state._SparseRankList, "_CHUNK", request.param)


def random_museum(rng, n_stored, n_moves):
    """Generate stored rows and moves over few works, so same-work runs and conflicts are common."""
    seqs = list(range(n_stored + n_moves))
    if rng.random() < 0.3:
        rng.shuffle(seqs)
    n_works = rng.choice([1, 3, 12, 60])
    stored_null_rate = rng.choice([0, 0.2, 0.9, 1])
    min_rank, max_rank = rng.choice([(-9, -4), (-2, 6), (1, 4), (1, n_stored + 3)])

    def make_row(seq, null_rate):
        rank = None if rng.random() < null_rate else rng.randint(min_rank, max_rank)
        return {"seq": seq, "id_obra": rng.randint(1, n_works), RANK: rank}

    stored = [make_row(seq, stored_null_rate) for seq in seqs[:n_stored]]
    return stored, [make_row(seq, 0.2) for seq in sorted(seqs[n_stored:])]


def maybe_target_own_rank(rng, move, tour):
    work_ranks = [row[RANK] for row in tour if row["id_obra"] == move["id_obra"]]
    should_retarget = work_ranks and move[RANK] is not None and rng.random() < 0.7
    return {**move, RANK: rng.choice(work_ranks)} if should_retarget else move


def stop(row):
    return row["seq"], row["id_obra"]


def ranked(rows):
    return [(row[RANK], stop(row)) for row in rows]


@pytest.mark.parametrize(
    ("museums", "most_stored", "most_moves"), [(1500, 25, 25), (3, 900, 400)]
)
def test_tour_matches_full_reranking_after_every_move(
    chunk_size, museums, most_stored, most_moves
):
    for seed in range(museums):
        rng = random.Random(seed)
        rows, moves = random_museum(
            rng, rng.randint(0, most_stored), rng.randint(1, most_moves)
        )
        tour = None
        for move in moves:
            move = maybe_target_own_rank(rng, move, rows)
            if tour is None:
                tour = initialize_tour(ranked(rows), stop(move), move[RANK])
            else:
                tour.add(stop(move), move[RANK])
            add_to_tour(rows, move)
        assert sorted(tour) == sorted(ranked(rows)), f"seed {seed}"


def test_single_work_museum_avoids_full_scan_per_move():
    rng, size = random.Random(0), 60_000
    stored = [(rank if rank % 2 else None, (rank, 1)) for rank in range(1, size + 1)]
    tour = initialize_tour(
        [*stored, *((None, (-seq, 1)) for seq in range(size))], (size + 1, 1), 1
    )
    start_time = time.process_time()
    for seq in range(size + 2, size + 10_002):
        tour.add((seq, 1), rng.randint(1, size))
    assert time.process_time() - start_time < 20
    assert tour.top == size + 1 + 3 * 10_000


def sample_candidate_stops(rng, sorted_stops):
    """Yield all stops at the two highest ranks and a random sample of the rest.

    Each stop includes ``next_run``, the rank following its work's run of consecutive stops.
    """
    max_rank = sorted_stops[-1][0]
    fraction = rng.choice([0.7, 0.9, 0.97])
    for i, (rank, (seq, work)) in enumerate(sorted_stops):
        run = takewhile(
            lambda entry: entry[0] < max_rank and entry[1][1] == work, sorted_stops[i:]
        )
        if rank >= max_rank - 1 or rng.random() < fraction:
            yield SimpleNamespace(
                seq=seq, id_obra=work, next_run=rank + len([*run]), **{RANK: rank}
            )


def test_partially_loaded_tour_matches_reference_or_raises(chunk_size):
    n_verified = 0
    for seed in range(3000):
        rng = random.Random(seed)
        rows, (first_move, *remaining) = random_museum(
            rng, rng.randint(0, 120), rng.randint(2, 16)
        )
        add_to_tour(rows, first_move)
        sorted_stops, moves = sorted(ranked(rows)), []
        for move in remaining:
            move["id_obra"] = min(
                move["id_obra"], rng.choice([1, 2, 60]) if seed % 2 else 2
            )
            moves.append(maybe_target_own_rank(rng, move, rows[: rng.choice([8, 200])]))
            add_to_tour(rows, dict(moves[-1]))

        max_rank = sorted_stops[-1][0]
        loaded = list(
            tours._with_unloaded_ranges(
                list(sample_candidate_stops(rng, sorted_stops)), max_rank
            )
        )
        tour = Tour(loaded, max_rank, len(sorted_stops))
        try:
            for move in moves:
                tour.add(stop(move), move[RANK])
        except StopNotLoadedError:
            continue

        unloaded = [
            tour_stop
            for rank, tour_stop in sorted_stops
            if (rank, tour_stop) not in loaded
        ]
        occupied = {rank for rank, _ in tour if rank < tour.top}
        free = (
            min(rank, tour.top)
            for rank in range(1, len(rows) + 1)
            if rank not in occupied
        )
        assert sorted([*tour, *zip(free, unloaded)]) == sorted(
            ranked(rows)
        ), f"seed {seed}"
        n_verified += bool(unloaded)
    assert n_verified > 300


def rows_per_task(session, monkeypatch, rows, moves):
    """Rerank one museum, check it against the reference model, and return task input row counts."""
    stored, pending = (
        session.createDataFrame(
            data, f"seq long, id_obra long, {RANK} long"
        ).selectExpr("*", "1L AS id_museo_coleccion")
        for data in (rows, moves)
    )
    original_replay, row_counts = tours.replay, []

    def replay_spy(input_df, *args):
        row_counts.append(input_df.count())
        return original_replay(input_df, *args)

    monkeypatch.setattr(tours, "replay", replay_spy)
    result = tours.rerank_placements(
        stored.unionByName(pending), stored, pending
    ).collect()

    for move in moves:
        add_to_tour(rows, move)
    assert sorted(ranked(result)) == sorted(ranked(rows))
    return row_counts


@pytest.mark.parametrize("n_works", [1, 100])
def test_task_input_is_bounded_when_all_works_in_large_museum_move(
    spark, monkeypatch, n_works
):
    rng = random.Random(n_works)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 500)
    rows = [
        {"seq": seq, "id_obra": seq % n_works, RANK: rank if rank <= 15_000 else None}
        for rank, seq in enumerate(rng.sample(range(20_000), 20_000), 1)
    ]
    moves = [
        maybe_target_own_rank(
            rng, {"seq": seq, "id_obra": seq % n_works, RANK: seq % 7}, rows
        )
        for seq in range(20_000, 20_101)
    ]
    row_counts = rows_per_task(session, monkeypatch, rows, moves)
    assert max(row_counts) <= 3 * 500 and len(row_counts) <= 3


def test_task_loads_few_stops_per_move_for_large_museum(cramped, monkeypatch):
    rng = random.Random(3)
    seqs = rng.sample(range(3010), 3010)
    rows = [
        {"seq": seq, "id_obra": rng.choice([0, seq + 1, seq + 1]), RANK: rank}
        for rank, seq in enumerate(seqs[:3000], 1)
    ]
    moves = [
        maybe_target_own_rank(
            rng, {"seq": seq, "id_obra": 0, RANK: rng.randint(1, 3000)}, rows
        )
        for seq in sorted(seqs[3000:])
    ]
    assert max(rows_per_task(cramped, monkeypatch, rows, moves)) < 5 * len(moves)


def test_move_batch_shuffles_small_fraction_of_museum_rows(spark, monkeypatch):
    rng = random.Random(4)
    session = spark.newSession()
    n_stops = 100_000
    session.conf.set(MAX_GROUP_ROWS, 20_000)
    original_add_wave = tours._add_wave
    shuffled_row_counts = []

    def add_wave_spy(*args):
        with capture_row_metrics(session) as metrics:
            result = original_add_wave(*args)
        shuffled_row_counts.append(metrics.shuffled)
        return result

    monkeypatch.setattr(tours, "_add_wave", add_wave_spy)
    rows = [
        {"seq": seq, "id_obra": seq // 3, RANK: rank if rank <= 70_000 else None}
        for rank, seq in enumerate(rng.sample(range(n_stops), n_stops), 1)
    ]
    moves = [
        {"seq": n_stops + n, "id_obra": n, RANK: rng.randint(1, 80_000)}
        for n in range(6)
    ]
    rows_per_task(session, monkeypatch, rows, moves)
    assert 0 < max(shuffled_row_counts) < n_stops / 3


def test_move_batches_write_only_modified_blocks(cramped, monkeypatch):
    rng = random.Random(5)
    original_exchanging = tour_blocks.TourBlockStore.exchanging
    states = []

    def exchanging_spy(store, *args):
        states.extend([store, original_exchanging(store, *args)])
        return states[-1]

    monkeypatch.setattr(tour_blocks.TourBlockStore, "exchanging", exchanging_spy)
    monkeypatch.setattr(tour_blocks, "_MAX_LAYERS", 2)
    monkeypatch.setattr(tours, "_MIN_WAVE_MOVES", 3)
    rows = [{"seq": seq, "id_obra": seq // 2, RANK: seq + 1} for seq in range(900)]
    moves = [
        {"seq": 900 + n, "id_obra": 20 + n, RANK: rng.randint(40, 50)} for n in range(9)
    ]
    rows_per_task(cramped, monkeypatch, rows, moves)

    base_layer, merged_layer = states[-1].layers
    assert states[-1].n_waves >= 3 and base_layer is states[0].layers[0]
    assert merged_layer.count() < base_layer.count() / 10
