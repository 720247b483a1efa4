"""Tests for featured room assignments that depend on long chains of earlier moves."""

import random
from datetime import date, timedelta

import pytest

from vitrina.operators.skew import MAX_GROUP_ROWS
from vitrina.plans.placements.featured import select_accepted_moves

PLACEMENTS_SCHEMA = "seq long, id_obra long, id_sala long, fecha_inicio date"


@pytest.mark.parametrize("limit", [1000, 150])
def test_accepted_moves_match_sequential_replay(spark, limit):
    rng = random.Random(5)
    first_day = date(2026, 1, 1)
    room_by_work = {work: work for work in range(150)}
    stored = [(-1 - work, work, room, first_day) for work, room in room_by_work.items()]
    moves = [
        (seq, rng.randrange(150), rng.randrange(260), first_day + timedelta(seq + 1))
        for seq in range(500)
    ]
    expected = []
    for seq, work, room, _ in moves:
        if room_by_work[work] == room or room not in room_by_work.values():
            room_by_work[work] = room
            expected.append(seq)

    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, limit)
    literals = [
        "1L id_museo_sala",
        "1L id_estructura_fisica",
        "'si' destacada",
        "date(NULL) fecha_fin",
    ]
    candidates_df, history_df = (
        session.createDataFrame(rows, PLACEMENTS_SCHEMA).selectExpr("*", *literals)
        for rows in (moves, stored)
    )
    assert (
        sorted(
            move.seq
            for move in select_accepted_moves(candidates_df, history_df).collect()
        )
        == expected
    )
