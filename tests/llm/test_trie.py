"""Tests the prefix trie against a dictionary-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import create_partitioned_df
from vitrina.llm.queries import build_trie_report
from vitrina.llm.trie.nodes import build_prefix_trie
from vitrina.llm.trie.perfect_hash import ABSENT, PerfectHash

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows):
    """Return the ordered (role, text) pairs for each conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: [entry[2:] for entry in sorted(entries)]
        for conv_id, entries in turns.items()
    }


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].add(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in get_subtree(node)
                if n
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_turns(rng):
    rows = [
        (
            conv_id * 40_000,
            turn,
            rng.choice(["user", "bot"]),
            rng.choice(["hi", "sí", "", None]),
        )
        for conv_id in range(-20, 100)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (n, turn, "user", f"step {turn}")
        for n in (1, 2, 3)
        for turn in range(30 + n % 3)
    ]
    rows += [(4, turn, "user", f"step {turn % 17}") for turn in range(25)]
    rows += [(5, None, None, "z"), (5, 0, "b", "a"), (5, 0, "a", "b"), (5, 0, "a", "b")]
    rows += [(6, -1, "", "z"), (6, 1, "a", "b"), (7, 0, "ab", ""), (8, 0, "a", "b")]
    rows += [
        (9, None, "a", "c"),
        (9, None, "a", "b"),
        (None, 0, "user", "of no conversation"),
    ]
    return rows + [(n, 0, "user", "long " * 200_000) for n in (10, 11)]


def test_trie_matches_hand_computed_example(spark):
    rows = [(1, 0, "u", "hé"), (2, 0, "u", "hé"), (3, 0, "u", "hé"), (2, 1, "a", "x")]
    nodes = build_prefix_trie(
        create_partitioned_df(
            spark, [*rows, (3, 1, "a", "x"), (4, 0, "u", "no")], TURNS_SCHEMA
        )
    ).nodes
    assert sorted(nodes.drop("node").collect()) == [
        (1, 0, None, 4, 2, 2, 7),
        (1, 1, 1, 3, 1, 1, 7),
        (2, 2, 1, 2, 0, 1, 1),
        (4, 1, 1, 1, 0, 1, 0),
    ]


@pytest.mark.parametrize("is_cramped", [False, True])
def test_trie_matches_reference_regardless_of_sharding(spark, cramped, is_cramped):
    session, settings = (cramped, {"shard_rows": 64}) if is_cramped else (spark, {})
    rows = generate_turns(random.Random(1))
    conflicting_columns = (
        f"'theirs' AS {name}" for name in ("depth", "digest", "node", "high")
    )
    turns = create_partitioned_df(session, rows, TURNS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    conv_ids_df = create_partitioned_df(session, [(12,), (None,), (1,)], "conv_id long")
    actual = build_trie_report(
        build_prefix_trie(turns, conv_ids_df, **settings)
    ).collect()
    assert sorted(actual) == sorted(
        reference_trie({**group_conversations(rows), 12: []})
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_trie_report(
            build_prefix_trie(create_partitioned_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("n_digests", [0, 1, 2, 5000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_digests):
    digests = np.random.default_rng(1).integers(-(2**63), 2**63, (n_digests, 2))
    digests[::2, 0] = 7
    table = PerfectHash(np.concatenate([digests, digests[::3]]))
    assert sorted(table.slots(digests)) == list(range(n_digests))
    assert (table.slots(digests ^ 1) == ABSENT).all()
