"""Shards are balanced, and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_partitioned_df,
    with_conflicting_columns,
)
from vitrina.llm import queries
from vitrina.llm.sharding import (
    assign_shards,
    allocate_move_quotas,
    links_by_key,
    links_from_pairs,
    write_shards,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_colocates_duplicate_texts_and_limits_hot_key_to_few_shards(spark, tmp_path):
    rng = random.Random(0)
    texts = ["hot"] * 400 + [
        f"group {n}" for n in range(60) for _ in range(rng.randint(2, 4))
    ]
    texts += [f"alone {n}" for n in range(1203 - len(texts))]
    docs = create_partitioned_df(spark, enumerate(rng.sample(texts, len(texts))))
    sharded = assign_shards(docs, links_by_key(docs, "text"), 12)
    rows = sharded.collect()

    assert_shards_balanced_and_contiguous(rows, 12)
    assert_no_python_udfs(sharded)
    assert sorted(row.doc_id for row in rows) == list(range(1203))
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("hot") <= 5
    assert sum(n_shards > 1 for n_shards in shards_per_text.values()) <= 3

    write_shards(sharded, str(tmp_path / "shards"))
    shard_rows = spark.read.parquet(str(tmp_path / "shards" / "shard=3")).collect()
    assert {row.doc_id for row in shard_rows} == {
        row.doc_id for row in rows if row.shard == 3
    }


def test_swaps_colocate_communities_when_shards_are_full(spark):
    rng = random.Random(1)
    pairs = [(src, dst) for src in range(400) for dst in range(src - src % 10, src)]
    pairs = rng.sample(pairs, 1400) + [
        tuple(rng.sample(range(400), 2)) for _ in range(40)
    ]
    docs = create_partitioned_df(spark, [(doc_id, "") for doc_id in range(400)])
    links = links_from_pairs(create_partitioned_df(spark, pairs, "src long, dst long"))

    def count_cut_edges(max_passes):
        rows = assign_shards(docs, links, 4, max_passes=max_passes).collect()
        assert_shards_balanced_and_contiguous(rows, 4)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in pairs)

    assert count_cut_edges(5) < 0.25 * count_cut_edges(0)


def test_colocates_groups_when_every_row_is_linked(spark):
    docs = create_partitioned_df(
        spark, [(doc_id, str(doc_id % 600)) for doc_id in range(6_000)]
    )
    rows = assign_shards(docs, links_by_key(docs, "text"), 37).collect()
    assert_shards_balanced_and_contiguous(rows, 37)
    assert len({(row.text, row.shard) for row in rows}) < 600 + 37


def test_finds_minimum_bisection_of_small_graph(spark):
    pairs = [
        *combinations(range(0, 10, 2), 2),
        *combinations(range(1, 10, 2), 2),
        (0, 1),
        (4, 7),
    ]
    docs = create_partitioned_df(spark, [(doc_id, "") for doc_id in range(10)])
    sharded = assign_shards(
        docs,
        links_from_pairs(create_partitioned_df(spark, pairs, "src long, dst long")),
        2,
    )

    def count_cut_edges(doc_ids):
        return sum((src in doc_ids) != (dst in doc_ids) for src, dst in pairs)

    actual = {row.doc_id for row in sharded.collect() if row.shard}
    assert len(actual) == 5 and count_cut_edges(actual) == min(
        map(count_cut_edges, combinations(range(10), 5))
    )


def test_document_shards_query_reports_size_and_checksum_and_colocates_duplicates(
    spark, folder_of
):
    folder = folder_of("sf0.01")
    texts = {
        row.doc_id: row.text
        for row in queries.read_table(spark, folder, "documents").collect()
    }
    rows = queries.document_shards(spark, folder).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        len({(texts[row.doc_id], row.shard) for row in rows})
        <= len(set(texts.values())) + 1
    )


def test_quotas_allow_cyclic_moves_between_full_shards():
    requested = {(0, 1): 5, (1, 3): 9, (1, 2): 2, (2, 0): 3}
    assert allocate_move_quotas(requested, [0] * 4) == {
        (0, 1): 2,
        (1, 3): 0,
        (1, 2): 2,
        (2, 0): 2,
    }


def test_quotas_never_exceed_shard_capacity():
    for seed in range(300):
        rng = random.Random(seed)
        requested = {
            tuple(rng.sample(range(5), 2)): rng.randint(1, 9) for _ in range(8)
        }
        free_slots = [rng.choice([0, 0, 3, 20]) for _ in range(5)]
        for (src, dst), count in allocate_move_quotas(
            requested, list(free_slots)
        ).items():
            assert min(requested[src, dst], requested.get((dst, src), 0)) <= count
            assert count <= requested[src, dst]
            free_slots[src], free_slots[dst] = (
                free_slots[src] + count,
                free_slots[dst] - count,
            )
        assert min(free_slots) >= 0


def test_outgoing_moves_free_capacity_for_incoming_moves():
    assert allocate_move_quotas({(0, 1): 5, (1, 2): 2}, [0, 0, 9]) == {
        (0, 1): 2,
        (1, 2): 2,
    }


def test_assigns_all_edge_case_rows_regardless_of_partitioning(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, None),
        (4, ""),
        (5, ""),
        (6, "x" * 10**6),
    ]

    def get_assignments(rows, partitions):
        docs = with_conflicting_columns(
            create_partitioned_df(spark, rows, partitions=partitions), "SHARD", "link"
        )
        sharded = assign_shards(docs, links_by_key(docs, "text"), 3).collect()
        assert_shards_balanced_and_contiguous(sharded, 3)
        assert_conflicting_columns_preserved(sharded)
        return {(row.shard, row.slot): row.doc_id for row in sharded}

    assignments = get_assignments(rows, 1)
    assert assignments == get_assignments(rows[::-1], 4)
    assert Counter(assignments.values()) == Counter(doc_id for doc_id, _ in rows)
    assert (
        len({shard for (shard, _), doc_id in assignments.items() if doc_id in (4, 5)})
        == 1
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs = create_partitioned_df(spark, [])
    assert assign_shards(docs, links_by_key(docs, "text"), 4).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(docs, links_by_key(docs, "text"), 0)
