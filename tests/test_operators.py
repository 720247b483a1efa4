"""Tests for the generic operators on edge cases that are rare in the museum tables."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from vitrina.operators.graph import connected_components
from vitrina.operators.positions import resolve_insert_positions
from vitrina.operators.replay import split_next_wave
from vitrina.operators.running import with_running_aggregates, with_sequential_id
from vitrina.operators.skew import skew_join, split_by_group_size
from vitrina.operators.spans import (
    OPEN_END,
    get_version_as_of,
    merge_spans,
    explode_overlap_cells,
)
from vitrina.operators.trees import build_ancestor_paths, compute_subtree_totals
from vitrina.sources.scratch import checkpoint


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(rng):
    """Return (key, sort key, value) rows skewed towards key 1 and the null key."""
    keys = [1] * 60 + [None] * 30 + list(range(2, 12)) * 2
    sort_keys = rng.sample(range(-(2**40), 2**40), len(keys))
    return [(key, at, rng.choice([None, -3, 1, 8])) for key, at in zip(keys, sort_keys)]


def create_df(session, rows):
    return session.createDataFrame(rows, "key long, at long, value long")


def test_groups_are_split_by_size(spark, cramped, skewed):
    small_df, large_df = split_by_group_size(create_df(cramped, skewed), ["key"])
    assert (small_df.count(), large_df.count()) == (20, 90)
    assert split_by_group_size(create_df(spark, skewed), ["key"])[1] is None


def test_running_aggregates_accumulate_across_ranges(cramped, skewed):
    df = create_df(cramped, skewed)
    result_df = with_running_aggregates(
        df, ["key"], [F.desc("at")], total=(F.sum, "value"), top=(F.max, "value")
    )

    def compute_expected(key, at):
        preceding = [v for k, a, v in skewed if k == key and a > at and v is not None]
        return (sum(preceding), max(preceding)) if preceding else (None, None)

    assert sorted(result_df.collect(), key=lambda row: row.at) == [
        (*row, *compute_expected(*row[:2]))
        for row in sorted(skewed, key=lambda row: row[1])
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_are_independent_of_partitioning(cramped, skewed, partitions):
    df = create_df(cramped, skewed).repartition(partitions)
    numbered_df = with_sequential_id(df, ["at"], "id", after=2**33, where="value > 0")
    matching_sort_keys = sorted(at for _, at, value in skewed if value and value > 0)
    expected_ids = {
        at: 2**33 + row_number for row_number, at in enumerate(matching_sort_keys, 1)
    }
    assert dict(numbered_df.select("at", "id").collect()) == {
        at: expected_ids.get(at) for _, at, _ in skewed
    }


def test_waves_are_bounded_consecutive_and_complete(cramped, skewed):
    seen = defaultdict(list)
    remaining_df = create_df(cramped, skewed)
    while remaining_df is not None:
        wave_df, remaining_df = split_next_wave(remaining_df, ["key"], ["at"])
        for key, sort_keys in (
            wave_df.groupBy("key").agg(F.collect_list("at")).collect()
        ):
            assert len(sort_keys) <= 12
            seen[key] += sorted(sort_keys)
    assert seen == {
        key: sorted(a for k, a, _ in skewed if k == key) for key, _, _ in skewed
    }


def test_aqe_splits_skewed_partition_when_joining_an_aggregate(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 1, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    joined_df = skew_join(df, counts_df, ["key"]).agg(
        F.sum(F.col("id") * F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def spans(rng):
    starts = enumerate(rng.choices(range(-300, 300), k=90))
    return [
        (rng.randint(1, 3), start, start + rng.choice([0, 0, 1, 9, 150]), version)
        for version, start in starts
    ]


def create_span_df(spark, spans):
    return spark.createDataFrame(spans, "key long, first int, last int, version long")


def test_merged_spans_preserve_coverage_and_are_not_adjacent(spark, spans):
    merged = sorted(merge_spans(create_span_df(spark, spans), ["key"]).collect())

    def get_covered_days(rows):
        return {
            (key, day) for key, first, last, _ in rows for day in range(first, last + 1)
        }

    assert get_covered_days(merged) == get_covered_days(spans)
    assert sum(row.n_spans for row in merged) == len(spans)
    assert all(a.key != b.key or a.last + 1 < b.first for a, b in pairwise(merged))


def test_overlapping_spans_are_paired_exactly_once(spark, spans):
    spans = [*spans, (1, -(2**31), OPEN_END, 90), (1, 7, OPEN_END, 91)]
    df = create_span_df(spark, spans)
    left_df, right_df = explode_overlap_cells(
        df, df.withColumnRenamed("version", "other")
    )
    pairs_df = left_df.join(right_df, ["key", "cell"])
    assert sorted(pairs_df.select("version", "other").collect()) == [
        (a[3], b[3])
        for a in spans
        for b in spans
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]


def test_as_of_lookup_falls_back_to_older_version_after_expiry(spark, spans):
    spans = [*spans, (1, 0, OPEN_END, 90), (1, 0, 5, 91), (2, 9, 3, 92)]
    lookups = [(key, day) for key in (1, 2, 3, None) for day in range(-310, 500)]
    lookups_df = spark.createDataFrame(lookups * 2, "key long, day int")
    expected = []
    for key, day in lookups:
        if active_versions := [
            (a, n) for k, a, b, n in spans if k == key and a <= day <= b
        ]:
            expected.append((key, day, max(active_versions)[1]))
    assert (
        sorted(
            get_version_as_of(
                lookups_df, create_span_df(spark, spans), ["key"]
            ).collect()
        )
        == expected
    )


def test_non_nullable_insert_positions_resolve_across_waves(cramped):
    requests_df = cramped.createDataFrame(
        [(int(n < 16), n, None) for n in range(20)], "key int, seq int, at int"
    )
    inserts_df = checkpoint(
        requests_df.selectExpr("key", "seq", "greatest(at, 1L) AS position")
    )
    resolved_rows = (
        resolve_insert_positions(inserts_df, ["key"], "seq").filter("key = 1").collect()
    )
    assert sorted(resolved_rows) == [(1, seq, 16 - seq) for seq in range(16)]


def test_insert_positions_match_list_insert(cramped, rng):
    inserts = [(1, row_id, rng.randint(1, row_id + 1)) for row_id in range(55)]
    expected_order = []
    for _, row_id, position in inserts:
        expected_order.insert(position - 1, row_id)
    df = cramped.createDataFrame(inserts, "key long, id long, position long")
    resolved_df = resolve_insert_positions(df, ["key"], "id").select("position", "id")
    assert sorted(resolved_df.collect()) == list(enumerate(expected_order, 1))


def test_connected_components_of_graph_too_large_for_one_task(cramped, rng):
    ids = rng.sample(range(-1000, 1000), 200)
    chain = ids[:150]
    star = ids[150:198]
    pair = ids[198:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        (5000, 5000),
    ]
    labels_df = connected_components(
        cramped.createDataFrame(edges, "src long, dst long")
    )
    components = dict(
        labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    )
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, pair))
    )
    assert all(label in nodes for label, nodes in components.items())


@pytest.fixture
def chains(rng):
    """Return parents and ancestor paths for a deep chain, a self-loop and cycles with descendants."""
    parents = {0: None, **{node: node - 1 for node in range(1, 40)}}
    parents |= {40: 40, 41: 40, 42: 43, 43: 42}
    parents |= {node: 44 + (node - 43) % 11 for node in range(44, 55)}
    parents |= {
        node: rng.choice([node - 1, rng.randrange(node)]) for node in range(55, 110)
    }
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    return parents, ancestor_paths


def test_subtree_totals_count_each_node_once_despite_cycles(spark, chains):
    parents, ancestor_paths = chains
    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    totals_df = compute_subtree_totals(
        nodes_df.selectExpr("*", "node + 1 AS weight"), ["weight"]
    )
    assert sorted(totals_df.collect()) == [
        (root, sum(node + 1 for node in parents if root in ancestor_paths[node]))
        for root in sorted(parents)
    ]


def test_ancestor_paths_stop_before_revisiting_a_node(spark, chains):
    parents, ancestor_paths = chains
    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    paths_df = build_ancestor_paths(
        nodes_df.selectExpr("*", "string(node) AS name"), "name"
    )
    assert sorted(paths_df.collect()) == [
        (node, path, list(map(str, path))) for node, path in ancestor_paths.items()
    ]
