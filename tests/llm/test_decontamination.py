"""Test benchmark n-gram matching against a brute-force scan."""

import random
import re

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_partitioned_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.tables import capture_row_metrics
from vitrina.llm import decontamination
from vitrina.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


@pytest.fixture
def checkpointed(monkeypatch):
    """Capture the DataFrames that the operator checkpoints, as checkpointing truncates the plan."""
    dfs, checkpoint = [], decontamination.checkpoint
    monkeypatch.setattr(
        decontamination, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    return dfs


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 3_000])
def test_matches_brute_force_scan(spark, max_broadcast_bytes, checkpointed):
    rng = random.Random(0)

    def generate_text(n_words):
        sampled_words = rng.choices(["a", "A", "b7", "é", "É", "😀", "zz"], k=n_words)
        return "".join(
            word + rng.choice([" ", "_", ",\n", "\0"]) for word in sampled_words
        )

    items = [
        (item_id, generate_text(rng.choice([0, 2, 3, 4, 7]))) for item_id in range(25)
    ]
    docs = [(doc_id, generate_text(rng.randint(0, 30))) for doc_id in range(300)]

    def brute_force_scan(doc_id, doc):
        hits = [
            (item_id, pos + offset)
            for item_id, item in ((item_id, words(item)) for item_id, item in items)
            for window in (
                item[start : start + 4] for start in range(max(1, len(item) - 3))
            )
            for pos in range(len(doc))
            if doc[pos : pos + len(window)] == window
            for offset in range(len(window))
        ]
        return (
            doc_id,
            len(doc),
            sorted({pos for _, pos in hits}),
            sorted({id_ for id_, _ in hits}),
        )

    result_df = find_contamination(
        create_partitioned_df(spark, docs),
        create_partitioned_df(spark, items, BENCHMARK_SCHEMA),
        window_words=4,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert sorted(result_df.collect()) == [
        brute_force_scan(doc_id, words(text)) for doc_id, text in docs
    ]
    assert "BroadcastHashJoin" in get_executed_plan(checkpointed[-1])
    for df in [*checkpointed, result_df]:
        assert_no_python_udfs(df)


def test_window_shared_by_many_items_yields_one_row_per_match(spark):
    instruction = " ".join(f"word{n}" for n in range(20))
    benchmark = create_partitioned_df(
        spark, [(n, f"{instruction} item{n}") for n in range(1000)], BENCHMARK_SCHEMA
    )
    docs = create_partitioned_df(
        spark, [(n, f"doc{n} {instruction}") for n in range(1000)]
    )
    windows = decontamination._deduplicate_windows(
        decontamination._build_item_windows(benchmark, 10)
    )
    (matches_df,) = decontamination._join_windows_by_partition(
        docs, windows, 10**9, "inner"
    )
    assert matches_df.count() == 11 * 1000
    with capture_row_metrics(spark) as metrics:
        actual = (
            find_contamination(docs, benchmark).selectExpr("size(item_ids)").collect()
        )
    assert actual == [(1000,)] * 1000 and metrics.shuffled < 100_000


def test_detection_filtering_and_span_removal_handle_edge_cases(spark):
    passage = "one two three four five six seven eight nine ten"
    items = [(7, passage), (7, passage), (None, "Short item"), (8, None), (9, " ... ")]
    benchmark = with_conflicting_columns(
        create_partitioned_df(spark, items, BENCHMARK_SCHEMA), "doc_id", "window"
    )
    filler = "word " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, passage[:-4]),
        (4, f"- Before, {passage.upper()}! After."),
        (4, "same id, clean text"),
        (5, filler + passage),
        (None, "A short ITEM."),
        (None, "A short ITEM."),
    ]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows), "start", "item_id", "hit_words", "pieces"
    )

    assert sorted(find_contamination(docs, benchmark).collect(), key=str) == [
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 9, [], []),
        (4, 12, list(range(1, 11)), [7]),
        (4, 4, [], []),
        (5, 200_010, list(range(200_000, 200_010)), [7]),
        (None, 3, [1, 2], []),
        (None, 3, [1, 2], []),
    ]
    clean_texts = [None, "", passage[:-4], "same id, clean text"]
    filtered = drop_contaminated(docs, benchmark).collect()
    assert sorted(str(row.text) for row in filtered) == sorted(map(str, clean_texts))
    trimmed = remove_contaminated_spans(docs, benchmark).collect()
    trimmed_texts = ["- Before, After.", filler, "A ", "A "]
    assert sorted(str(row.text) for row in trimmed) == sorted(
        map(str, clean_texts + trimmed_texts)
    )
    assert_conflicting_columns_preserved(filtered + trimmed)


def test_removing_few_spans_does_not_shuffle_texts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = create_partitioned_df(session, [(1, "a b"), (2, "c")])
    benchmark = create_partitioned_df(session, [(1, "a")], BENCHMARK_SCHEMA)
    trimmed_df = remove_contaminated_spans(docs, benchmark)
    assert sorted(trimmed_df.collect()) == [(1, "b"), (2, "c")]
    assert "hashpartitioning" not in get_executed_plan(trimmed_df)


def test_empty_tables(spark):
    docs = create_partitioned_df(spark, [(1, "a b")])
    benchmark = create_partitioned_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(
        docs, create_partitioned_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, 2, [], [])]
    assert (
        drop_contaminated(create_partitioned_df(spark, []), benchmark).collect() == []
    )
