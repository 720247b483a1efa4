"""Bucket bounds are optimal, and batches contain every token exactly once."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.support import (
    create_partitioned_df,
    random_words,
    with_conflicting_columns,
)
from vitrina.llm import queries
from vitrina.llm.packing import fill_batches, optimal_bounds, plan_batches
from vitrina.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def plain_tokens():
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    return lambda text: reference.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def count_padded_tokens(histogram, bounds):
    return sum(
        count * min(b for b in bounds if b >= length)
        for length, count in histogram.items()
    )


def test_bounds_match_brute_force_optimum():
    for seed in range(400):
        rng = random.Random(seed)
        histogram = {
            rng.randint(1, 40): rng.choice([1, 1, 5, 10**10])
            for _ in range(1 + seed % 11)
        }
        *shorter, longest = sorted(histogram)
        n_buckets = rng.randint(1, 5)
        candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
        bounds = optimal_bounds(histogram, n_buckets)
        assert len(bounds) <= n_buckets
        min_cost = min(
            count_padded_tokens(histogram, [*c, longest]) for c in candidates
        )
        assert count_padded_tokens(histogram, bounds) == min_cost


def test_tie_selects_lower_bound_and_empty_histogram_has_no_bounds():
    assert optimal_bounds({1: 1, 2: 1, 3: 1}, 2) == [1, 3]
    assert optimal_bounds({}, 4) == []


def test_long_text_tokens_match_reference_tokenizer(spark, tokenizer, plain_tokens):
    blank = " \n\u3000" * 20_000
    texts = [
        " It's  12 o'clock,\n\tcafé 😀." * 9_000,
        "information\n" * 20_000,
        "天气" * 30_000,
    ]
    texts += [
        "x" * 200_000,
        "a" + " " * 2 * 10**6 + "b",
        f"{blank}a{blank} b\x1c{blank}",
    ]
    expected = list(map(plain_tokens, texts))
    assert list(map(tokenizer.encode, texts)) == expected
    token_counts = create_partitioned_df(spark, enumerate(texts)).select(
        "doc_id", tokenizer.length(F.col("text"))
    )
    assert all(length == len(expected[n]) + 1 for n, length in token_counts.collect())


def test_training_batches_query_assigns_every_token_once(
    spark, folder_of, plain_tokens
):
    folder = folder_of("sf0.001")
    expected = [
        (doc.doc_id, min(2048, len(plain_tokens(doc.text)) + 1 - start))
        for doc in queries.read_table(spark, folder, "documents").collect()
        for start in range(0, len(plain_tokens(doc.text)) + 1, 2048)
    ]
    plan = queries.training_batches(spark, folder)
    assert sorted(plan.select("doc_id", "n_tokens").collect()) == sorted(expected)


def test_batches_round_trip_every_document(spark, tokenizer):
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, rng.choice([1, 2, 9, 40])))) for n in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "<|endoftext|> " + "long " * 30_000),
    ]
    rows += [(203, "twice"), (203, "twice"), (203, "same id")]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows), "bucket", "total", "n_tokens"
    )
    settings = {"max_length": 64, "n_buckets": 4, "batch_tokens": 500}
    plan = plan_batches(docs, tokenizer, **settings)
    sequences = sorted(plan.collect(), key=lambda row: (row.batch_id, row.batch_row))
    batches = {
        row.batch_id: row for row in fill_batches(plan, docs, tokenizer).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or ""), tokenizer.end_of_text]
        expected.update((doc_id, i, *ids[i : i + 64]) for i in range(0, len(ids), 64))
    actual = Counter()
    batch_sizes = defaultdict(Counter)
    for row in sequences:
        ids = batches[row.batch_id].input_ids[row.batch_row]
        assert len(ids) == row.padded_length and set(ids[row.n_tokens :]) <= {
            tokenizer.end_of_text
        }
        assert batches[row.batch_id].lengths[row.batch_row] == row.n_tokens
        actual[row.doc_id, row.token_start, *ids[: row.n_tokens]] += 1
        batch_sizes[row.padded_length][row.batch_id] += 1
    assert actual == expected
    assert sorted(batches) == list(range(len(batches)))
    assert sorted(batch_sizes) == optimal_bounds(
        Counter(row.n_tokens for row in sequences), 4
    )
    for length, size_by_batch in batch_sizes.items():
        *full_sizes, last_size = size_by_batch.values()
        assert set(full_sizes) <= {500 // length} and last_size <= 500 // length

    reordered_plan = plan_batches(
        create_partitioned_df(spark, rows[::-1], partitions=1), tokenizer, **settings
    )
    assert Counter(reordered_plan.collect()) == Counter(sequences)


def test_handles_empty_input_and_rejects_batch_tokens_below_max_length(
    spark, tokenizer
):
    assert plan_batches(create_partitioned_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="batch_tokens"):
        plan_batches(create_partitioned_df(spark, []), tokenizer, batch_tokens=100)
