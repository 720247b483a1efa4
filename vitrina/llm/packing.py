"""Length-bucketed training batches that minimise padding for a given number of buckets.

Every sequence is padded to the upper bound of its length bucket. Dynamic programming over the
histogram of the whole corpus chooses the bounds, and each bucket is then split into batches that
fill a token budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import count_below, identity, long_array
from vitrina.llm.tokens import Tokenizer
from vitrina.operators.running import with_sequential_id
from vitrina.sources.scratch import checkpoint


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence, with its source position and batch assignment.

    A document's tokens, plus an end-of-text token, are split into sequences of ``max_length`` and a
    shorter remainder, so no token is lost. The columns are ``doc_id``, ``text_hash``,
    ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``batch_row``;
    indices are zero-based. A batch holds as many padded sequences of one bucket as fit in
    ``batch_tokens``; only a bucket's last batch can hold fewer. Sequences are shuffled within each
    bucket using ``seed``.

    A null or empty text is one sequence of just the end-of-text token. Duplicate rows and rows with
    a null ``doc_id`` are packed like any other, empty input gives empty output, and other columns
    are ignored.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be between 1 and batch_tokens, and n_buckets positive"
        )
    doc_lengths = checkpoint(
        docs.select(
            identity().alias("document"), tokenizer.length(F.col("text")).alias("total")
        )
    )
    starts_expr = f"explode(sequence(0L, total - 1, {max_length}L)) AS token_start"
    sequences = doc_lengths.selectExpr("document.*", "total", starts_expr)
    sequences = sequences.selectExpr(
        "*", f"least(total - token_start, {max_length}) AS n_tokens"
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = optimal_bounds(histogram, n_buckets)
    bucket_sizes = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in zip([0, *bounds], bounds)
    ]
    batch_sizes = [batch_tokens // bound for bound in bounds]
    n_batches = [
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    source_cols = ["doc_id", "text_hash", "token_start"]
    bucketed = sequences.withColumn("bucket", count_below("n_tokens", bounds))
    indexed = with_sequential_id(
        bucketed,
        ["bucket", F.xxhash64(F.lit(seed), *source_cols), *source_cols],
        "turn",
        after=-1,
    )
    bucket = F.col("bucket")
    indexed = indexed.withColumns(
        {
            "padded_length": long_array(bounds)[bucket],
            "place": F.col("turn")
            - long_array(accumulate(bucket_sizes, initial=0))[bucket],
            "batch_size": long_array(batch_sizes)[bucket],
            "first_batch": long_array(accumulate(n_batches, initial=0))[bucket],
        }
    )
    return indexed.selectExpr(
        *source_cols,
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + place DIV batch_size AS batch_id",
        "place % batch_size AS batch_row",
    )


def fill_batches(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build the batches in ``plan``: ``batch_id``, the ``input_ids`` matrix and row ``lengths``.

    Rows are padded with the end-of-text token.
    """
    texts = docs.select(identity().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    encoded = texts.select("document", tokenizer.ids(F.col("text")).alias("ids"))
    sequences = plan.withColumn("document", F.struct("doc_id", "text_hash")).join(
        encoded, "document"
    )
    padding = f"array_repeat({tokenizer.end_of_text}, int(padded_length - n_tokens))"
    padded = f"concat(slice(ids, int(token_start) + 1, int(n_tokens)), {padding})"
    batches = sequences.groupBy("batch_id").agg(
        F.expr(
            f"sort_array(collect_list(struct(batch_row, n_tokens, {padded} AS ids))) AS rows"
        )
    )
    return batches.selectExpr(
        "batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths"
    )


def optimal_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimise padding.

    ``histogram`` maps lengths to counts. Ties are broken in favour of lower bounds.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    cum_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], dtype=np.int64
    )
    # cost[n]: the padded token count of the n shortest lengths, using the buckets added so far.
    cost = np.concatenate([[0], lengths * cum_counts[1:]])
    splits = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, split = _add_bucket(cost, lengths, cum_counts)
        splits.append(split)

    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the costs with one more bucket, and the start of the last bucket for each.

    That start is non-decreasing as more lengths are covered, so divide and conquer finds all of
    them in O(n log n).
    """
    new_cost = np.zeros_like(cost)
    split = np.zeros(len(cost), dtype=np.int64)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low > high:
            continue
        end = (low + high) // 2
        starts = slice(min_start, min(max_start, end - 1) + 1)
        totals = cost[starts] + lengths[end - 1] * (
            cum_counts[end] - cum_counts[starts]
        )
        new_cost[end], split[end] = totals.min(), min_start + totals.argmin()
        stack += [
            (low, end - 1, min_start, split[end]),
            (end + 1, high, split[end], max_start),
        ]
    return new_cost, split
