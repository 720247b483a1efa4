"""The Jaccard similarity join returns the same pairs as a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from vitrina.llm.jaccard import tiles
from vitrina.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from vitrina.llm.jaccard.sets import (
    FREQUENT_SLOTS,
    Similarity,
    build_bitmap,
    intersection_size,
    part_signatures,
)


def shingles(text, width):
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(bool(words), len(words) - width + 1))
    )


def brute_force_similar_pairs(rows, similarity):
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows}
    threshold = Fraction(str(similarity.threshold))
    scores = {
        (left, right): Fraction(
            len(sets[left] & sets[right]), len(sets[left] | sets[right]) or 1
        )
        for left, right in combinations(sorted(sets), 2)
    }
    return sets, {pair: score for pair, score in scores.items() if score >= threshold}


@pytest.fixture(scope="module")
def corpus():
    """Generate edit chains, many near-duplicates around the threshold, boilerplate and tiny texts."""
    rng = random.Random(0)

    def apply_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(1, 2))
        return words

    texts = []
    for length in (12, 30, 31, 60, 62, 125, 250):
        texts.append(random_words(rng, length))
        for _ in range(8):
            texts.append(
                apply_edits(texts[-1], rng.randint(0, 2))
                + random_words(rng, rng.randint(0, 2))
            )
    template = random_words(rng, 110)
    boilerplate = random_words(rng, 40)
    texts += [apply_edits(template, rng.randint(0, 3)) for _ in range(150)]
    texts += [boilerplate + random_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 7)) for _ in range(60)
    ]
    joined = (rng.choice([" ", "\t\n", "\x0b"]).join(words) for words in texts)
    return list(zip(rng.sample(range(-500, 500), len(texts)), joined))


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [(Similarity(3, 0.9), 9_000), (Similarity(5, 0.8), 500_000)],
)
def test_components_match_brute_force(spark, corpus, similarity, block_weight):
    sets, pairs = brute_force_similar_pairs(corpus, similarity)
    labels = reference_connected_components(sets, pairs)
    actual = near_duplicate_components(
        create_partitioned_df(spark, corpus), similarity, block_weight=block_weight
    )
    assert sorted(actual.collect()) == [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sorted(sets)
    ]


def test_pairs_and_membership_match_brute_force(spark, corpus):
    similarity = Similarity(2, 0.7)
    sets, pairs = brute_force_similar_pairs(corpus, similarity)
    canonical_ids = reference_connected_components(
        sets, [pair for pair, score in pairs.items() if score == 1]
    )
    actual = find_similar_pairs(
        create_partitioned_df(spark, corpus), similarity, block_weight=20_000
    )
    assert sorted(actual.membership.collect()) == sorted(canonical_ids.items())
    assert sorted(actual.pairs.collect()) == [
        (left, right, float(score))
        for (left, right), score in pairs.items()
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_filters_keep_pairs_at_threshold_boundary(threshold):
    rng = np.random.default_rng(0)
    frequent = rng.random(FREQUENT_SLOTS, np.float32) < 0.3
    numerator, denominator = ratio = Similarity(threshold=threshold).ratio
    for n_shared in [*range(1, 300)] * 5:
        n_union = n_shared * denominator // numerator
        hashes = rng.integers(0, 2**64, n_union, np.uint64)
        split = rng.integers(n_union - n_shared + 1)
        left, right = np.sort(hashes[: split + n_shared]), np.sort(hashes[split:])
        signatures = (
            set(part_signatures(side, ratio, frequent)) for side in (left, right)
        )
        assert set.intersection(*signatures)
        assert (
            np.bitwise_count(build_bitmap(left, 128) ^ build_bitmap(right, 128)).sum()
            <= n_union - n_shared
        )
        assert intersection_size(left, right) == n_shared


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the row count of each tile passed to `map_tiles`."""
    map_tiles, sizes = tiles.map_tiles, []

    def spy_map_tiles(df, tile_columns, *args):
        sizes.extend(
            row["count"] for row in df.groupBy(*tile_columns).count().collect()
        )
        return map_tiles(df, tile_columns, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    return sizes


def test_tile_rows_scale_linearly_for_chain_of_overlapping_documents(spark, tile_rows):
    rng, row_counts = random.Random(2), []
    paragraphs = [" ".join(random_words(rng, 20)) for _ in range(4_004)]
    for n_docs in (1_000, 4_000):
        rows = [(n, " ".join(paragraphs[n : n + 5])) for n in range(n_docs)]
        rows += [
            (n_docs + n, rows[n][1] + " and a few more words")
            for n in range(0, n_docs, 50)
        ]
        actual = near_duplicate_components(
            create_partitioned_df(spark, rows), block_weight=30_000
        ).collect()
        assert len(actual) == len(rows) and all(
            r.component_id == r.doc_id % n_docs for r in actual
        )
        row_counts.append(sum(tile_rows) - sum(row_counts))
    assert row_counts[1] < 4.6 * row_counts[0] and row_counts[1] < 7 * 4_000


def test_tile_rows_are_bounded_for_large_near_duplicate_cluster(spark, tile_rows):
    rng = random.Random(1)
    template = " ".join(random_words(rng, 60))
    rows = [(n, f"{template} {n}") for n in range(3_000)]
    rows += [
        (n, " ".join([template[:200], *random_words(rng, 30)]))
        for n in range(3_000, 6_000)
    ]
    actual = near_duplicate_components(
        create_partitioned_df(spark, rows), block_weight=28_000
    ).collect()
    assert all(row.component_id == (row.doc_id >= 3_000) * row.doc_id for row in actual)
    assert max(tile_rows) <= 104 and sum(tile_rows) <= 4 * 3_000


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (6, "A  b"),
        (6, "A  b"),
    ]
    rows += [
        (7, "a b c d e f g h i"),
        (8, "a b c d e f g h i j"),
        (8, "same id"),
        (None, "no id"),
    ]
    rows += [(10, long_text), (9, long_text + " end")]
    docs = with_conflicting_columns(
        create_partitioned_df(spark, rows), "first", "set_id", "n_shingles", "stays"
    )
    similarity = Similarity(shingle_words=1, threshold=0.9)

    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (None, 2, 6),
        (6, 2, 6),
        (6, 2, 6),
    ]
    expected += [
        (7, 9, 7),
        (8, 10, 7),
        (8, 2, 8),
        (None, 2, None),
        (10, 200_000, 9),
        (9, 200_001, 9),
    ]
    assert Counter(near_duplicate_components(docs, similarity).collect()) == Counter(
        expected
    )

    deduplicated = drop_near_duplicates(docs, similarity).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        rows[n] for n in (0, 1, 2, 3, 5, 7, 9, 10, 12)
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_partitioned_df(spark, [])).collect() == []
