"""Test that quantized estimates are unbiased and near-duplicates match a brute-force search."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_partitioned_df,
    reference_connected_components,
    with_conflicting_columns,
)
from vitrina.llm.embeddings import dedup
from vitrina.llm.embeddings.cells import CrossPolytopeLsh
from vitrina.llm.embeddings.codes import (
    Encoder,
    estimate_inner_products,
    normalize_rows,
)
from vitrina.llm.embeddings.dedup import SearchConfig, find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors_at_cosine(rng, unit_vectors, cosines):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def brute_force_near_duplicates(vectors):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    return adjacency.sum(axis=1), reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


@pytest.mark.parametrize("pull", [0, 0.7])
def test_estimates_are_unbiased_and_within_error_bounds(pull):
    rng = np.random.default_rng(0)
    base = normalize_rows(np.arange(40.0)[None] ** 4)
    pair = np.vstack([base, random_vectors_at_cosine(rng, base, np.array([0.6]))])
    codes = [Encoder(pull * base[0], seed).encode(pair) for seed in range(800)]
    products, errors = (
        np.array([estimate_inner_products(code[:1], code[1:]) for code in codes])
        .reshape(-1, 2)
        .T
    )
    assert products.mean() == pytest.approx(0.6, abs=0.01)
    assert np.mean(abs(products - 0.6) <= 2 * errors) > 0.95 and errors.mean() < 0.12


@pytest.mark.parametrize("block_rows", [1024, 48])
def test_high_recall_and_no_false_positives_near_threshold(spark, block_rows):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(400, 48)))
    repeated_center = np.repeat(base[:1], 200, axis=0)
    vectors = np.vstack(
        [
            base,
            3 * random_vectors_at_cosine(rng, base, rng.uniform(0.93, 0.97, 400)),
            random_vectors_at_cosine(rng, repeated_center, rng.uniform(0.96, 1.0, 200)),
            base[:30],
        ]
    )
    df = create_partitioned_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    actual = sorted(
        find_near_duplicate_vectors(df, SearchConfig(block_rows=block_rows)).collect()
    )
    n_links, labels = brute_force_near_duplicates(vectors)

    assert all(row.n_links <= n_links[row.vec_id] for row in actual)
    assert all(labels[row.component_id] == labels[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.995 * n_links.sum()
    assert sum(row.component_id == labels[row.vec_id] for row in actual) >= 0.995 * len(
        actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def random_vectors_in_cone(rng, count):
    """Return random unit vectors with a pairwise cosine similarity of about 0.75."""
    return normalize_rows(
        np.sqrt(0.75 / 64) + np.sqrt(0.25 / 64) * rng.normal(size=(count, 64))
    )


def test_lsh_cost_per_vector_grows_slowly_for_anisotropic_vectors():
    rng, costs = np.random.default_rng(3), []
    vectors = random_vectors_in_cone(rng, 20_000)
    for count in (20_000, 320_000):
        lsh = CrossPolytopeLsh.for_recall(
            vectors[:2000], vectors.mean(axis=0), count / 512, 0.95, 0.999, 0
        )
        bucket_sizes = [
            np.bincount(lsh.of(vectors, band)) for band in range(len(lsh.bands))
        ]
        blocks = (np.ceil(sizes * count / len(vectors) / 512) for sizes in bucket_sizes)
        costs.append(
            sum(sizes @ n_tiles for sizes, n_tiles in zip(bucket_sizes, blocks))
            / len(vectors)
        )
    assert costs[0] < 35 and costs[1] < 3 * costs[0]


def test_high_recall_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(4)
    base = random_vectors_in_cone(rng, 3_000)
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(rng, base[:1000], rng.uniform(0.945, 0.955, 1000)),
        ]
    )
    df = create_partitioned_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    actual = sorted(
        find_near_duplicate_vectors(df, SearchConfig(block_rows=128)).collect()
    )
    n_links, _ = brute_force_near_duplicates(vectors)
    assert all(row.n_links <= n_links[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.98 * n_links.sum()


def test_counts_links_in_large_cluster_with_few_exact_recomputations(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4_500, 64))
    vectors[:1_500] = vectors[0] + 0.03 * rng.normal(size=(1_500, 64))
    map_tiles, tile_sizes = dedup.map_tiles, []

    def map_tiles_spy(tiled_df, tile_keys, *args):
        tile_sizes.append(
            [row["count"] for row in tiled_df.groupBy(*tile_keys).count().collect()]
        )
        return map_tiles(tiled_df, tile_keys, *args)

    monkeypatch.setattr(dedup, "map_tiles", map_tiles_spy)
    df = create_partitioned_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    actual = find_near_duplicate_vectors(df, SearchConfig(block_rows=256)).collect()
    assert Counter((row.n_links, row.kept) for row in actual) == {
        (0, True): 3_000,
        (1_499, True): 1,
        (1_499, False): 1_499,
    }
    screened_sizes, recomputed_sizes = tile_sizes
    assert max(screened_sizes) <= 2 * 256 and sum(recomputed_sizes) < 450


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e290]),
        (2, [1e-300, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [-1.0, 0.0]), (None, [0.0, 1.0])]
    rows += [(5, [1.0] * 1_000), (6, [1.0] * 999 + [0.0])]
    df = with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA),
        "vector",
        "digest",
        "kept",
    )

    expected = [(10 + n, 0, 10 + n, True) for n in range(12)]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    expected += [(3, 0, 3, True), (4, 0, 4, True), (None, 0, None, True)]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert Counter(find_near_duplicate_vectors(df).collect()) == Counter(expected)


def test_floats_are_compared_in_double_precision(spark):
    x = np.float32(np.sqrt(1 / 0.95**2 - 1))
    # These cosine similarities are too close to the threshold to distinguish in float32.
    offsets = [float(x + ulps * np.spacing(x)) for ulps in range(-3, 4)]
    vectors = [[1.0, 0.0], *([1.0, offset] for offset in offsets)]
    df = create_partitioned_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    n_links, _ = brute_force_near_duplicates(np.array(vectors))
    assert 0 < n_links[0] < len(offsets)
    assert [
        row.n_links for row in sorted(find_near_duplicate_vectors(df).collect())
    ] == list(n_links)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_partitioned_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
