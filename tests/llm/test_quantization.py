"""Test product quantization codebooks and codes against brute-force k-means."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)
from vitrina.llm import queries
from vitrina.llm.quantization.anchors import BallTree, CodebookEntries
from vitrina.llm.quantization.codebooks import (
    decode_vector,
    encode_vectors,
    train_codebooks,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_codes(rows):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    )
    scaled = np.array(
        [
            [math.floor(1024 * float(np.float32(x))) for x in row[1]]
            for row in valid_rows
        ]
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(scaled, 4):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest = squared_distances(subvectors, centroids).argmin(axis=1)
            for i in set(nearest):
                centroids[i] = (
                    subvectors[nearest == i].sum(axis=0) // (nearest == i).sum()
                )
        codes.append(squared_distances(subvectors, centroids).argmin(axis=1))
        errors += squared_distances(subvectors, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (
            row[0],
            "".join(f"{index:02x}" for index in code),
            error,
            error_by_label[row[2]],
            digest,
        )
        for row, code, error in zip(valid_rows, zip(*codes), errors)
    ]


@pytest.mark.parametrize("centre", [0, 10**7, 2**40])
@pytest.mark.parametrize("spread", [3, 1000, 2**47])
def test_ball_tree_finds_first_nearest_centroid_with_ties_and_large_values(
    spread, centre
):
    rng = np.random.default_rng(spread)
    points, centroids = (
        centre + rng.integers(-spread, spread, (n, 3)) for n in (700, 40)
    )
    centroids[7] = centroids[3]
    tree = BallTree.from_bytes(BallTree.over(points, leaf_points=4).to_bytes())
    nearest = squared_distances(points.astype(object), centroids.astype(object)).argmin(
        axis=1
    )

    counts, sums = tree.totals(CodebookEntries(centroids))
    assert tree.assign(CodebookEntries(centroids)).tolist() == nearest.tolist()
    assert counts.tolist() == np.bincount(nearest, minlength=40).tolist()
    assert sums.tolist() == [
        points[nearest == index].sum(axis=0).tolist() for index in range(40)
    ]


def test_ball_tree_prunes_to_one_candidate_per_cluster():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (16, 16))
    tree = BallTree.over(
        centroids[rng.integers(16, size=8000)] + rng.integers(-20, 20, (8000, 16))
    )
    assignments = list(tree.owners(CodebookEntries(centroids)))
    assert len(assignments) == 16 and all(
        len(candidates) == 1 for _, candidates in assignments
    )


@pytest.mark.parametrize("n_vectors", [5, 900])
def test_embedding_codes_query_matches_reference_kmeans(spark, tmp_path, n_vectors):
    rng = np.random.default_rng(n_vectors)
    vectors = np.hstack(
        [rng.normal(0, scale, (n_vectors, 4)) for scale in (0.002, 0.3)]
    ).tolist()
    vectors += [vectors[2]] * (n_vectors // 2)
    vectors += [
        None,
        *([invalid] + [0.0] * 7 for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    ids = (rng.permutation(len(vectors)) - 3).tolist()
    rows = [(n, vector, [None, 1, 2][n % 3]) for n, vector in zip(ids, vectors)]
    create_partitioned_df(spark, rows, VECTORS_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(
        queries.embedding_codes(spark, str(tmp_path)).collect()
    ) == reference_codes(rows)


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [
        (None, [0.5, -0.25], 1),
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [3e38, 0.0], 1),
    ]
    invalid_rows = [(0, [1.0] * 4, 1), (1, [1.0], 1), (4, [], 1)]
    vectors = with_conflicting_columns(
        create_partitioned_df(spark, rows + invalid_rows, VECTORS_SCHEMA),
        "code",
        "coded",
    )
    codebooks = train_codebooks(vectors.filter("vec_id <=> 3 IS FALSE"), n_parts=2)
    encoded = encode_vectors(vectors, codebooks)
    actual = encoded.withColumn(
        "back", decode_vector(F.col("code"), codebooks)
    ).collect()

    assert_conflicting_columns_preserved(actual)
    assert [(row.vec_id, row.code, row.error, row.back) for row in actual] == [
        (None, b"\2\2", 0, [0.5, -0.25]),
        (2, b"\0\0", 0, [1.0, 2.0]),
        (2, b"\0\0", 0, [1.0, 2.0]),
        (3, b"\0\2", None, [1.0, -0.25]),
    ]


def test_empty_input_returns_no_codes(spark, tmp_path):
    create_partitioned_df(spark, [], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []
