"""Product quantization: train codebooks on a table of vectors, then encode and decode vectors.

Vectors are never shuffled. One ball tree per subspace is built for each block of vectors and reused
in every iteration. An iteration queries the trees with the codebooks for a sum and a count per
centroid. All arithmetic is on integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import nest_columns, unnest_columns
from vitrina.llm.quantization.anchors import BallTree, CodebookEntries, to_exact_dtype
from vitrina.llm.tasks import Columns, map_batches, map_columns
from vitrina.sources.scratch import checkpoint

_MAX_ENTRIES = 256
_BLOCK_VECTORS = 16_384
# Scaled components are clipped to this magnitude so that per-block sums fit in 64 bits.
_MAX_COMPONENT = 2**48
_IS_FINITE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids of shape (subspace, centroid, dimension), scaled by ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def n_dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def train_codebooks(
    vectors: DataFrame,
    *,
    n_parts: int = 4,
    n_centroids: int = 256,
    n_iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a k-means codebook for each of the ``n_parts`` equal subspaces of ``embedding``.

    Each component ``x`` is converted to ``floor(scale * x)`` and clipped to +/-2^48. Centroids are
    initialised from the first ``n_centroids`` vectors (or all, if there are fewer), ordered by
    ``vec_id`` with nulls last and ties broken by vector. Each subvector is assigned to its nearest
    centroid, with ties going to the lowest index. A centroid is then updated to the floor of its
    cluster's mean, or left unchanged if the cluster is empty.

    Null vectors and vectors with a null or non-finite component are dropped. Of the rest, only
    those with the most common length divisible by ``n_parts`` are used. Rows are not deduplicated,
    other columns are ignored, and empty input gives empty codebooks. Only the centroids are
    collected to the driver, regardless of the number or length of the vectors.
    """
    if not 1 <= n_centroids <= _MAX_ENTRIES or n_parts < 1:
        raise ValueError(f"There must be a part, and 1 to {_MAX_ENTRIES} entries")
    finite_df = vectors.select("vec_id", "embedding").filter(_IS_FINITE)
    length_counts = finite_df.groupBy(F.size("embedding").alias("length")).count()
    length_counts = length_counts.filter(f"length > 0 AND length % {n_parts} = 0")
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common is None:
        return Codebooks(np.empty((n_parts, 0, 0), np.int64), scale)

    valid_df = finite_df.filter(F.size("embedding") == most_common.length)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_centroids)
        .collect()
    )
    centroids = _split_subvectors(
        pa.array([row.embedding for row in seeds]), n_parts, scale
    )
    trees = checkpoint(_build_ball_trees(valid_df, n_parts, scale))
    for _ in range(n_iterations):
        centroids = _run_kmeans_step(centroids, trees)
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a ``code`` of one byte per subspace and its squared reconstruction ``error``.

    Each byte is the index of the nearest centroid, with ties going to the lowest index. ``error``
    is in scaled units, and is null if it overflows a long. Rows are dropped if ``embedding`` is
    null, has a null or non-finite component, or does not match the codebooks' dimension. Duplicate
    rows are kept, empty input gives empty output, and existing ``code`` and ``error`` columns are
    overwritten.
    """
    centroids = codebooks.entries
    scale = codebooks.scale

    def encode(embeddings: pa.Array) -> Iterator[tuple[bytes, int | None]]:
        subcodebooks = [CodebookEntries(entries) for entries in centroids]
        for block in _iter_blocks(embeddings):
            subvectors = _split_subvectors(block, len(subcodebooks), scale)
            codes = np.stack(
                [
                    BallTree.over(part).assign(codebook)
                    for part, codebook in zip(subvectors, subcodebooks)
                ]
            )
            (residuals,) = to_exact_dtype(
                np.hstack(subvectors) - _lookup_entries(centroids, codes)
            )
            for code, error in zip(
                codes.T.astype(np.uint8), (residuals * residuals).sum(axis=1)
            ):
                yield code.tobytes(), int(error) if error < 2**63 else None

    is_valid = f"size(embedding) = {codebooks.n_dimensions} AND size(embedding) > 0 AND {_IS_FINITE}"
    encoded = map_columns(encode, "struct<code: binary, error: long>", "embedding")
    encoded_df = nest_columns(vectors.filter(is_valid), coded=encoded).select(
        "row", "coded.*"
    )
    return unnest_columns(encoded_df, "code", "error")


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from ``code`` in the original embedding units. Nulls are preserved."""
    centroids = codebooks.entries
    scale = codebooks.scale

    def decode(codes: pa.Array) -> Iterator[np.ndarray | None]:
        for code_bytes in codes.to_pylist():
            yield code_bytes and _lookup_entries(
                centroids, np.frombuffer(code_bytes, np.uint8)
            ) / scale

    return map_columns(decode, "array<double>", code)


def _build_ball_trees(vectors: DataFrame, n_parts: int, scale: int) -> DataFrame:
    def build_trees(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in _iter_blocks(batch["embedding"]):
            trees = [
                BallTree.over(part).to_bytes()
                for part in _split_subvectors(block, n_parts, scale)
            ]
            yield range(n_parts), trees

    return map_batches(
        vectors.select("embedding"), build_trees, "part int, tree binary"
    )


def _run_kmeans_step(centroids: np.ndarray, trees: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        subcodebooks = [CodebookEntries(entries) for entries in centroids]
        counts = np.zeros_like(centroids)
        sums = np.zeros(centroids.shape, object)
        for part, tree in zip(batch["part"].to_pylist(), batch["tree"].to_pylist()):
            tree_counts, tree_sums = BallTree.from_bytes(tree).totals(
                subcodebooks[part]
            )
            counts[part] += tree_counts[:, None]
            sums[part] += tree_sums
        cells = np.flatnonzero(counts)
        yield cells, counts.ravel()[cells], pa.array(
            sums.ravel()[cells], pa.decimal128(38)
        )

    totals = map_batches(
        trees, aggregate_batch, "cell long, count long, sum decimal(38, 0)"
    ).groupBy("cell")
    floor_mean = F.expr(
        "(sum(sum) - pmod(sum(sum), sum(count))) DIV sum(count) AS mean"
    )
    means = totals.agg(floor_mean).toArrow()
    new_centroids = centroids.copy()
    new_centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return new_centroids


def _iter_blocks(embeddings: pa.Array) -> Iterator[pa.Array]:
    starts = range(0, len(embeddings), _BLOCK_VECTORS)
    return (embeddings.slice(start, _BLOCK_VECTORS) for start in starts)


def _split_subvectors(embeddings: pa.Array, n_parts: int, scale: int) -> np.ndarray:
    """Scale the embeddings to integers and reshape them to (subspace, vector, dimension)."""
    clip_limit = _MAX_COMPONENT / scale
    components = (
        embeddings.flatten().to_numpy().astype(np.float64).clip(-clip_limit, clip_limit)
    )
    scaled = np.floor(components * scale).astype(np.int64)
    return np.ascontiguousarray(
        scaled.reshape(len(embeddings), n_parts, -1).swapaxes(0, 1)
    )


def _lookup_entries(centroids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.hstack([codebook[indexes] for codebook, indexes in zip(centroids, codes)])
