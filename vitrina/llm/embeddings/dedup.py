"""Find near-duplicate embeddings by linking pairs whose cosine similarity meets a threshold.

Exact duplicates are merged first. The distinct vectors are quantized and hashed into one bucket per
LSH band, and oversized buckets are split into tiles. If the upper confidence bound of a pair's
estimated similarity meets the threshold, both full vectors are fetched to check the exact cosine.
A link is counted only in the first band where the pair collides. As a result, most full vectors are
never shuffled to a tile, and no global list of pairs is materialized.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import find_duplicate_groups
from vitrina.llm.embeddings.cells import CrossPolytopeLsh
from vitrina.llm.embeddings.cliques import NO_CLIQUE, CliqueIndex
from vitrina.llm.embeddings.codes import (
    Encoder,
    code_dtype,
    estimate_inner_products,
    normalize_rows,
)
from vitrina.llm.tasks import Columns, map_batches, map_tiles
from vitrina.operators.skew import broadcast_if_small, skew_join
from vitrina.sources.scratch import checkpoint, checkpoint_with_count, scratch_tables

_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0)"
_CENTRE_SHRINKAGE = 10
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the near-duplicate search.

    A pair with a cosine similarity of exactly ``threshold`` shares a bucket with probability
    ``recall``; the probability is higher for more similar pairs. A pair is verified exactly unless
    its estimate is more than ``confidence`` standard errors below the threshold. A tile holds two
    blocks of about ``block_rows`` vectors. The centroid, the number of bands and the large cliques
    are estimated from ``sample_rows`` vectors.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 3.0
    block_rows: int = 1024
    sample_rows: int = 2_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.block_rows >= 4
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and block_rows above 3"
            )


class _Index:
    """Encoder, LSH model and clique index per vector dimension, deterministic across tasks."""

    def __init__(self, vectors: DataFrame, search: SearchConfig):
        sample = (
            vectors.orderBy("digest")
            .limit(search.sample_rows)
            .select("vector")
            .toArrow()
        )
        self._search = search
        self._weight = vectors.count() / max(len(sample), 1)
        vectors_by_dim = defaultdict(list)
        for vector in sample["vector"]:
            vectors_by_dim[len(vector)].append(vector.values.to_numpy())
        self._fitted = {
            dim: self._fit(normalize_rows(np.array(rows)))
            for dim, rows in vectors_by_dim.items()
        }

    def __getitem__(self, dim: int) -> tuple[Encoder, CrossPolytopeLsh, CliqueIndex]:
        if dim not in self._fitted:
            self._fitted[dim] = self._fit(np.eye(1, dim))
        return self._fitted[dim]

    def _fit(self, sample: np.ndarray) -> tuple[Encoder, CrossPolytopeLsh, CliqueIndex]:
        search = self._search
        samples_per_block = search.block_rows / self._weight
        # Shrink the centroid toward the origin, since a small sample estimates it poorly.
        centroid = sample.sum(axis=0) / (len(sample) + _CENTRE_SHRINKAGE)
        lsh = CrossPolytopeLsh.for_recall(
            sample,
            centroid,
            len(sample) / samples_per_block,
            search.threshold,
            search.recall,
            search.seed,
        )
        return (
            Encoder(centroid, search.seed),
            lsh,
            CliqueIndex(sample, search.threshold, samples_per_block),
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` is the number of other rows found whose cosine similarity, in double precision,
    meets the threshold; pairs below it are never linked. ``component_id`` is the smallest id in the
    row's connected component, and ``kept`` is true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Long vectors are not truncated; the rotation matrix
    needs memory quadratic in the dimension. Duplicate rows link to each other. A null id is the
    component id only if all ids in the component are null. Empty input gives empty output, and
    other columns are ignored.
    """
    rows = embeddings.selectExpr("vec_id", "embedding AS vector")
    # Upcast floats only inside tasks, which halves the bytes shuffled and saved.
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    digest = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high)"
    rows = rows.selectExpr("*", f"if({_IS_VALID_VECTOR}, {digest}, NULL) AS digest")

    with scratch_tables(embeddings.sparkSession, "embeddings") as save:
        vectors = rows.filter("digest IS NOT NULL").groupBy("digest")
        vectors = vectors.agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        vectors = save(vectors.withColumn("node", F.monotonically_increasing_id()))
        index = _Index(vectors, search)
        codes = save(_encode_vectors(vectors, index))
        candidates = save(
            _filter_candidates(_assign_tiles(codes, search.block_rows), search)
        )
        links = save(
            _verify_candidates(candidates, vectors, index, search).unionByName(
                _get_clique_links(codes)
            )
        )

        groups = find_duplicate_groups(
            links.selectExpr("node AS src", "hub AS dst"), save
        )
        degrees = links.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
        nodes = skew_join(
            skew_join(vectors.drop("vector"), groups, ["node"]), degrees, ["node"]
        )
        nodes = save(nodes.withColumn("component", F.coalesce("component", "node")))
        min_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        result = skew_join(
            rows.drop("vector"), skew_join(nodes, min_ids, ["component"]), ["digest"]
        )
        result = result.selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_linked, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return checkpoint(result.selectExpr("*", "vec_id <=> component_id AS kept"))


def _encode_vectors(vectors: DataFrame, index: _Index) -> DataFrame:
    """Compute each vector's quantized ``code``, per-band bucket keys (``bands``) and ``clique``."""

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique().to_pylist():
            encoder, lsh, cliques = index[dim]
            dim_batch = batch.filter(pc.equal(dims, dim))
            unit_vectors = _to_unit_vectors(dim_batch["vector"])
            bucket_keys = [lsh.of(unit_vectors, band) for band in range(len(lsh.bands))]
            yield [
                dim_batch["node"],
                dim_batch["copies"],
                [dim] * len(unit_vectors),
                cliques.of(unit_vectors),
                np.column_stack(bucket_keys).tolist(),
                [code.tobytes() for code in encoder.encode(unit_vectors)],
            ]

    schema = "node long, copies long, length int, clique long, bands array<long>, code binary"
    return map_batches(vectors.select("node", "copies", "vector"), encode_batch, schema)


def _assign_tiles(codes: DataFrame, block_rows: int) -> DataFrame:
    """Explode each code into one row per ``tile`` it belongs to.

    Oversized buckets are split into blocks, separately for each clique. Each pair of blocks forms a
    tile, unless both are from the same clique. ``is_low`` marks which of the two a row is in.
    """
    bucketed = codes.selectExpr(
        "node", "length", "clique", "code", "posexplode(bands) AS (band, key)"
    )
    bucketed = bucketed.selectExpr(
        "node", "clique", "code", "struct(length, band, key) AS bucket"
    )
    sizes = bucketed.groupBy("bucket", "clique").count()
    oversized = sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.expr(
            f"map_from_entries(collect_list((clique, ceil(count / {block_rows})))) AS n_blocks"
        ),
    )
    oversized = checkpoint_with_count(
        oversized.filter(F.col("size") > block_rows).drop("size")
    )
    bucketed = skew_join(bucketed, broadcast_if_small(*oversized), ["bucket"])

    single_block = "named_struct('clique', 0L, 'number', 0L)"
    own_block = "named_struct('clique', clique, 'number', pmod(xxhash64(node), n_blocks[clique]))"
    paired_blocks = f"""flatten(transform(
        filter(map_entries(n_blocks), part -> part.key <> clique OR clique = {NO_CLIQUE}),
        part -> transform(
            sequence(0L, part.value - 1),
            number -> named_struct('clique', part.key, 'number', number)
        )
    ))"""
    paired = bucketed.selectExpr(
        "*",
        f"if(n_blocks IS NULL, {single_block}, {own_block}) AS own",
        f"explode(if(n_blocks IS NULL, array({single_block}), {paired_blocks})) AS other",
    )
    tile = "struct(bucket.*, least(own, other) AS low, greatest(own, other) AS high) AS tile"
    return paired.selectExpr(tile, "own <= other AS is_low", "node", "clique", "code")


def _filter_candidates(tiled: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep the rows of each tile that are in at least one candidate pair, based on their codes."""

    def filter_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("node")
        dtype = code_dtype(tile["tile"][0]["length"].as_py())
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), dtype)
        return (
            tile.drop_columns("code")
            .take(np.unique(_find_candidate_pairs(tile, codes, search)))
            .columns
        )

    return map_tiles(
        tiled, ["tile"], filter_tile, tiled.drop("code").schema.simpleString()
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, index: _Index, search: SearchConfig
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per linked ``node`` and tile, with the number of rows it links to and the
    representative node (``hub``) of its connected component within the tile.
    """

    def verify_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("node")
        tile_key = tile["tile"][0].as_py()
        unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
        encoder, lsh, _ = index[tile_key["length"]]
        pairs = np.stack(
            _find_candidate_pairs(tile, encoder.encode(unit_vectors), search)
        )
        for band in range(tile_key["band"]):
            if pairs.size:
                pairs = pairs[:, np.not_equal(*lsh.of(unit_vectors, band)[pairs])]
        batches = np.array_split(pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1)
        cosines = np.concatenate(
            [np.einsum("ij,ij->i", *unit_vectors[batch]) for batch in batches]
        )
        links = pairs[:, cosines >= search.threshold]
        src, dst = links.ravel(), links[::-1].ravel()
        n_linked = np.bincount(src, tile["copies"].to_numpy()[dst], len(unit_vectors))
        is_linked = n_linked > 0
        nodes = tile["node"].to_numpy()
        hubs = nodes[_label_components(len(nodes), src, dst)]
        return nodes[is_linked], n_linked[is_linked].astype(np.int64), hubs[is_linked]

    candidate_ids = broadcast_if_small(
        *checkpoint_with_count(candidates.select("node").distinct())
    )
    candidate_vectors = vectors.select("node", "copies", "vector").join(
        candidate_ids, "node", "left_semi"
    )
    tiled_vectors = skew_join(candidates, candidate_vectors, ["node"], "inner")
    return map_tiles(
        tiled_vectors, ["tile"], verify_tile, "node long, n_linked long, hub long"
    )


def _get_clique_links(codes: DataFrame) -> DataFrame:
    members = codes.filter(F.col("clique") != NO_CLIQUE).select(
        "length", "clique", "node", "copies"
    )
    totals = members.groupBy("length", "clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("hub")
    )
    members = skew_join(members, totals, ["length", "clique"], "inner")
    return members.selectExpr("node", "size - copies AS n_linked", "hub")


def _find_candidate_pairs(
    tile: pa.Table, codes: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose similarity upper bound meets the threshold."""
    tile_key = tile["tile"][0].as_py()
    is_low = tile["is_low"].to_numpy()
    cliques = tile["clique"].to_numpy()
    is_diagonal = tile_key["low"] == tile_key["high"]
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_low == is_diagonal)

    products, std_errors = estimate_inner_products(codes[low], codes[high])
    is_candidate = products + search.confidence * std_errors >= search.threshold
    is_candidate &= (cliques[low, None] != cliques[high]) | (cliques[high] == NO_CLIQUE)
    low_idx, high_idx = np.nonzero(
        np.triu(is_candidate, 1) if is_diagonal else is_candidate
    )
    return low[low_idx], high[high_idx]


def _label_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(n_rows)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))
