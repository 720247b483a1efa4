"""Pairwise set comparison in tiles of bounded size.

The members of a candidate group are sorted by size and split into blocks, so that each block covers
a size band. A tile is a pair of blocks whose sizes are close enough for a match. Within a tile, a
bitmap filter gives an upper bound on the overlap, and only pairs that pass it are intersected.

Members have ``set_id``, ``n_shingles``, ``text``, ``family`` (the candidate group) and ``group``.
Those with the same non-null ``group`` are known to be connected, and are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.columns import long_array
from vitrina.llm.jaccard.sets import Similarity, build_bitmap, intersection_size
from vitrina.llm.tasks import Columns, map_tiles
from vitrina.operators.skew import skew_join
from vitrina.sources.scratch import Save

# Fixed weight added to each set's shingle count, to limit the pairs in a block of tiny sets.
SET_WEIGHT = 500
_BITS_PER_SHINGLE = 4

Link = tuple[int, int, int, int]


def with_blocks(members: DataFrame, block_weight: int, save: Save) -> DataFrame:
    """Assign each member a ``block``. A block exceeds ``block_weight`` by at most its last set."""
    sort_cols = ["family", "group", "n_shingles", "set_id"]
    partitioned = members.select(*sort_cols).repartitionByRange(*sort_cols)
    weight = F.col("n_shingles") + SET_WEIGHT
    partitioned = save(
        partitioned.withColumns({"range": F.spark_partition_id(), "weight": weight})
    )
    partition_weights = dict(partitioned.groupBy("range").sum("weight").collect())
    partition_offsets = accumulate(
        (
            partition_weights.get(index, 0)
            for index in range(max(partition_weights, default=0))
        ),
        initial=0,
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        long_array(partition_offsets)[F.col("range")]
        + F.sum("weight").over(window)
        - F.col("weight")
    )
    blocks = partitioned.withColumn("offset", offset)
    return save(blocks.selectExpr(*sort_cols, f"offset DIV {block_weight} AS block"))


def bands(blocks: DataFrame) -> DataFrame:
    """Return the ``smallest`` and ``largest`` set size per ``family``, ``group`` and ``block``."""
    return blocks.groupBy("family", "group", "block").agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )


def neighbouring_tiles(blocks: DataFrame) -> DataFrame:
    """Return each candidate group's tiles (``low``, ``high``) on and next to the diagonal."""
    spans = blocks.groupBy("family").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    low_blocks = spans.selectExpr(
        "family", "last", "explode(sequence(first, last)) AS low"
    )
    return low_blocks.selectExpr(
        "family", "low", "explode(sequence(low, least(low + 1, last))) AS high"
    )


def all_tiles(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each candidate group's tiles that could match sets not yet known to be connected.

    Components are paired before their blocks are, which avoids a self-join on a huge component.
    """
    numerator, denominator = similarity.ratio
    size_bands = bands(blocks).selectExpr(
        "struct(family, group) AS part", "block", "smallest", "largest"
    )
    components = size_bands.select("part", "part.family").distinct()
    component_pairs = skew_join(
        components,
        components.withColumnRenamed("part", "other"),
        ["family"],
        "inner",
        where="part < other OR part = other AND part.group IS NULL",
    )
    size_filter = (
        f"largest * {denominator} >= other_smallest * {numerator}"
        f" AND other_largest * {denominator} >= smallest * {numerator}"
    )
    other_bands = size_bands.toDF(
        "other", "other_block", "other_smallest", "other_largest"
    )
    pairs = skew_join(
        skew_join(size_bands, component_pairs, ["part"], "inner"),
        other_bands,
        ["other"],
        "inner",
        size_filter,
    )
    return pairs.selectExpr(
        "family",
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
    ).distinct()


def compare_tiles(
    members: DataFrame,
    blocks: DataFrame,
    tiles: DataFrame,
    similarity: Similarity,
    spanning: bool,
) -> DataFrame:
    """Return the matches in ``tiles``: set ids ``src`` and ``dst``, ``n_shared`` and ``n_union``.

    With ``spanning``, each tile returns only enough edges to preserve its connected components.
    """
    tile_blocks = tiles.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS block"
    )
    block_members = members.select("set_id", "text").join(blocks, "set_id")

    def compare_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by(
            [(name, "ascending") for name in ("family", "n_shingles", "set_id")]
        )
        candidate_groups = tile["family"].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(candidate_groups[1:] != candidate_groups[:-1]) + 1),
            len(candidate_groups),
        ]
        set_ids = tile["set_id"].to_numpy()
        block_ids = tile["block"].to_numpy()
        labels = tile["group"].fill_null(tile["set_id"]).to_numpy().copy()
        sides = block_ids if tile["low"][0] != tile["high"][0] else set_ids
        texts = tile["text"].cast(pa.binary()).to_pylist()
        edges = []
        for start, stop in pairwise(boundaries):
            sets = list(map(similarity.shingles, texts[start:stop]))
            matches = _links(
                sets, sides[start:stop], labels[start:stop], similarity.ratio, spanning
            )
            edges += [
                (set_ids[start + i], set_ids[start + j], *sizes)
                for i, j, *sizes in matches
            ]
        return list(np.array(edges, dtype=np.int64).reshape(-1, 4).T)

    rows = skew_join(block_members, tile_blocks, ["family", "block"], "inner")
    return map_tiles(
        rows,
        ["low", "high"],
        compare_tile,
        "src long, dst long, n_shared long, n_union long",
    )


def _links(
    sets: list[np.ndarray],
    sides: np.ndarray,
    labels: np.ndarray,
    ratio: tuple[int, int],
    spanning: bool,
) -> Iterator[Link]:
    """Yield matching pairs that differ in both side and label. ``sets`` must ascend in size."""
    numerator, denominator = ratio
    sizes = np.array(list(map(len, sets)))
    n_bits = 64 * (_BITS_PER_SHINGLE * int(sizes.mean()) // 64 + 1)
    bitmaps = np.array([build_bitmap(shingles, n_bits) for shingles in sets])
    band_ends = np.searchsorted(sizes * numerator, sizes * denominator, side="right")
    for i, band_end in enumerate(band_ends):
        band = slice(i + 1, band_end)
        candidates = band.start + np.flatnonzero(
            (sides[band] != sides[i]) & (labels[band] != labels[i])
        )
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[i] + sizes[candidates]
        max_overlap = (size_sums - hamming_distances) // 2
        for j in candidates[
            max_overlap * denominator >= (size_sums - max_overlap) * numerator
        ]:
            if labels[j] == labels[i]:
                continue
            n_shared = intersection_size(sets[i], sets[j])
            n_union = sizes[i] + sizes[j] - n_shared
            if n_shared * denominator >= n_union * numerator:
                yield i, j, n_shared, n_union
                if spanning:
                    labels[labels == labels[j]] = labels[i]
