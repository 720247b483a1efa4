"""Exact set membership as a single column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives in
the key universe, the third encodes the member keys that are false positives of the second, and so
on until a level has no false positives (Larisch et al., "CRLite", 2017). The cascade uses a few
bytes per member key and grows only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import long_array
from vitrina.sources.scratch import checkpoint_with_count

# Half the bits in a level are set, so each hash function halves its false positive rate.
_MIN_HASHES = 3


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as 64-bit words."""

    words: tuple[int, ...]
    n_hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        words = long_array(self.words)
        bits = _bit_positions(key, 64 * len(self.words), self.n_hashes, self.seed)
        return F.forall(
            bits,
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @property
    def n_bytes(self) -> int:
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership. Exact for keys in the universe, and false for null."""
        is_member = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade for ``members`` that is exact for every key in ``universe``.

    Both inputs need a ``key`` column and may be empty. Duplicates and nulls are ignored. Only the
    filter bits are collected to the driver.
    """
    included, n_keys = checkpoint_with_count(members.select("key").dropna().distinct())
    probe_keys = universe.select("key").dropna()
    n_probe_keys = probe_keys.agg(F.approx_count_distinct("key")).first()[0]
    levels: list[BloomLevel] = []
    while n_keys:
        # Keep false positives below the key count so that no level is larger than the first.
        n_hashes = (
            _MIN_HASHES
            if levels
            else _MIN_HASHES + (n_probe_keys // n_keys).bit_length()
        )
        level = _build_level(included, n_keys, n_hashes, seed=len(levels))
        false_positives = probe_keys.filter(level.passes(F.col("key")))
        if not levels:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        levels.append(level)
        probe_keys, (included, n_keys) = included, checkpoint_with_count(
            false_positives
        )
    return BloomCascade(tuple(levels))


def _build_level(keys: DataFrame, n_keys: int, n_hashes: int, seed: int) -> BloomLevel:
    words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    bits = keys.select(
        F.explode(_bit_positions(F.col("key"), 64 * len(words), n_hashes, seed)).alias(
            "bit"
        )
    )
    packed = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    for index, word in packed.collect():
        words[index] = word
    return BloomLevel(tuple(words), n_hashes, seed)


def _bit_positions(key: Column, n_bits: int, n_hashes: int, seed: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_hashes)),
        lambda hash_index: F.pmod(
            F.xxhash64(F.lit(seed), hash_index, key), F.lit(n_bits)
        ),
    )
