"""Shingle sets as sorted arrays of 64-bit hashes, and the sketches that bound their overlap."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from vitrina.llm.tasks import mix64

_WORD_MULTIPLIER = 0x9E3779B97F4A7C15
# Size of the lookup table that flags frequent shingles; a few false positives are harmless.
FREQUENT_SLOTS = 1 << 24


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: two sets match if their Jaccard index is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that comparisons need no rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1
        combined = hashes[:n_shingles]
        for offset in range(1, width):
            combined = (
                combined * _WORD_MULTIPLIER + hashes[offset : offset + n_shingles]
            )
        ordered = np.sort(mix64(combined))
        return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def part_signatures(
    shingles: np.ndarray, ratio: tuple[int, int], is_frequent: np.ndarray
) -> np.ndarray:
    """Return a set's partition signatures. Any matching set shares at least one of them.

    Two matching sets differ in at most d shingles. If the hash range is split into at least 2d + 1
    partitions, they agree on all but at most d. So they agree on one of their first d + 1, in any
    order that depends only on partition contents (prefix filtering). Partitions with the most rare
    shingles come first, so that boilerplate does not generate candidates. The partitioning depends
    on the bit length of the smaller set's size, so a set is also partitioned the way its smallest
    possible match would be.
    """
    numerator, denominator = ratio
    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    n_rare = np.concatenate([[0], np.cumsum(~is_frequent[shingles % FREQUENT_SLOTS])])
    signatures = [np.empty(0, np.uint64)]
    for band in range(
        max(1, (-(-size * numerator // denominator)).bit_length()),
        size.bit_length() + 1,
    ):
        max_size = (1 << band) - 1
        n_partitions = 2 * (max_size * (denominator - numerator) // numerator) + 1
        partition_ids = np.arange(n_partitions, dtype=np.uint64)
        boundaries = np.append(
            np.searchsorted(shingles, partition_ids * ((2**64 - 1) // n_partitions)),
            size,
        )
        hashes = np.diff(prefix_sums[boundaries]) + mix64(partition_ids + (band << 48))
        order = np.lexsort((hashes, -np.diff(boundaries), -np.diff(n_rare[boundaries])))
        signatures.append(
            hashes[
                order[
                    : min(size, max_size) * (denominator - numerator) // numerator + 1
                ]
            ]
        )
    return np.concatenate(signatures)


def build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words in which every shingle flips one bit.

    Shared shingles cancel out, so two sets differ in at least as many shingles as their bitmaps do
    in bits (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    flips = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flips & 1).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact number of shingles that two sorted sets share."""
    candidates = right.take(np.searchsorted(right, left), mode="clip")
    return int(np.count_nonzero(candidates == left))
