"""Content-defined chunking of text and merging of per-chunk tokens.

A boundary depends only on the bytes just before it, so a passage is split the same way wherever it
occurs. Boundaries are not word-aligned, so adjacent tokens are usually wrong until re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from vitrina.llm.bpe.vocabulary import ID_BYTES, Vocabulary
from vitrina.llm.tasks import mix64

_WINDOW_BYTES = 32
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_INITIAL_REPAIR_BYTES = 16


class Chunk(NamedTuple):
    """The byte range ``[start, end)`` of a text and its independently encoded tokens."""

    start: int
    end: int
    tokens: bytes


def find_chunk_boundaries(texts: Sequence[bytes], chunk_bytes: int) -> np.ndarray:
    """Return sorted chunk boundaries as offsets into the concatenated ``texts``.

    Uses a rolling gear hash over the last 32 bytes. A text is split at a character boundary when
    the hash is in the lowest ``1 / chunk_bytes`` of its range, unless there is another candidate
    boundary less than 32 bytes earlier.
    """
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    hashes, span = _GEAR_TABLE[content], 1
    while span < _WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    splits = np.flatnonzero(hashes[:-1] <= (2**32 - 1) // chunk_bytes) + 1
    local_offsets = (
        splits - text_offsets[np.searchsorted(text_offsets, splits, side="right") - 1]
    )
    splits = splits[(local_offsets >= _WINDOW_BYTES) & (content[splits] & 0xC0 != 0x80)]
    return np.union1d(text_offsets, splits[np.diff(splits, prepend=0) >= _WINDOW_BYTES])


def merge_chunk_tokens(
    text: bytes, chunks: Iterable[Chunk], vocabulary: Vocabulary
) -> bytes:
    """Return the exact tokens of ``text``, reusing the ordered ``chunks`` and encoding any gaps."""
    tokens, offset = bytearray(), 0

    def encode_up_to(end: int) -> None:
        if end > offset:
            _append_chunk(
                tokens,
                Chunk(offset, end, vocabulary.encode(text[offset:end])),
                text,
                vocabulary,
            )

    for chunk in chunks:
        # Skip chunks within a single word: boundary repair would replace all their tokens.
        if vocabulary.word_edge(text, chunk.start, chunk.end) < chunk.end:
            encode_up_to(chunk.start)
            _append_chunk(tokens, chunk, text, vocabulary)
            offset = chunk.end
    encode_up_to(len(text))
    return bytes(tokens)


def _append_chunk(
    tokens: bytearray, chunk: Chunk, text: bytes, vocabulary: Vocabulary
) -> None:
    """Append ``chunk`` to the ``tokens`` of all preceding text and repair the boundary.

    Re-encodes a window of whole words around the boundary, doubling it until the new tokens match
    the existing tokens at both ends.
    """
    boundary = chunk.start
    margin = _INITIAL_REPAIR_BYTES
    while True:
        start = (
            vocabulary.word_edge(text, boundary - margin, boundary)
            if margin < boundary
            else 0
        )
        end = vocabulary.word_edge(text, boundary + margin // 2, chunk.end)
        margin *= 2
        if 0 < start == boundary:
            continue
        left = vocabulary.encode(text[start:boundary])
        right = vocabulary.encode(text[boundary:end])
        merged = vocabulary.encode(text[start:end])
        start_matches = tokens.endswith(left) and merged.startswith(left[:ID_BYTES])
        end_matches = chunk.tokens.startswith(right) and merged.endswith(
            right[-ID_BYTES:]
        )
        if (start == 0 or start_matches) and (end == chunk.end or end_matches):
            tokens[len(tokens) - len(left) :] = merged + chunk.tokens[len(right) :]
            return
