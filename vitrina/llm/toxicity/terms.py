"""Vectorized extraction of hashed terms from a batch of texts: words, bigrams and subwords."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrina.llm.tasks import hash_ranges, mix64

# Word prefixes of these lengths in UTF-8 bytes are also terms, so inflected forms share a stem.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Longer tokens may be several concatenated words, so stems are extracted at every byte offset.
_LONGEST_WORD_BYTES = 20
# Bigrams have much higher cardinality than words, so hash them into this many buckets to bound it.
_PAIR_HASHES = 1 << 20
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Terms:
    """Lowercased words, indexed across a batch of texts. ``n_words`` is the count per text."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
        )
        normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
        self._joined = b" ".join(
            [b"", *normalized.cast(pa.binary()).to_pylist(), b" " * 8]
        )
        in_word = np.frombuffer(self._joined.translate(_IS_WORD_BYTE), dtype=bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_ends = np.cumsum(pc.binary_length(normalized).to_numpy() + 1)
        self.n_words = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)
        self.rows = np.repeat(np.arange(len(texts)), self.n_words)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hashes of all term occurrences, one term type at a time."""
        word_ids = np.arange(len(self._starts))
        lengths = self._ends - self._starts
        hashes = hash_ranges(
            np.frombuffer(self._joined, np.uint8), self._starts, self._ends
        )
        yield word_ids, hashes
        bigram_ids = np.flatnonzero(self.rows[1:] == self.rows[:-1])
        yield bigram_ids, mix64(
            (3 * hashes[bigram_ids] + hashes[bigram_ids + 1]) % _PAIR_HASHES
        )

        n_stems = np.where(lengths > _LONGEST_WORD_BYTES, lengths, 1)
        word_ids = np.repeat(word_ids, n_stems)
        offsets = np.arange(len(word_ids)) - (np.cumsum(n_stems) - n_stems)[word_ids]
        # Strided view that reads the eight bytes at any offset as one uint64.
        windows = np.ndarray(
            (len(self._joined) - 7,), "<u8", self._joined, strides=(1,)
        )
        prefixes = windows[self._starts[word_ids] + offsets]
        lengths = lengths[word_ids] - offsets
        for n_bytes in _STEM_BYTES:
            eligible = np.flatnonzero(lengths >= n_bytes)
            word_ids = word_ids[eligible]
            prefixes = prefixes[eligible]
            lengths = lengths[eligible]
            yield word_ids, mix64(prefixes & (1 << 8 * n_bytes) - 1)
