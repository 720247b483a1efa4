"""Feature extraction for segments: sequences of up to ``MAX_TOKENS`` tokens on one line.

Token-level features describe a segment's first token, its last token or any token in it, so they
are shared by many segments. Span-level features describe the segment as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vitrina.llm.pii.tokens import Tokens
from vitrina.llm.tasks import find_sorted_matches, hash_ranges

SLOT_BITS = 18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Features:
    """Hashed feature extractor for ``tokens``. Out-of-vocabulary words share a single ID."""

    def __init__(self, tokens: Tokens, vocabulary: np.ndarray):
        self.tokens = tokens
        in_vocab, vocab_indices = find_sorted_matches(vocabulary, tokens.hashes)
        self._words = np.zeros(len(tokens.hashes), np.int64)
        self._words[in_vocab] = vocab_indices + 1

    def of_tokens(self, window: range) -> list[np.ndarray]:
        """Return feature slots of shape (template, token) for the first, any and last roles."""
        word, outline, shape, joint = (
            {
                offset: values[window.start + offset : window.stop + offset]
                for offset in range(-3, 3)
            }
            for values in (
                self._words,
                self.tokens.outlines,
                self.tokens.shapes,
                self.tokens.joints,
            )
        )
        first_templates = [
            (word[0], outline[0]),
            (shape[0], shape[1]),
            (joint[-1], joint[0], joint[1]),
            (word[1],),
            (word[-1],),
            (word[-2],),
            (word[-3],),
            (word[-1], outline[-1], outline[0]),
            (word[-2], outline[-2], joint[-1], outline[0]),
            (word[-2], word[-1]),
        ]
        any_templates = [(word[0],), (shape[0], joint[0])]
        last_templates = [
            (word[0], outline[0]),
            (shape[-1], shape[0]),
            (outline[0], joint[1], joint[2]),
            (word[-1],),
            (word[1],),
        ]
        return [
            _hash_to_slots(role, templates)
            for role, templates in enumerate(
                [first_templates, any_templates, last_templates]
            )
        ]

    def of_spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return span-level feature slots of shape (template, segment)."""
        tokens, word = self.tokens, self._words
        n_tokens, (n_digits, passes_luhn) = last - first + 1, tokens.digits(first, last)
        outline, shape, phrase_hash = (
            hash_ranges(values, first, last + 1)
            for values in (tokens.outlines, tokens.shapes, word)
        )
        n_characters = tokens.ends[last] - tokens.starts[first]
        templates = [
            (0 * n_tokens,),
            (n_tokens,),
            (outline,),
            (shape,),
            (shape, n_characters),
            (outline, phrase_hash),
            (outline, n_digits),
            (outline, n_digits, passes_luhn),
            (n_digits,),
            (n_digits, passes_luhn),
            (n_digits > 13, passes_luhn),
            (outline, n_characters // 4),
            (outline, word[first]),
            (outline, word[last]),
            (outline, word[first - 1]),
            (outline, word[first - 2]),
            (outline, word[last + 1]),
            (outline, tokens.outlines[first - 1], tokens.joints[first]),
            (outline, tokens.joints[last + 1], tokens.joints[last + 2]),
            (n_digits, word[first - 1]),
            (word[first - 1], word[last + 1]),
        ]
        return _hash_to_slots(3, templates)


def _hash_to_slots(group: int, templates: Sequence[Sequence[np.ndarray]]) -> np.ndarray:
    slots = np.empty((len(templates), len(templates[0][0])), np.uint64)
    for template_id, (hashes, values) in enumerate(zip(slots, templates), 1):
        hashes[:] = (group << 48) + (template_id << 40)
        for value in values:
            hashes += value.astype(np.uint64)
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
    return (slots * _HASH_MULTIPLIER >> (64 - SLOT_BITS)).view(np.int64)
