"""A semi-Markov conditional random field over all segments of a text.

A labelling splits a text into entities and individual non-entity tokens. Its score is the sum of
its entity scores and label transition scores. Viterbi decoding over segment ends finds the best
one (Sarawagi and Cohen, "Semi-Markov conditional random fields for information extraction",
2004).

Every token is scored. Span-level features add at most ``MAX_SPAN_SCORE`` to a segment, which gives
an upper bound on its contribution. A segment whose bound is negative always scores worse than no
entity, so it is pruned. The result is identical to scoring every segment.
"""

from __future__ import annotations

import io
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from vitrina.llm.pii.patterns import Span
from vitrina.llm.pii.segments import Features
from vitrina.llm.pii.tokens import BREAK, MAX_TOKENS, Tokens

# Label 0 marks a non-entity token, and label n marks an entity of the nth kind.
OUTSIDE = 0
IMPOSSIBLE_SCORE = -1e4
MAX_SPAN_SCORE = 5.0

# Number of tokens scored at once, to bound memory usage.
_WINDOW_TOKENS = 8192
_ROUNDING_TOLERANCE = 1e-2


class Segment(NamedTuple):
    last: int
    first: int
    label: int
    score: float


class TokenScores(NamedTuple):
    """Scores of shape (token, kind) for each role in a segment: first, any and last token.

    Rows start ``MAX_TOKENS - 1`` tokens before the first possible segment end.
    """

    as_first: np.ndarray
    as_any: np.ndarray
    as_last: np.ndarray

    def ending_at(self, ends: np.ndarray) -> np.ndarray:
        """Return each segment's summed token scores, indexed by (end, length - 1, kind)."""
        rows = ends[:, None] + np.arange(MAX_TOKENS - 1, -1, -1)
        return (
            self.as_first[rows]
            + self.as_any[rows].cumsum(axis=1)
            + self.as_last[rows[:, :1]]
        )

    def best(self) -> np.ndarray:
        """Return the maximum summed score per (end, kind), doubling the length limit each step."""
        max_scores = self.as_first + self.as_any
        window_sums = self.as_any
        length = 1
        while length < MAX_TOKENS:
            max_scores = np.maximum(
                max_scores[length:], max_scores[:-length] + window_sums[length:]
            )
            window_sums = window_sums[length:] + window_sums[:-length]
            length = 2 * length
        return max_scores + self.as_last[MAX_TOKENS - 1 :]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with weights per (feature slot, kind) and a label transition matrix.

    ``vocabulary`` holds the hashes of in-vocabulary words, sorted in ascending order.
    """

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    token_weights: np.ndarray
    span_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> SemiCrf:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(tuple(arrays.pop("kinds").tolist()), **arrays)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    def __reduce__(self) -> tuple:
        return SemiCrf.from_bytes, (self.to_bytes(),)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in each text's highest-scoring labelling, in text order."""
        tokens = Tokens(texts)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        segments = self._promising(Features(tokens, self.vocabulary))
        for last, first, label, _ in self._best_of(segments):
            row = (
                tokens.text_starts.searchsorted(tokens.starts[first], side="right") - 1
            )
            offsets = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_starts[row]
            )
            spans_by_text[row].append(Span(self.kinds[label - 1], *offsets.tolist()))
        return spans_by_text

    def token_scores(self, features: Features, ends: range) -> TokenScores:
        window = range(ends.start - MAX_TOKENS + 1, ends.stop)
        slots_by_role = features.of_tokens(window)
        scores = TokenScores(
            *(_sum_weights(self.token_weights, slots) for slots in slots_by_role)
        )
        # Cap any-token scores at zero so that repetition alone cannot produce an entity.
        np.minimum(scores.as_any, 0, out=scores.as_any)
        scores.as_any[features.tokens.outlines[window.start : window.stop] == BREAK] = (
            IMPOSSIBLE_SCORE
        )
        return scores

    def span_scores(self, slots: np.ndarray) -> np.ndarray:
        return np.minimum(_sum_weights(self.span_weights, slots), MAX_SPAN_SCORE)

    def transition_gains(self) -> np.ndarray:
        """Return, per kind, the maximum transition score gain of an entity over ``OUTSIDE``."""
        incoming = self.transitions - self.transitions[:, [OUTSIDE]]
        outgoing = self.transitions - self.transitions[OUTSIDE]
        return (incoming.max(axis=0) + outgoing.max(axis=1))[1:]

    def _promising(self, features: Features) -> Iterator[Segment]:
        """Yield every segment that could be in the best labelling, ordered by end position."""
        min_scores = -self.transition_gains()
        token_range = features.tokens.inner
        thresholds = min_scores - MAX_SPAN_SCORE - _ROUNDING_TOLERANCE
        for start in token_range[::_WINDOW_TOKENS] if self.kinds else ():
            window = range(start, min(start + _WINDOW_TOKENS, token_range.stop))
            token_scores = self.token_scores(features, window)
            ends = np.unique(
                np.flatnonzero(token_scores.best() > thresholds) // len(thresholds)
            )
            scores = token_scores.ending_at(ends)
            rows, lookbacks = np.nonzero((scores > thresholds).any(axis=2))
            last = start + ends[rows]
            scores = scores[rows, lookbacks] + self.span_scores(
                features.of_spans(last - lookbacks, last)
            )
            selected, kinds = np.nonzero(scores > min_scores)
            columns = (
                last[selected],
                (last - lookbacks)[selected],
                kinds + 1,
                scores[selected, kinds],
            )
            yield from map(Segment, *(column.tolist() for column in columns))

    def _best_of(self, segments: Iterable[Segment]) -> list[Segment]:
        """Return the entities on the Viterbi path. A path is (score, last entity, backpointer)."""
        transitions = self.transitions.tolist()
        # Track the best path per end token and label, and the best that then moves to OUTSIDE.
        paths_by_end: dict[int, dict[int, tuple]] = {}
        outside_positions = [-2]
        outside_paths = [(0.0, None, None)]
        for segment in segments:
            predecessors = {
                OUTSIDE: outside_paths[
                    bisect_left(outside_positions, segment.first - 1) - 1
                ],
                **paths_by_end.get(segment.first - 1, {}),
            }
            candidates = (
                (path[0] + transitions[label][segment.label], label)
                for label, path in predecessors.items()
            )
            score, prev_label = max(candidates)
            path = score + segment.score, segment, predecessors[prev_label]
            paths_by_label = paths_by_end.setdefault(segment.last, {})
            if path[0] > paths_by_label.get(segment.label, (-np.inf,))[0]:
                paths_by_label[segment.label] = path
            if (
                exit_score := path[0] + transitions[segment.label][OUTSIDE]
            ) > outside_paths[-1][0]:
                outside_positions.append(segment.last)
                outside_paths.append((exit_score, *path[1:]))

        entities, (_, entity, path) = [], outside_paths[-1]
        while entity is not None:
            entities.append(entity)
            _, entity, path = path
        return entities[::-1]


def _sum_weights(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    total = weights.take(slots[0], axis=0)
    for template_slots in slots[1:]:
        total += weights.take(template_slots, axis=0)
    return total
