"""Train the semi-Markov CRF on span-annotated sentences by maximum conditional likelihood.

Token-level features are fitted first, in isolation, so that they alone rule out most of any text.
This keeps the pruning bound used in decoding tight. Span-level features are then fitted on top.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from vitrina.llm.pii.patterns import Span
from vitrina.llm.pii.segments import SLOT_BITS, Features
from vitrina.llm.pii.semi_crf import IMPOSSIBLE_SCORE, MAX_SPAN_SCORE, OUTSIDE, SemiCrf
from vitrina.llm.pii.tokens import MAX_TOKENS, Tokens

Example = tuple[str, Sequence[Span]]
# Feature slots of shape (template, item), and expected minus observed counts of shape (item, kind).
GradientContribution = tuple[np.ndarray, np.ndarray]

# Exclude rarer words so that the model also learns to handle out-of-vocabulary words.
_MIN_WORD_COUNT = 4
_BATCH_CHARACTERS = 4096
_NEGLIGIBLE_PROBABILITY = 1e-5
# Quantise weights to multiples of this step to keep the serialised model small.
_WEIGHT_STEP = 1 / 16


def fit(
    examples: Iterable[Example], epochs: int = 4, learning_rate: float = 0.5
) -> SemiCrf:
    """Train with AdaGrad, ignoring spans that are not valid segments or overlap an earlier one."""
    examples = sorted(examples, key=lambda example: len(example[0]))
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    word_hashes, counts = np.unique(
        Tokens([text for text, _ in examples]).hashes, return_counts=True
    )
    token_weights, span_weights = np.zeros((2, 1 << SLOT_BITS, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds) + 1,) * 2, np.float32)
    vocabulary = word_hashes[counts >= _MIN_WORD_COUNT]
    model = SemiCrf(kinds, vocabulary, token_weights, span_weights, transitions)
    batches = (
        [_TrainingBatch(batch, model) for batch in _iter_batches(examples)]
        if kinds
        else []
    )
    rng = np.random.default_rng(0)

    def run_adagrad(weights: np.ndarray, gradient_fn: Callable) -> None:
        weight_accumulator = np.ones_like(weights)
        transition_accumulator = np.ones_like(transitions)
        for batch_index in np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        ):
            contributions, transition_grad = gradient_fn(batches[batch_index], model)
            indices, gradient = _sum_gradients(contributions)
            weight_accumulator.flat[indices] += gradient**2
            weights.flat[indices] -= (
                learning_rate * gradient / np.sqrt(weight_accumulator.flat[indices])
            )
            transition_accumulator += transition_grad**2
            transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accumulator)
            )
        weights[:] = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP

    run_adagrad(token_weights, _TrainingBatch.token_surpluses)
    run_adagrad(span_weights, _TrainingBatch.span_surpluses)
    return model


class _TrainingBatch:
    """A batch of similar-length texts with their ground-truth labels."""

    def __init__(self, batch: Sequence[Example], model: SemiCrf):
        tokens = Tokens([text for text, _ in batch])
        self._features = Features(tokens, model.vocabulary)
        self._reach = tokens.inner
        starts, ends = (
            offsets[self._reach.start :] for offsets in (tokens.starts, tokens.ends)
        )
        lengths = np.array([len(text) for text, _ in batch])
        first_tokens, stop_tokens = np.searchsorted(
            starts, tokens.text_starts[:-1] + [0 * lengths, lengths]
        )
        token_indices = first_tokens[:, None] + np.arange(
            (stop_tokens - first_tokens).max() + 1
        )
        self._is_token = token_indices < stop_tokens[:, None]
        self._tokens, self._ends = token_indices[self._is_token], np.arange(
            len(self._reach)
        )

        self._true_segments: list[tuple[int, int, int]] = []
        self._true_transitions = np.zeros_like(model.transitions)
        for offset, (text, spans), next_token in zip(
            tokens.text_starts, batch, first_tokens
        ):
            labels = [OUTSIDE]
            for kind, start, end in sorted(spans, key=lambda span: span.start):
                first = starts.searchsorted(offset + start)
                last = ends.searchsorted(offset + end)
                in_bounds = (
                    next_token <= first <= last < first + MAX_TOKENS
                    and 0 <= start < end <= len(text)
                )
                is_aligned = in_bounds and (starts[first], ends[last]) == (
                    offset + start,
                    offset + end,
                )
                if is_aligned and "\n" not in text[start:end]:
                    self._true_segments.append(
                        (last, last - first, model.kinds.index(kind))
                    )
                    labels += [OUTSIDE] * int(first > next_token) + [
                        model.kinds.index(kind) + 1
                    ]
                    next_token = last + 1
            np.add.at(self._true_transitions, (labels, [*labels[1:], OUTSIDE]), 1)

    def token_surpluses(
        self, model: SemiCrf
    ) -> tuple[list[GradientContribution], np.ndarray]:
        token_scores = model.token_scores(self._features, self._reach)
        segment_grad, transition_grad = self._surplus(
            token_scores.ending_at(self._ends), model
        )
        cumulative_grad = np.cumsum(segment_grad[:, ::-1], axis=1)[:, ::-1]
        first_grad, any_grad = np.zeros((2, *cumulative_grad[:, 0].shape), np.float32)
        for lookback in range(min(MAX_TOKENS, len(segment_grad))):
            first_grad[: len(segment_grad) - lookback] += segment_grad[
                lookback:, lookback
            ]
            any_grad[: len(segment_grad) - lookback] += cumulative_grad[
                lookback:, lookback
            ]
        any_grad[(token_scores.as_any[MAX_TOKENS - 1 :] == 0) & (any_grad < 0)] = 0
        slots = self._features.of_tokens(self._reach)
        return (
            list(zip(slots, [first_grad, any_grad, cumulative_grad[:, 0]])),
            transition_grad,
        )

    def span_surpluses(
        self, model: SemiCrf
    ) -> tuple[list[GradientContribution], np.ndarray]:
        scores = model.token_scores(self._features, self._reach).ending_at(self._ends)
        max_scores = (scores + model.transition_gains()).max(axis=2)
        last, lookback = np.nonzero(max_scores > -2 * MAX_SPAN_SCORE)
        slots = self._features.of_spans(
            self._reach.start + last - lookback, self._reach.start + last
        )
        span_scores = model.span_scores(slots)
        scores[last, lookback] += span_scores
        segment_grad = self._surplus(scores, model)[0][last, lookback]
        segment_grad[(span_scores == MAX_SPAN_SCORE) & (segment_grad < 0)] = 0
        return [(slots, segment_grad)], np.zeros_like(model.transitions)

    def _surplus(
        self, scores: np.ndarray, model: SemiCrf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment and transition gradients (expected minus observed counts)."""
        shape = (*self._is_token.shape, MAX_TOKENS, len(model.transitions))
        padded = np.full(shape, IMPOSSIBLE_SCORE, np.float32)
        padded[:, :, 0, OUTSIDE] = 0
        padded[self._is_token, :, 1:] = scores[self._tokens]
        marginals, transition_grad = compute_expectations(padded, model.transitions)
        segment_grad = np.zeros_like(scores)
        segment_grad[self._tokens] = marginals[self._is_token, :, 1:]
        for segment in self._true_segments:
            segment_grad[segment] -= 1
        transition_grad -= self._true_transitions
        # Fix the OUTSIDE self-transition at zero so that gap length does not affect the score.
        transition_grad[OUTSIDE, OUTSIDE] = 0
        return segment_grad, transition_grad


def compute_expectations(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with a forward-backward pass."""
    n_texts, n_steps, max_length, n_labels = scores.shape
    forward_scores = np.full(
        (n_texts, n_steps + max_length, n_labels), IMPOSSIBLE_SCORE, dtype=np.float32
    )
    forward_scores[:, max_length - 1] = transitions[OUTSIDE]
    segment_probs = np.empty_like(scores)
    transition_probs = np.empty(
        (n_steps, n_texts, n_labels, n_labels), dtype=np.float32
    )
    for step in range(n_steps):
        prefix_scores = forward_scores[:, step : step + max_length][:, ::-1]
        end_scores, segment_probs[:, step] = _softmax(prefix_scores + scores[:, step])
        forward_scores[:, step + max_length], transition_probs[step] = _softmax(
            end_scores[:, :, None] + transitions
        )

    start_probs = np.zeros_like(forward_scores)
    start_probs[:, -1, OUTSIDE] = 1
    for step in reversed(range(n_steps)):
        transition_probs[step] *= start_probs[:, step + max_length, None]
        segment_probs[:, step] *= transition_probs[step].sum(axis=2)[:, None]
        start_probs[:, step : step + max_length] += segment_probs[:, step, ::-1]
    return segment_probs, transition_probs.sum(axis=(0, 1))


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the softmax of ``scores`` along axis 1."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(scores - max_scores, -30))
    total = exp_scores.sum(axis=1, keepdims=True)
    return (max_scores + np.log(total))[:, 0], exp_scores / total


def _sum_gradients(
    contributions: Iterable[GradientContribution],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``contributions`` into a sparse gradient, returned as (flat weight indices, values)."""
    indices, values = [], []
    for slots, gradient in contributions:
        items, kinds = np.nonzero(np.abs(gradient) > _NEGLIGIBLE_PROBABILITY)
        indices.append((slots[:, items] * gradient.shape[1] + kinds).ravel())
        values.append(np.tile(gradient[items, kinds], len(slots)))
    unique_indices, inverse = np.unique(np.concatenate(indices), return_inverse=True)
    return unique_indices, np.bincount(inverse, np.concatenate(values))


def _iter_batches(sorted_examples: Sequence[Example]) -> Iterator[list[Example]]:
    batch: list[Example] = []
    for example in sorted_examples:
        if (
            batch
            and (len(batch) + 1) * (len(example[0]) + MAX_TOKENS) > _BATCH_CHARACTERS
        ):
            yield batch
            batch = []
        batch.append(example)
    if batch:
        yield batch
