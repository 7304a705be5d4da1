"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over batches of sequences.

A token's emission score for a tag is the sum of the feature weights of the tokens in its context window.
Computation is vectorized across all sequences in a batch, with one NumPy step per position.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from jobstrata.llm.arrays import differs_from_previous, time_major_layout

WINDOW = (-3, -2, -1, 0, 1, 2)
PADDING_FEATURE = 0
_SCORING_BATCH_SIZE = 2**13
_WINDOW_RADIUS = max(map(abs, WINDOW))


class TokenSequences:
    """A batch of token sequences.

    Tokens of the same type share features: `features` holds a row of feature IDs per type, `types` the type of
    each token, and `bounds` the sequence offsets. Window positions outside a sequence use `PADDING_FEATURE`.
    """

    def __init__(self, features: np.ndarray, types: np.ndarray, bounds: np.ndarray):
        self.features = np.vstack(
            [features, np.full(features.shape[1], PADDING_FEATURE)]
        )
        self.bounds = bounds
        self._padded = np.insert(
            types, np.repeat(bounds, _WINDOW_RADIUS), len(features)
        )
        self._places = np.flatnonzero(self._padded != len(features))

    def neighbours(self, token_indices: np.ndarray | slice) -> list[np.ndarray]:
        """Return the token types at each context window offset from the given tokens."""
        return [self._padded[self._places[token_indices] + offset] for offset in WINDOW]


@dataclass(frozen=True)
class ChainModel:
    """A CRF with `weights` by (window offset, feature, tag) and tag-to-tag `transitions`. The start state is tag 0."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        feature_count: int,
        tag_count: int,
        l2_penalty: float = 0.03,
        iterations: int = 100,
        learning_rate: float = 0.2,
    ) -> "ChainModel":
        """Maximize the conditional log-likelihood of `tags` using Adam, with L2 regularization on all parameters."""
        shape = (len(WINDOW), feature_count, tag_count)
        model = cls(
            np.zeros(shape, np.float32), np.zeros((tag_count, tag_count), np.float32)
        )
        parameters = (model.weights, model.transitions)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for iteration in range(1, iterations + 1 if len(tags) else 0):
            for param, gradient, (moment1, moment2) in zip(
                parameters, model.gradients(sequences, tags), moments
            ):
                gradient += l2_penalty * param
                moment1 += 0.2 * (gradient - moment1)
                moment2 += 0.1 * (gradient**2 - moment2)
                direction = (
                    moment1
                    / (1 - 0.8**iteration)
                    / (np.sqrt(moment2 / (1 - 0.9**iteration)) + 1e-3)
                )
                param -= learning_rate * (1 - iteration / (iterations + 1)) * direction
        return model

    def scores(
        self, sequences: TokenSequences, token_indices: np.ndarray | slice
    ) -> np.ndarray:
        """Return emission scores for the given tokens, with one row per token and one column per tag."""
        window = zip(self.weights, sequences.neighbours(token_indices))
        return sum(
            weights[sequences.features].sum(axis=1).take(types, axis=0)
            for weights, types in window
        )

    def viterbi(self, sequences: TokenSequences) -> np.ndarray:
        """Decode the highest-scoring tag path for each sequence. Ties resolve to the lower tag.

        In typical text, most tokens are guaranteed to have tag 0. The spans between them are independent
        and are decoded as a batch, so even a very long sequence takes few steps.
        """
        ambiguous = self._doubtful(sequences)
        sequence_ends = sequences.bounds[
            sequences.bounds.searchsorted(ambiguous, side="right")
        ]
        is_span_start = differs_from_previous(
            sequence_ends, ambiguous - np.arange(len(ambiguous))
        )
        scores = self.scores(sequences, ambiguous)
        scores[is_span_start] += self.transitions[0]
        scores[
            np.roll(is_span_start, -1) & (ambiguous + 1 < sequence_ends)
        ] += self.transitions[:, 0]

        order, steps = time_major_layout(
            np.append(np.flatnonzero(is_span_start), len(ambiguous))
        )
        path_scores = np.ascontiguousarray(scores[order].T)
        step_pairs = _links(steps)
        for prev_step, step in step_pairs:
            # Only relative scores matter; subtracting a common offset preserves precision over long spans.
            prev_scores = path_scores[:, prev_step] - path_scores[0, prev_step]
            path_scores[:, step] += (
                prev_scores[:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev_step, step in reversed(step_pairs):
            path_scores[:, prev_step] += self.transitions.take(
                path_scores[:, step].argmax(axis=0), axis=1
            )
        tags = np.zeros(sequences.bounds[-1], np.intp)
        tags[ambiguous[order]] = path_scores.argmax(axis=0)
        return tags

    def gradients(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute negative log-likelihood gradients for the weights and transitions using forward-backward."""
        order, steps = time_major_layout(sequences.bounds)
        scores = self.scores(sequences, order).astype(np.float64)
        scores[steps[0]] += self.transitions[0]
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        one_hot = np.eye(len(exp_transitions))[tags[order]]
        forward = _normalize_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for prev_step, step in _links(steps):
            forward[step] = _normalize_rows(
                forward[prev_step] @ exp_transitions * exp_emissions[step]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev_step, step in reversed(_links(steps)):
            weighted_backward = exp_emissions[step] * backward[step]
            prev_backward = weighted_backward @ exp_transitions.T
            backward[prev_step] = _normalize_rows(prev_backward)
            scaled_forward = forward[prev_step] / (
                forward[prev_step] * prev_backward
            ).sum(axis=1, keepdims=True)
            transition_grad += (
                exp_transitions * (scaled_forward.T @ weighted_backward)
                - one_hot[prev_step].T @ one_hot[step]
            )

        errors = _normalize_rows(forward * backward) - one_hot
        transition_grad[0] += errors[steps[0]].sum(axis=0)
        weight_grad = np.zeros(self.weights.shape)
        tag_errors = np.ascontiguousarray(errors.T)
        for gradient, types in zip(weight_grad, sequences.neighbours(order)):
            type_errors = np.column_stack(
                [
                    np.bincount(types, column, len(sequences.features))
                    for column in tag_errors
                ]
            )
            np.add.at(gradient, sequences.features, type_errors[:, None])
        return weight_grad, transition_grad

    def _doubtful(self, sequences: TokenSequences) -> np.ndarray:
        """Return the indices of tokens where another tag could outscore tag 0, given best-case adjacent tags."""
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1)
        is_ambiguous = np.zeros(sequences.bounds[-1], bool)
        for start in range(0, len(is_ambiguous), _SCORING_BATCH_SIZE):
            chunk = slice(start, start + _SCORING_BATCH_SIZE)
            is_ambiguous[chunk] = (self.scores(sequences, chunk) + max_gain).argmax(
                axis=1
            ) > 0
        return np.flatnonzero(is_ambiguous)


def _links(steps: list[slice]) -> list[tuple[slice, slice]]:
    """Return (previous, current) slices for consecutive time steps, limited to sequences active in both."""
    return [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in pairwise(steps)
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
