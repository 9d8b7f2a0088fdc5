"""A linear-chain conditional random field, vectorized over batches of sequences.

A batch consists of a matrix with one row of hashed attributes per token, and the length of each
sequence. Label 0 is the background label, which also serves as the start and end state of every
sequence. See Lafferty et al., "Conditional Random Fields" (2001).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitemart.llm.words import offsets_from_sizes, run_start_mask

CONTEXT_RADIUS = 2
"""A token's label depends on the attributes of this many tokens on either side."""

_EDGE, _UNKNOWN = -1, -2
_LEARNING_RATE = 0.5
_MOMENTUM, _SMOOTHING = 0.7, 0.9


@dataclass(frozen=True, eq=False)
class Crf:
    """A CRF with ``weights[attribute, context position, label]`` and ``transitions[from, to]``.

    The rows of ``weights`` follow ``vocabulary``, with two extra rows for unknown attributes and
    for padding beyond the sequence boundaries.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, attributes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the emission score of every label at every token."""
        return _emission_scores(
            self.weights, *_build_context_indices(self.vocabulary, attributes, lengths)
        )

    def decode(self, attributes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely label sequences.

        A token is background on every best path if no other label can make up for its lower
        emission score through its incoming and outgoing transitions. Viterbi runs only on the
        segments between such tokens. This pruning is exact and skips most of ordinary prose.
        """
        scores = self.emissions(attributes, lengths)
        transitions = self.transitions
        max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        candidates = np.flatnonzero(
            (scores[:, 1:] + max_gains[1:] > scores[:, :1]).any(axis=1)
        )
        sequence_ids = np.searchsorted(offsets_from_sizes(lengths), candidates, "right")
        segment_starts = np.flatnonzero(
            run_start_mask(candidates - np.arange(len(candidates)) + sequence_ids)
        )
        labels = np.zeros(len(scores), np.int64)
        segment_lengths = np.diff(segment_starts, append=len(candidates))
        labels[candidates] = viterbi(scores[candidates], segment_lengths, transitions)
        return labels


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path of each sequence, vectorized across sequences."""
    timesteps, last_tokens = _timestep_indices(lengths)
    best_scores = _add_boundary_transitions(
        scores, transitions, timesteps[0], last_tokens
    )
    backpointers = np.zeros(scores.shape, int)
    for tokens in timesteps[1:]:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for tokens in reversed(timesteps[1:]):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def fit_crf(
    attributes: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    min_count: int = 10,
    l2_penalty: float = 0.1,
    epochs: int = 40,
) -> Crf:
    """Maximize the L2-regularized likelihood with Adam, treating rare attributes as unknown."""
    values, counts = np.unique(attributes, return_counts=True)
    vocabulary = values[counts >= min_count]
    num_labels = labels.max(initial=0) + 1
    batch = (
        *_build_context_indices(vocabulary, attributes, lengths),
        lengths,
        np.eye(num_labels)[labels],
    )
    parameters = [
        np.zeros((len(vocabulary) + 2, 2 * CONTEXT_RADIUS + 1, num_labels)),
        np.zeros((num_labels, num_labels)),
    ]
    first_moments, second_moments = (
        [np.zeros_like(values) for values in parameters] for _ in range(2)
    )
    for epoch in range(1, epochs + 1):
        grads = _compute_gradients(*parameters, *batch)
        for values, grad, first_moment, second_moment in zip(
            parameters, grads, first_moments, second_moments
        ):
            grad += l2_penalty * values
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - _SMOOTHING**epoch)) + 1e-8
            values -= _LEARNING_RATE * first_moment / (1 - _MOMENTUM**epoch) / grad_rms
    return Crf(vocabulary, *(values.astype(np.float32) for values in parameters))


def _build_context_indices(
    vocabulary: np.ndarray, attributes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct attribute id rows and each token's row index per context position."""
    attribute_ids = pc.index_in(
        pa.array(attributes.ravel()), pa.array(vocabulary)
    ).fill_null(_UNKNOWN)
    rows = attribute_ids.to_numpy().reshape(attributes.shape)
    row_type = pa.binary(rows.itemsize * rows.shape[1])
    packed_rows = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    row_ids = packed_rows.dictionary_encode().indices.to_numpy()
    unique_rows = np.full((row_ids.max(initial=-1) + 2, rows.shape[1]), _EDGE)
    unique_rows[row_ids] = rows
    positions = np.arange(len(rows)) + CONTEXT_RADIUS * np.repeat(
        np.arange(len(lengths)), lengths
    )
    padded_ids = np.full(
        len(rows) + CONTEXT_RADIUS * (len(lengths) + 1), len(unique_rows) - 1
    )
    padded_ids[positions + CONTEXT_RADIUS] = row_ids
    return unique_rows, [
        padded_ids[positions + shift] for shift in range(2 * CONTEXT_RADIUS + 1)
    ]


def _emission_scores(
    weights: np.ndarray, unique_rows: np.ndarray, contexts: list[np.ndarray]
) -> np.ndarray:
    row_scores = weights[unique_rows].sum(axis=1)
    return sum(
        row_scores[:, position].take(context, axis=0)
        for position, context in enumerate(contexts)
    )


def _timestep_indices(lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token indices grouped by timestep, and the index of each sequence's last token."""
    offsets = offsets_from_sizes(lengths)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    timesteps = np.split(
        np.argsort(positions, kind="stable"),
        offsets_from_sizes(np.bincount(positions))[1:-1],
    )
    return timesteps, offsets[1:][lengths > 0] - 1


def _add_boundary_transitions(
    scores: np.ndarray,
    transitions: np.ndarray,
    first_tokens: np.ndarray,
    last_tokens: np.ndarray,
) -> np.ndarray:
    scores = scores.astype(float)
    scores[first_tokens] += transitions[0]
    scores[last_tokens] += transitions[:, 0]
    return scores


def _compute_gradients(
    weights: np.ndarray,
    transitions: np.ndarray,
    unique_rows: np.ndarray,
    contexts: list[np.ndarray],
    lengths: np.ndarray,
    one_hot_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed feature counts with the scaled forward-backward algorithm."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    timesteps, last_tokens = _timestep_indices(lengths)
    scores = _add_boundary_transitions(
        _emission_scores(weights, unique_rows, contexts),
        transitions,
        timesteps[0],
        last_tokens,
    )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = normalize(exp_scores)
    backward = np.ones_like(exp_scores)
    for tokens in timesteps[1:]:
        forward[tokens] = normalize(
            forward[tokens - 1] @ exp_transitions * exp_scores[tokens]
        )
    transition_grad = np.zeros_like(exp_transitions)
    for tokens in reversed(timesteps[1:]):
        prev_forward = forward[tokens - 1]
        weighted_backward = exp_scores[tokens] * backward[tokens]
        backward[tokens - 1] = normalize(weighted_backward @ exp_transitions.T)
        weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        transition_grad += (
            exp_transitions * (prev_forward.T @ weighted_backward)
            - one_hot_labels[tokens - 1].T @ one_hot_labels[tokens]
        )

    emission_grad = normalize(forward * backward) - one_hot_labels
    transition_grad[0] += emission_grad[timesteps[0]].sum(axis=0)
    transition_grad[:, 0] += emission_grad[last_tokens].sum(axis=0)
    label_grads = np.ascontiguousarray(emission_grad.T)
    row_grads = [
        [np.bincount(context, grad, len(unique_rows)) for grad in label_grads]
        for context in contexts
    ]
    weight_grad = np.zeros_like(weights)
    np.add.at(
        weight_grad, unique_rows, np.moveaxis(np.array(row_grads), -1, 0)[:, None]
    )
    return weight_grad, transition_grad
