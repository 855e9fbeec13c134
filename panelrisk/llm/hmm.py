"""Scaled forward-backward algorithm for a hidden Markov model, over one batch of sequences.

NumPy vectorizes well across sequences but is slow across time steps, so sequences are split into bounded-length chunks
(lanes) that are processed in lockstep. Per-lane transfer matrices propagate the state across lane boundaries, which
keeps the results exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelrisk.llm.arrays import offsets, segment_ids, ranks

LANE_LENGTH = 1024


class Hmm(NamedTuple):
    """HMM probabilities or expected counts: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths."""
    lanes = _PackedSequences(model, symbols, lengths)
    lane_log_probs = np.zeros(len(lanes.owner))
    predicted = lanes.entering
    for step in lanes.steps:
        filtered, scale = _forward_update(model, predicted, step)
        lane_log_probs[: len(step)] += np.log10(scale[:, 0])
        predicted = filtered @ model.transition
    return np.bincount(lanes.owner, lane_log_probs, len(lengths))


def expected_counts(model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> Hmm:
    """Compute expected start, transition and emission counts (Baum-Welch E-step). Sequences must be non-empty."""
    lanes = _PackedSequences(model, symbols, lengths)
    step_offsets = offsets([len(step) for step in lanes.steps])
    posterior = np.empty((len(symbols), len(model.start)))
    scales = []
    last_filtered = np.empty_like(lanes.entering)
    predicted = lanes.entering
    for step, offset in zip(lanes.steps, step_offsets):
        filtered, scale = _forward_update(model, predicted, step)
        posterior[offset : offset + len(step)] = last_filtered[: len(step)] = filtered
        scales.append(scale)
        predicted = filtered @ model.transition

    # ``future_likelihood`` is the scaled likelihood of all later symbols, given the state at the next step.
    future_likelihood = lanes.leaving / (
        last_filtered @ model.transition * lanes.leaving
    ).sum(axis=1, keepdims=True)
    # The loop counts a spurious transition out of each sequence's last step, so subtract it up front.
    transition_weights = (
        -last_filtered[lanes.is_last].T @ future_likelihood[lanes.is_last]
    )
    for step, offset, scale in reversed(list(zip(lanes.steps, step_offsets, scales))):
        filtered = posterior[offset : offset + len(step)]
        active_likelihood = future_likelihood[: len(step)]
        transition_weights += filtered.T @ active_likelihood
        backward = active_likelihood @ model.transition.T
        filtered *= backward
        backward *= model.emission.take(step, axis=0)
        np.divide(backward, scale, out=active_likelihood)

    observations = np.concatenate(lanes.steps)
    emission = np.column_stack(
        [
            np.bincount(observations, state_probs, len(model.emission))
            for state_probs in posterior.T
        ]
    )
    return Hmm(
        posterior[: step_offsets[1]][lanes.is_first].sum(axis=0),
        np.maximum(transition_weights, 0) * model.transition,
        emission,
    )


def _forward_update(
    model: Hmm, predicted: np.ndarray, step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's filtered state distribution and scaling factor (the probability of the observed symbol)."""
    filtered = model.emission.take(step, axis=0)
    filtered *= predicted[: len(step)]
    scale = filtered @ np.ones((len(model.start), 1))
    filtered /= scale
    return filtered, scale


class _PackedSequences:
    """Sequences packed into lanes, longest first. ``steps[t]`` holds symbol ``t`` of every lane longer than ``t``.

    ``entering`` is the distribution of a lane's first state, given the preceding lanes. ``leaving`` is proportional to
    the likelihood of the subsequent lanes, given the state immediately after the lane.
    """

    def __init__(self, model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> None:
        lane_counts = -(-lengths // LANE_LENGTH)
        sequence_idx = segment_ids(lane_counts)
        lane_rank = ranks(lane_counts)
        lane_lengths = np.minimum(
            lengths[sequence_idx] - lane_rank * LANE_LENGTH, LANE_LENGTH
        )
        order = np.argsort(-lane_lengths, kind="stable")
        lane_starts = (offsets(lengths)[sequence_idx] + lane_rank * LANE_LENGTH)[order]
        active_counts = np.searchsorted(
            -lane_lengths[order], -np.arange(lane_lengths.max(initial=0))
        )
        self.steps = [
            symbols[lane_starts[:n_active] + t].astype(np.intp)
            for t, n_active in enumerate(active_counts)
        ]
        self.owner = sequence_idx[order]
        self.is_first, self.is_last = (
            lane_rank[order] == 0,
            lane_rank[order] == lane_counts[self.owner] - 1,
        )
        self.entering = np.tile(model.start, (len(order), 1))
        self.leaving = np.ones_like(self.entering)

        split_lanes = np.flatnonzero(~(self.is_first & self.is_last))
        transfer_by_lane = dict(
            zip(split_lanes, self._transfer_matrices(model, split_lanes))
        )
        inverse_order = np.argsort(order)
        continuation_lanes = np.flatnonzero(lane_rank > 0)
        adjacent_lanes = list(
            zip(
                inverse_order[continuation_lanes - 1], inverse_order[continuation_lanes]
            )
        )
        for prev_lane, next_lane in adjacent_lanes:
            forward = self.entering[prev_lane] @ transfer_by_lane[prev_lane]
            self.entering[next_lane] = forward / forward.sum()
        for prev_lane, next_lane in reversed(adjacent_lanes):
            backward = transfer_by_lane[next_lane] @ self.leaving[next_lane]
            self.leaving[prev_lane] = backward / backward.sum()

    def _transfer_matrices(self, model: Hmm, lane_idx: np.ndarray) -> np.ndarray:
        """Return P(lane symbols, next state | first state) for each lane, up to a scaling factor."""
        n_states = len(model.start)
        matrices = np.tile(np.eye(n_states), (len(lane_idx), 1, 1))
        for step in self.steps:
            active = matrices[: np.searchsorted(lane_idx, len(step))]
            if not len(active):
                break
            weights = model.emission.take(step[lane_idx[: len(active)]], axis=0)
            weights /= active.reshape(len(active), -1) @ np.ones(
                (n_states * n_states, 1)
            )
            active *= weights[:, None, :]
            active[:] = (active.reshape(-1, n_states) @ model.transition).reshape(
                active.shape
            )
        return matrices
