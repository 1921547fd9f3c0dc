"""A hidden Markov model over integer symbols, with forward-backward vectorised across sequences.

Sequences are stored in time-major order, longest first, so one matrix product advances all active
sequences. Forward probabilities are normalised at each step to avoid underflow; the logs of the
scaling factors sum to the exact log-likelihood, regardless of sequence length.

A long sequence would become a straggler, needing one small product per symbol. It is split into
segments instead, each summarised by a transfer matrix from its first state to the state after its
end. Chaining these matrices gives exact boundary probabilities for every segment, so the segments
can be processed together in batches with a bounded number of symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tastelab.llm.batches import sizes_to_offsets, places, find_run_starts

# Splitting does not affect results. Below this length, transfer matrices cost more than they save.
MAX_UNSPLIT_SYMBOLS = 8_192
SEGMENT_SYMBOLS = 256
SYMBOL_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def perturbed(
        cls, frequencies: np.ndarray, n_states: int, self_loop_weight: float, seed: int
    ) -> "HiddenMarkov":
        """Initialise a model with perturbed symbol frequencies and randomised transitions."""
        rng = np.random.default_rng(seed)
        emission = frequencies[:, None] * rng.lognormal(
            size=(len(frequencies), n_states)
        )
        random_probs = rng.dirichlet(np.ones(n_states), n_states)
        transition = (
            self_loop_weight * np.eye(n_states) + (1 - self_loop_weight) * random_probs
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_table(cls, table: np.ndarray) -> "HiddenMarkov":
        """Build a model from a parameter matrix in ``as_table`` format."""
        n_states = table.shape[1]
        return cls(table[0], table[1 : 1 + n_states], table[1 + n_states :])

    @classmethod
    def from_counts(
        cls, table: np.ndarray, emission_prior: np.ndarray
    ) -> "HiddenMarkov":
        """Run the M-step, smoothing emission counts with the prior and the others with add-one."""
        counts = cls.from_table(table)
        start = counts.start + 1
        transition = counts.transition + 1
        emission = counts.emission + emission_prior[:, None]
        return cls(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def as_table(self) -> np.ndarray:
        """Stack all parameters into one matrix with a column per state."""
        return np.vstack([self.start, self.transition, self.emission])

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal log10 likelihood of each of the concatenated, non-empty sequences."""
        sizes, is_first = _split_into_segments(lengths)
        entry_probs, _ = self._surroundings(symbols, sizes, is_first)
        likelihoods = np.empty(len(sizes))
        for batch, steps in _batch_segments(symbols, sizes):
            _, scales = self._forward(self._evidence(steps), entry_probs[batch], steps)
            log_scales = np.log10(scales.ravel())[steps.places]
            likelihoods[batch] = np.add.reduceat(
                log_scales, sizes_to_offsets(sizes[batch])[:-1]
            )
        return np.add.reduceat(likelihoods, np.flatnonzero(is_first))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step and return each parameter's expected count in ``as_table`` format."""
        sizes, is_first = _split_into_segments(lengths)
        entry_probs, exit_probs = self._surroundings(symbols, sizes, is_first)
        first_evidence = np.empty_like(entry_probs)
        last_forward = np.empty_like(exit_probs)
        transition_weights = np.zeros_like(self.transition)
        emission_counts = np.zeros(self.emission.T.shape)
        for batch, steps in _batch_segments(symbols, sizes):
            evidence = self._evidence(steps)
            posterior, scales = self._forward(evidence, entry_probs[batch], steps)
            evidence /= scales
            last_forward[batch] = posterior[steps.lasts]
            transition_weights += self._backward(
                evidence, posterior, exit_probs[batch], steps
            )
            first_evidence[batch] = evidence[steps.firsts]
            for counts, weights in zip(emission_counts, posterior.T, strict=True):
                counts += np.bincount(steps.symbols, weights, len(counts))
        continuations = np.flatnonzero(~is_first)
        transition_weights += last_forward[continuations - 1].T.dot(
            first_evidence[continuations]
        )
        start_counts = self.start * first_evidence[is_first].sum(axis=0)
        return np.vstack(
            [start_counts, transition_weights * self.transition, emission_counts.T]
        )

    def _evidence(self, steps: "_Steps") -> np.ndarray:
        return self.emission.take(steps.symbols, axis=0)

    def _forward(
        self, evidence: np.ndarray, entry_probs: np.ndarray, steps: "_Steps"
    ) -> tuple[np.ndarray, np.ndarray]:
        forward = evidence.copy()
        scales = np.empty((len(evidence), 1))
        forward[steps.firsts] *= entry_probs
        ones = np.ones((len(self.start), 1))
        for prev, curr in steps.links:
            joint = forward[curr]
            if prev:
                joint *= forward[prev].dot(self.transition)
            joint /= joint.dot(ones, out=scales[curr])
        return forward, scales

    def _backward(
        self,
        evidence: np.ndarray,
        forward: np.ndarray,
        exit_probs: np.ndarray,
        steps: "_Steps",
    ) -> np.ndarray:
        """Run the backward pass and return the weight of each transition.

        Multiplies ``evidence`` and ``forward`` in place by the backward probabilities.
        """
        last_backward = exit_probs / (forward[steps.lasts] * exit_probs).sum(
            axis=1, keepdims=True
        )
        evidence[steps.lasts] *= last_backward
        forward[steps.lasts] *= last_backward
        transition_weights = np.zeros_like(self.transition)
        transition_t = self.transition.T.copy()
        for prev, curr in reversed(steps.links[1:]):
            curr_evidence = evidence[curr]
            prev_evidence = evidence[prev]
            prev_forward = forward[prev]
            transition_weights += prev_forward.T.dot(curr_evidence)
            backward = curr_evidence.dot(transition_t)
            prev_evidence *= backward
            prev_forward *= backward
        return transition_weights

    def _surroundings(
        self, symbols: np.ndarray, sizes: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's P(first state | prefix) and scaled P(suffix | last state)."""
        entry_probs = np.tile(self.start, (len(sizes), 1))
        suffix_probs = np.ones_like(entry_probs)
        is_split = ~is_first | ~np.append(is_first[1:], True)
        transfers = self._transfers(
            symbols[np.repeat(is_split, sizes)], sizes[is_split]
        )
        transfer_by_segment = dict(
            zip(np.flatnonzero(is_split).tolist(), transfers, strict=True)
        )
        continuations = np.flatnonzero(~is_first).tolist()
        for segment in continuations:
            probs = entry_probs[segment - 1].dot(transfer_by_segment[segment - 1])
            entry_probs[segment] = probs / probs.sum()
        for segment in reversed(continuations):
            probs = transfer_by_segment[segment].dot(suffix_probs[segment])
            suffix_probs[segment - 1] = probs / probs.sum()
        return entry_probs, suffix_probs.dot(self.transition.T)

    def _transfers(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each segment's scaled transfer matrix: P(symbols, next state | first state)."""
        n_states = len(self.start)
        transfers = np.tile(np.eye(n_states), (len(sizes), 1, 1))
        ones = np.ones((n_states**2, 1))
        for batch, steps in _batch_segments(symbols, sizes):
            evidence = self._evidence(steps)
            products = transfers[batch]
            for _, curr in steps.links:
                active = products[: curr.stop - curr.start]
                scaled = evidence[curr] / active.reshape(len(active), -1).dot(ones)
                weighted = (active * scaled[:, None]).reshape(-1, n_states)
                weighted.dot(self.transition, out=active.reshape(-1, n_states))
            transfers[batch] = products[steps.firsts]
        return transfers


class _Steps:
    """Segments in time-major order; ``links`` holds each step's (previous, current) row slices."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        n_active = np.bincount(sizes)[::-1].cumsum()[::-1][1:]
        offsets = sizes_to_offsets(n_active)
        self.firsts = np.argsort(np.argsort(-sizes, kind="stable"))
        self.lasts = offsets[sizes - 1] + self.firsts
        self.places = offsets[places(sizes)] + np.repeat(self.firsts, sizes)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols
        self.links = [(None, slice(0, len(sizes)))] + [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(pairwise(offsets.tolist()))
        ]


def _split_into_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment sizes and a mask marking the first segment of each sequence."""
    stride = np.where(lengths > MAX_UNSPLIT_SYMBOLS, SEGMENT_SYMBOLS, lengths)
    n_segments = -(-lengths // stride)
    position = places(n_segments)
    stride = np.repeat(stride, n_segments)
    return (
        np.minimum(stride, np.repeat(lengths, n_segments) - position * stride),
        position == 0,
    )


def _batch_segments(
    symbols: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, _Steps]]:
    """Yield the segment slice and layout for each batch of about ``SYMBOL_BATCH_SIZE`` symbols."""
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(
        [*find_run_starts(offsets[:-1] // SYMBOL_BATCH_SIZE), len(sizes)]
    ):
        yield slice(start, end), _Steps(
            symbols[offsets[start] : offsets[end]], sizes[start:end]
        )
