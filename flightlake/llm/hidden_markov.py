"""Hidden Markov models over integer symbols, trained with distributed Baum-Welch."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlake.llm.arrays import (
    chunk_batches,
    from_binary,
    list_offsets,
    concat_ranges,
)

SYMBOL_TYPE = np.uint16

# Number of probabilities buffered for the backward pass, one per sequence position and state.
_MAX_BUFFERED_PROBABILITIES = 2**24
# Sticky, dissimilar initial states converge on languages and styles in few iterations.
_INITIAL_SELF_TRANSITION = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities: ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalised over all state paths."""
        symbols, steps, length_ranks = _to_time_major(symbols, lengths)
        log_likelihoods = np.zeros((len(lengths), 1))
        for _, scale in self._forward(symbols, steps):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[length_ranks, 0]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked in that order."""
        symbols, steps, _ = _to_time_major(symbols, lengths)
        posteriors = np.empty((len(symbols), len(self.start)), self.emission.dtype)
        for step, (state_probs, _) in zip(steps, self._forward(symbols, steps)):
            posteriors[step] = state_probs
        # The backward pass converts filtered probabilities to smoothed posteriors in place.
        transition_weights = np.zeros(self.transition.shape)
        transposed_transition = self.transition.T.copy()
        for next_step, current_step in pairwise(reversed(steps)):
            state_probs = posteriors[
                current_step.start : current_step.start
                + next_step.stop
                - next_step.start
            ]
            smoothing_ratio = posteriors[next_step] / state_probs.dot(self.transition)
            transition_weights += state_probs.T.dot(smoothing_ratio)
            state_probs *= smoothing_ratio.dot(transposed_transition)
        emission_counts = [
            np.bincount(symbols, weights, len(self.emission))
            for weights in posteriors.T
        ]
        start_counts = posteriors[: np.count_nonzero(lengths)].sum(axis=0, dtype=float)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(self, symbols: np.ndarray, steps: list[slice]) -> Iterator[tuple]:
        """Yield the normalised forward probabilities and their scaling factors at each step."""
        predicted_probs = self.start[None, :]
        ones = np.ones_like(self.start)[:, None]
        for step in steps:
            state_probs = self.emission.take(symbols[step], axis=0)
            state_probs *= predicted_probs[: len(state_probs)]
            scale = state_probs.dot(ones)
            state_probs /= scale
            yield state_probs, scale
            predicted_probs = state_probs.dot(self.transition)


def baum_welch(
    sequences: DataFrame,
    prior: np.ndarray,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit an HMM to the binary ``symbols`` column. ``prior`` holds relative symbol frequencies.

    Every iteration scans all sequences. Expected counts are summed within each task and then
    across tasks, so only one total per parameter is collected to the driver.
    """
    emission = prior[:, None] * np.random.default_rng(seed).exponential(
        size=(len(prior), num_states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION) / num_states
    )
    chain = HiddenMarkovModel(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )
    columns = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["parameter long", *(f"{name} double" for name in columns)])
    for _ in range(iterations):
        counts = sequences.mapInArrow(
            partial(_partition_expected_counts, chain, columns), schema
        )
        totals = (
            counts.groupBy("parameter").sum(*columns).toArrow().sort_by("parameter")
        )
        if totals.num_rows:
            chain = _estimate_parameters(np.column_stack(totals.columns[1:]), prior)
    return chain


def _partition_expected_counts(
    chain: HiddenMarkovModel, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Single precision halves memory usage and is accurate enough for the counts.
    chain = HiddenMarkovModel(
        *(
            probs.astype("f4")
            for probs in (chain.start, chain.transition, chain.emission)
        )
    )
    max_chunk_bytes = (
        _MAX_BUFFERED_PROBABILITIES // len(columns) * np.dtype(SYMBOL_TYPE).itemsize
    )
    counts = sum(
        chain.expected_counts(*from_binary(chunk["symbols"], SYMBOL_TYPE))
        for chunk in chunk_batches(batches, "symbols", max_chunk_bytes)
    )
    if np.any(counts):
        yield pa.record_batch(
            [np.arange(len(counts)), *counts.T], ["parameter", *columns]
        )


def _estimate_parameters(counts: np.ndarray, prior: np.ndarray) -> HiddenMarkovModel:
    """Normalise the counts. Pseudo-counts prevent zeros and give unused states the prior."""
    num_states = counts.shape[1]
    start_and_transition = counts[: num_states + 1] + 0.5
    start_and_transition /= start_and_transition.sum(axis=1, keepdims=True)
    emission_counts = (
        counts[num_states + 1 :] + 0.5 * len(prior) / num_states * prior[:, None]
    )
    return HiddenMarkovModel(
        start_and_transition[0],
        start_and_transition[1:],
        emission_counts / emission_counts.sum(axis=0),
    )


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Convert symbols to time-major order so that each step is vectorised across sequences.

    Also returns the slice for each step and each sequence's index within a step, longest first.
    """
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = list_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    reordered = np.empty(len(symbols), np.intp)
    reordered[
        step_offsets[concat_ranges(0, lengths)] + np.repeat(length_ranks, lengths)
    ] = symbols
    return (
        reordered,
        [slice(*bounds) for bounds in pairwise(step_offsets.tolist())],
        length_ranks,
    )
