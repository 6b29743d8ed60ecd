"""A hidden Markov model over symbol sequences, trained by Baum-Welch across partitions.

Each iteration broadcasts the model. Tasks accumulate expected counts per partition and Spark
aggregates them, so only the totals, which are the size of the model, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavewarden.llm.batches import (
    lengths_to_offsets,
    broadcast_model,
    get_bytes_and_offsets,
    map_partitions,
    concat_ranges,
)

# Sequences are stored as binary values with two bytes per symbol.
SYMBOL_DTYPE = np.dtype("<u2")

# Training splits long sequences into chunks, dropping none, to bound backward-pass memory.
_SYMBOLS_PER_CHUNK = 1024
_CHUNKS_PER_PASS = 1024
_PRIOR_COUNT = 0.1


@dataclass(frozen=True)
class Hmm:
    """HMM parameters: `initial[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def seeded(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialise with high self-transition probabilities and randomly perturbed emissions."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.7, (len(symbol_counts), n_states)
        )
        transition = 1 + 19 * n_states * np.eye(n_states)
        counts = [np.ones(n_states), transition, symbol_counts[:, None] * noise]
        return cls.from_counts(np.vstack(counts))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Hmm":
        """Normalise stacked initial, transition and emission counts with additive smoothing."""
        (initial,), transition, emission = np.split(
            counts + _PRIOR_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            initial / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each full sequence's exact log10 likelihood with the scaled forward algorithm."""
        observations, step_offsets, positions = _to_time_major(symbols, lengths)
        scales = np.empty(len(symbols))
        for step_slice, _, scale in self._forward(observations, step_offsets):
            scales[step_slice] = scale
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        return np.bincount(sequence_ids, np.log10(scales)[positions], len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute forward-backward counts for `from_counts`. Sequences must be non-empty."""
        observations, offsets, _ = _to_time_major(symbols, lengths)
        posterior = np.empty((len(symbols), len(self.initial)))
        scales = np.empty(len(symbols))
        for step_slice, alpha, scale in self._forward(observations, offsets):
            posterior[step_slice], scales[step_slice] = alpha, scale

        transition_sums = np.zeros_like(self.transition)
        beta = np.ones((len(lengths), len(self.initial)))
        for prev_start, start, end in reversed(
            list(zip(offsets, offsets[1:], offsets[2:]))
        ):
            weighted_beta = self.emission.take(observations[start:end], axis=0)
            weighted_beta *= beta[: end - start]
            weighted_beta /= scales[start:end, None]
            alpha = posterior[prev_start : prev_start + end - start]
            transition_sums += alpha.T @ weighted_beta
            beta[: end - start] = weighted_beta @ self.transition.T
            alpha *= beta[: end - start]
        emission_counts = [
            np.bincount(observations, gamma, len(self.emission))
            for gamma in posterior.T
        ]
        initial_counts = posterior[: len(lengths)].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, observations: np.ndarray, step_offsets: list[int]
    ) -> Iterator[tuple]:
        """Yield each time step's slice, filtered state probabilities and scaling factors."""
        predicted = self.initial[None, :]
        ones = np.ones_like(self.initial)
        for start, end in pairwise(step_offsets):
            alpha = self.emission.take(observations[start:end], axis=0)
            alpha *= predicted[: end - start]
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield slice(start, end), alpha, scale
            predicted = alpha @ self.transition


def fit(sequences: DataFrame, model: Hmm, iterations: int) -> Hmm:
    """Train `model` with Baum-Welch iterations over all sequences in the `symbols` column."""
    for _ in range(iterations):
        model = Hmm.from_counts(
            _sum_expected_counts(sequences.select("symbols"), model)
        )
    return model


def unpack(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary sequences into a flat symbol array and per-sequence lengths."""
    data, offsets = get_bytes_and_offsets(sequences)
    return data.view(SYMBOL_DTYPE), np.diff(offsets) // SYMBOL_DTYPE.itemsize


def pack(symbols: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    buffers = lengths_to_offsets(lengths * SYMBOL_DTYPE.itemsize).astype(
        np.int32
    ), symbols.astype(SYMBOL_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def _sum_expected_counts(sequences: DataFrame, model: Hmm) -> np.ndarray:
    get_model = broadcast_model(sequences.sparkSession, model)
    state_cols = [f"state_{i}" for i in range(len(model.initial))]
    shape = 1 + len(state_cols) + len(model.emission), len(state_cols)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        model, counts = get_model(), np.zeros(shape)
        for batch in batches:
            for symbols, lengths in _iter_chunk_batches(*unpack(batch["symbols"])):
                counts += model.expected_counts(symbols, lengths)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield {"event": nonzero_rows} | dict(zip(state_cols, counts[nonzero_rows].T))

    schema = ", ".join(["event int", *[f"{name} double" for name in state_cols]])
    totals = (
        map_partitions(sequences, accumulate_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    events, *columns = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(shape)
    counts[events] = np.column_stack(columns)
    return counts


def _iter_chunk_batches(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    n_chunks = -(-lengths // _SYMBOLS_PER_CHUNK)
    relative_starts = (
        concat_ranges(np.zeros_like(lengths), n_chunks) * _SYMBOLS_PER_CHUNK
    )
    offsets = np.append(
        np.repeat(lengths_to_offsets(lengths)[:-1], n_chunks) + relative_starts,
        len(symbols),
    )
    for first_chunk in range(0, len(offsets) - 1, _CHUNKS_PER_PASS):
        batch_offsets = offsets[first_chunk : first_chunk + _CHUNKS_PER_PASS + 1]
        yield symbols[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)


def _to_time_major(symbols: np.ndarray, lengths: np.ndarray) -> tuple:
    """Reorder sequences to time-major layout, longest first, to vectorise each time step.

    Returns the reordered symbols, the offset of each time step, and each symbol's new position.
    """
    rank = np.argsort(np.argsort(-lengths, stable=True))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    positions = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(rank, lengths)
    observations = np.empty(len(symbols), np.intp)
    observations[positions] = symbols
    return observations, step_offsets.tolist(), positions
