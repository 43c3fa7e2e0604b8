"""Distributed training of a factorisation machine (Rendle, 2010) for binary classification.

Each feature has a linear weight and a latent vector. Each pair of features in a row adds the product of their values
and the dot product of their vectors to the logit. Since 2 * sum_{i<j} a_i a_j = (sum a_i)^2 - sum a_i^2, all pairwise
interactions can be computed in linear time.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.tasks import (
    binary_column,
    bounded_slices,
    lengths_to_offsets,
    raw_bytes,
)
from quillcast.operators.gradients import PartialSum, tree_sum_partitions
from quillcast.session import materialize

NUM_FEATURES = 2**16

_ENTRY_DTYPE = np.dtype([("feature", np.uint16), ("value", np.float16)])
_SLICE_BYTES = 256 * 1024
_SHARD_ROWS = range(500, 20_000)
_TARGET_SHARDS = 12
_LBFGS_HISTORY_SIZE = 8


class SparseRows(NamedTuple):
    """A CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values`` and is never empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_entries(
        cls, chunks: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> SparseRows:
        """Build from COO (row, feature, value) arrays, rounding values to storage precision."""
        rows, features, values = (np.concatenate(column) for column in zip(*chunks))
        order = np.argsort(rows, kind="stable")
        rounded = values.astype(_ENTRY_DTYPE["value"]).astype(np.float32)
        return cls(
            features[order].astype(np.intp),
            rounded[order],
            lengths_to_offsets(np.bincount(rows)),
        )

    @classmethod
    def unpacked(cls, column: pa.Array) -> SparseRows:
        data, offsets = raw_bytes(column)
        entries = data.view(_ENTRY_DTYPE)
        return cls(
            entries["feature"].astype(np.intp),
            entries["value"].astype(np.float32),
            offsets // _ENTRY_DTYPE.itemsize,
        )

    def packed(self) -> pa.Array:
        """Serialise each row to a binary value, using four bytes per entry."""
        entries = np.rec.fromarrays([self.features, self.values], dtype=_ENTRY_DTYPE)
        return binary_column(entries.tobytes(), self.offsets * _ENTRY_DTYPE.itemsize)

    def squared(self) -> SparseRows:
        return self._replace(values=self.values**2)

    def times(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            feature_weights.take(self.features) * self.values, self.offsets[:-1]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            NUM_FEATURES,
        )


class FactorisationMachine(NamedTuple):
    """A model with linear weights in ``parameters[0]`` and latent factors in the remaining rows."""

    parameters: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> FactorisationMachine:
        parameters = parameters.reshape(-1, NUM_FEATURES)
        return cls(parameters, (parameters[1:] ** 2).sum(axis=0))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the weighted sums of its latent vectors, indexed by [factor, row]."""
        linear, *factor_sums = (
            rows.times(weights).astype(np.float64) for weights in self.parameters
        )
        factor_sums = np.reshape(factor_sums, (-1, len(linear)))
        return (
            linear
            + ((factor_sums**2).sum(axis=0) - rows.squared().times(self.squared_norms))
            / 2,
            factor_sums,
        )

    def summed_loss(
        self, batches: Iterable[tuple[SparseRows, np.ndarray]]
    ) -> tuple[float, np.ndarray]:
        """Return the total log loss and its gradient over batches of (rows, labels)."""
        loss = 0.0
        gradient = np.zeros(self.parameters.shape)
        self_interactions = np.zeros(NUM_FEATURES)
        for rows, labels in batches:
            logits, factor_sums = self.logits(rows)
            residuals = _sigmoid(logits) - labels
            loss += float((np.logaddexp(0, logits) - labels * logits).sum())
            for gradient_row, multiplier in zip(gradient, [1, *factor_sums]):
                gradient_row += rows.transposed_times(residuals * multiplier)
            self_interactions += rows.squared().transposed_times(residuals)
        gradient[1:] -= self.parameters[1:] * self_interactions
        return loss, gradient.astype(np.float32).ravel()


class TrainingConfig(NamedTuple):
    """Hyperparameters: latent dimension, L2 penalties on weights and vectors, maximum data passes and random seed."""

    rank: int = 8
    weight_penalty: float = 0.3
    vector_penalty: float = 3.0
    passes: int = 40
    seed: int = 0


def fit_factorisation_machine(
    examples: DataFrame, expected_rows: int, config: TrainingConfig = TrainingConfig()
) -> FactorisationMachine:
    """Fit a factorisation machine by minimising L2-regularised log loss.

    ``examples`` has about ``expected_rows`` rows of ``key``, packed ``features`` and ``label``. They are partitioned by
    ``key`` and materialised once, so neither input order nor executor loss affects the model. Each pass is a job in
    which every partition returns one gradient (2.4 MB by default), so the partition count depends only on the expected
    row count. Empty input gives all-zero parameters.
    """
    n_partitions = max(
        1,
        min(_TARGET_SHARDS, expected_rows // _SHARD_ROWS.start),
        math.ceil(expected_rows / _SHARD_ROWS.stop),
    )
    partitioned = examples.repartitionById(
        n_partitions, F.hash("key")
    ).sortWithinPartitions("key", "features", "label")
    training_data = materialize(partitioned.drop("key"))
    sc = examples.sparkSession.sparkContext
    initial_parameters = np.zeros((1 + config.rank, NUM_FEATURES), np.float32)
    if training_data.isEmpty():
        return FactorisationMachine.of(initial_parameters)
    initial_parameters[1:] = np.random.default_rng(config.seed).normal(
        0, 0.05, initial_parameters[1:].shape
    )
    penalties = np.repeat(
        np.float32([config.weight_penalty, *[config.vector_penalty] * config.rank]),
        NUM_FEATURES,
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_parameters = sc.broadcast(parameters)

        def compute_partition_gradient(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[PartialSum]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in bounded_slices(raw_bytes(batch[0])[1], _SLICE_BYTES)
            )
            labelled_batches = (
                (SparseRows.unpacked(chunk["features"]), chunk["label"].to_numpy())
                for chunk in chunks
            )
            loss, gradient = FactorisationMachine.of(
                broadcast_parameters.value
            ).summed_loss(labelled_batches)
            yield PartialSum(np.array([loss]), gradient)

        try:
            total = tree_sum_partitions(
                training_data.select("features", "label"),
                n_partitions,
                compute_partition_gradient,
                np.float32,
            )
        finally:
            broadcast_parameters.destroy()
        l2_gradient = penalties * parameters
        return (
            total.tallies[0] + _dot(l2_gradient, parameters) / 2,
            total.vector + l2_gradient,
        )

    return FactorisationMachine.of(
        minimise(objective, initial_parameters.ravel(), config.passes)
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search, until convergence or ``max_evaluations``."""
    (value, gradient), history, step_size = (
        objective(point),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_evaluations - 1):
        step = step_size * _descent_direction(gradient, history)
        new_value, new_gradient = objective(point + step)
        if not new_value <= value + 1e-4 * _dot(step, gradient):
            step_size /= 4
            continue
        if (curvature := _dot(step, new_gradient - gradient)) > 0:
            history.append((step, new_gradient - gradient, curvature))
        improvement = value - new_value
        step_size = 1.0 if curvature > 0 else 2 * step_size
        point = point + step
        value = new_value
        gradient = new_gradient
        if improvement < 1e-5 * value:
            break
    return point


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, math.sqrt(_dot(gradient, gradient)))
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum(dtype=np.float64))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
