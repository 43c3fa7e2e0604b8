"""Compute the loss and its gradient over a DataFrame in one Spark job, optionally with per-row scores."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from quillcast.network.model import Dropout, log_loss, no_dropout, random_dropout
from quillcast.network.shape import Weights
from quillcast.operators.arrow import chunks
from quillcast.operators.scoring import Examples, ForwardFn
from quillcast.session import cached, materialize

FAN_IN = 64
MAX_COLLECTED_SCORES = 32_768
LANE = "_lane"
# Valid inputs give derivatives near 1. A much larger one would dominate Adam's second moment and stall training permanently.
MAX_GRADIENT = 1e6

_SUMS_SCHEMA = pa.schema({"tallies": pa.binary(), "vector": pa.binary()})
_SCORES_SCHEMA = pa.schema(
    {"qid": pa.string(), "target": pa.int32(), "logit": pa.float64()}
)
_OUTPUT_SCHEMA = pa.unify_schemas([_SUMS_SCHEMA, _SCORES_SCHEMA])


class OverflowWarning(UserWarning):
    """Some questions were excluded from the gradient because their inputs made it overflow."""


class MeanGradient(NamedTuple):
    """Mean loss and gradients over ``n`` rows, with ``confusion`` counts and ``scores`` if requested.

    ``scores`` holds each row's ``qid``, ``target`` and ``logit``, as a local Arrow table for a small batch and a
    materialised DataFrame otherwise.
    """

    n: int
    loss: float
    gradients: Weights
    confusion: dict[str, int]
    scores: pa.Table | DataFrame | None


class MetricsRequest(NamedTuple):
    """A request for the scores of a batch of ``rows`` rows and its confusion counts at a logit ``threshold``."""

    rows: int
    threshold: float


class PartialSum(NamedTuple):
    """A partial aggregate: a few scalar totals in ``tallies`` and a model-sized ``vector``."""

    tallies: np.ndarray
    vector: np.ndarray

    def plus(self, other: PartialSum) -> PartialSum:
        return PartialSum(self.tallies + other.tallies, self.vector + other.vector)


class BatchGradient(NamedTuple):
    """A batch's ``logits``, its summed gradient as a flat ``vector``, and the number of excluded rows (``left_out``)."""

    logits: np.ndarray
    vector: np.ndarray
    left_out: int = 0


def tree_sum_partitions(
    rows: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[PartialSum]],
    dtype: np.dtype,
) -> PartialSum | None:
    """Apply ``partition_fn`` to each partition and sum the results in a tree reduction with fan-in up to ``FAN_IN``."""
    return _tree_reduce(
        rows.mapInArrow(
            lambda batches: _serialize_total(partition_fn(batches)),
            from_arrow_schema(_SUMS_SCHEMA),
        ),
        n_partitions,
        dtype,
    )


def compute_finite_gradient(
    forward: ForwardFn,
    rows: pa.RecordBatch,
    weights: Weights,
    positive_weight: float,
    dropout: Dropout,
) -> BatchGradient:
    """Compute the gradient of the summed loss of labelled rows within a task, excluding rows whose gradient overflows.

    Overflowing rows are isolated by recursive bisection, which adds no cost unless they occur and keeps the rest of
    the batch. Their logits are computed in double precision, where no 32-bit input overflows.
    """
    gradients = {}
    with np.errstate(all="ignore"):
        logits, backward = forward(rows, weights, dropout)
        backward(
            log_loss(logits, rows["target"].to_numpy(), positive_weight)[1], gradients
        )
        vector = flatten([{name: gradients[name] for name in weights}]).astype(
            weights["out_b"].dtype, copy=False
        )
        if np.isfinite(logits).all() and np.abs(vector).max() <= MAX_GRADIENT:
            return BatchGradient(logits, vector)
        if len(rows) == 1:
            float64_weights = {
                name: values.astype(np.float64) for name, values in weights.items()
            }
            return BatchGradient(
                forward(rows, float64_weights, dropout)[0], np.zeros_like(vector), 1
            )
    halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    left, right = (
        compute_finite_gradient(forward, half, weights, positive_weight, dropout)
        for half in halves
    )
    return BatchGradient(
        np.append(left.logits, right.logits),
        left.vector + right.vector,
        left.left_out + right.left_out,
    )


def mean_gradient(
    examples: Examples,
    n_partitions: int,
    weights: Weights,
    positive_weight: float,
    dropout: float = 0.0,
    seed: Sequence[int] = (),
    metrics_request: MetricsRequest | None = None,
    n_lanes: int = 0,
) -> MeanGradient:
    """Compute the gradient of the mean class-weighted log loss of labelled ``examples`` in ``n_partitions`` partitions.

    Weights are broadcast and each task returns one partial sum, which is always finite (see
    ``compute_finite_gradient``). With a ``metrics_request``, the same pass emits per-row scores as a side output. Up to
    ``MAX_COLLECTED_SCORES`` scores are collected to the driver with the sums. Larger results are materialised in the
    shared directory instead, to be ranked on the cluster. The sums are not written with them: at one model-sized
    vector per task and step, they would soon outgrow the training table.

    If ``n_lanes`` is set, rows must be sorted by ``LANE``, their logical shard. Dropout is seeded per lane, so the
    result does not depend on how many lanes share a task. With up to ``FAN_IN`` lanes, each returns its own sum and
    the sums are added in order. With more, they are pre-aggregated within each task in double precision, where
    summation order has a negligible effect.
    """
    weights, forward, dtype = (
        examples.needed(weights),
        examples.forward,
        weights["out_b"].dtype,
    )
    pre_aggregate = n_lanes > FAN_IN
    sum_dtype = np.float64 if n_lanes > FAN_IN else dtype
    broadcast_weights = examples.rows.sparkSession.sparkContext.broadcast(weights)

    def compute_partition_gradient(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = []
        for lane, lane_batches in (
            _group_by_lane(batches)
            if n_lanes
            else [(TaskContext.get().partitionId(), batches)]
        ):
            dropout_fn = (
                random_dropout(dropout, [*seed, lane]) if dropout else no_dropout
            )
            for chunk in chunks(lane_batches):
                gradient = compute_finite_gradient(
                    forward, chunk, broadcast_weights.value, positive_weight, dropout_fn
                )
                targets = chunk["target"].to_numpy()
                logits = gradient.logits.astype(np.float64)
                tallies = [
                    len(chunk),
                    log_loss(logits, targets, positive_weight)[0],
                    gradient.left_out,
                ]
                if metrics_request:
                    tallies += np.bincount(
                        2 * ~(logits >= metrics_request.threshold) + (targets == 0),
                        minlength=4,
                    ).tolist()
                    yield _pad_to_output_schema(
                        pa.record_batch(
                            [chunk["qid"], targets, logits], schema=_SCORES_SCHEMA
                        )
                    )
                chunk_sum = PartialSum(
                    np.array(tallies), gradient.vector.astype(sum_dtype, copy=False)
                )
                partial_sums = [reduce(PartialSum.plus, partial_sums, chunk_sum)]
            if not pre_aggregate:
                yield from map(
                    _pad_to_output_schema, _serialize_total(iter(partial_sums))
                )
                partial_sums = []
        yield from map(_pad_to_output_schema, _serialize_total(iter(partial_sums)))

    try:
        output, scores = (
            examples.rows.mapInArrow(
                compute_partition_gradient, from_arrow_schema(_OUTPUT_SCHEMA)
            ),
            None,
        )
        if not metrics_request:
            total = _tree_reduce(
                output.select(_SUMS_SCHEMA.names), n_partitions, sum_dtype
            )
        elif metrics_request.rows <= MAX_COLLECTED_SCORES and n_partitions <= FAN_IN:
            collected = output.toArrow()
            total = _total(collected.select(_SUMS_SCHEMA.names).drop_null(), sum_dtype)
            scores = collected.select(_SCORES_SCHEMA.names).filter(
                collected["tallies"].is_null()
            )
        else:
            with cached(output):
                scores = materialize(
                    output.where("tallies IS NULL").select(_SCORES_SCHEMA.names)
                )
                total = _tree_reduce_cached(
                    output.where("tallies IS NOT NULL").select(_SUMS_SCHEMA.names),
                    n_partitions,
                    sum_dtype,
                )
    finally:
        broadcast_weights.destroy()
    if total is None:
        raise ValueError("there are no labelled questions with sentences to train on")
    n, loss, n_excluded, *confusion_counts = total.tallies.tolist()
    if n_excluded:
        warnings.warn(
            "questions whose gradient overflows are left out of it; check the word vectors",
            OverflowWarning,
        )
    confusion = dict(zip(("tp", "fp", "fn", "tn"), map(int, confusion_counts)))
    mean = (total.vector / n).astype(dtype, copy=False)
    return MeanGradient(int(n), loss / n, unflatten(mean, weights), confusion, scores)


def flatten(tensors: Sequence[Weights]) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for weights in tensors for values in weights.values()]
    )


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    parts = np.split(vector, np.cumsum([values.size for values in template.values()]))
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(template.items(), parts)
    }


def _group_by_lane(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Yield each lane with its rows in a single batch, so chunking does not depend on Arrow batch boundaries."""

    def split_at_lane_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_ends = pc.run_end_encode(batch[LANE]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    for lane, lane_batches in groupby(
        split_at_lane_boundaries(), key=lambda batch: batch[LANE][0].as_py()
    ):
        yield lane, [pa.concat_batches(list(lane_batches))]


def _tree_reduce(
    partial_sums: DataFrame, n_partitions: int, dtype: np.dtype
) -> PartialSum | None:
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = _sum_within_partitions(
            partial_sums.repartitionById(n_partitions, spark_partition_id()), dtype
        )
    return _total(partial_sums.toArrow(), dtype)


def _tree_reduce_cached(
    partial_sums: DataFrame, n_partitions: int, dtype: np.dtype
) -> PartialSum | None:
    """Like ``_tree_reduce``, but the first level coalesces cached partitions to avoid writing shuffle files."""
    if n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = _sum_within_partitions(
            partial_sums.coalesce(n_partitions), dtype
        )
    return _tree_reduce(partial_sums, n_partitions, dtype)


def _sum_within_partitions(partial_sums: DataFrame, dtype: np.dtype) -> DataFrame:
    return partial_sums.mapInArrow(
        lambda batches: _serialize_total(_deserialize_sums(batches, dtype)),
        from_arrow_schema(_SUMS_SCHEMA),
    )


def _total(partial_sums: pa.Table, dtype: np.dtype) -> PartialSum | None:
    return (
        reduce(PartialSum.plus, _deserialize_sums(partial_sums.to_batches(), dtype))
        if partial_sums.num_rows
        else None
    )


def _pad_to_output_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fill missing columns with nulls so that sums and scores can share one output schema."""
    nulls = {field.name: pa.nulls(len(batch), field.type) for field in _OUTPUT_SCHEMA}
    return pa.record_batch(nulls | dict(zip(batch.column_names, batch.columns)))


def _serialize_total(partial_sums: Iterator[PartialSum]) -> Iterator[pa.RecordBatch]:
    """Yield the total as a single-row batch, or nothing if the input is empty."""
    if first := next(partial_sums, None):
        total = reduce(PartialSum.plus, partial_sums, first)
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in total._asdict().items()}
        )


def _deserialize_sums(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[PartialSum]:
    for batch in chunks(batches, 1):
        (row,) = batch.to_pylist()
        yield PartialSum(
            np.frombuffer(row["tallies"]), np.frombuffer(row["vector"], dtype)
        )
