"""Helpers for processing Arrow text columns with NumPy, with memory use independent of the session's batch size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD = 512


class WorkerSingleton:
    """An object built lazily from a broadcast factory, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *args) -> None:
        self._holder = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self):
        state = self._holder.value
        if "built" not in state:
            factory, args = pickle.loads(state["recipe"])
            state["built"] = factory(*args)
            del state["recipe"]
        return state["built"]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``SLICE_BYTES``, without splitting any text."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield func(texts[rows])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_slices, return_type)


def make_length_bucketed_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Like ``make_text_udf``, but bucket texts by length, for functions that process them in lockstep."""

    def apply_in_buckets(texts: pa.Array) -> pa.Array:
        sizes = np.diff(raw_bytes(texts)[1])
        order = np.argsort(-sizes)
        buckets = bounded_slices(
            lengths_to_offsets(sizes[order] + _ROW_OVERHEAD), SLICE_BYTES
        )
        return pa.concat_arrays(
            [func(texts.take(order[bucket])) for bucket in buckets]
        ).take(np.argsort(order))

    return arrow_udf(apply_in_buckets, return_type)


def text_slices(texts: pa.Array) -> list[slice]:
    return bounded_slices(
        raw_bytes(texts)[1] + _ROW_OVERHEAD * np.arange(len(texts) + 1), SLICE_BYTES
    )


def bounded_slices(offsets: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` plus the size of its last row."""
    return equal_key_slices((offsets[:-1] - offsets[0]) // limit)


def equal_key_slices(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    if not len(keys[0]):
        return []
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(keys[0])])
    ]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the row offsets into it."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def binary_column(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. Inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_as_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return binary_column(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def binary_as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """View a non-empty column of equal-length binary values as a matrix."""
    return raw_bytes(values)[0].view(dtype).reshape(len(values), -1)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element of a ragged column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of a ragged column within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
