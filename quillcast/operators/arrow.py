"""Helpers for processing Arrow batches on executors and converting numeric columns to and from NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 1280


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks so that task memory usage does not depend on the session's Arrow batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            yield batch.slice(start, chunk_rows)


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` and a DDL ``schema``. Reading it does not require a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def to_matrix(
    column: pa.ListArray | pa.ChunkedArray, double: bool = False
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or packed binary vectors to a matrix.

    For binary input, ``double`` must match the value passed to ``to_packed``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type in (pa.binary(), pa.large_binary()):
        _, offsets, data = column.buffers()
        offset_type = np.int32 if column.type == pa.binary() else np.int64
        offsets = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
        packed = data[int(offsets[column.offset]) : int(offsets[-1])]
        return np.frombuffer(packed, "<f8" if double else "<f4").reshape(
            len(column), -1
        )
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_float32(values: np.ndarray) -> np.ndarray:
    """Cast to float32, clipping to the finite range and replacing NaN with zero."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(values.astype(np.float32), copy=False)


def to_packed(matrix: np.ndarray, double: bool = False) -> pa.Array:
    """Serialise each row to a binary value, which Spark stores, shuffles and caches with a single copy.

    Elements are encoded as float32, or as float64 if ``double`` is set.
    """
    values, dtype = (matrix, "<f8") if double else (to_float32(matrix), "<f4")
    return pa.array(
        map(bytes, values.astype(dtype, order="C", copy=False)), pa.binary()
    )


def to_lists(values: np.ndarray, *groupings: np.ndarray) -> pa.Array:
    """Convert each row of ``values`` to a nested Arrow list, then nest by each array of lengths in ``groupings``."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    for lengths in groupings:
        column = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), column
        )
    return column


def map_chunks(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    output_schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, replacing ``input_columns`` with the columns in ``output_schema``.

    Rows whose first input column is null are not passed to ``func``; they are retained with null outputs.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])
    names = schema.names
    output_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_rows):
            is_valid = chunk[input_columns[0]].is_valid().to_numpy(zero_copy_only=False)
            if is_valid.all():
                results = func(chunk)
            elif is_valid.any():
                indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
                results = [
                    column.take(indices) for column in func(chunk.filter(is_valid))
                ]
            else:
                results = [
                    pa.nulls(len(chunk), data_type) for data_type in output_types
                ]
            yield pa.record_batch(
                [*chunk.select(passthrough_names).columns, *results], names=names
            )

    return df.mapInArrow(process_batches, schema)
