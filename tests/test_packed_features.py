"""Tests for features packed into binary columns."""

import numpy as np
import pyarrow as pa
import pytest

from quillcast.operators.arrow import to_matrix, to_packed


@pytest.mark.parametrize("column_type", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize(
    "double, number_type", [(True, np.float64), (False, np.float32)]
)
def test_packed_row_slices_round_trip_exactly(column_type, double, number_type):
    matrix = np.random.default_rng(0).standard_normal((9, 5))
    packed = to_packed(matrix, double).cast(column_type)
    for row_slice in (slice(0, 9), slice(3, 7), slice(8, 9)):
        assert np.array_equal(
            to_matrix(packed[row_slice], double), matrix[row_slice].astype(number_type)
        )
