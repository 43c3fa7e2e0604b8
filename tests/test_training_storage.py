"""Tests for what training persists to disk and how much of it each task reads."""

import threading

import numpy as np
import pytest

from quillcast.network.shape import DEFAULT_SHAPE, init_weights
from quillcast.operators import gradients
from quillcast.operators.scoring import Examples
from quillcast.session import materialize
from tests.support import assert_rows


def test_large_batch_materializes_scores_but_not_gradients(spark, monkeypatch):
    columns = (
        "string(id) AS qid",
        "int(id % 2) AS target",
        "array(id / 90D, id % 7 / 7D) AS features",
    )
    examples = Examples.from_features(
        spark.range(90, numPartitions=5).selectExpr(*columns)
    )
    args = (
        examples,
        5,
        init_weights(DEFAULT_SHAPE.dense_dims(2), 1),
        0.25,
        0.5,
        [1],
        gradients.MetricsRequest(90, 0),
    )
    expected = gradients.mean_gradient(*args)
    materialized_columns = []
    monkeypatch.setattr(gradients, "FAN_IN", 2)
    monkeypatch.setattr(
        gradients,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    actual = gradients.mean_gradient(*args)
    assert materialized_columns == [["qid", "target", "logit"]]
    assert (actual.n, actual.confusion) == (
        90,
        expected.confusion,
    ) and actual.loss == pytest.approx(expected.loss)
    assert gradients.flatten([actual.gradients]) == pytest.approx(
        gradients.flatten([expected.gradients]), abs=1e-6
    )
    assert_rows(actual.scores, expected.scores)
