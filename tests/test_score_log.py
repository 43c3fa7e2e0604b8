"""Tests for training score logs, independent batch sampling, and handling of overflowing or stored inputs."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from quillcast.network.shape import DEFAULT_SHAPE, init_weights
from quillcast.operators import gradients
from quillcast.operators.sampling import IndependentBatchSampler, permute_index
from quillcast.operators.scoring import Examples, with_predictions
from quillcast.sources.checkpoints import (
    find_complete_steps,
    load_latest_checkpoint,
    read_store,
)
from quillcast.sources.tables import read_table
from tests.support import assert_rows


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("logged")


def check_independent(
    sampled_pdf: pd.DataFrame, n_rows: int, rows_per_step: int
) -> None:
    """Every step has different rows, and rows are reached at the rate that independent draws would reach them."""
    assert (
        set(sampled_pdf.groupby("step").qid.nunique())
        == set(sampled_pdf.groupby("step").size())
        == {rows_per_step}
    )
    first_seen_step = sampled_pdf.groupby("qid").step.min()
    for n_steps in range(1, sampled_pdf.step.max() + 2):
        assert abs(
            (first_seen_step < n_steps).sum()
            - n_rows * (1 - (1 - rows_per_step / n_rows) ** n_steps)
        ) <= 2 * math.sqrt(n_rows)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_returns_a_permutation_per_key(spark, size):
    indices_df = spark.range(3 * size).select(
        (col("id") % 3).alias("key"), expr("id DIV 3").alias("number")
    )
    permuted_df = indices_df.select(
        "key", permute_index(col("number"), lit(size).cast("long"), col("key"))
    )
    assert_rows(permuted_df, indices_df)


def test_large_independent_batches_do_not_depend_on_step_grouping(spark):
    questions_df = spark.range(30_000).selectExpr(
        "string(id) AS qid", "int(id % 10 = 0) AS target"
    )
    sampler = IndependentBatchSampler(
        questions_df, {0: 27_000, 1: 3_000}, (2_500, 2_000), seed=1
    )
    sampled_df, resumed_df = (
        sampler.rows(range(start, 20)).select("qid", "target", inline("draws"))
        for start in (0, 17)
    )
    assert_rows(resumed_df, sampled_df.where("step >= 17"))
    sampled_df = sampled_df.toPandas()
    check_independent(sampled_df[sampled_df.target == 0], 27_000, 2_500)
    check_independent(sampled_df[sampled_df.target == 1], 3_000, 2_000)


def test_nan_logit_is_predicted_negative(spark):
    logits_df = spark.createDataFrame(
        list(enumerate([math.nan, math.inf, 0.7, 0.69, None])), "id int, logit double"
    )
    assert_rows(
        with_predictions(logits_df).drop("probability"), enumerate([0, 1, 1, 0, None])
    )


def test_overflowing_rows_do_not_affect_gradient_sum(spark):
    features = np.random.default_rng(0).normal(size=(40, 3))
    features[[7, 30]] = [[3e38] * 3, [-1e20] * 3]
    weights = init_weights(DEFAULT_SHAPE.dense_dims(3), 0)

    def sum_gradients(row_indices: list[int]) -> np.ndarray:
        data = [(label, features[i].tolist()) for i in row_indices for label in (0, 1)]
        data = spark.createDataFrame(
            data, "target int, features array<double>"
        ).coalesce(2)
        result = gradients.mean_gradient(Examples.from_features(data), 2, weights, 0.25)
        assert math.isfinite(result.loss)
        return gradients.flatten([result.gradients]) * result.n

    with pytest.warns(gradients.OverflowWarning):
        sum_with_overflow = sum_gradients(list(range(40)))
    np.testing.assert_allclose(
        sum_with_overflow,
        sum_gradients([i for i in range(40) if i not in (7, 30)]),
        atol=1e-4,
    )
