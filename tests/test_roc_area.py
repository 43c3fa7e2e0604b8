"""Tests for exact ROC AUC aggregated over logit ranges, using synthetic scores."""

import numpy as np
import pyarrow as pa
import pytest

from quillcast.operators.metrics import classification_metrics
from tests.support import settings


@pytest.mark.parametrize("by", [["run"], []], ids=["groups", "whole table"])
def test_range_aggregated_auc_matches_pairwise_auc(spark, by):
    rng = np.random.default_rng(0)
    runs = rng.choice(["large"] * 6 + ["small", None, "one class"], 3000)
    targets = rng.integers(0, 2, 3000)
    targets[runs == "one class"] = 1
    logits = np.where(
        rng.random(3000) < 1 / 3, 0.7, (rng.normal(size=3000) + targets).round(2)
    )
    scores_df = spark.createDataFrame(
        pa.table(
            {"run": pa.array(runs, pa.string()), "target": targets, "logit": logits}
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = classification_metrics(scores_df, by).collect()

    assert len(rows) == (4 if by else 1)
    for row in rows:
        group_mask = runs == row.run if by else np.ones(3000, bool)
        negatives, positives = (
            logits[group_mask & (targets == label)] for label in (0, 1)
        )
        pair_scores = np.sign(positives[:, None] - negatives) / 2 + 0.5
        assert row.auc == (
            pytest.approx(pair_scores.mean(), abs=1e-12) if pair_scores.size else None
        )
        assert (row.n, row.tp, row.fp) == (
            group_mask.sum(),
            (positives >= 0.7).sum(),
            (negatives >= 0.7).sum(),
        )


def test_counts_are_zero_and_rates_are_null_without_valid_scores(spark):
    scores_df = spark.createDataFrame(
        [(None, 1.0), (1, float("nan"))], "target int, logit double"
    )
    row = classification_metrics(scores_df).first()
    assert (row.n, row.tp, row.loss, row.auc) == (0, 0, None, None)
