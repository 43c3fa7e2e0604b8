"""Tests for scoring with multiple models in a single pass."""

from dataclasses import replace

import pytest

from quillcast.network.shape import DEFAULT_SHAPE, init_weights
from quillcast.operators.scoring import Examples
from quillcast.plans.vocabulary import read_word_vectors


def test_models_share_one_word_vector_lookup(spark, odd_dir):
    questions_df = spark.range(5, numPartitions=1).selectExpr(
        "repeat('Why is it so? ', int(id) + 1) AS question_text"
    )
    embedded = read_word_vectors(spark, odd_dir).embed(questions_df)
    lookup_count = spark.sparkContext.accumulator(0)
    original_read = embedded.read
    models = [init_weights(DEFAULT_SHAPE.dims(), seed) for seed in range(3)]

    def read_spy(*args):
        lookup_count.add(1)
        return original_read(*args)

    multi_model_rows = (
        Examples.from_text(replace(embedded, read=read_spy))
        .logits_of_each(models)
        .collect()
    )
    assert lookup_count.value == 1
    for model_index, weights in enumerate(models):
        single_model_logits = [
            row.logit for row in Examples.from_text(embedded).logits(weights).collect()
        ]
        assert [row.logits[model_index] for row in multi_model_rows] == pytest.approx(
            single_model_logits, abs=1e-9
        )
