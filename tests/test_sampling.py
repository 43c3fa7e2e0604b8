"""Tests for stratified splits, shuffling and balanced batch sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    countDistinct,
    desc,
    inline,
    sort_array,
)

from quillcast.operators import sampling
from quillcast.sources.tables import read_table
from tests.support import assert_rows, physical_plan, records, collect_rows

HEADER = ["qid", "question_text", "target"]


def make_synthetic_questions(spark, negatives, positives):
    df = spark.range(negatives + positives)
    return df.select(
        col("id").cast("string").alias("qid"),
        (col("id") >= negatives).cast("int").alias("target"),
    )


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_holdout_quotas_are_proportional_and_sum_to_holdout_size(negatives, positives):
    total = negatives + positives
    quotas = sampling.holdout_quotas({0: negatives, 1: positives})
    assert quotas[0] + quotas[1] == -(-total // 100)
    assert 2 * abs(quotas[1] * total - (quotas[0] + quotas[1]) * positives) <= total


@pytest.mark.parametrize(
    ("negatives", "positives", "share", "expected"),
    [
        (50, 50, 0.01, {0: 1}),
        (0, 3, 0.01, {1: 1}),
        (0, 0, 0.01, {}),
        (90, 10, 0.07, {0: 6, 1: 1}),
        (188_000, 12_001, 0.01, {0: 1881, 1: 120}),
        (5, 5, 1.0, {0: 5, 1: 5}),
        (5, 5, 0.0, {}),
    ],
)
def test_holdout_sizes_are_exact_without_a_shuffle(
    spark, negatives, positives, share, expected
):
    split_df = sampling.stratified_split(
        make_synthetic_questions(spark, negatives, positives), share
    )
    assert "Exchange" not in physical_plan(split_df)
    assert (
        dict(
            split_df.where("split_name = 'holdout'").groupBy("target").count().collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "sample",
    [
        lambda df, seed: sampling.stratified_split(df, 0.2, seed),
        sampling.shuffle_positions,
        lambda df, seed: sampling.BatchSampler(df, seed).draw(range(3)),
    ],
    ids=["split", "shuffle", "batches"],
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(
    spark, small_dir, sample
):
    questions_df = read_table(spark, small_dir, "questions").drop("question_text")
    expected = set(collect_rows(sample(questions_df, 42)))
    assert (
        set(
            collect_rows(
                sample(
                    questions_df.repartition(5).sortWithinPartitions(desc("qid")), 42
                )
            )
        )
        == expected
    )
    assert set(collect_rows(sample(questions_df, 43))) != expected


def test_subsets_are_sampled_uniformly(spark):
    sampled_df = sampling.BatchSampler(make_synthetic_questions(spark, 5, 0)).draw(
        range(10_000), negatives=2
    )
    pair_counts = Counter(
        tuple(row[1])
        for row in sampled_df.groupBy("step")
        .agg(sort_array(collect_list("qid")))
        .collect()
    )
    assert len(pair_counts) == 10
    assert np.abs(np.array(list(pair_counts.values())) - 1000).max() < 120


def test_small_classes_are_sampled_in_full(spark):
    sampler = sampling.BatchSampler(make_synthetic_questions(spark, 65, 3))
    counts_df = (
        sampler.draw(range(sampler.steps_per_pass()))
        .groupBy("step", "target")
        .agg(countDistinct("qid"))
    )
    assert_rows(counts_df, [(0, 0, 64), (0, 1, 3), (1, 0, 64), (1, 1, 3)])
    positives_only_sampler = sampling.BatchSampler(
        make_synthetic_questions(spark, 0, 3)
    )
    assert positives_only_sampler.draw(
        range(positives_only_sampler.steps_per_pass())
    ).isEmpty()


def test_cyclic_sampler_cycles_through_rows_of_each_class(spark):
    sampler = sampling.CyclicBatchSampler(
        make_synthetic_questions(spark, 5000, 7),
        {0: 5000, 1: 7},
        (20, 5),
        steps=7,
        seed=1,
    )
    sampled_df, resumed_df = (
        sampler.rows(range(start, 7)).select("qid", "target", inline("draws"))
        for start in (0, 4)
    )
    sampled_pdf = sampled_df.toPandas()
    for _, batch in sampled_pdf.groupby("step"):
        assert (
            batch.qid.nunique() == 25
            and batch.target.sum() == 5
            and sorted(batch.batch_pos) == list(range(25))
        )
    assert sampled_pdf.groupby("target").qid.agg(
        lambda ids: set(ids.value_counts())
    ).to_dict() == {0: {1}, 1: {5}}
    assert_rows(resumed_df, sampled_df.where("step >= 4"))
    assert sampler._rows.count() < 400
