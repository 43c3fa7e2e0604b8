"""Tests for joins, running totals, imputation, summary statistics and metrics on synthetic data."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    lit,
    posexplode,
    randn,
    row_number,
    spark_partition_id,
    when,
)

from quillcast.functions.text import tokenize
from quillcast.operators import joins, metrics, ordering, statistics
from quillcast.operators.columns import MissingColumnsError, drop_columns
from quillcast.operators.design import DesignMatrix
from quillcast.operators.imputation import impute_means
from quillcast.operators.tokens import (
    english_stop_words,
    question_ids,
    sentence_ids,
    without_stop_words,
)
from quillcast.plans import (
    evaluation,
    evaluation_sql,
    text_sql,
    vocabulary,
    weather,
    weather_sql,
)
from quillcast.session import materialize
from tests.support import assert_rows, physical_plan, collect_rows, run_sql


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 400)
    return spark.range(3000, numPartitions=6).select(
        key.alias("key"), "id", (col("id") % 7).alias("value")
    )


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "right"])
@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies"]
)
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, skewed, as_if_huge, how, columns
):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (999, "d"), (None, "e")], "key long, name string"
    )
    joined_df = joins.salted_join(skewed.select(columns), right_df, ["key"], how)
    assert_rows(joined_df, skewed.select(columns).join(right_df, "key", how))
    assert max_partition_size(joined_df.where("key = 0")) <= 1000


def test_salts_do_not_depend_on_row_order(skewed):
    sorted_dfs = [
        materialize(skewed.sortWithinPartitions(order))
        for order in (asc("id"), desc("id"))
    ]
    assert_rows(
        *[joins.with_salt(df, "salt", lit(9)).repartition("salt") for df in sorted_dfs]
    )


def test_lookup_table_is_broadcast_only_below_size_limit(
    spark, skewed, as_if_huge, monkeypatch
):
    lookup_df = spark.range(10).selectExpr(
        "id AS key", "map('a', array(repeat('x', 1000), NULL)) AS payload"
    )
    for limit, expected_strategy in [
        (20_000, "BroadcastHashJoin"),
        (5_000, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
        plan = physical_plan(joins.lookup_join(skewed, lookup_df, ["key"]))
        assert expected_strategy in next(
            line for line in plan.splitlines() if "Join" in line
        )


def test_right_lookup_join_keeps_unmatched_rows_without_sort_merge_join(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (999, "c"), (999, "c"), (None, "d")],
        "key long, name string",
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], "right")
    assert "SortMergeJoin" not in physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(lookup_df, "key", "right"))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function_and_split_large_groups(
    skewed, as_if_huge, by
):
    totals_df = ordering.running_totals(skewed, ["value"], [desc("id")], by)
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "id",
        F.sum("value").over(window.orderBy(desc("id"))),
        F.sum("value").over(window),
    )
    assert_rows(totals_df.select("id", "value_running", "value_total"), expected_df)
    assert max_partition_size(totals_df.where("key = 0 AND value_running >= 0")) < 1000


def test_running_totals_keep_one_range_per_partition(spark, as_if_huge):
    totals_df = ordering.running_totals(
        spark.range(8000).withColumn("one", lit(1)), ["one"], ["id"]
    )
    partition_sizes = (
        totals_df.groupBy(spark_partition_id()).agg(F.count("one_running")).collect()
    )
    assert len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 1500


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, as_if_huge, by):
    expected_df = skewed.select(
        "id", row_number().over(Window.partitionBy(*by).orderBy(desc("id"))) - 1
    )
    assert_rows(
        ordering.with_row_number(skewed, "number", [desc("id")], by).select(
            "id", "number"
        ),
        expected_df,
    )


@pytest.mark.parametrize("group", [sentence_ids, question_ids])
def test_token_ids_need_no_shuffle_or_one_by_qid_for_large_vocabulary(
    spark, group, monkeypatch
):
    questions_df = spark.range(50).selectExpr(
        "string(id) AS qid", "'a b. c' AS question_text"
    )
    vocabulary_df = spark.createDataFrame([("a", 0)], "token string, token_id long")
    plan = physical_plan(group(questions_df, vocabulary_df, 1))
    # Ignore plan lines starting with a colon: they belong to the subquery that hashes the vocabulary.
    assert "Arrow" not in plan and "Exchange" not in re.sub(r"(?m)^ *:.*", "", plan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert (
        physical_plan(group(questions_df, vocabulary_df, 1)).count(
            "Exchange hashpartitioning(qid"
        )
        == 1
    )


def test_only_partial_sums_of_cross_products_are_shuffled(skewed):
    plan = physical_plan(
        DesignMatrix.of(skewed, ["id", "value"], ["key"]).cross_products("sums")
    )
    downstream_plan, _, upstream_plan = plan.partition("MapInArrow")
    assert (
        "partial_aggregate_metrics" in downstream_plan
        and "Exchange hashpartitioning" not in upstream_plan
    )


def test_salted_join_warns_when_skew_exceeds_max_salts(
    spark, skewed, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SALTS", 3)
    with pytest.warns(UserWarning, match="more skewed"):
        assert_rows(
            joins.salted_join(skewed, spark.range(1).toDF("key"), ["key"]),
            skewed.where("key = 0"),
        )


def test_offsets_restart_in_every_batch(spark, as_if_huge):
    df = spark.createDataFrame(
        [("d", 2), ("a", 2), ("c", 3), ("b", 1), ("e", 0)], "name string, n int"
    )
    batched_df = ordering.assign_batches(
        ordering.with_row_number(df, "number", ["name"]), "number", size=3
    )
    offsets_df = ordering.batch_offsets(batched_df, "n", "number").select(
        "name", "batch_id", "start_offset", "end_offset"
    )
    assert_rows(
        offsets_df,
        [
            ("a", 0, 0, 2),
            ("b", 0, 2, 3),
            ("c", 0, 3, 6),
            ("d", 1, 0, 2),
            ("e", 1, 2, 2),
        ],
    )


def test_imputed_integers_are_not_truncated(spark):
    imputed_df = impute_means(
        spark.createDataFrame([(1,), (2,), (None,)], "x int"), ["x"]
    )
    assert "Join" not in physical_plan(imputed_df)
    assert_rows(imputed_df, [(1.0,), (2.0,), (1.5,)])


def test_dropping_an_unknown_column_fails(skewed):
    with pytest.raises(MissingColumnsError, match="vlaue"):
        drop_columns(skewed, ["vlaue"])


def test_quartiles_are_interpolated(spark):
    summary_df = statistics.describe(spark.range(1, 5), ["id"])
    assert_rows(
        summary_df, [("id", 4, 0, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = defaultdict(list)
    for city, measure, value in collect_rows(
        run_sql(data_dir, weather_sql.unpivot_measures("weekly_features"))
    ):
        values_by_group[city, measure] += [] if value is None else [value]
    estimates = collect_rows(weather.approx_measure_quartiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for city, measure, n, *quartiles in estimates:
        group_values = np.array(values_by_group[city, measure])
        assert n == len(group_values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            if n == 0:
                assert estimate is None
                continue
            assert estimate in group_values
            assert (group_values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (group_values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_merged_sketches_are_within_rank_error_bound(spark):
    ranks_df = spark.range(400_009, numPartitions=50).select(
        (col("id") * 7919 % 400_009).alias("rank")
    )
    _, n, *quartiles = statistics.approximate_quartiles(ranks_df, ["rank"]).first()
    assert np.array(quartiles) / n == pytest.approx([0.25, 0.5, 0.75], abs=0.01)


def test_classification_metrics_match_hand_computed_values(spark):
    rows = [(1, 2.0), (1, 0.7), (1, 0.5), (0, 0.7), (0, -1.0), (0, -2.0)]
    rows += [(1, None), (0, math.nan), (None, 1.0), (2, 1.0)]
    result_df = metrics.classification_metrics(
        spark.createDataFrame(rows, "target int, logit double")
    )
    expected = [(2, 1, 1, 2, 2 / 3, 2 / 3, 5 / 6, 0.299071)]
    assert_rows(
        result_df.select("tp", "fp", "fn", "tn", "accuracy", "f1", "auc", "loss"),
        expected,
        1e-6,
    )


def test_approximate_roc_auc_of_logged_runs_is_within_tolerance(spark, data_dir):
    exact = [
        (run, split, p + n, auc)
        for run, split, p, n, auc in collect_rows(
            run_sql(data_dir, evaluation_sql.ROC_AUCS)
        )
    ]
    assert_rows(evaluation.approx_roc_auc(spark, data_dir), exact, 0.005)


def test_approximate_roc_auc_is_robust_to_logit_scale(spark):
    target = (col("id") % 101 == 0).cast("int")
    score = randn(1) + target
    logit_variants = array(
        score,
        F.round(score),
        when(col("id") % 1000 == 0, 1e300).otherwise(5 + score * 1e-9),
    )
    scores_df = spark.range(200_000, numPartitions=16).select(
        target.alias("target"), logit_variants.alias("shapes")
    )
    scores_df = scores_df.select("target", posexplode("shapes").alias("shape", "logit"))
    exact_df = metrics.classification_metrics(scores_df, ["shape"]).select(
        "shape", "n", "auc"
    )
    assert_rows(metrics.approximate_roc_auc(scores_df, ["shape"]), exact_df, 0.005)


def test_approximate_distinct_token_counts_are_within_tolerance(spark, data_dir):
    tokens_sql = text_sql.explode_tokens(text_sql.CORPUS)
    statement = f"""
        SELECT coalesce(source, 'both'), count(*), count(DISTINCT token) FROM ({tokens_sql}) GROUP BY ROLLUP (source)
    """
    exact = sorted(collect_rows(run_sql(data_dir, statement)))
    estimates_df = vocabulary.approx_distinct_tokens(spark, data_dir)
    for estimate, expected in zip(
        sorted(collect_rows(estimates_df)), exact, strict=True
    ):
        assert estimate[:2] == expected[:2] and estimate[2] == pytest.approx(
            expected[2], rel=0.05
        )


def test_removes_english_stop_words(spark):
    questions_df = spark.createDataFrame(
        [("1", "Why is THE sky sky blue?")], "qid string, question_text string"
    )
    assert_rows(
        without_stop_words(questions_df, english_stop_words(spark)),
        [("1", 0, ["sky", "sky", "blue"], 3)],
    )


TOKENIZED = {
    "Why is it so? Tell me. Now": [["Why", "is", "it", "so"], ["Tell", "me"], ["Now"]],
    "A. B. C. D": [["A"], ["B"], ["C"]],
    "and/or  it's": [["and", "or", "it's"]],
    "a - b": [["a", "", "b"]],
    "a.  b": [["a"], ["", "b"]],
    "a. ? b": [["a"], ["b"]],
    "end.\nNext": [["endNext"]],
    "café 3.5": [["caf", "35"]],
    "Wow! Ok?": [["Wow", "Ok"]],
    "???": [[""]],
    ". ": [],
    None: [],
}


def test_tokenize_returns_expected_tokens(spark):
    texts_df = spark.createDataFrame([(text,) for text in TOKENIZED], "text string")
    assert dict(texts_df.select("text", tokenize(col("text"))).collect()) == TOKENIZED
