"""Metrics and error analysis for the scores logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    least,
    lit,
    max_by,
    min_by,
    size,
    struct,
)

from quillcast.functions.scores import confusion_counts, predicted_class
from quillcast.functions.text import DEFAULT_LIMITS, sentence_lengths
from quillcast.operators import metrics
from quillcast.operators.joins import lookup_join, salted_join
from quillcast.operators.scoring import with_predictions
from quillcast.plans import query
from quillcast.session import materialize, make_scratch_path
from quillcast.sources.history import replace_run_histories
from quillcast.sources.tables import read_questions, read_table

RUN_SPLIT_KEY = ("run_id", "split_name")
RUN_SPLIT_STEP_KEY = (*RUN_SPLIT_KEY, "step")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged scores with a valid label and a finite logit, deduplicating redelivered rows."""
    return (
        metrics.filter_valid_scores(read_table(spark, data_dir, "step_scores"))
        .drop("logged_at")
        .distinct()
    )


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, data_dir).where(col("split_name") == "valid")


@query
def training_metrics_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of loss, accuracy, ROC AUC and F1 per run, split and step."""
    step_metrics = metrics.classification_metrics(
        read_scores(spark, data_dir), RUN_SPLIT_STEP_KEY
    )
    history = metrics.metric_history(step_metrics, RUN_SPLIT_STEP_KEY)
    return replace_run_histories(
        history, output or make_scratch_path(spark, "metric-history")
    )


@query
def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of every logged training batch and validation pass."""
    return metrics.confusion_matrix(read_scores(spark, data_dir), RUN_SPLIT_STEP_KEY)


@query
def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split, across all steps."""
    run_metrics = metrics.classification_metrics(
        read_scores(spark, data_dir), RUN_SPLIT_KEY
    )
    return run_metrics.selectExpr(
        *RUN_SPLIT_KEY, "tp + fn AS n_positive", "fp + tn AS n_negative", "auc"
    )


@query
def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per run and split to within 0.005, without sorting the scores."""
    return metrics.approximate_roc_auc(read_scores(spark, data_dir), RUN_SPLIT_KEY)


@query
def best_validation_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best and last validation steps with their F1. Ties for best F1 go to the earliest step."""
    step_metrics = metrics.threshold_metrics(
        _read_validation_scores(spark, data_dir), ["run_id", "step"]
    )
    return step_metrics.groupBy("run_id").agg(
        count("*").alias("n_steps"),
        min_by("step", struct(-col("f1"), "step")).alias("best_step"),
        F.max("f1").alias("best_f1"),
        F.max("step").alias("last_step"),
        max_by("f1", "step").alias("last_f1"),
    )


@query
def tune_logit_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logit threshold with the best F1 in each validation pass and compare it with the default."""
    return metrics.best_thresholds(
        _read_validation_scores(spark, data_dir), ["run_id", "step"]
    )


@query
def validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves of each run's last validation pass."""
    scores = metrics.filter_valid_scores(
        read_table(spark, data_dir, "step_scores")
    ).where(col("split_name") == "valid")
    last_steps = scores.groupBy("run_id").agg(F.max("step").alias("step"))
    last_step_scores = lookup_join(
        scores.drop("logged_at"), last_steps, ["run_id", "step"], "inner"
    )
    return metrics.roc_pr_curves(last_step_scores.distinct(), ["run_id"])


@query
def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, predicted class and question text for every logged validation score."""
    questions = read_table(spark, data_dir, "questions").drop("target")
    scores = salted_join(
        materialize(_read_validation_scores(spark, data_dir)), questions, ["qid"]
    )
    return with_predictions(
        scores.select("run_id", "step", "qid", "question_text", "target", "logit")
    )


@query
def misclassified_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions misclassified in validation, with their text, error count and number of affected runs."""
    is_misclassified = predicted_class(col("logit")) != col("target")
    error_counts = (
        _read_validation_scores(spark, data_dir)
        .groupBy("qid", "run_id")
        .agg(count("*").alias("scored"), count_if(is_misclassified).alias("wrong"))
        .groupBy("qid")
        .agg(
            F.sum("scored").alias("n_scored"),
            F.sum("wrong").alias("n_wrong"),
            count_if(col("wrong") > 0).alias("n_runs_wrong"),
        )
    )
    return read_table(spark, data_dir, "questions").join(
        error_counts.where(col("n_wrong") > 0), "qid"
    )


@query
def errors_by_text_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and F1 per run, by sentence count and whether the text was truncated."""
    lengths, limits = col("lengths"), DEFAULT_LIMITS
    exceeds_token_limit = exists(lengths, lambda length: length > limits.tokens)
    shapes = (
        read_questions(spark, data_dir)
        .select("qid", sentence_lengths(col("question_text")).alias("lengths"))
        .select(
            "qid",
            least(size(lengths), lit(limits.sentences)).alias("n_sentences"),
            ((size(lengths) > limits.sentences) | exceeds_token_limit).alias(
                "truncated"
            ),
        )
    )
    # Pre-aggregate across steps to one row per question and run to avoid skew on the join key.
    confusion_aggs = confusion_counts(col("target"), col("logit"))
    per_question = (
        _read_validation_scores(spark, data_dir)
        .groupBy("qid", "run_id")
        .agg(*confusion_aggs)
    )
    keys = ["run_id", "n_sentences", "truncated"]
    counts = (
        per_question.join(shapes, "qid")
        .groupBy(keys)
        .agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    )
    return metrics.with_rates(counts).select(*keys, "n", "accuracy", "f1")
