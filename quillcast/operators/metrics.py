"""Per-group regression and classification metrics.

Classification metrics take ``scores``, a DataFrame with ``target`` and ``logit`` columns. Only rows with a target of
0 or 1 and a finite logit are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quillcast.functions.numeric import is_finite
from quillcast.functions.scores import (
    LOGIT_THRESHOLD,
    POSITIVE_WEIGHT,
    confusion_counts,
    f1_score,
    is_labelled,
    log_loss,
)
from quillcast.operators.ordering import running_totals

HISTORY_METRICS = ("loss", "accuracy", "auc", "f1")


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(predicted - actual))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a target of 0 or 1 and a finite logit."""
    return scores.where(is_labelled(col("target")) & is_finite(col("logit")))


def threshold_metrics(
    scores: DataFrame,
    by: Sequence[str | Column] = (),
    threshold: float = LOGIT_THRESHOLD,
    positive_weight: float = POSITIVE_WEIGHT,
) -> DataFrame:
    """Compute confusion counts, ``n``, ``loss``, ``accuracy`` and ``f1`` in one aggregation, so streams are supported."""
    target, logit = col("target"), col("logit")
    loss = avg(log_loss(target, logit, positive_weight)).alias("loss")
    return with_rates(
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*confusion_counts(target, logit, threshold), loss)
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy`` and ``f1`` to confusion counts."""
    tp, fp, fn, tn = (col(cell) for cell in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.withColumns(
        {"n": n, "accuracy": try_divide(tp + tn, n), "f1": f1_score(tp, fp, fn)}
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = LOGIT_THRESHOLD
) -> DataFrame:
    """Return four rows per group with the count ``n`` of each (``actual``, ``predicted``) pair, including zeros."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return threshold_metrics(scores, by, threshold).select(*by, expr(stack_expr))


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return cumulative class counts, with one row per group and distinct ``logit``.

    ``pos`` and ``neg`` count the rows at that logit, ``tp`` and ``fp`` those at or above it, and ``pos_total`` and
    ``neg_total`` those in the group. Ties are aggregated before the shuffle and ranking is distributed across tasks.
    """
    cumulative_counts = running_totals(
        _count_classes_by_logit(scores, by), ["pos", "neg"], [desc("logit")], by
    )
    return cumulative_counts.withColumnsRenamed(
        {"pos_running": "tp", "neg_running": "fp"}
    )


def _count_classes_by_logit(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    pos = count_if(col("target") == 1)
    neg = count_if(col("target") == 0)
    return (
        filter_valid_scores(scores)
        .groupBy(*by, "logit")
        .agg(pos.alias("pos"), neg.alias("neg"))
    )


def classification_metrics(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = LOGIT_THRESHOLD,
    positive_weight: float = POSITIVE_WEIGHT,
) -> DataFrame:
    """Compute the ``threshold_metrics`` columns and the exact ROC ``auc`` in a single pass over ``scores``.

    The distinct logits are range-partitioned evenly, and concordant pairs are counted within each range. Pairs that
    span two ranges are derived from per-range class counts, so no global ranking or materialisation is needed.
    """
    logit = col("logit")
    pos = col("pos")
    neg = col("neg")
    predicted_pos = logit >= threshold
    cells = {
        "tp": (predicted_pos, pos),
        "fp": (predicted_pos, neg),
        "fn": (~predicted_pos, pos),
        "tn": (~predicted_pos, neg),
    }
    losses = pos * log_loss(lit(1), logit, positive_weight) + neg * log_loss(
        lit(0), logit
    )
    partitioned = (
        _count_classes_by_logit(scores, by)
        .repartitionByRange(*by, logit.desc())
        .withColumn("_range", spark_partition_id())
    )
    cumulative_counts = partitioned.withColumn(
        "tp", F.sum(pos).over(Window.partitionBy(*by, "_range").orderBy(logit.desc()))
    )
    range_stats = cumulative_counts.groupBy(*by, "_range").agg(
        *[
            F.sum(when(condition, n).otherwise(0)).alias(f"_{cell}")
            for cell, (condition, n) in cells.items()
        ],
        F.sum(losses).alias("_loss"),
        _concordant_pairs().alias("_pairs"),
    )

    # This window has one row per range, so it scales with the partition count rather than the data size.
    positives = (col("_tp") + col("_fn")).cast("double")
    negatives = col("_fp") + col("_tn")
    preceding_positives = (
        F.sum(positives).over(Window.partitionBy(*by).orderBy("_range")) - positives
    )
    grouped = range_stats.withColumn(
        "_pairs", col("_pairs") + preceding_positives * negatives
    ).groupBy(*by)
    return with_rates(
        grouped.agg(
            *[zeroifnull(F.sum(f"_{cell}")).alias(cell) for cell in cells],
            (F.sum("_loss") / F.sum(positives + negatives)).alias("loss"),
            try_divide(F.sum("_pairs"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            ),
        )
    )


def _concordant_pairs() -> Column:
    """Return an aggregate that counts concordant positive-negative pairs in a threshold sweep. Ties count as half."""
    return F.sum(col("neg") * (col("tp") - col("pos") / 2))


def _roc_auc() -> Column:
    return try_divide(_concordant_pairs(), F.sum("pos").cast("double") * F.sum("neg"))


def metric_history(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot ``classification_metrics`` output to one row per group and ``metric``, keeping null values."""
    return metrics.unpivot(list(by), list(HISTORY_METRICS), "metric", "metric_value")


def best_thresholds(
    scores: DataFrame,
    by: Sequence[str] = (),
    default_threshold: float = LOGIT_THRESHOLD,
) -> DataFrame:
    """Return the logit threshold that maximises F1 (the highest on ties), its F1, and the F1 at ``default_threshold``."""
    tp = col("tp")
    fp = col("fp")
    logit = col("logit")
    best = F.max(struct(f1_score(tp, fp, col("pos_total") - tp).alias("f1"), logit))
    default_tp, default_fp = (
        F.max(when(logit >= default_threshold, count).otherwise(0))
        for count in (tp, fp)
    )
    return (
        threshold_sweep(scores, by)
        .groupBy(*by)
        .agg(
            best["logit"].alias("best_threshold"),
            best["f1"].alias("best_f1"),
            f1_score(default_tp, default_fp, F.sum("pos") - default_tp).alias(
                "default_f1"
            ),
        )
    )


def roc_pr_curves(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every point of the ROC and precision-recall curves. A rate is null if its class is absent."""
    return threshold_sweep(scores, by).select(
        *by,
        col("logit").alias("threshold"),
        "tp",
        "fp",
        (col("tp") / (col("tp") + col("fp"))).alias("precision_score"),
        try_divide("tp", "pos_total").alias("recall_score"),
        try_divide("fp", "neg_total").alias("false_positive_rate"),
    )


def approximate_roc_auc(
    scores: DataFrame, by: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Compute the exact ``n`` and an ``auc`` within ``max_error`` of the true ROC AUC, without sorting the scores.

    Each class is summarised by evenly spaced quantiles from a mergeable sketch. The spacing and the sketch each
    shift a class's distribution by less than a quarter of ``max_error``, regardless of the logit values.
    """
    n_quantiles = round(2 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(index + 0.5) / n_quantiles}D' for index in range(n_quantiles))})"
    )

    def approximate_quantiles(label: int) -> Column:
        sketch = percentile_approx(
            when(col("target") == label, col("logit")),
            probabilities,
            lit(5 * n_quantiles),
        )
        return coalesce(sketch, array())

    grouped = filter_valid_scores(scores).groupBy(*by)
    sketches = grouped.agg(
        F.count("*").alias("n"),
        approximate_quantiles(0).alias("neg"),
        approximate_quantiles(1).alias("pos"),
    )
    samples = sketches.select(
        *by, "n", posexplode(array("neg", "pos")).alias("target", "logits")
    )
    target, logit = col("target"), col("logit")
    counts_by_logit = (
        samples.select(*by, "n", target, explode_outer("logits").alias("logit"))
        .groupBy(*by, "n", "logit")
        .agg(
            F.count(when(target == 1, logit)).alias("pos"),
            F.count(when(target == 0, logit)).alias("neg"),
        )
    )
    # Each group now has at most ``2 * n_quantiles`` rows, so a plain window is sufficient.
    cumulative_counts = counts_by_logit.withColumn(
        "tp", F.sum("pos").over(Window.partitionBy(*by, "n").orderBy(logit.desc()))
    )
    return cumulative_counts.groupBy(*by, "n").agg(_roc_auc().alias("auc"))
