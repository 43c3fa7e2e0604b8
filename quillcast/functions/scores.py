"""Predictions, loss and evaluation metrics for a binary classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, isnan, lit, try_divide, when

from quillcast.functions.numeric import softplus

# Minimum logit for flagging a question (a probability of about 0.668), and the positive class weight in the loss.
LOGIT_THRESHOLD = 0.7
POSITIVE_WEIGHT = 0.25


def is_labelled(target: Column) -> Column:
    """Return true if the target is 0 or 1, and false for any other value, including null."""
    return target.isNotNull() & target.isin(0, 1)


def predicted_class(logit: Column, threshold: float = LOGIT_THRESHOLD) -> Column:
    """Return 1 if logit >= threshold, else 0. Null stays null; NaN, which Spark orders above all numbers, gives 0."""
    return ((logit >= threshold) & ~isnan(logit)).cast("int")


def log_loss(
    target: Column, logit: Column, positive_weight: float = POSITIVE_WEIGHT
) -> Column:
    """Compute the class-weighted log loss per row. The result stays finite for logits in the hundreds."""
    return when(target == 1, positive_weight * softplus(-logit)).otherwise(
        softplus(logit)
    )


def confusion_counts(
    target: Column, logit: Column, threshold: float = LOGIT_THRESHOLD
) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``."""
    predicted = predicted_class(logit, threshold)
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((target == label) & (predicted == pred)).alias(name)
        for name, (label, pred) in cells.items()
    ]


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score of the positive class, or 0 where it is undefined."""
    return coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0))
