"""Pooling of vectors within a group of rows, such as the stored sentences of one question.

The encoders pool inside their tasks when they compute question features directly from text. These operators are the
DataFrame equivalent, for when sentence-level rows are also needed. Sums and maxima are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, nullifzero, transform, zeroifnull

from quillcast.functions.arrays import elementwise_max, elementwise_sum


def max_pool(df: DataFrame, vector_col: str, by: Sequence[str]) -> DataFrame:
    """Return the element-wise maximum of ``vector_col`` for each group."""
    return df.groupBy(*by).agg(elementwise_max(col(vector_col)).alias(vector_col))


def weighted_pool(
    df: DataFrame, vector_col: str, weight_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the sum of ``vector_col`` weighted by ``weight_col`` for each group."""
    weighted = transform(vector_col, lambda value: value * col(weight_col))
    return df.groupBy(*by).agg(elementwise_sum(weighted).alias(vector_col))


def masked_softmax(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Add ``weight``: a softmax over each group's non-zero scores, and 0 where the score is exactly 0.

    Uses a window, so it is intended for groups of bounded size, such as the slots of one sentence or question.
    """
    window = Window.partitionBy(*by)
    unmasked = nullifzero(score_col)
    exp_df = df.withColumn("weight", exp(unmasked - F.max(unmasked).over(window)))
    return exp_df.withColumn(
        "weight", zeroifnull(col("weight") / F.sum("weight").over(window))
    )
