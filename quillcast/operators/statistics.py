"""Exact and approximate summaries of numeric columns. NaN and infinities count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from quillcast.operators.columns import cast_to_finite_doubles, build_column_exprs
from quillcast.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact interpolated quartiles per group and ``measure``.

    Spark's built-in ``percentile`` holds all values of a group in one buffer. Here, value frequencies are aggregated
    before the shuffle and ranked with distributed running totals, so groups can be of any size.
    """
    keys = [*by, "measure"]
    value = col("value")
    frequency = col("copies")
    n = col("copies_total")
    value_counts = (
        cast_to_finite_doubles(df, columns)
        .unpivot(list(by), list(columns), "measure", "value")
        .groupBy(*keys, "value")
        .agg(count("value").alias("copies"), count_if(value.isNull()).alias("missing"))
        .withColumn("mass", value * frequency)
    )
    ranked = running_totals(value_counts, ["copies", "mass"], ["value"], keys)
    mean = try_divide("mass_total", n)
    sum_of_squares = F.sum(frequency * F.pow(value - mean, 2))
    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        F.sum("missing").alias("n_missing"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"),
        F.min(value).alias("min_value"),
        *[
            _interpolate(quantile * (n - 1)).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def _interpolate(position: Column) -> Column:
    """Build an aggregate that linearly interpolates the ranked values at a fractional 0-based position."""
    lower, upper = (
        F.min(when(col("copies_running") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute the count and approximate quartiles per group and ``measure`` in one pass, using mergeable sketches.

    Each quartile is a value of the column whose rank is off by at most ``rank_error`` times the count.
    """
    # Merging sketches slightly increases their error, so build them with higher accuracy than requested.
    accuracy = round(4 / rank_error)
    quantiles = ", ".join(map(str, QUARTILES.values()))
    agg_template = f"count({{x}}) AS n, percentile_approx({{x}}, array({quantiles}), {accuracy}) AS quartiles"
    quartile_exprs = build_column_exprs(QUARTILES, "quartiles[{i}] AS {x}")
    return _aggregate_per_measure(df, columns, by, agg_template).select(
        *by, "measure", "n", *map(expr, quartile_exprs)
    )


def measure_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_missing`` and ``mean`` per group and ``measure``. Streaming state is one row per group."""
    return _aggregate_per_measure(
        df,
        columns,
        by,
        "count({x}) AS n, count(*) - count({x}) AS n_missing, avg({x}) AS mean",
    )


def _aggregate_per_measure(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate all columns in wide format, then unpivot to one row per group and measure."""
    summaries = expr(
        f"array({', '.join(build_column_exprs(columns, f'struct({agg_template})'))})"
    )
    wide_df = (
        cast_to_finite_doubles(df, columns)
        .groupBy(*by)
        .agg(summaries.alias("summaries"))
    )
    exploded = explode(map_from_arrays(lit(list(columns)), "summaries")).alias(
        "measure", "summary"
    )
    return wide_df.select(*by, exploded).select(*by, "measure", "summary.*")
