"""Distributed running totals and row numbers that avoid moving a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quillcast.operators.joins import lookup_join
from quillcast.session import materialize

SCORING_BATCH_ROWS = 10_000


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_running``, the cumulative sum including the current row, and ``<column>_total``, the group total.

    ``order_by`` must be unique within each group. Rows are range-partitioned evenly, so a large group spans many
    tasks. Each range gets an offset row holding the sum of its group's preceding ranges, and a regular window
    then computes the running sum with one range per task.
    """
    # Range boundaries are sampled, so materialise to ensure both uses below see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_sums = partitioned.groupBy(*by, "_range").agg(
        *[F.sum(column).alias(column) for column in columns]
    )

    # This window has one row per range, so it scales with the partition count rather than the data size.
    range_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = range_sums.select(
        *by,
        "_range",
        lit(True).alias("_opening"),
        *[
            F.sum(column).over(preceding_window).alias(f"{column}_running")
            for column in columns
        ],
        *[
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in columns
        ],
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{column}_running": F.sum(coalesce(column, f"{column}_running")).over(
            running_window
        )
        for column in columns
    }
    totals = {
        f"{column}_total": first(f"{column}_total").over(running_window)
        for column in columns
    }
    return (
        partitioned.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(max(1, partitioned.rdd.getNumPartitions()), "_range")
        .withColumns(running_sums | totals)
        .where(col("_opening").isNull())
        .drop("_range", "_opening")
    )


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, using one shuffle. The result is cheap to reread.

    After sorting and materialising, a row's number is its position in its range plus the row count of preceding ranges.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(position_columns)
    )
    # Wrapping the join key in a struct makes the join null-safe for the grouping columns.
    join_key = struct(*by, "_range").alias("_group")
    range_stats = partitioned.groupBy(*by, "_range").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - col("_rows")
    offsets = range_stats.select(
        join_key, (preceding_count - col("_first")).alias("_shift")
    )
    joined = lookup_join(partitioned.select("*", join_key), offsets, ["_group"])
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(name))


def assign_batches(
    df: DataFrame, row_number_col: str, size: int = SCORING_BATCH_ROWS
) -> DataFrame:
    """Add a ``batch_id`` that groups consecutive row numbers into batches of ``size``."""
    return df.withColumn(
        "batch_id", call_function("div", col(row_number_col), lit(size))
    )


def batch_offsets(df: DataFrame, length_col: str, row_number_col: str) -> DataFrame:
    """Add the half-open range ``[start_offset, end_offset)`` of each row's items in its batch's flattened item list."""
    end_offset = F.sum(length_col).over(
        Window.partitionBy("batch_id").orderBy(row_number_col)
    )
    return df.withColumns(
        {"start_offset": end_offset - col(length_col), "end_offset": end_offset}
    )
