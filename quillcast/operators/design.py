"""Per-group design matrices for regression and collinearity analysis."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quillcast.functions.arrays import elementwise_sum
from quillcast.operators.arrow import to_lists
from quillcast.operators.columns import cast_to_finite_doubles, build_column_exprs
from quillcast.operators.joins import lookup_join, with_salt
from quillcast.session import materialize

BLOCK_ROWS = 40_000

# Takes a block's centred and scaled predictors, its rows, and the profile row for its group.
BlockFunction = Callable[[np.ndarray, pa.Table, dict], np.ndarray]


def profile_predictors(
    df: DataFrame,
    predictors: Sequence[str],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's ``n_rows``, arrays of predictor ``means`` and ``scales``, and any ``extra_aggs``.

    A predictor's scale is its range. With fewer than two distinct values it is null, marking the predictor as unused.
    """

    def build_array_expr(template: str) -> Column:
        return expr(f"array({', '.join(build_column_exprs(predictors, template))})")

    means = build_array_expr("avg({x})")
    scales = build_array_expr("if(max({x}) > min({x}), max({x}) - min({x}), NULL)")
    grouped = df.groupBy(*by)
    return grouped.agg(
        count("*").alias("n_rows"),
        means.alias("means"),
        scales.alias("scales"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class DesignMatrix:
    """Grouped rows, split into task-sized blocks of about ``BLOCK_ROWS``, with a ``profile`` of per-group statistics.

    Only groups in the profile are processed. ``is_split`` is true if any group has more than one block.
    """

    blocks: DataFrame
    profile: DataFrame
    predictors: tuple[str, ...]
    by: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        predictors: Sequence[str],
        by: Sequence[str],
        extra_aggs: Sequence[Column] = (),
    ) -> DesignMatrix:
        """Build and profile a design matrix from the rows with non-null group keys.

        ``rows`` is re-evaluated on each use, so materialise it first if it is expensive to compute.
        """
        rows = cast_to_finite_doubles(rows, predictors).dropna(subset=list(by))
        n_blocks = ceil(count("*") / BLOCK_ROWS).cast("int").alias("n_blocks")
        profile_df = materialize(
            profile_predictors(rows, predictors, by, [n_blocks, *extra_aggs])
        )
        large_groups_df = profile_df.where("n_blocks > 1").select(*by, "n_blocks")
        if large_groups_df.isEmpty():
            return cls(
                rows.withColumn("block", lit(0)),
                profile_df,
                tuple(predictors),
                tuple(by),
                False,
            )
        blocks_df = with_salt(
            lookup_join(rows, large_groups_df, by),
            "block",
            coalesce("n_blocks", lit(1)),
        ).drop("n_blocks")
        return cls(blocks_df, profile_df, tuple(predictors), tuple(by), True)

    def having(self, condition: Column) -> DesignMatrix:
        """Filter to the groups whose profile satisfies ``condition``."""
        return replace(self, profile=self.profile.where(condition))

    def sum_over_blocks(
        self, func: BlockFunction, name: str, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``func`` to each block and return the profile with the per-group sums in the array column ``name``.

        In the matrix passed to ``func``, unused predictors are 0. Missing values are also 0, which imputes the mean.
        ``extra_columns`` lists any other columns that ``func`` reads from the block.
        """
        predictors = self.predictors
        keys = [*self.by, "block"]

        def process_block(block: pa.Table, block_profile: pa.Table) -> pa.Table:
            results = [
                func(_centre_and_scale(block, predictors, group), block, group)
                for group in (block_profile.to_pylist() if block.num_rows else [])
            ]
            sums = pa.array(results, pa.list_(pa.float64()))
            return (
                block_profile.drop_columns("block")
                .slice(0, len(results))
                .append_column(name, sums)
            )

        block_profiles_df = self.profile.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        # Re-alias the columns: both sides share lineage, so Spark would otherwise report an ambiguous self-join.
        block_profiles_df = block_profiles_df.toDF(*block_profiles_df.columns)
        blocks_df = self.blocks.select(
            *dict.fromkeys([*keys, *predictors, *extra_columns])
        )
        schema = StructType(
            [*self.profile.schema, StructField(name, ArrayType(DoubleType()))]
        )
        partial_sums_df = (
            blocks_df.groupBy(keys)
            .cogroup(block_profiles_df.groupBy(keys))
            .applyInArrow(process_block, schema)
        )
        if not self.is_split:
            return partial_sums_df
        return partial_sums_df.groupBy(self.profile.columns).agg(
            elementwise_sum(col(name)).alias(name)
        )

    def cross_products(self, name: str) -> DataFrame:
        """Return the profile with the row-major cross-product matrix of the centred, scaled predictors as ``name``.

        Each task pre-aggregates its rows by group, so only the partial sums are shuffled.
        """
        by = list(self.by)
        mean_exprs = build_column_exprs(self.predictors, "means[{i}] AS _mean_{i}")
        scale_exprs = build_column_exprs(self.predictors, "scales[{i}] AS _scale_{i}")
        stats_df = self.profile.selectExpr(
            *build_column_exprs(by, "{x}"), *mean_exprs, *scale_exprs
        )
        joined_df = lookup_join(self.blocks.drop("block"), stats_df, by, "inner")
        z_exprs = build_column_exprs(
            self.predictors, "coalesce(({x} - _mean_{i}) / _scale_{i}, 0) AS _z_{i}"
        )
        scaled_df = joined_df.selectExpr(*build_column_exprs(by, "{x}"), *z_exprs)

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                z = np.column_stack(
                    [column.to_numpy() for column in batch.drop_columns(by).columns]
                )
                keys = pa.table(batch.select(by)).append_column(
                    "_row", pa.array(np.arange(len(z)))
                )
                for groups in (
                    keys.group_by(by, use_threads=False)
                    .aggregate([("_row", "list")])
                    .to_batches()
                ):
                    group_matrices = (
                        z[row_indices.values.to_numpy()]
                        for row_indices in groups["_row_list"]
                    )
                    sums = to_lists(
                        np.array(
                            [(matrix.T @ matrix).ravel() for matrix in group_matrices]
                        )
                    )
                    yield groups.select(by).append_column(name, sums)

        schema = StructType(
            [*scaled_df.select(by).schema, StructField(name, ArrayType(DoubleType()))]
        )
        sums_df = (
            scaled_df.mapInArrow(compute_partial_sums, schema)
            .groupBy(by)
            .agg(elementwise_sum(col(name)).alias(name))
        )
        return self.profile.join(sums_df.hint("merge"), by)


def _centre_and_scale(
    block: pa.Table, predictors: Sequence[str], group: dict
) -> np.ndarray:
    values = np.column_stack([block[name].to_numpy() for name in predictors])
    z = (values - np.array(group["means"], float)) / np.array(group["scales"], float)
    return np.where(np.isfinite(z), z, 0.0)
