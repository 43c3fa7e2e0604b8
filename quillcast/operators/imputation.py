"""Mean imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quillcast.operators.columns import (
    cast_to_finite_doubles,
    replace_columns,
    build_column_exprs,
)
from quillcast.operators.joins import lookup_join


def impute_means(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    fit_on: DataFrame | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Replace null, NaN and infinite values with the column mean of the row's group.

    Means are computed from ``fit_on`` if given, otherwise from ``df``. The columns are cast to double, and a missing
    value stays null if its group has no valid values. ``count_as`` names a column that counts imputed values per row.
    """
    df = cast_to_finite_doubles(df, columns)
    fit_df = df if fit_on is None else cast_to_finite_doubles(fit_on, columns)
    means = fit_df.groupBy(*by).agg(
        *map(expr, build_column_exprs(columns, "avg({x}) AS _mean_{i}"))
    )
    joined = lookup_join(df, means, by)
    if count_as:
        imputed_flags = build_column_exprs(
            columns, "int({x} IS NULL AND _mean_{i} IS NOT NULL)"
        )
        joined = joined.withColumn(count_as, expr(" + ".join(imputed_flags)))
    imputed = replace_columns(joined, columns, "coalesce({x}, _mean_{i})")
    return imputed.select(df.columns + ([count_as] if count_as else []))
