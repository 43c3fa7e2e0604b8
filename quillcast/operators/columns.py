"""Column helpers that raise a clear error where Spark would ignore a misspelt column or fill it with nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str = "the table"
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them along with ``source``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} has no column {', '.join(missing)}; it has {', '.join(available)}"
        )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``DataFrame.drop``, but every column must exist."""
    require_columns(df.columns, columns)
    return df.drop(*columns)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a regular filter below projections, recomputing those columns for each reference in the condition.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def build_column_exprs(columns: Iterable[str], template: str) -> list[str]:
    """Build one SQL expression per column, substituting its quoted name for ``{x}`` and its index for ``{i}``.

    For wide tables this is much faster than building ``Column`` objects, each of which requires a JVM call.
    """
    return [
        template.format(x=f"`{name.replace('`', '``')}`", i=index)
        for index, name in enumerate(columns)
    ]


def replace_columns(df: DataFrame, columns: Sequence[str], template: str) -> DataFrame:
    """Replace each of ``columns`` with its expression from ``build_column_exprs``, preserving column order."""
    require_columns(df.columns, columns)
    expressions = dict(zip(df.columns, build_column_exprs(df.columns, "{x}")))
    expressions.update(zip(columns, build_column_exprs(columns, template + " AS {x}")))
    return df.selectExpr(*expressions.values())


def cast_to_finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing NaN and infinite values with null so that aggregates skip them."""
    return replace_columns(
        df, columns, "if(abs(double({x})) < double('inf'), double({x}), NULL)"
    )
