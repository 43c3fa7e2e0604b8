"""Strict number parsing and overflow-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer, or null if invalid or out of range. A plain cast would accept spaces."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, or null if invalid. A plain cast would accept '1d' or 'Infinity'."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
