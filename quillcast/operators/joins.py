"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quillcast.operators.columns import build_column_exprs
from quillcast.session import materialize

BROADCAST_BYTES = 128 * 1024 * 1024
ROWS_PER_SALT = 250_000
MAX_SALTS = 8_192
MAX_SALTED_KEYS = 10_000
STREAM_SALTS = 16
_SAMPLED_ROWS_PER_SALT = 100


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a smaller lookup ``table`` with a left, inner or right join.

    The table is materialised once and its size is measured. Up to ``BROADCAST_BYTES`` it is broadcast to avoid
    shuffling ``rows``; above that the join is salted. Without join keys the table must have exactly one row, whose
    columns are added to every row.
    """
    table = materialize(table)
    if not keys:
        return rows.withColumn("_only", table.select(struct("*")).scalar()).select(
            *rows.columns, "_only.*"
        )
    if not fits_broadcast(table):
        return salted_join(rows, table, keys, how)
    keys = list(keys)
    if how != "right":
        return rows.join(broadcast(table), keys, how)
    # Spark cannot broadcast the preserved side of an outer join, so find its unmatched rows with a key-only scan.
    matched_keys = rows.select(keys).join(broadcast(table), keys, "semi").distinct()
    unmatched = table.join(broadcast(matched_keys), keys, "anti")
    return rows.join(broadcast(table), keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or right shuffle join, salting the hot keys of ``rows`` to spread them across tasks.

    Only rows of ``other`` that match a hot key are replicated. Hot keys are detected by sampling, which affects
    performance but never the result. A stream cannot be sampled in advance, so all its keys get the same number of salts.
    """
    keys = list(keys)
    if how not in (
        ("inner", "left") if rows.isStreaming else ("inner", "left", "right")
    ):
        raise ValueError(f"cannot salt a {how} join")
    if rows.isStreaming:
        left, right = (
            side.withColumn("_salts", lit(STREAM_SALTS)) for side in (rows, other)
        )
    else:
        hot_keys = _find_hot_keys(rows, keys)
        if hot_keys is None:
            return rows.join(other.hint("merge"), keys, how)
        left, right = (
            side.join(broadcast(hot_keys), keys, "left").fillna({"_salts": 1})
            for side in (rows, other)
        )

    left = (
        with_salt(left, "_salt", col("_salts"))
        .drop("_salts")
        .withColumn("_matched", lit(True))
    )
    right = right.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    joined = left.join(right.hint("merge"), [*keys, "_salt"], how)
    if how == "right":
        # A hot key matches under at least one salt, so drop its unmatched replicas: the original row did match.
        joined = joined.where(col("_matched").isNotNull() | (col("_salts") == 1))
    return joined.drop("_salt", "_salts", "_matched")


def with_salt(rows: DataFrame, name: str, n_salts: Column) -> DataFrame:
    """Add a salt in ``[0, n_salts)`` that spreads rows evenly, including duplicates, and is stable across task retries."""
    row_hash = xxhash64(*rows.columns)
    if rows.isStreaming:
        salt_hash = xxhash64(row_hash, spark_partition_id())
    else:
        # Row position distinguishes duplicates. Sorting within partitions makes it independent of arrival order.
        rows = rows.sortWithinPartitions(row_hash, *rows.columns)
        salt_hash = xxhash64(monotonically_increasing_id())
    return rows.withColumn(name, pmod(salt_hash, n_salts).cast("int"))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's data size is at most ``BROADCAST_BYTES``."""
    return broadcast_size(table) is not None


def broadcast_size(table: DataFrame) -> int | None:
    """Return the table's data size in bytes, computed on the executors, or None if it exceeds ``BROADCAST_BYTES``.

    Spark's own estimate is unreliable because it ignores compression and rows added by an explode.
    """
    size_exprs = map(
        _byte_size_expr,
        build_column_exprs(table.columns, "{x}"),
        (field.dataType for field in table.schema),
    )
    size_bytes = table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes if size_bytes <= BROADCAST_BYTES else None


def _byte_size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _byte_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_expr(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_size = _byte_size_expr("item", data_type.elementType)
        return f"16 + zeroifnull(aggregate({value}, 0L, (total, item) -> total + {item_size}))"
    return (
        f"16 + zeroifnull(octet_length({value}))"
        if isinstance(data_type, (StringType, BinaryType))
        else "8"
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the top ``MAX_SALTED_KEYS`` hot keys with their salt counts, or None. Other keys are joined unsalted."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    n_salts = (
        least(ceil(count("*") / (fraction * ROWS_PER_SALT)), lit(MAX_SALTS))
        .cast("int")
        .alias("_salts")
    )
    hot_keys = (
        rows.select(keys)
        .sample(fraction, seed=0)
        .dropna()
        .groupBy(keys)
        .agg(n_salts)
        .where("_salts > 1")
    )
    top_keys = hot_keys.orderBy(desc("_salts")).limit(MAX_SALTED_KEYS).toArrow()
    if (
        top_keys.num_rows == MAX_SALTED_KEYS
        or MAX_SALTS in top_keys["_salts"].to_pylist()
    ):
        warnings.warn(
            f"a join on {keys} is more skewed than salting covers; adaptive execution must split the rest"
        )
    return (
        rows.sparkSession.createDataFrame(top_keys, hot_keys.schema)
        if top_keys.num_rows
        else None
    )
