"""Look up array elements in a table without exploding rows or leaving the JVM.

A join would need one row per element and a shuffle to regroup them, and Spark's map lookup is a linear scan of the
keys. The table is therefore converted to a hash table built from Spark types: an array of small maps (buckets),
indexed by the hash of the key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from quillcast.operators.columns import filter_without_pushdown
from quillcast.operators.joins import broadcast_size

# About four words with their ids.
BYTES_PER_BUCKET = 128

LookupFn = Callable[[Column], Column]


class HashedLookup(NamedTuple):
    """A lookup table stored as one value of ``n_buckets`` maps, computed once per job and sent to each executor."""

    whole: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, table: DataFrame) -> HashedLookup | None:
        """Build a lookup from a materialised key-value table, or return None if it is too large to broadcast.

        Keys must be unique. Rows with a null key are dropped.
        """
        size_bytes = broadcast_size(table)
        if size_bytes is None:
            return None
        n_buckets = size_bytes // BYTES_PER_BUCKET + 1
        pairs = table.toDF("key", "value").dropna(subset="key")
        entries = pairs.select(
            _bucket(col("key"), n_buckets).alias("id"),
            struct("key", "value").alias("entry"),
        )
        padded_entries = entries.unionByName(
            table.sparkSession.range(n_buckets, numPartitions=1),
            allowMissingColumns=True,
        )
        buckets = padded_entries.groupBy("id").agg(
            collect_list("entry").alias("entries")
        )
        sorted_buckets = sort_array(collect_list(struct("id", "entries")))["entries"]
        return cls(
            buckets.agg(
                array(
                    transform(sorted_buckets, lambda bucket: map_from_entries(bucket))
                )
            ),
            n_buckets,
        )

    def with_column(
        self, df: DataFrame, name: str, build_expr: Callable[[LookupFn], Column]
    ) -> DataFrame:
        """Add the column ``build_expr(lookup)``. ``lookup`` returns a key's value or null, and works inside lambdas."""

        def apply_lookup(buckets: Column) -> Column:
            return build_expr(
                lambda key: try_element_at(
                    get(buckets, _bucket(key, self.n_buckets)), key
                )
            )

        # Subqueries are not allowed inside lambdas, and a column holding the table would be copied for every row.
        # The optimiser inlines this column because it is referenced only once and no upstream operator can merge with it.
        df_with_table = filter_without_pushdown(df, lit(True)).withColumn(
            "_table", self.whole.scalar()
        )
        return df_with_table.select(
            *df.drop(name).columns, transform("_table", apply_lookup)[0].alias(name)
        )


def _bucket(key: Column, n_buckets: int) -> Column:
    return pmod(F.hash(key), lit(n_buckets))
