"""Array padding, and aggregates that build or combine arrays."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    concat,
    sort_array,
    struct,
    when,
)


def pad_to(items: Column, length: int, pad_value: Column) -> Column:
    """Truncate or right-pad an array to exactly ``length`` items."""
    return F.slice(concat(items, array_repeat(pad_value, length)), 1, length)


def collect_in_order(position: Column, item: Column) -> Column:
    """Aggregate items into an array ordered by position, skipping null positions. Group size must be bounded."""
    entry = when(
        position.isNotNull(), struct(position.alias("position"), item.alias("item"))
    )
    return sort_array(collect_list(entry))["item"]


def elementwise_sum(vector: Column) -> Column:
    """Return the element-wise sum of equal-length arrays, using partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def elementwise_max(vector: Column) -> Column:
    """Return the element-wise maximum of equal-length arrays, using partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.max(array_to_vector(vector)))
