"""Exact blocking of documents by their rarest tokens (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008).

Tokens are globally ordered by ascending frequency. Every token before the first one that two documents share is
unmatched, and similar documents can only have a few unmatched tokens. They therefore land in the same bucket for an
early token, while pages that share only boilerplate exhaust their mismatch budget before reaching its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    desc,
    explode,
    min_by,
    struct,
    xxhash64,
)

from quillcast.llm.tasks import owners, text_slices
from quillcast.operators.joins import lookup_join
from quillcast.session import materialize

# Slightly above 1 so that floating-point rounding does not drop pairs exactly at the threshold.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-9


class TokenOverlapBound(Protocol):
    """A similarity criterion under which similar texts share most of their tokens."""

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit tokens and their offsets. Similar texts must share at least one token."""

    def spent(self, size: Column, n_skipped: Column, n_remaining: Column) -> Column:
        """Return the cost of ``n_skipped`` unmatched tokens. The costs of two similar texts must sum to at most 1."""


def rare_token_groups(documents: DataFrame, bound: TokenOverlapBound) -> DataFrame:
    """Return (``pivot``, ``doc_id``) candidate groups in which any two similar documents share a pivot.

    ``documents`` must have ``doc_id``, ``text`` and ``size``. A bucket's pivot is the document with the lowest mismatch
    cost at that token, and so the most likely to match the others. Documents with no possible match are omitted.
    """

    def explode_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            tokens, offsets = bound.tokens(rows["text"])
            doc_metadata = rows.drop_columns("text").append_column(
                "tokens", pa.array(np.diff(offsets))
            )
            yield doc_metadata.take(owners(offsets)).append_column(
                "token", pa.array(tokens.view(np.int64))
            )

    texts = documents.select(
        "doc_id", xxhash64("text").alias("variant"), col("size").cast("long"), "text"
    )
    doc_tokens = texts.mapInArrow(
        explode_tokens, "doc_id long, variant long, size long, tokens long, token long"
    )
    shared_tokens = lookup_join(
        doc_tokens,
        doc_tokens.groupBy("token").count().where("count > 1"),
        ["token"],
        "inner",
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "token"
    )
    ranked = shared_tokens.withColumn("remaining", dense_rank().over(frequency_window))
    cost = bound.spent(col("size"), col("tokens") - col("remaining"), col("remaining"))
    prefix_tokens = materialize(
        ranked.select("doc_id", "token", cost.alias("spent")).where(
            col("spent") <= _FLOAT_TOLERANCE_FACTOR
        )
    )

    pivot = min_by("doc_id", struct("spent", "doc_id")).alias("pivot")
    buckets = prefix_tokens.where(2 * col("spent") <= _FLOAT_TOLERANCE_FACTOR).groupBy(
        "token"
    )
    with_pivots = lookup_join(
        prefix_tokens,
        buckets.agg(pivot, F.min("spent").alias("least")),
        ["token"],
        "inner",
    )
    candidates = with_pivots.where(
        (col("spent") + col("least") <= _FLOAT_TOLERANCE_FACTOR)
        & (col("doc_id") != col("pivot"))
    )
    return candidates.select(
        "pivot", explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
