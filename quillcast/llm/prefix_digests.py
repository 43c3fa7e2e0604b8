"""Compute a 16-byte digest for every conversation prefix, using a single shuffle that excludes the text.

A prefix's digest is a polynomial hash over the SHA-256 hashes of its turns, modulo a 127-bit prime. Unlike a hash
chain, it can be merged from the digests of consecutive segments, so a conversation of any length can span many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillcast.llm.tables import checkpoint_to_parquet, sanitised_text

DIGEST_BYTES = 16
EMPTY_PREFIX = bytes(DIGEST_BYTES)

_MODULUS = 2**127 - 1
_BASE = 0x4F1BBCDCBFA53E0AF9CE60302E76E41B
_PREFIX_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "depth": pa.int64(),
        "prefix": pa.binary(),
        "parent": pa.binary(),
        "parent_chars": pa.int64(),
        "chars": pa.int64(),
        "last": pa.bool_(),
    }
)
# ``leads`` flags the rows of a partition's first conversation. ``first_id`` and ``size`` are set only on the
# partition's last row.
_RANGE_FIELDS = {
    "range": pa.int32(),
    "leads": pa.bool_(),
    "first_id": pa.int64(),
    "size": pa.int64(),
}
_RANGE_PREFIX_SCHEMA = pa.schema([*_PREFIX_SCHEMA, *_RANGE_FIELDS.items()])


class Prefixes(NamedTuple):
    """Prefix digest ``rows`` and their approximate ``count``.

    There is one row per turn, and one row of depth 0 per conversation without turns. Each row has the ``conv_id``, the
    1-based ``depth``, the digests of the ``prefix`` ending at that turn and of its ``parent``, their text lengths in
    code points (``chars``, ``parent_chars``), and whether it is the ``last`` turn.
    ``lopsided`` flags data skew: at least one conversation spans multiple partitions.
    """

    rows: DataFrame
    count: int
    lopsided: bool


class _TurnSegment(NamedTuple):
    """A mergeable summary of consecutive turns in one conversation."""

    conv_id: int | None = None
    turns: int = 0
    digest: int = 0
    chars: int = 0

    def then(self, next_segment: _TurnSegment) -> _TurnSegment:
        if next_segment.conv_id != self.conv_id:
            return next_segment
        digest = (
            self.digest * pow(_BASE, next_segment.turns, _MODULUS) + next_segment.digest
        ) % _MODULUS
        return _TurnSegment(
            self.conv_id,
            self.turns + next_segment.turns,
            digest,
            self.chars + next_segment.chars,
        )


def compute_prefix_digests(
    conversations: DataFrame, order_cols: Sequence[str], ids: DataFrame | None = None
) -> Prefixes:
    """Compute prefix digests by range-partitioning the turns and merging conversations across partition boundaries.

    Each text is read and hashed once, and each partition's digests are computed independently in one pass. Only the
    boundary rows are corrected afterwards. The driver collects and broadcasts one small row per shuffle partition.
    """
    role = sanitised_text("role")
    text = sanitised_text()
    key_cols = [f"key_{index}" for index in range(len(order_cols))]
    content_hash = unhex(
        sha2(concat(octet_length(role).cast("string"), lit(":"), role, text), 256)
    )
    turns = conversations.select(
        col("conv_id").cast("long"),
        *[col(name).alias(key) for name, key in zip(order_cols, key_cols)],
        substring(content_hash, 1, DIGEST_BYTES).alias("content"),
        F.length(text).alias("chars"),
    )
    if ids is not None:
        # These placeholder rows are null in every other column, so they sort before their conversation's turns.
        turns = turns.unionByName(
            ids.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    turns = checkpoint_to_parquet(turns.where("conv_id IS NOT NULL"), "turns")
    sort_cols = ["conv_id", *key_cols, "content"]
    sorted_turns = turns.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = sorted_turns.select(
        spark_partition_id().alias("range"), "conv_id", "content", zeroifnull("chars")
    )
    partial_digests = checkpoint_to_parquet(
        partitioned.mapInArrow(_digest_range, from_arrow_schema(_RANGE_PREFIX_SCHEMA)),
        "ranges",
    )

    summaries = sorted(
        partial_digests.where("size IS NOT NULL").collect(),
        key=lambda summary: summary.range,
    )
    boundaries = {}
    carry = _TurnSegment()
    is_skewed = False
    for summary, next_summary in pairwise([*summaries, None]):
        boundaries[summary.range] = tuple(carry), next_summary and next_summary.first_id
        is_skewed |= carry.conv_id == summary.conv_id
        carry = carry.then(
            _TurnSegment(
                summary.conv_id,
                summary.depth,
                int.from_bytes(summary.prefix),
                summary.chars,
            )
        )
    boundaries_bc = conversations.sparkSession.sparkContext.broadcast(boundaries)
    rows = partial_digests.mapInArrow(
        lambda batches: _merge_range_boundaries(batches, boundaries_bc.value),
        from_arrow_schema(_PREFIX_SCHEMA),
    )
    return Prefixes(
        rows.where("depth > 0 OR last"),
        sum(summary.size for summary in summaries),
        is_skewed,
    )


def _digest_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_id, n_rows, (current_id, depth, digest, chars) = None, 0, _TurnSegment()
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        partition_ids, ids, content_hashes, lengths = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        next_ids = [
            *ids[1:],
            None if next_batch is None else next_batch["conv_id"][0].as_py(),
        ]
        first_id = first_id if n_rows else ids[0]
        n_rows = n_rows + len(batch)
        rows = []
        for partition_id, conv_id, content_hash, length, next_id in zip(
            partition_ids, ids, content_hashes, lengths, next_ids
        ):
            if conv_id != current_id:
                current_id = conv_id
                depth = 0
                digest = 0
                chars = 0
            parent = digest.to_bytes(DIGEST_BYTES)
            if content_hash:
                depth = depth + 1
                digest = (digest * _BASE + int.from_bytes(content_hash)) % _MODULUS
                chars = chars + length
            prefix = (
                conv_id,
                depth,
                digest.to_bytes(DIGEST_BYTES),
                parent,
                chars - length,
                chars,
                conv_id != next_id,
            )
            rows.append(
                (
                    *prefix,
                    partition_id,
                    conv_id == first_id,
                    *((first_id, n_rows) if next_id is None else (None, None)),
                )
            )
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RANGE_PREFIX_SCHEMA)


def _merge_range_boundaries(
    batches: Iterable[pa.RecordBatch], boundaries: Mapping[int, tuple]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_boundary = pc.or_(batch["leads"], batch["size"].is_valid())
        yield batch.filter(pc.invert(is_boundary)).select(_PREFIX_SCHEMA.names).cast(
            _PREFIX_SCHEMA
        )
        rows = [
            _merge_boundary_row(row, *boundaries[row["range"]])
            for row in batch.filter(is_boundary).to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PREFIX_SCHEMA)


def _merge_boundary_row(row: dict, carry: tuple, next_id: int | None) -> dict:
    """Correct a boundary row using the ``carry`` segment from earlier partitions and the next partition's first id."""
    conv_id = row["conv_id"]
    preceding = _TurnSegment(*carry)
    prefix = preceding.then(
        _TurnSegment(conv_id, row["depth"], int.from_bytes(row["prefix"]), row["chars"])
    )
    parent = preceding.then(
        _TurnSegment(
            conv_id,
            max(0, row["depth"] - 1),
            int.from_bytes(row["parent"]),
            row["parent_chars"],
        )
    )
    return row | {
        "depth": prefix.turns,
        "prefix": prefix.digest.to_bytes(DIGEST_BYTES),
        "parent": parent.digest.to_bytes(DIGEST_BYTES),
        "parent_chars": parent.chars,
        "chars": prefix.chars,
        "last": row["last"] and conv_id != next_id,
    }
