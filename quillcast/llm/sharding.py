"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest spread
are repeatedly merged, pairing the largest shard of one with the smallest of the other, until only one remains.

To distribute this, groups are processed in *size tiers* from largest to smallest, and each tier is split into blocks
of bounded size. Each block runs differencing on its groups plus its share of the imbalance left by earlier tiers.
Small groups in any block can therefore offset a very large one. Input that fits in one block gets the standard
algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, octet_length, pmod, xxhash64

from quillcast.llm.tables import document_id, text_digest, sanitised_text
from quillcast.operators.joins import salted_join
from quillcast.operators.ordering import with_row_number
from quillcast.session import materialize

GROUPS_PER_BLOCK = 20_000
_OCTAVES_PER_TIER = 6


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group_column: str = "text",
    carry: Sequence[str] = (),
    block_groups: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``shard``, ``slot`` and the ``carry`` columns.

    A document's size is its text length in UTF-8 bytes plus one for a separator. Rows with the same ``group_column``
    value share a shard, with null treated as empty. ``slot`` is the zero-based row number within a shard, ordered by
    ``doc_id`` with nulls first. Text is only shuffled if listed in ``carry``, and the result is independent of the
    input partitioning.

    Ties in size are broken by group digest. Duplicate rows each get their own slot. Empty input gives empty output.
    Other columns are ignored, as are ``carry`` columns whose names collide with an output column.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    carry = [
        name
        for name in carry
        if name.lower() not in ("doc_id", "size", "shard", "slot")
    ]
    rows = materialize(
        documents.select(
            document_id(),
            (octet_length(sanitised_text()).cast("long") + 1).alias("size"),
            text_digest(group_column).alias("group"),
            *[col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(carry)],
        )
    )
    group_sizes = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    assignments = _assign_groups_to_shards(
        materialize(group_sizes.withColumn("octave", floor(log2("bytes")))),
        n_shards,
        block_groups,
    )
    numbered = with_row_number(
        salted_join(rows, assignments, ["group"]),
        "slot",
        ["doc_id", "group", "size"],
        ["shard"],
    )
    passthrough_columns = [
        col(f"carried_{i}").alias(name) for i, name in enumerate(carry)
    ]
    return numbered.select("doc_id", "size", "shard", "slot", *passthrough_columns)


def write_shards(
    documents: DataFrame, path: str, n_shards: int, group_column: str = "text"
) -> None:
    """Write the documents as Parquet to a new directory, partitioned by ``shard``, with each file sorted by slot."""
    sharded = assign_shards(documents, n_shards, group_column, carry=documents.columns)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return each item's shard index using Karmarkar-Karp differencing, given the existing shard ``loads``."""
    n_shards, n_items = len(loads), len(sizes)
    # A partial partition lists (bytes, representative) per shard, largest first. ``parents`` links the other items in a
    # shard to its representative, as in union-find. Indices from ``n_items`` onward represent the existing loads.
    empty_shards = [(0, -1)] * (n_shards - 1)
    partitions = [[(size, item), *empty_shards] for item, size in enumerate(sizes)]
    partitions.append(
        sorted(
            ((load, n_items + shard) for shard, load in enumerate(loads)), reverse=True
        )
    )
    heap = [
        (partition[-1][0] - partition[0][0], tiebreaker, partition)
        for tiebreaker, partition in enumerate(partitions)
    ]
    heapify(heap)
    parents = list(range(n_items + n_shards))
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heappop(heap), heappop(heap)
        merged = []
        for (size, root), (other_size, other_root) in zip(first, reversed(second)):
            if min(root, other_root) >= 0:
                parents[min(root, other_root)] = max(root, other_root)
            merged.append((size + other_size, max(root, other_root)))
        merged.sort(reverse=True)
        heappush(heap, (merged[-1][0] - merged[0][0], tiebreaker, merged))
    for item in reversed(range(n_items)):
        parents[item] = parents[parents[item]]
    return [root - n_items for root in parents[:n_items]]


class _SizeTier(NamedTuple):
    highest_octave: int
    lowest_octave: int
    groups: int
    bytes: int


def _plan_size_tiers(groups: DataFrame, block_groups: int) -> list[_SizeTier]:
    """Split the groups into size tiers, largest first.

    A tier either fits in one block or has groups close enough in size that no single group dominates a block.
    """
    tiers: list[_SizeTier] = []
    size_histogram = (
        groups.groupBy("octave").agg(F.count("*"), F.sum("bytes")).collect()
    )
    for octave, count, size in sorted(size_histogram, reverse=True):
        last = tiers[-1] if tiers else None
        if last and (
            last.groups + count <= block_groups
            or last.highest_octave - octave < _OCTAVES_PER_TIER
        ):
            tiers[-1] = _SizeTier(
                last.highest_octave, octave, last.groups + count, last.bytes + size
            )
        else:
            tiers.append(_SizeTier(octave, octave, count, size))
    return tiers


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, block_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each ``group``. Only totals per log2 size bucket and per shard reach the driver."""
    loads = [0] * n_shards
    assignments = [groups.limit(0).select("group", lit(0).alias("shard"))]
    for tier in _plan_size_tiers(groups, block_groups):
        tier_assignments = materialize(
            _assign_tier_to_shards(
                groups, tier, tuple(loads), math.ceil(tier.groups / block_groups)
            )
        )
        for shard, size in (
            tier_assignments.groupBy("shard").agg(F.sum("bytes")).collect()
        ):
            loads[shard] += size
        assignments.append(tier_assignments.drop("bytes"))
    return reduce(DataFrame.union, assignments)


def _assign_tier_to_shards(
    groups: DataFrame, tier: _SizeTier, loads: tuple[int, ...], n_blocks: int
) -> DataFrame:
    def assign_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            block = pa.Table.from_batches(batches)
            sizes = block["bytes"].to_pylist()
            block_fraction = sum(sizes) / tier.bytes
            shard_ids = partition_by_differencing(
                sizes, [(load - min(loads)) * block_fraction for load in loads]
            )
            yield from block.append_column(
                "shard", pa.array(shard_ids, pa.int32())
            ).to_batches()

    tier_groups = groups.where(
        col("octave").between(tier.lowest_octave, tier.highest_octave)
    ).select("group", "bytes")
    partitioned = tier_groups.repartitionById(
        n_blocks, pmod(xxhash64("group"), lit(n_blocks)).cast("int")
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(
        assign_block, "group binary, bytes long, shard int"
    )
