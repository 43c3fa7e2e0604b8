"""Persistent archive of a stream's rows, for jobs that must handle arbitrarily late data.

Rows are partitioned by period. Each period consists of a few sorted *segments*, each at least twice as large as the
next. A batch is compacted with the smallest segments that would otherwise violate this invariant. A period of n rows
therefore has at most log2(n) + 1 segments regardless of the number of batches, and a row is rewritten O(log n) times.

A new segment is written to a slot directory that no active segment uses, and a version file then commits all of the
batch's segments atomically. Nothing is deleted: the slots of compacted segments are reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from quillcast.sources import storage


class ArchivedBatch(NamedTuple):
    """The archived rows of a batch, and the rows of earlier batches in the same periods."""

    new: DataFrame
    earlier: DataFrame


class Segment(NamedTuple):
    slot: int
    rows: int


def plan_segment_compaction(segments: Sequence[Segment], n_rows: int) -> list[Segment]:
    """Return a period's segments after adding a batch. The last is new and holds the batch plus compacted segments."""
    retained = list(segments)
    used_slots = {segment.slot for segment in segments}
    while retained and retained[-1].rows < 2 * n_rows:
        n_rows += retained.pop().rows
    return [
        *retained,
        Segment(next(slot for slot in count() if slot not in used_slots), n_rows),
    ]


def archive_batch(
    batch: DataFrame, batch_id: int, period: Column, sort_column: str, path: str
) -> ArchivedBatch:
    """Archive a batch partitioned by ``period``, a non-null integer with daily or coarser granularity.

    Only segments in the batch's periods are listed or read, so the cost does not grow with the age of the stream.
    Segments are sorted by ``sort_column``, which lets filters on it skip most of a period. Replaying the last batch is
    idempotent after a crash at any point. Batch 0 resets the archive; replaying any other batch is an error.
    """
    spark = batch.sparkSession
    version_path = f"{path}/_version"
    version = storage.read_version(spark, version_path, batch_id=-1, periods={})
    if batch_id and not 0 <= version["batch_id"] <= batch_id:
        raise ValueError(
            f"the archive at {path} does not hold the batches that lead up to batch {batch_id}"
        )
    periods = version["periods"] if batch_id else {}

    tagged = batch.withColumns(
        {"period": period.cast("long"), "batch_id": lit(batch_id).cast("long")}
    )
    counts = dict(tagged.groupBy(col("period").cast("string")).count().collect())
    active = {
        name: [Segment(*segment) for segment in periods.get(name, ())]
        for name in counts
    }
    if not batch_id or batch_id > version["batch_id"]:
        previous, active = active, {
            name: plan_segment_compaction(active[name], counts[name]) for name in counts
        }
        to_compact = _read_segments(
            tagged,
            path,
            {name: previous[name][len(active[name]) - 1 :] for name in counts},
        )
        _write_segments(
            tagged.union(to_compact),
            path,
            {name: active[name][-1].slot for name in counts},
            sort_column,
        )
        storage.publish_version(
            spark, version_path, version, batch_id=batch_id, periods=periods | active
        )

    new_rows = _read_segments(
        tagged, path, {name: active[name][-1:] for name in counts}
    ).where(col("batch_id") == batch_id)
    earlier_rows = _read_segments(tagged, path, active if batch_id else {}).where(
        col("batch_id") < batch_id
    )
    return ArchivedBatch(
        new_rows.select(batch.columns), earlier_rows.select(batch.columns)
    )


def _read_segments(
    template: DataFrame, path: str, segments: Mapping[str, Sequence[Segment]]
) -> DataFrame:
    segment_paths = [
        f"{path}/period={name}/slot={segment.slot}"
        for name in segments
        for segment in segments[name]
    ]
    if not segment_paths:
        return template.limit(0)
    return (
        template.sparkSession.read.schema(template.schema)
        .option("basePath", path)
        .parquet(*segment_paths)
        .select(template.columns)
    )


def _write_segments(
    df: DataFrame, path: str, slots: Mapping[str, int], sort_column: str
) -> None:
    if not slots:
        return
    periods_by_slot = {
        slot: [int(name) for name in slots if slots[name] == slot]
        for slot in set(slots.values())
    }
    slot = coalesce(
        *[
            when(col("period").isin(periods_by_slot[slot]), slot)
            for slot in periods_by_slot
        ]
    )
    sorted_rows = (
        df.hint("rebalance", "period")
        .withColumn("slot", slot)
        .sortWithinPartitions("period", "slot", sort_column)
    )
    writer = sorted_rows.write.partitionBy("period", "slot").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
