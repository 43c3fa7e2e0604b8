"""Streaming sinks. Each writes data to ``<output>/rows`` and checkpoints to ``<output>/progress``.

Without a trigger ``interval`` such as '1 minute', a query processes all available data and then stops.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quillcast.session import cached
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import read_or_empty

# RocksDB keeps state on disk rather than on the heap; changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def upsert_into(
    updates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table``. Batch replays are idempotent."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            table.upsert(batch)

    return _start(
        table.spark,
        updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        interval,
    )


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``transform(batch, batch_id)``. Each batch overwrites its own partition, so replays are idempotent."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.parquet(
            f"{output}/rows/batch_id={batch_id}", mode="overwrite"
        )

    return for_each_batch(stream, write_batch, output, interval)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch, batch_id)`` per micro-batch. It must be idempotent, as batches can be replayed."""
    return _start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(write_batch),
        output,
        interval,
    )


def read_batches(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by ``append_batches``."""
    return read_or_empty(spark, f"{output}/rows", schema).drop("batch_id")


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start the query. It copies the session config on start, so the state store defaults are set only until then."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_DEFAULTS[key])
            return writer.option("checkpointLocation", f"{output}/progress").start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
