"""Read and write model checkpoints, stored as a table partitioned by step with one row per step and tensor.

Each store has a small *index* of its latest checkpoints, which are added only once fully written. Finding the
latest checkpoint therefore reads two metadata files and one partition, regardless of the size of the store.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    flatten,
    format_string,
    from_json,
    lit,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from quillcast.network.adam import Checkpoint
from quillcast.network.shape import ALL_TENSORS
from quillcast.schemas import MODEL_WEIGHTS
from quillcast.settings import DEFAULT_SETTINGS, ModelSettings
from quillcast.sources import storage
from quillcast.sources.tables import read_or_empty

# ``optimizer`` holds a trained tensor's full-precision weights and two Adam moments, stacked in NumPy's .npy format.
STORE_SCHEMA = StructType(
    [
        *MODEL_WEIGHTS,
        StructField("updates", LongType()),
        StructField("optimizer", BinaryType()),
        StructField("settings", StringType()),
    ]
)
MAX_INDEXED_CHECKPOINTS = 5


class CheckpointIndexEntry(NamedTuple):
    """An entry in a store's index. With a retention limit, each retained checkpoint occupies its own ``slot``."""

    step: int
    slot: int | None
    tensors: list[str]
    settings: str
    n_files: int = 0

    def has(self, names: Sequence[str] | None) -> bool:
        """Return whether the checkpoint contains the named tensors (by default, all of the model's tensors)."""
        return set(names or ModelSettings.from_json(self.settings).shape.dims()) <= set(
            self.tensors
        )

    def parent(self, path: str) -> str:
        return path if self.slot is None else f"{path}/slot={self.slot}"

    def folder(self, path: str) -> str:
        return f"{self.parent(path)}/step={self.step}"

    def count_files(self, spark: SparkSession, path: str) -> int:
        return storage.count_matches(spark, self.folder(path), "part-*")


class SettingsChangedError(ValueError):
    """Raised when a store contains checkpoints written with different model or retention settings."""


class NoCheckpointError(RuntimeError):
    """Raised when no step has all required tensors, to avoid silently scoring with random weights."""

    def __init__(self) -> None:
        super().__init__("there is no complete checkpoint")


def _required_tensors(tensors: DataFrame, names: Sequence[str] | None) -> Column:
    """Return an array column of the tensors a step requires: ``names`` if given, else those implied by its settings."""
    if names or "settings" not in tensors.columns:
        return lit(list(names or ALL_TENSORS))
    widths = from_json("settings", "shape struct<filter_widths: array<int>>")["shape"][
        "filter_widths"
    ]
    conv_names = transform(
        widths,
        lambda w: array(*[format_string(f"conv%d_{suffix}", w) for suffix in "wb"]),
    )
    non_conv_names = lit([name for name in ALL_TENSORS if not name.startswith("conv")])
    return coalesce(concat(flatten(conv_names), non_conv_names), lit(list(ALL_TENSORS)))


def find_complete_steps(
    tensors: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the steps that have the named tensors (all by default), latest first, without reading any weights."""
    steps = tensors.groupBy("step", _required_tensors(tensors, names).alias("needed"))
    complete = steps.agg(collect_set("tensor").alias("found")).where(
        size(array_except("needed", "found")) == 0
    )
    return complete.select("step").orderBy(desc("step"))


def get_latest_steps(
    tensors: DataFrame, limit: int, names: Sequence[str] | None = None
) -> list[int]:
    """Return up to ``limit`` complete steps, latest first."""
    return [row.step for row in find_complete_steps(tensors, names).take(limit)]


def load_checkpoint(
    tensors: DataFrame, step: int, names: Sequence[str] | None = None
) -> Checkpoint:
    """Collect one checkpoint to the driver. The network shape bounds its size: under 3 MB of weights by default."""
    table = tensors.where(
        (col("step") == step)
        & array_contains(_required_tensors(tensors, names), col("tensor"))
    ).toArrow()
    weights, moments, updates, settings = {}, {}, 0, DEFAULT_SETTINGS
    for row, flat_weights in zip(
        table.drop_columns("weights").to_pylist(), table["weights"]
    ):
        name = row["tensor"]
        if row.get("settings"):
            settings = ModelSettings.from_json(row["settings"])
        if row.get("optimizer"):
            weights[name], *tensor_moments = np.load(io.BytesIO(row["optimizer"]))
            moments[name], updates = tuple(tensor_moments), row["updates"]
        else:
            weights[name] = flat_weights.values.to_numpy().reshape(row["dims"])
    ordered_weights = {name: weights[name] for name in names or settings.shape.dims()}
    return Checkpoint(step, ordered_weights, moments, updates, settings)


def find_checkpoint(
    tensors: DataFrame, names: Sequence[str] | None = None
) -> Checkpoint | None:
    """Load the latest complete checkpoint, skipping partial writes. Return None if there is none."""
    steps = get_latest_steps(tensors, 1, names)
    return load_checkpoint(tensors, steps[0], names) if steps else None


def load_latest_checkpoint(
    tensors: DataFrame, names: Sequence[str] | None = None
) -> Checkpoint:
    """Load the latest complete checkpoint, raising ``NoCheckpointError`` if there is none."""
    checkpoint = find_checkpoint(tensors, names)
    if checkpoint is None:
        raise NoCheckpointError
    return checkpoint


def iter_checkpoints(
    tensors: DataFrame, names: Sequence[str] | None = None
) -> Iterator[Checkpoint]:
    """Yield every complete checkpoint, loading one at a time."""
    for row in find_complete_steps(tensors, names).toLocalIterator():
        yield load_checkpoint(tensors, row.step, names)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all tensors at ``path``, or return an empty DataFrame if there are none. This lists every partition."""
    return read_or_empty(spark, path, STORE_SCHEMA).select(STORE_SCHEMA.names)


def read_latest(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read only the latest indexed checkpoint that has the named tensors (all by default).

    Checkpoints with missing files are skipped. Falls back to reading the whole store if the index has no usable
    entry, for example when the store was assembled manually.
    """
    for entry in list_indexed_checkpoints(spark, path):
        if entry.has(names) and entry.count_files(spark, path) == entry.n_files:
            reader = spark.read.schema(STORE_SCHEMA).option(
                "basePath", entry.parent(path)
            )
            return reader.parquet(entry.folder(path)).select(STORE_SCHEMA.names)
    return read_store(spark, path)


def list_indexed_checkpoints(
    spark: SparkSession, path: str
) -> list[CheckpointIndexEntry]:
    """Return the index entries for the most recent fully written checkpoints, latest first."""
    return [
        CheckpointIndexEntry(*fields) for fields in _read_index(spark, path)["saves"]
    ]


def resume(spark: SparkSession, initial: Checkpoint, path: str) -> Checkpoint:
    """Return the latest complete checkpoint of the run started from ``initial``, or ``initial`` if there is none."""
    if not storage.exists(spark, path):
        return initial
    names = list(initial.weights)
    tensors = read_latest(spark, path, names)
    if not tensors.where(col("settings") != initial.settings.to_json()).isEmpty():
        raise SettingsChangedError(f"{path} holds a run with other settings")
    return find_checkpoint(tensors, names) or initial


def _read_index(spark: SparkSession, path: str) -> dict:
    return storage.read_version(spark, f"{path}/_index", saves=[], keep=None)


def save_tensors(tensors: DataFrame, path: str) -> None:
    """Write tensors partitioned by step, overwriting only the steps present in ``tensors``.

    These steps are not guaranteed to be complete, so the index is cleared and readers fall back to scanning the store.
    """
    spark = tensors.sparkSession
    index = _read_index_for_write(spark, path, keep=0)
    if index["saves"]:
        storage.publish_version(spark, f"{path}/_index", index, saves=[])
    tensors.write.partitionBy("step").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")


def save_checkpoint(
    spark: SparkSession, checkpoint: Checkpoint, path: str, keep: int = 0
) -> None:
    """Save the weights and settings for scoring, plus the optimizer state needed to resume training exactly.

    A non-zero ``keep`` limits the store to that many slots. Once they are full, each new checkpoint overwrites the
    oldest. At least two are required so that one stays intact during the write. Non-finite weights are rejected.
    """
    if keep < 0 or keep == 1:
        raise ValueError(
            f"a store must keep at least two saves, or all of them with 0, not {keep}"
        )
    if not all(np.isfinite(values).all() for values in checkpoint.weights.values()):
        raise ValueError(f"the weights of step {checkpoint.step} are not finite")
    index = _read_index_for_write(spark, path, keep)
    entries = [CheckpointIndexEntry(*fields) for fields in index["saves"]]
    retained = [entry for entry in entries if entry.step != checkpoint.step][
        : keep - 1 if keep else None
    ]
    if retained != entries:
        index = storage.publish_version(spark, f"{path}/_index", index, saves=retained)

    slot = min(set(range(keep)) - {entry.slot for entry in retained}) if keep else None
    new_entry = CheckpointIndexEntry(
        checkpoint.step, slot, list(checkpoint.weights), checkpoint.settings.to_json()
    )
    table = _rows(checkpoint)
    if keep:
        storage.require_replaceable(spark, new_entry.parent(path), "step=*")
        writer = (
            spark.createDataFrame(table)
            .write.partitionBy("step")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(new_entry.parent(path), mode="overwrite")
    else:
        spark.createDataFrame(table.drop_columns("step")).write.parquet(
            new_entry.folder(path), mode="overwrite"
        )
    new_entry = new_entry._replace(n_files=new_entry.count_files(spark, path))
    latest_entries = sorted([new_entry, *retained], key=lambda entry: -entry.step)[
        : keep or MAX_INDEXED_CHECKPOINTS
    ]
    storage.publish_version(
        spark, f"{path}/_index", index, saves=latest_entries, keep=keep
    )


def _read_index_for_write(spark: SparkSession, path: str, keep: int) -> dict:
    """Read the index and check that ``keep`` matches the store, since Spark cannot read mixed partition layouts."""
    index = _read_index(spark, path)
    if index["keep"] is None:
        is_compatible = not storage.count_matches(
            spark, path, "step=*" if keep else "slot=*"
        )
    else:
        is_compatible = index["keep"] == keep
    if not is_compatible:
        raise SettingsChangedError(
            f"{path} was begun with another number of saves to keep"
        )
    return index


def _rows(checkpoint: Checkpoint) -> pa.Table:
    def serialize_optimizer_state(name: str) -> bytes | None:
        if name not in checkpoint.moments:
            return None
        buffer = io.BytesIO()
        np.save(buffer, np.stack([checkpoint.weights[name], *checkpoint.moments[name]]))
        return buffer.getvalue()

    rows = [
        {
            "step": checkpoint.step,
            "tensor": name,
            "dims": values.shape,
            "weights": values.astype(np.float32).ravel(),
            "updates": checkpoint.updates,
            "optimizer": serialize_optimizer_state(name),
            "settings": checkpoint.settings.to_json(),
        }
        for name, values in checkpoint.weights.items()
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(STORE_SCHEMA))
