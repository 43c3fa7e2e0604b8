"""Atomic upserts into a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    ifnull,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from quillcast.operators.joins import lookup_join
from quillcast.sources import storage
from quillcast.sources.tables import read_or_empty

Merge = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key.

    ``partition`` names one or more non-null columns that are determined by the keys. An upsert then reads and
    rewrites only the affected partitions. Every write collects their names to the driver, so partitions should be
    coarse-grained, such as years or hash buckets.

    Each partition has two slots, and a small *version* file records which is active. An upsert writes to the inactive
    slots and then publishes the next version. Rows are therefore written once, and after a crash at any point ``read``
    returns either the complete old table or the complete new one. A DataFrame from ``read`` stays valid through one
    subsequent upsert.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition: str | None = None

    def read(self) -> DataFrame:
        return self._read(self._version()["slots"])

    def upsert(self, df: DataFrame, merge: Merge | None = None) -> None:
        """Insert ``df``, replacing existing rows with matching keys. Keys must be unique within ``df``.

        If provided, ``merge(existing, df)`` overrides how existing and incoming rows are combined.
        """
        version = self._version()
        affected_partitions = (
            [name for (name,) in df.select(self._folder()).distinct().collect()]
            if self.partition
            else [""]
        )
        active_slots = self._live(version, affected_partitions)
        if merge:
            df = merge(self._read(active_slots), df)
        elif active_slots:
            df = (
                self._read(active_slots)
                .join(df, list(self.keys), "anti")
                .unionByName(df)
            )
        self._commit(version, df, affected_partitions)

    def replace_groups(self, df: DataFrame, group_keys: Sequence[str]) -> None:
        """Insert a materialized ``df``, replacing all existing rows with the same ``group_keys`` (must be non-null).

        A group may span partitions. Partitions left empty are simply omitted from the new version.
        """
        version = self._version()
        partition_name = self._folder().alias("name")
        status = df.select(
            partition_name, lit(True).alias("changed"), lit(True).alias("filled")
        )
        if version["slots"]:
            groups = df.select(*group_keys, lit(True).alias("_replaced")).distinct()
            existing = lookup_join(self._read(version["slots"]), groups, group_keys)
            status = status.union(
                existing.select(
                    partition_name, isnotnull("_replaced"), isnull("_replaced")
                )
            )
        status = status.groupBy("name").agg(
            bool_or("filled").alias("filled"), bool_or("changed").alias("changed")
        )
        partition_has_rows = dict(status.where("changed").drop("changed").collect())
        if active_slots := self._live(version, partition_has_rows):
            retained = existing.where(
                self._folder().isin(*active_slots) & isnull("_replaced")
            )
            df = retained.drop("_replaced").unionByName(df)
        empty_partitions = {
            name for name in partition_has_rows if not partition_has_rows[name]
        }
        self._commit(
            version, df, partition_has_rows.keys() - empty_partitions, empty_partitions
        )

    @property
    def _partition_columns(self) -> list[str]:
        return (
            [self.partition]
            if isinstance(self.partition, str)
            else list(self.partition or ())
        )

    def _folder(self) -> Column:
        # Spark reads an empty partition value back as null.
        return concat_ws(
            "/",
            *[
                ifnull(col(name).cast("string"), lit(""))
                for name in self._partition_columns
            ],
        )

    def _slot(self, slots: Mapping[str, int]) -> Column:
        slot_0_partitions, slot_1_partitions = (
            [name for name in slots if slots[name] == slot] for slot in (0, 1)
        )
        return when(self._folder().isin(slot_0_partitions), 0).when(
            self._folder().isin(slot_1_partitions), 1
        )

    def _read(self, slots: Mapping[str, int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("table_slot", IntegerType())])
        df = read_or_empty(self.spark, f"{self.path}/rows", schema).where(
            col("table_slot") == self._slot(slots)
        )
        return df.select(self.schema.names).fillna("", self._partition_columns)

    def _commit(
        self,
        version: dict,
        df: DataFrame,
        partitions: Iterable[str],
        empty_partitions: Iterable[str] = (),
    ) -> None:
        target_slots = {name: 1 - version["slots"].get(name, 1) for name in partitions}
        partition_columns = self._partition_columns
        df = df.select(self.schema.names)
        # Rebalancing produces few files per partition while still splitting large partitions across tasks.
        df = df.hint("rebalance", *partition_columns) if partition_columns else df
        writer = df.withColumn(
            "table_slot", self._slot(target_slots)
        ).write.partitionBy(*partition_columns, "table_slot")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.path}/rows", mode="overwrite"
        )
        retained_slots = self._live(version, version["slots"].keys() - empty_partitions)
        storage.publish_version(
            self.spark,
            f"{self.path}/version",
            version,
            slots=retained_slots | target_slots,
        )

    def _version(self) -> dict:
        return storage.read_version(self.spark, f"{self.path}/version", slots={})

    @staticmethod
    def _live(version: dict, partitions: Iterable[str]) -> dict[str, int]:
        return {
            name: version["slots"][name]
            for name in partitions
            if name in version["slots"]
        }
