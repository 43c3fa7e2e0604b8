"""Read, write and repartition the Parquet tables in a data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from quillcast.operators.columns import require_columns
from quillcast.schemas import TABLES
from quillcast.sources import storage

# 320 MB per partition at 400 features of 8 bytes each.
ROWS_PER_PARTITION = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) and conform it to its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df.columns, TABLES[name].names, f"table {name}")
    return df if df.schema == TABLES[name] else df.to(TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, optionally limiting each micro-batch to ``bytes_per_batch``."""
    reader = spark.readStream.schema(TABLES[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A streaming source path must be a directory or a glob. The braces make it a glob, so a single file works too.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    storage.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append only the rows whose keys are not already in the table, so reruns are idempotent."""
    rows.join(
        read_or_empty(rows.sparkSession, path, rows.schema), keys, "anti"
    ).write.parquet(path, mode="append")


def read_questions(
    spark: SparkSession, data_dir: str, name: str = "questions"
) -> DataFrame:
    """Read a question table, repartitioning if needed for parallel text processing."""
    return ensure_parallelism(read_table(spark, data_dir, name), "qid")


def read_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the word-vector file, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "vector_lines"), "line_no")


def ensure_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows across all cores before expensive processing, unless the scan is already balanced.

    The partition count alone is misleading: a file with a single row group has only one non-empty split. Rows are
    therefore counted per partition, which reads no Parquet columns, and shuffled if any partition holds more than
    twice the per-core average.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = rows.rdd.getNumPartitions()
    if 2 * n_partitions >= n_cores:
        partition_sizes = rows.groupBy(spark_partition_id()).count()
        max_rows, total_rows = partition_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        if not total_rows or max_rows * n_cores <= 2 * total_rows:
            return rows
    return rows.repartition(max(n_cores, n_partitions), unique_key)


def limit_partition_size(rows: DataFrame, unique_key: str) -> DataFrame:
    """Limit partitions to about ``ROWS_PER_PARTITION`` rows before narrow rows are widened and stored."""
    max_rows, total_rows = (
        rows.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if not total_rows or max_rows <= ROWS_PER_PARTITION:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(total_rows / ROWS_PER_PARTITION / n_cores), unique_key
    )
