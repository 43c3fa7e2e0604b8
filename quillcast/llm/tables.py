"""Corpus table readers, join helpers, and checkpoints that survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from quillcast.operators.joins import fits_broadcast, salted_join
from quillcast.session import materialize, make_scratch_path
from quillcast.sources.tables import ensure_parallelism, write_table

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
SKEWED_KEYS_PER_TASK = 16


def corpus_job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits short rows. A task holds several copies of a batch outside the JVM heap, which adds up to
    hundreds of megabytes for full documents. The setting is not restored, because the result is evaluated lazily.
    """

    @wraps(run)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        return run(spark, *args, **kwargs)

    return wrapper


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def sanitised_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_digest(col_name: str = "text") -> Column:
    return unhex(sha2(sanitised_text(col_name), 256))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory, so later steps read only the columns they need."""
    return write_table(df, make_scratch_path(df.sparkSession, name))


def filter_by_key(
    documents: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Run a ``semi`` or ``anti`` join with a one-column table, broadcasting it if it fits to avoid shuffling texts."""
    key_col = f"key_{uuid.uuid4().hex}"
    keys_df = materialize(keys_df.toDF(key_col).distinct())
    right_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.hint("merge")
    return documents.join(right_df, join_key == col(key_col), how)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join to a materialised ``lookup_df`` whose ``count_col`` holds each key's matching row count.

    Skewed keys, which make up a significant share of a task's load, are broadcast so their rows are not shuffled.
    There are at most ``SKEWED_KEYS_PER_TASK`` of them per shuffle partition. The remaining keys use a sort-merge join.
    Falls back to a salted join if the skewed lookup rows are too large to broadcast.
    """
    keys = list(keys)
    max_skewed_keys = SKEWED_KEYS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = (
        col(count_col)
        > (lookup_df.agg(F.sum(count_col)).first()[0] or 0) / max_skewed_keys
    )
    skewed_df = materialize(lookup_df.where(is_skewed))
    if not fits_broadcast(skewed_df):
        return salted_join(df, lookup_df, keys, how)
    non_skewed_joined = df.join(broadcast(skewed_df), keys, "anti").join(
        lookup_df.where(~is_skewed).hint("merge"), keys, how
    )
    return df.join(broadcast(skewed_df), keys).unionByName(non_skewed_joined)
