"""Streaming question classification and training metrics monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quillcast.functions.dates import utc_date, utc_hour
from quillcast.operators.joins import lookup_join
from quillcast.operators.metrics import threshold_metrics, filter_valid_scores
from quillcast.plans import query
from quillcast.plans.evaluation import RUN_SPLIT_KEY
from quillcast.plans.predictions import predict
from quillcast.plans.vocabulary import read_word_vectors
from quillcast.session import materialize, make_scratch_path
from quillcast.sources.checkpoints import load_latest_checkpoint
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import read_table, ensure_parallelism, stream_table
from quillcast.streaming.archive import archive_batch
from quillcast.streaming.sinks import append_batches, for_each_batch, read_batches

_HOURLY_KEY = (*RUN_SPLIT_KEY, "hour_start")


def hourly_metrics(scores: DataFrame) -> DataFrame:
    """Deduplicate scores and compute loss, accuracy and F1 per run, split and ``hour_start``, with the UTC ``day``."""
    metrics = threshold_metrics(scores.distinct(), _HOURLY_KEY)
    return metrics.select(
        *_HOURLY_KEY,
        "n",
        "loss",
        "accuracy",
        "f1",
        utc_date(col("hour_start")).alias("day"),
    )


def hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    columns = "run_id long, split_name string, hour_start timestamp, n long, loss double, accuracy double, f1 double"
    return KeyedTable(
        spark, output, StructType.fromDDL(f"{columns}, day date"), _HOURLY_KEY, "day"
    )


def start_monitoring(
    score_stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts metrics from a score stream into the ``hourly_table`` at ``output``.

    Arbitrarily late rows are included, and duplicates count once. The state store would have to retain every key
    indefinitely, so scores are archived by day instead and each micro-batch recomputes only the affected hours.
    """

    def upsert_metrics(batch: DataFrame, batch_id: int) -> None:
        day = unix_date(utc_date(col("hour_start")))
        scores, history = archive_batch(
            batch, batch_id, day, "hour_start", f"{output}/arrived"
        )
        if batch_id:
            batch_keys = materialize(scores.select(*_HOURLY_KEY).distinct())
            bounds = batch_keys.agg(
                *[unix_micros(agg_fn("hour_start")) for agg_fn in (F.min, F.max)]
            ).first()
            in_range = history.where(
                col("hour_start").between(
                    *[timestamp_micros(lit(ts or 0)) for ts in bounds]
                )
            )
            scores = scores.unionByName(
                lookup_join(in_range, batch_keys, _HOURLY_KEY, "inner")
            )
        hourly_table(batch.sparkSession, output).upsert(
            materialize(hourly_metrics(scores))
        )

    valid_scores = (
        filter_valid_scores(score_stream)
        .withColumn("hour_start", utc_hour(col("logged_at")))
        .drop("logged_at")
    )
    return for_each_batch(valid_scores, upsert_metrics, output, interval)


@query
def stream_training_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the hourly training metrics table from all available scores."""
    output = output or make_scratch_path(spark, "hourly-metrics")
    start_monitoring(
        stream_table(spark, data_dir, "step_scores"), output
    ).awaitTermination()
    return hourly_table(spark, output).read().drop("day")


@query
def stream_question_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify available questions with the latest model checkpoint, appending each prediction exactly once."""
    output = output or make_scratch_path(spark, "arriving-predictions")
    checkpoint = load_latest_checkpoint(read_table(spark, data_dir, "model_weights"))
    vectors = read_word_vectors(spark, data_dir)

    def classify(batch: DataFrame, _: int) -> DataFrame:
        return predict(ensure_parallelism(batch, "qid"), vectors, checkpoint)

    append_batches(
        stream_table(spark, data_dir, "test_questions"), classify, output
    ).awaitTermination()
    return read_batches(spark, output, "qid string, probability double, prediction int")
