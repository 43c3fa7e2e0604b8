"""Ingestion of delivered CSV files and CSV export of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, struct, unix_micros
from pyspark.sql.types import StructType

from quillcast.operators.weekly import has_valid_count
from quillcast.plans import query
from quillcast.schemas import CSV_FILES, QUESTIONS, WEEK_KEY, WEEKLY_LABELS
from quillcast.session import materialize, make_scratch_path
from quillcast.sources.csv_files import read_csv, write_csv
from quillcast.sources.deliveries import (
    FEATURE_FILES,
    LABEL_FILES,
    QUESTION_FILES,
    get_rejected_records,
    get_valid_records,
    ingest_deliveries,
    parse_deliveries,
)
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import append_new, read_table


@query
def read_question_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered question files into a typed table, preserving their text and quarantining invalid records."""
    files = read_table(spark, data_dir, "csv_files")
    return ingest_deliveries(
        files, QUESTION_FILES, output or make_scratch_path(spark, "questions")
    )


@query
def read_feature_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered weather files into a typed table, quarantining invalid records. Missing values become null."""
    files = read_table(spark, data_dir, "csv_files")
    return ingest_deliveries(
        files, FEATURE_FILES, output or make_scratch_path(spark, "weather")
    )


def label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of case counts keyed by city and week, with each count's source delivery, if any."""
    schema = StructType([*WEEKLY_LABELS, CSV_FILES["file_id"], CSV_FILES["sent_at"]])
    return KeyedTable(spark, path, schema, WEEK_KEY, partition="year")


def _merge_latest_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest record per week key, breaking ties by highest ``file_id``, then highest ``total_cases``.

    Base rows have null delivery metadata and rank lowest. Using ``max`` makes the merge idempotent and order-independent.
    """
    latest_record = F.max(struct("sent_at", "file_id", "total_cases")).alias("winner")
    candidates = stored.unionByName(incoming, allowMissingColumns=True)
    return (
        candidates.groupBy(*WEEK_KEY).agg(latest_record).select(*WEEK_KEY, "winner.*")
    )


def store_base_labels(labels: DataFrame, table: KeyedTable) -> None:
    """Upsert the valid base counts, which have no source delivery. Delivered counts for a week take precedence."""
    table.upsert(labels.where(has_valid_count()), _merge_latest_counts)


def upsert_label_files(files: DataFrame, table: KeyedTable) -> None:
    """Upsert late-arriving and corrected counts. Invalid records are appended to the table's ``rejected`` folder."""
    parsed = materialize(parse_deliveries(files, LABEL_FILES))
    append_new(
        get_rejected_records(parsed), f"{table.path}/rejected", ["file_id", "record_no"]
    )
    table.upsert(get_valid_records(parsed), _merge_latest_counts)


@query
def merge_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the base case counts, then upsert the delivered label files in two batches, the earlier half first."""
    table = label_table(spark, output or make_scratch_path(spark, "labels"))
    store_base_labels(read_table(spark, data_dir, "weekly_labels"), table)
    files = read_table(spark, data_dir, "csv_files")
    sent_micros = unix_micros("sent_at")
    median_micros = files.agg(percentile_approx(sent_micros, 0.5)).first()[0]
    upsert_label_files(files.where(sent_micros <= median_micros), table)
    upsert_label_files(files.where(sent_micros > median_micros), table)
    return table.read().drop("sent_at")


@query
def export_questions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the questions as CSV that other tools can parse losslessly, then read the files back."""
    output = output or make_scratch_path(spark, "questions-csv")
    write_csv(read_table(spark, data_dir, "questions"), output)
    return read_csv(spark, output, QUESTIONS)
