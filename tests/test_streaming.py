"""Tests that streaming results are independent of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quillcast.operators.statistics import measure_means
from quillcast.plans.vocabulary import read_word_vectors
from quillcast.schemas import MEASURES
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import read_table, stream_table
from quillcast.streaming import questions, weather
from quillcast.streaming.sinks import upsert_into
from quillcast.streaming.weather_sql import CITY_MEANS, MATCHED_PAIRS
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows, collect_rows, settings

STREAMED_TABLES = {
    weather.stream_feature_means: ["weekly_features"],
    weather.stream_label_feature_join: ["weekly_labels", "weekly_features"],
    weather.stream_case_forecasts: ["weekly_test_features"],
    questions.stream_training_metrics: ["step_scores"],
    questions.stream_question_predictions: ["test_questions"],
}
QUERIES = list(STREAMED_TABLES)


def add_table_file(data_dir, table_name, part, rows):
    """Add a Parquet file to a table atomically, as the streaming file source requires."""
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(odd_tables.to_table(table_name, rows), data_dir / "incoming")
    (data_dir / "incoming").rename(
        data_dir / f"{table_name}.parquet" / f"{part}.parquet"
    )


def delete_last_commit(output_dir):
    """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_commit = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink()


def run_in_three_parts(spark, tmp_path, job):
    """Stream the shuffled edge-case tables in three parts, restarting after each part and replaying one batch."""
    tables = odd_tables.build_tables()
    output_dir = tmp_path / "output"
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    odd_tables.write(tmp_path, tables)
    for rows in streamed_tables.values():
        random.Random(1).shuffle(rows)

    for part in range(3):
        for name, rows in streamed_tables.items():
            add_table_file(tmp_path, name, part, rows[part::3])
        result_df = job(spark, str(tmp_path), str(output_dir))
        if part == 1:
            delete_last_commit(output_dir)
    return result_df


@pytest.fixture(scope="module")
def in_three_parts(spark, tmp_path_factory):
    """Run all jobs concurrently in a time zone with a fractional-hour UTC offset."""
    with settings(
        spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}
    ), ThreadPoolExecutor(len(QUERIES)) as pool:
        return {
            job: pool.submit(
                run_in_three_parts, spark, tmp_path_factory.mktemp("parts"), job
            )
            for job in QUERIES
        }


@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_results_are_unaffected_by_arrival_order_restarts_and_replays(
    in_three_parts, result_of, odd_dir, job
):
    assert_rows(in_three_parts[job].result(), result_of(job, odd_dir))


def test_stream_join_handles_batches_above_broadcast_limit(
    spark, odd_dir, tmp_path, as_if_huge
):
    assert_matches_sql(
        run_in_three_parts(spark, tmp_path, weather.stream_label_feature_join),
        odd_dir,
        MATCHED_PAIRS,
    )


def test_running_stream_picks_up_new_files(spark, odd_dir, tmp_path):
    rows = odd_tables.build_tables()["weekly_features"]
    add_table_file(tmp_path, "weekly_features", 0, rows[::2])
    means_df = measure_means(
        stream_table(spark, str(tmp_path), "weekly_features"), MEASURES, by=["city"]
    )
    table = KeyedTable(
        spark, f"{tmp_path}/output", means_df.schema, ("city", "measure")
    )
    query = upsert_into(means_df, table, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        add_table_file(tmp_path, "weekly_features", 1, rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), odd_dir, CITY_MEANS)


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that any query reading them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path, content in original_contents.items():
        path.write_bytes(b"x" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_training_metrics_skip_unaffected_days_and_count_late_rows_once(
    spark, tmp_path
):
    def ingest_batch(part, *scores):
        rows = [
            (1, "train", day, qid, 1, 2.0, odd_tables.START + timedelta(days=day))
            for qid, day in scores
        ]
        add_table_file(tmp_path, "step_scores", part, rows)
        return questions.stream_training_metrics(
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    for day in range(4):
        with unreadable((tmp_path / "output").rglob("*.parquet")):
            ingest_batch(day, ("a", day), ("b", day))
    hourly_metrics_df = ingest_batch(4, ("late", 0), ("a", 0), ("b", 3))
    assert collect_rows(hourly_metrics_df.orderBy("hour_start").select("n")) == [
        (3,),
        (2,),
        (2,),
        (2,),
    ]


def test_stream_join_skips_unaffected_quarters_and_matches_late_rows(spark, tmp_path):
    def ingest_batch(part, week, case_counts):
        add_table_file(
            tmp_path,
            "weekly_features",
            part,
            [("sj", 2001, week, None, part, *[1.0] * 16)],
        )
        add_table_file(
            tmp_path,
            "weekly_labels",
            part,
            [("sj", 2001, week, count) for count in case_counts],
        )
        return weather.stream_label_feature_join(
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    for part, week in enumerate([1, 15, 30, 45]):
        with unreadable((tmp_path / "output").rglob("*.parquet")):
            ingest_batch(part, week, [week])
    joined_df = (
        ingest_batch(4, 1, [99])
        .where("weekofyear = 1")
        .select("station_id", "total_cases")
    )
    assert_rows(joined_df, [(0, 1), (0, 99), (4, 1), (4, 99)])


def test_forecast_models_are_not_refit_after_label_corrections(
    spark, result_of, odd_dir, tmp_path
):
    tables = odd_tables.build_tables()
    feature_rows = tables.pop("weekly_test_features")
    for part in range(2):
        odd_tables.write(tmp_path, tables)
        add_table_file(tmp_path, "weekly_test_features", part, feature_rows[part::2])
        forecasts_df = weather.stream_case_forecasts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        tables["weekly_labels"] = [
            (*week_key, 1000) for *week_key, _ in tables["weekly_labels"]
        ]
    assert_rows(forecasts_df, result_of(weather.stream_case_forecasts, odd_dir))


def test_large_vocabulary_is_broadcast_once_for_all_batches(spark, odd_dir, as_if_huge):
    vectors = read_word_vectors(spark, odd_dir)
    first, second = (
        vectors.embed(read_table(spark, odd_dir, name))
        for name in ("questions", "test_questions")
    )
    assert (
        first.read.common_words is second.read.common_words
        and "_rare_words" not in second.rows.columns
    )
    assert first.read.files is second.read.files is not None
