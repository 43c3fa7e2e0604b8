"""Test that the streaming archive stays compact and never loses or duplicates rows across crashes and replays."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quillcast.sources import storage
from quillcast.streaming.archive import archive_batch, plan_segment_compaction


def archive_next_batch(spark, archive_dir, batch_id, size=2):
    """Archive a batch of ``size`` consecutive IDs, partitioned by parity."""
    batch_df = spark.range(2 * batch_id, 2 * batch_id + size, numPartitions=1)
    return archive_batch(batch_df, batch_id, col("id") % 2 - 1, "id", str(archive_dir))


def ids(df):
    return sorted(row.id for row in df.collect())


@given(st.lists(st.integers(1, 10_000), min_size=1, max_size=300))
def test_compaction_bounds_segment_count_and_write_amplification(batch_sizes):
    segments, rows_written = [], 0
    for size in batch_sizes:
        previous_segments, segments = segments, plan_segment_compaction(segments, size)
        assert segments[-1].slot not in {segment.slot for segment in previous_segments}
        assert max(len(segments), segments[-1].slot) <= math.log2(sum(batch_sizes)) + 1
        rows_written += segments[-1].rows
    assert sum(segment.rows for segment in segments) == sum(batch_sizes)
    assert rows_written <= sum(batch_sizes) * (
        1 + math.log(sum(batch_sizes) / min(batch_sizes), 1.5)
    )


def test_partition_file_count_is_bounded_after_100_batches(spark, tmp_path):
    for batch_id in range(100):
        new_df, earlier_df = archive_next_batch(spark, tmp_path, batch_id)
    assert (ids(new_df), ids(earlier_df)) == ([198, 199], list(range(198)))
    assert len(list((tmp_path / "period=0").rglob("*.parquet"))) <= 8


def test_archives_exactly_once_across_crashes_replays_and_empty_batches(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_, **__):
        raise OSError("made-up crash")

    assert [ids(df) for df in archive_next_batch(spark, tmp_path, 0, size=0)] == [
        [],
        [],
    ]
    for batch_id in range(1, 4):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(storage, "publish_version", simulate_crash)
            archive_next_batch(spark, tmp_path, batch_id)
        for _ in range(2):
            new_df, earlier_df = archive_next_batch(spark, tmp_path, batch_id)
            assert (ids(new_df), ids(earlier_df)) == (
                [2 * batch_id, 2 * batch_id + 1],
                list(range(2, 2 * batch_id)),
            )


def test_only_first_batch_can_initialize_or_reset_archive(spark, tmp_path):
    with pytest.raises(ValueError, match="batch 5"):
        archive_next_batch(spark, tmp_path, 5)
    for batch_id in range(3):
        archive_next_batch(spark, tmp_path, batch_id)
    with pytest.raises(ValueError, match="batch 1"):
        archive_next_batch(spark, tmp_path, 1)
    archive_next_batch(spark, tmp_path, 0)
    assert ids(archive_next_batch(spark, tmp_path, 1).earlier) == [0, 1]
