"""Tests for file sources and stored tables. The malformed text is synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from quillcast import session
from quillcast.plans import deliveries, vocabulary, vocabulary_sql
from quillcast.plans.deliveries_sql import MERGED_LABELS
from quillcast.sources import storage, word_vectors
from quillcast.sources.deliveries import (
    QUESTION_FILES,
    get_valid_records,
    parse_deliveries,
)
from quillcast.sources.keyed_table import KeyedTable
from quillcast.sources.tables import (
    read_questions,
    read_table,
    ensure_parallelism,
    write_table,
)
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("write", [write_table])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_invalid_records_are_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    deliveries.read_question_files(spark, odd_dir, str(tmp_path))
    expected = [
        (1, 0, "invalid target", "qid,question_text,target"),
        (1, 1, "invalid qid", ",x,1"),
        (1, 2, "not 3 fields", "5,x"),
        (1, 3, "not 3 fields", "6,x,1,"),
        (1, 4, "invalid target", "7,x,01"),
        (1, 5, "invalid target", "8,x, 1"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/rejected"), expected)


def test_unmatched_quote_does_not_affect_later_records(spark):
    csv_text = 'qid,question_text,target\n1,5" nails,0\n2,fine,1\n3,"never closed,0\n4,last,0\n5,"a, b",1'
    files_df = spark.createDataFrame(
        odd_tables.to_table("csv_files", [(1, "questions", odd_tables.START, csv_text)])
    )
    valid_df = get_valid_records(parse_deliveries(files_df, QUESTION_FILES))
    assert_rows(
        valid_df.select("qid", "question_text"),
        [("1", '5" nails'), ("2", "fine"), ("4", "last"), ("5", "a, b")],
    )


def test_label_upserts_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = deliveries.label_table(spark, str(tmp_path))
    files_df = read_table(spark, odd_dir, "csv_files")
    for file_id in (6, 8):
        deliveries.upsert_label_files(files_df.where(col("file_id") == file_id), table)
    deliveries.store_base_labels(read_table(spark, odd_dir, "weekly_labels"), table)
    deliveries.upsert_label_files(files_df, table)
    assert_matches_sql(table.read().drop("sent_at"), odd_dir, MERGED_LABELS)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").groupBy("file_id").count(),
        [(6, 2), (7, 2), (8, 1)],
    )


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("year int, key int, value string")
    table = KeyedTable(spark, str(tmp_path), schema, ("year", "key"), partition="year")
    table.upsert(
        spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], table.schema)
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    unaffected_paths = set((tmp_path / "rows" / "year=2").rglob("*"))
    table.upsert(spark.createDataFrame([(1, 2, "B"), (3, 1, "d")], table.schema))
    table.upsert(spark.createDataFrame([], table.schema))
    assert_rows(table.read(), [(1, 1, "a"), (1, 2, "B"), (2, 1, "c"), (3, 1, "d")])
    assert set((tmp_path / "rows" / "year=2").rglob("*")) == unaffected_paths


@pytest.mark.parametrize(
    "written", [None, 0, 9], ids=["before the note", "empty note", "half a note"]
)
def test_crash_during_commit_preserves_previous_table_state(spark, table, written):
    table.upsert(spark.createDataFrame([(2, 1, "C")], table.schema))
    committed_rows = collect_rows(table.read())
    original_write_note = storage.write_note

    def fail_write(spark, path, text):
        if written is not None:
            original_write_note(spark, path, text[:written])
        raise OSError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", fail_write)
        table.upsert(
            spark.createDataFrame(
                [(1, 2, "lost"), (2, 1, "lost"), (3, 1, "lost")], table.schema
            )
        )
    assert_rows(table.read(), committed_rows)
    table.upsert(spark.createDataFrame([(2, 2, "d"), (3, 2, "e")], table.schema))
    assert_rows(table.read(), [*committed_rows, (2, 2, "d"), (3, 2, "e")])


def test_single_row_group_file_is_repartitioned_across_cores(spark, tmp_path):
    questions = [(f"q{index}", f"Why {index}", 0) for index in range(20_000)]
    data_dir = odd_tables.write(tmp_path, {"questions": questions})
    n_cores = spark.sparkContext.defaultParallelism
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert (
            read_table(spark, data_dir, "questions").rdd.getNumPartitions() >= n_cores
        )
        partition_sizes = (
            read_questions(spark, data_dir)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) <= 2 * 20_000 / n_cores
    assert "Exchange" not in physical_plan(
        ensure_parallelism(spark.range(1000, numPartitions=n_cores), "id")
    )


def test_vector_lines_are_validated_after_repartitioning(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "vector_lines").repartition(4, "line_no")
    post_shuffle_plan, _, pre_shuffle_plan = physical_plan(
        word_vectors.parse_vectors(lines_df)
    ).partition("Exchange")
    assert "RLIKE" in post_shuffle_plan and "RLIKE" not in pre_shuffle_plan


def test_value_overflowing_float32_passes_finite_check(spark):
    lines_df = spark.createDataFrame(
        [(0, "a 1 2"), (1, "a 1e39 2"), (2, "a 1e999 2")],
        "line_no long, line_text string",
    )
    assert_rows(
        word_vectors.vocabulary(lines_df, width=2), [("a", 1, 2, [float("inf"), 2.0])]
    )


def test_vector_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f'"{index} 1 2' if index % 9 else "" for index in range(900)]
    (tmp_path / "part-1.txt").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "part-2.txt").write_text("\n".join(lines[200:]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows(
            word_vectors.read_vector_file(spark, str(tmp_path)), enumerate(lines)
        )


def test_stored_embedding_table_can_be_read_as_vocabulary(
    spark, odd_dir, small_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        vocabulary.build_embedding_table(spark, data_dir, str(tmp_path))
    stored_df = word_vectors.read_embedding_table(spark, str(tmp_path))
    assert_matches_sql(
        stored_df.select("token_id", "token", "vector"),
        odd_dir,
        vocabulary_sql.WORD_VECTORS,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("line_no"),
        [(n,) for n in range(37, 61, 2)],
    )


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
