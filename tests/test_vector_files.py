"""Tests for vocabularies that exceed the broadcast limit, which are written once and read by tasks on demand."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quillcast.operators import embeddings, vector_files
from quillcast.operators.embeddings import WordVectors, max_pooled_vectors
from quillcast.operators.vector_files import VectorFiles
from quillcast.plans.vocabulary import read_word_vectors
from quillcast.sources import storage
from quillcast.sources.tables import read_table
from tests.support import physical_plan, collect_rows


@pytest.mark.parametrize("n_words, per_shard", [(0, 10), (9, 1), (3000, 700)])
def test_lookup_returns_exact_vectors_and_zeros_for_unknown_tokens(
    spark, tmp_path, monkeypatch, n_words, per_shard
):
    monkeypatch.setattr(vector_files, "WORDS_PER_SHARD", per_shard)
    vocab_df = spark.range(n_words).selectExpr(
        "concat('wé', id) AS token", "array(float(id), float(-1 - id)) AS vector"
    )
    files = VectorFiles.write(vocab_df, 2, str(tmp_path / "vectors"))
    vectors = files.vectors_of(
        [*(f"wé{token_id}" for token_id in range(3100)), "", "Wé1"]
    )
    assert vectors.tolist() == [
        [token_id, -1 - token_id] if token_id < n_words else [0, 0]
        for token_id in range(3102)
    ]


def test_non_finite_values_and_null_or_empty_tokens_match_broadcast_behavior(
    spark, tmp_path
):
    rows = [("", [1.5, np.nan]), (None, [2.0, 2.0]), ("far", [np.inf, -np.inf])]
    files = VectorFiles.write(
        spark.createDataFrame(rows, "token string, vector array<float>"),
        2,
        f"{tmp_path}/odd",
    )
    float32_max = float(np.finfo(np.float32).max)
    assert files.vectors_of(["", "far"]).tolist() == [
        [1.5, 0],
        [float32_max, -float32_max],
    ]


def test_file_backed_embedding_adds_no_vector_columns_or_shuffle(
    spark, odd_dir, monkeypatch
):
    questions_df = read_table(spark, odd_dir, "questions")
    expected = collect_rows(
        max_pooled_vectors(
            read_word_vectors(spark, odd_dir).embed(questions_df)
        ).orderBy("qid")
    )
    monkeypatch.setattr(embeddings, "VECTOR_BROADCAST_BYTES", 3000)
    embedded = read_word_vectors(spark, odd_dir).embed(questions_df)
    assert embedded.rows.columns == [
        "qid",
        "target",
        "_tokens",
    ] and "Exchange" not in physical_plan(embedded.rows)
    assert embedded.read.common_words.value[0] == {}
    assert collect_rows(max_pooled_vectors(embedded).orderBy("qid")) == expected


def test_falls_back_to_shuffle_when_shared_folder_is_not_mounted(
    spark, monkeypatch, as_if_huge
):
    assert storage.mounted_path(spark, "file:///some where/x") == "/some where/x"
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    vocab_df = spark.range(900).selectExpr(
        "concat('w', id) AS token", "id AS token_id", "array(float(id), 1F) AS vector"
    )
    embedded = WordVectors.in_shared_folder(vocab_df, 2).embed(
        spark.range(1).select(lit("w3 w899").alias("question_text"))
    )
    assert "_rare_words" in embedded.rows.columns and max_pooled_vectors(
        embedded
    ).first().features == [899, 1]
