"""Tests for in-row hashed lookups and for sending word vectors once per partition."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, transform

from quillcast.operators import embeddings, rare_words
from quillcast.operators.embeddings import WordVectors, max_pooled_vectors
from quillcast.operators.lookups import HashedLookup
from quillcast.session import materialize
from tests.support import assert_rows, physical_plan, collect_rows


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hashed_lookup_matches_only_existing_keys(spark, size):
    lookup_df = materialize(
        spark.range(size).selectExpr("if(id = 7, NULL, concat('w', id))", "id * id")
    )
    keys_df = spark.range(5100).selectExpr(
        "id", "rand()", "array(concat('w', id), concat('W', id), '', NULL) AS keys"
    )
    result_df = HashedLookup.of(lookup_df).with_column(
        keys_df, "found", lambda lookup: transform("keys", lambda key: lookup(key))
    )
    assert "_table" not in physical_plan(result_df)
    expected = [
        (n, [n * n if n < size and n != 7 else None, None, None, None])
        for n in range(5100)
    ]
    assert_rows(result_df.select("id", "found"), expected)


def test_hashed_lookup_is_none_above_broadcast_limit(spark, as_if_huge):
    assert HashedLookup.of(spark.range(3).select("id", "id")) is None


@pytest.fixture
def vectors_sent(monkeypatch):
    """Broadcast only the first five words and record the number of vectors sent to each chunk of each partition."""
    vector_counts = []
    original_join = rare_words.lookup_join

    def join_spy(*args):
        joined_df = original_join(*args)
        vector_counts.extend(
            count
            for *_, count in joined_df.groupBy("_task", "_piece").count().collect()
        )
        return joined_df

    monkeypatch.setattr(embeddings, "VECTOR_BROADCAST_BYTES", 50)
    monkeypatch.setattr(rare_words, "lookup_join", join_spy)
    return vector_counts


def check_pooled_vectors(spark, n_words: int) -> None:
    """Check the pooled vectors of 3,000 questions in three partitions. All share one id; a third are duplicates."""
    rng = random.Random(n_words)
    sentences = (
        [rng.choices(range(n_words + 2), k=6) for _ in range(2000)]
        + [[9, 9, 0]] * 990
        + [[]] * 10
    )
    rows = [
        ("same", index, " ".join(f"w{word}" for word in words) or None)
        for index, words in enumerate(sentences)
    ]
    questions_df = spark.createDataFrame(
        rows, "qid string, number int, question_text string"
    )
    columns = (
        "concat('w', id) AS token",
        "id AS token_id",
        "array(float(id), float(-id)) AS vector",
    )
    vocabulary_df = spark.range(n_words).selectExpr(*columns)
    embedded = WordVectors(vocabulary_df, width=2).embed(
        questions_df.repartitionById(3, col("number") % 3)
    )

    def max_pool(words: list[int]) -> list[float] | None:
        values = [float(word) if word < n_words else 0.0 for word in words]
        return [max(values), -min(values)] if words else None

    result_df = max_pooled_vectors(embedded).select(
        "number", spark_partition_id(), "features"
    )
    assert sorted(collect_rows(result_df)) == [
        (index, index % 3, max_pool(words)) for index, words in enumerate(sentences)
    ]


def test_rare_word_vectors_are_sent_once_per_partition(spark, vectors_sent):
    check_pooled_vectors(spark, n_words=25)
    assert vectors_sent == [20, 20, 20]


def test_partition_above_rare_word_limit_is_processed_in_chunks(
    spark, vectors_sent, monkeypatch
):
    monkeypatch.setattr(rare_words, "WORDS_AT_ONCE", 1000)
    check_pooled_vectors(spark, n_words=4000)
    assert len(vectors_sent) > 6 and max(vectors_sent) <= 1000
