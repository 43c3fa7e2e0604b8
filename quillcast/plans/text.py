"""Sentence splitting, tokenisation, token id encoding and length profiling for questions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, create_map, explode, lit, size

from quillcast.functions.text import sentence_lengths
from quillcast.operators.tokens import (
    english_stop_words,
    question_ids,
    sentence_ids,
    sentence_rows,
    token_rows,
    without_stop_words,
)
from quillcast.plans import query
from quillcast.sources.tables import read_questions, read_table, read_vector_lines
from quillcast.sources.word_vectors import unknown_token_id, vocabulary

SOURCES = ("questions", "test_questions")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test questions, tagging each row with its ``source`` table."""
    train_df, test_df = (
        read_questions(spark, data_dir, name).select(
            lit(name).alias("source"), "qid", "question_text"
        )
        for name in SOURCES
    )
    return train_df.unionByName(test_df)


@query
def question_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sentences used as network input, each with its question's label."""
    sentences = sentence_rows(read_questions(spark, data_dir))
    return sentences.select("qid", "sent_pos", "sentence", "n_sentences", "target")


@query
def question_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used as network input, with their positions."""
    return token_rows(read_questions(spark, data_dir).drop("target"))


@query
def padded_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sentence as exactly 40 token ids, with its unpadded length and its question's label."""
    vector_lines = read_vector_lines(spark, data_dir)
    sentences = sentence_ids(
        read_questions(spark, data_dir),
        vocabulary(vector_lines),
        unknown_token_id(vector_lines),
    )
    return sentences.select("qid", "sent_pos", "n_tokens", "token_ids", "target")


@query
def regroup_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question as one record with a 3 x 40 matrix of token ids and a single label."""
    vector_lines = read_vector_lines(spark, data_dir)
    return question_ids(
        read_questions(spark, data_dir),
        vocabulary(vector_lines),
        unknown_token_id(vector_lines),
    )


@query
def remove_stop_words(
    spark: SparkSession, data_dir: str, own_list: bool = True
) -> DataFrame:
    """Drop stop words from each sentence's tokens, using the user's list if ``own_list``, else a standard English one."""
    stop_words = (
        read_table(spark, data_dir, "stop_words")
        if own_list
        else english_stop_words(spark)
    )
    return without_stop_words(
        read_questions(spark, data_dir).drop("target"), stop_words
    )


@query
def sequence_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of question and sentence lengths before truncation, to help choose the limits."""
    lengths = read_corpus(spark, data_dir).select(
        sentence_lengths(col("question_text")).alias("lengths")
    )
    lengths_by_unit = create_map(
        lit("sentences_per_question"),
        array(size("lengths")),
        lit("tokens_per_sentence"),
        col("lengths"),
    )
    counts = (
        lengths.select(explode(lengths_by_unit).alias("unit", "lengths"))
        .select("unit", explode("lengths").alias("seq_length"))
        .groupBy("unit", "seq_length")
        .agg(count("*").alias("n"))
    )
    # Each window partition holds one row per distinct length, regardless of corpus size.
    window = Window.partitionBy("unit")
    return counts.withColumn(
        "cumulative_share",
        F.sum("n").over(window.orderBy("seq_length")) / F.sum("n").over(window),
    )
