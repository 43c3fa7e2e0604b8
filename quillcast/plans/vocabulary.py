"""Queries that build the embedding table and measure vocabulary coverage of the questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from quillcast.functions.text import tokenize
from quillcast.operators.embeddings import WordVectors
from quillcast.operators.joins import lookup_join
from quillcast.operators.spelling import check_spelling, corrected_sentences
from quillcast.operators.tokens import count_tokens, token_rows
from quillcast.plans import query
from quillcast.plans.text import SOURCES, read_corpus
from quillcast.session import make_scratch_path
from quillcast.sources.tables import read_vector_lines, write_table
from quillcast.sources.word_vectors import vocabulary, write_embedding_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _known_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_index(spark, data_dir).select("token")


def _fill_missing_sources(counts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add a zero-filled row for each source that has no tokens."""
    all_sources = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(sources))).alias("source")
    )
    return all_sources.join(counts, "source", "left").fillna(0)


def read_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Read the last valid vector for each token and prepare the result for lookups."""
    return WordVectors.in_shared_folder(vocabulary(read_vector_lines(spark, data_dir)))


@query
def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each token to the line containing its vector, keeping the last valid line for duplicate tokens."""
    return vocabulary(read_vector_lines(spark, data_dir)).select(
        "token", "token_id", "n_lines"
    )


@query
def build_embedding_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the word-vector lines and write the embedding table, including unknown-token and padding rows."""
    return write_embedding_table(
        read_vector_lines(spark, data_dir),
        output or make_scratch_path(spark, "embeddings"),
    )


@query
def corpus_embedding_subset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the embeddings for only the tokens that appear in the training or test questions."""
    matched = vocabulary(read_vector_lines(spark, data_dir)).join(
        count_tokens(read_corpus(spark, data_dir)), "token"
    )
    subset = matched.select("token", "token_id", "n_uses", "vector")
    return write_table(
        subset, f"{output or make_scratch_path(spark, 'embeddings')}/rows"
    )


@query
def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary tokens (total and distinct) and questions with only such tokens, per source."""
    known_tokens = _known_tokens(spark, data_dir).withColumn("known", lit(True))
    tokens = lookup_join(
        token_rows(read_corpus(spark, data_dir)), known_tokens, ["token"]
    )
    # Aggregate by token and by question in one pass. Token rows have a null qid; question rows have a null token.
    counts = tokens.groupingSets(
        [["source", "token"], ["source", "qid"]], "source", "token", "qid"
    ).agg(count("*").alias("uses"), (count("known") == 0).alias("unknown"))
    is_token_row = isnotnull("token")
    is_unknown = col("unknown")
    uses = col("uses")
    totals = counts.groupBy("source").agg(
        F.sum(when(is_token_row, uses)).alias("n_tokens"),
        F.sum(when(is_token_row & is_unknown, uses)).alias("n_unknown"),
        count_if(is_token_row).alias("distinct_tokens"),
        count_if(is_token_row & is_unknown).alias("distinct_unknown"),
        count_if(~is_token_row & is_unknown).alias("all_unknown_questions"),
    )
    return _fill_missing_sources(totals, SOURCES).select(
        "source",
        "n_tokens",
        "n_unknown",
        try_divide("n_unknown", "n_tokens").alias("unknown_share"),
        "distinct_tokens",
        "distinct_unknown",
        "all_unknown_questions",
    )


@query
def top_unknown_tokens(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the most frequent out-of-vocabulary tokens as candidates for text cleaning or spelling correction."""
    questions = read_corpus(spark, data_dir).select(
        flatten(tokenize(col("question_text"))).alias("tokens")
    )
    # Emit all tokens (0) and distinct tokens (1) per question to get term and document frequency in one aggregation.
    exploded = questions.select(
        posexplode(array("tokens", array_distinct("tokens"))).alias("listing", "tokens")
    )
    counts = (
        exploded.select("listing", explode("tokens").alias("token"))
        .where(col("token") != "")
        .groupBy("token")
        .agg(
            count_if(col("listing") == 0).alias("n_uses"),
            count_if(col("listing") == 1).alias("n_questions"),
        )
    )
    sort_order = [desc("n_uses"), "token"]
    top_tokens = (
        counts.join(_known_tokens(spark, data_dir), "token", "anti")
        .orderBy(*sort_order)
        .limit(top)
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_tokens.select("token", rank.alias("place"), "n_uses", "n_questions")


@query
def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of the training, test and combined text using mergeable HyperLogLog sketches."""
    # Hash the tokens first because the sketch ignores empty strings.
    sketches = (
        token_rows(read_corpus(spark, data_dir))
        .groupBy("source")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("token"), _SKETCH_BITS).alias("sketch"),
        )
    )
    vocab_sizes = sketches.rollup("source").agg(
        F.sum("n").alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_tokens"),
    )
    return _fill_missing_sources(
        vocab_sizes.fillna({"source": "both"}), [*SOURCES, "both"]
    )


@query
def correct_spelling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the sentences of all questions, replacing misspelt words with the closest in-vocabulary words.

    The corrections are written to ``output`` so that other jobs can reuse them through ``with_corrections``.
    """
    corpus = read_corpus(spark, data_dir)
    spell_check = check_spelling(corpus, _known_tokens(spark, data_dir))
    saved_corrections = write_table(
        spell_check.corrections, output or make_scratch_path(spark, "corrections")
    )
    return corrected_sentences(
        corpus, spell_check._replace(corrections=saved_corrections)
    )
