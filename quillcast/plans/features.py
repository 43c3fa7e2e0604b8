"""Intermediate network outputs for the test questions, computed with the latest complete checkpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, flatten, isnotnull, lit

from quillcast.network.shape import Weights
from quillcast.operators import encoders
from quillcast.operators.embeddings import (
    EmbeddedText,
    max_pooled_vectors,
    sentence_matrices,
)
from quillcast.operators.pooling import masked_softmax, max_pool, weighted_pool
from quillcast.plans import query
from quillcast.plans.vocabulary import read_word_vectors
from quillcast.session import run_in_parallel, make_scratch_path
from quillcast.sources.checkpoints import load_latest_checkpoint
from quillcast.sources.tables import read_questions, read_table, write_table


def read_test_text(spark: SparkSession, data_dir: str) -> EmbeddedText:
    """Read the test questions and embed them as network input."""
    return read_word_vectors(spark, data_dir).embed(
        read_questions(spark, data_dir, "test_questions")
    )


def read_latest_weights(spark: SparkSession, data_dir: str) -> Weights:
    """Load the weights of the latest complete checkpoint. Raise ``NoCheckpointError`` if there is none."""
    return load_latest_checkpoint(read_table(spark, data_dir, "model_weights")).weights


def read_test_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[EmbeddedText, Weights]:
    """Load the embedded test questions and the latest weights in parallel."""
    return tuple(
        run_in_parallel(
            spark,
            lambda reader: reader(spark, data_dir),
            [read_test_text, read_latest_weights],
        )
    )


def _size_or_zero(items: Column) -> Column:
    return coalesce(array_size(items), lit(0))


@query
def embed_sentences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sentence's 40 x 300 input matrix, and return the norm and first component of each slot's vector."""
    matrices = sentence_matrices(read_test_text(spark, data_dir))
    return write_table(
        matrices, output or make_scratch_path(spark, "sentence-matrices")
    ).drop("matrix")


@query
def max_pooled_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap feature vector for each question: the element-wise maximum of its word vectors."""
    text = read_test_text(spark, data_dir).carrying(
        "n_tokens", lambda tokens: _size_or_zero(flatten(tokens))
    )
    return max_pooled_vectors(text)


@query
def ngram_conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's 300 features from the convolutions of widths 3, 4 and 5."""
    return encoders.sentence_ngram_features(*read_test_inputs(spark, data_dir))


@query
def sentence_conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's features from the optional second convolution, over two and three adjacent sentences.

    Checkpoints have no tensors for this layer, so it reuses weights from the first convolution.
    """
    text, weights = read_test_inputs(spark, data_dir)
    sentence_conv_weights = {
        "conv2_w": weights["conv4_w"][:2],
        "conv2_b": weights["conv4_b"],
        "conv3_w": weights["conv3_w"],
        "conv3_b": weights["conv3_b"],
    }
    return encoders.neighbouring_sentence_features(text, weights, sentence_conv_weights)


@query
def word_context_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's context vector with a bidirectional RNN over its sentence."""
    return encoders.word_contexts(*read_test_inputs(spark, data_dir))


@query
def word_attention_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attention weight of each word."""
    return encoders.word_attention(*read_test_inputs(spark, data_dir))


@query
def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one vector per sentence by attention pooling over its word context vectors."""
    return encoders.sentence_embeddings(*read_test_inputs(spark, data_dir))


@query
def encode_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question as the classifier's 400 input features."""
    text, weights = read_test_inputs(spark, data_dir)
    return encoders.encode(text.carrying("n_sentences", _size_or_zero), weights)


@query
def question_ngram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the convolution branch: max-pool the sentence n-gram features of each question that has sentences."""
    return max_pool(ngram_conv_features(spark, data_dir), "features", ["qid"])


def _sentence_attention_weights(
    spark: SparkSession, data_dir: str, mask_padding: bool
) -> DataFrame:
    slots = encoders.sentence_slots(*read_test_inputs(spark, data_dir))
    is_sentence = isnotnull("context")
    return masked_softmax(
        slots.where(is_sentence) if mask_padding else slots, "score", ["qid"]
    ).where(is_sentence)


@query
def sentence_attention_weights(
    spark: SparkSession, data_dir: str, mask_padding: bool = False
) -> DataFrame:
    """Compute the attention weight of each sentence.

    The softmax includes padding, so a question's weights can sum to less than 1. With ``mask_padding`` they sum to 1.
    """
    return _sentence_attention_weights(spark, data_dir, mask_padding).select(
        "qid", "sent_pos", "weight"
    )


@query
def question_attention_features(
    spark: SparkSession, data_dir: str, mask_padding: bool = False
) -> DataFrame:
    """Run only the attention branch: attention-pool the sentence contexts of each question that has sentences."""
    pooled = weighted_pool(
        _sentence_attention_weights(spark, data_dir, mask_padding),
        "context",
        "weight",
        ["qid"],
    )
    return pooled.withColumnRenamed("context", "features")
