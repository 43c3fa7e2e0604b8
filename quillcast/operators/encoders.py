"""DataFrame operators for each stage of the question network.

Questions are encoded independently, so each operator is a single map over Arrow batches with broadcast weights
and needs no shuffle. Arithmetic uses double precision so that results do not depend on how rows are batched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quillcast.network import layers, model
from quillcast.network.model import TextBatch
from quillcast.network.shape import Weights
from quillcast.operators.arrow import to_lists, to_packed
from quillcast.operators.embeddings import EmbeddedText, per_sentence, posexplode_arrays


def broadcast_weights(spark: SparkSession, weights: Weights) -> Broadcast:
    """Broadcast the weights as float64. Their size depends only on the network shape and is under 6 MB by default."""
    return spark.sparkContext.broadcast(
        {name: values.astype(np.float64) for name, values in weights.items()}
    )


def _apply_stage(
    text: EmbeddedText,
    weights: Weights,
    stage: Callable[[TextBatch, Weights], pa.Array],
    output_schema: str,
) -> DataFrame:
    weights_bc = broadcast_weights(text.rows.sparkSession, weights)
    return text.map(lambda batch: [stage(batch, weights_bc.value)], output_schema)


def sentence_ngram_features(text: EmbeddedText, weights: Weights) -> DataFrame:
    """Return one row per sentence with ``features``: each filter's maximum over all windows, including padding."""

    def encode_batch(batch: TextBatch, tensors: Weights) -> pa.Array:
        features, _ = model.ngram_features(batch.table, batch.ids, batch.words, tensors)
        return to_lists(features, batch.sentences.lengths)

    return per_sentence(
        _apply_stage(text, weights, encode_batch, "features array<array<double>>"),
        "features",
    )


def neighbouring_sentence_features(
    text: EmbeddedText, weights: Weights, second_layer: Weights
) -> DataFrame:
    """Compute each question's ``features`` by applying a second convolution over its sentences' n-gram features.

    ``second_layer`` holds that convolution's tensors, named ``conv<width>_w`` and ``conv<width>_b``.
    """
    second_layer_bc = broadcast_weights(text.rows.sparkSession, second_layer)

    def encode_batch(batch: TextBatch, tensors: Weights) -> pa.Array:
        sentence_features, _ = model.ngram_features(
            batch.table, batch.ids, batch.words, tensors
        )
        embeddings = np.insert(sentence_features, 0, 0.0, axis=0)
        return to_lists(
            model.ngram_features(
                embeddings,
                np.arange(1, len(embeddings)),
                batch.sentences,
                second_layer_bc.value,
            )[0]
        )

    return _apply_stage(text, weights, encode_batch, "features array<double>")


def word_contexts(text: EmbeddedText, weights: Weights) -> DataFrame:
    """Return one row per token with its ``context``: the forward and backward GRU hidden states at that token."""

    def encode_batch(batch: TextBatch, tensors: Weights) -> pa.Array:
        contexts, _ = model.contexts(
            batch.table, batch.ids, batch.words, tensors, "word"
        )
        return to_lists(contexts, batch.words.lengths, batch.sentences.lengths)

    sentences_df = per_sentence(
        _apply_stage(
            text, weights, encode_batch, "context array<array<array<double>>>"
        ),
        "context",
    )
    return posexplode_arrays(sentences_df, "token_pos", ["context"])


def word_attention(text: EmbeddedText, weights: Weights) -> DataFrame:
    """Return one row per ``token`` with its attention ``weight``.

    Padding also receives attention, so a sentence's token weights may sum to less than 1.
    """

    def compute_attention(batch: TextBatch, tensors: Weights) -> pa.Array:
        contexts, _ = model.contexts(
            batch.table, batch.ids, batch.words, tensors, "word"
        )
        scores, _ = layers.attention_scores(contexts, batch.words, tensors, "word_att")
        token_weights = layers.attention_weights(scores)[batch.words.filled]
        return to_lists(token_weights, batch.words.lengths, batch.sentences.lengths)

    attention_df = _apply_stage(
        text.carrying("token", lambda tokens: tokens),
        weights,
        compute_attention,
        "weight array<array<double>>",
    )
    return posexplode_arrays(
        per_sentence(attention_df, "token", "weight"), "token_pos", ["token", "weight"]
    )


def sentence_embeddings(text: EmbeddedText, weights: Weights) -> DataFrame:
    """Return one row per sentence with ``vector``: its attention-pooled word contexts."""

    def encode_batch(batch: TextBatch, tensors: Weights) -> pa.Array:
        vectors, _ = model.summaries(
            batch.table, batch.ids, batch.words, tensors, "word"
        )
        return to_lists(vectors, batch.sentences.lengths)

    return per_sentence(
        _apply_stage(text, weights, encode_batch, "vector array<array<double>>"),
        "vector",
    )


def sentence_slots(text: EmbeddedText, weights: Weights) -> DataFrame:
    """Return one row per sentence position, including padding, with its attention ``score`` and ``context``.

    Padding positions have a score but a null context. Questions with no sentences produce no rows.
    """
    weights_bc = broadcast_weights(text.rows.sparkSession, weights)

    def compute_attention(batch: TextBatch) -> list[pa.Array]:
        vectors, _ = model.summaries(
            batch.table, batch.ids, batch.words, weights_bc.value, "word"
        )
        contexts, _ = model.contexts(
            vectors, np.arange(len(vectors)), batch.sentences, weights_bc.value, "sent"
        )
        scores, _ = layers.attention_scores(
            contexts, batch.sentences, weights_bc.value, "sent_att"
        )
        return [to_lists(scores), to_lists(contexts, batch.sentences.lengths)]

    return per_sentence(
        text.map(
            compute_attention, "score array<double>, context array<array<double>>"
        ),
        "score",
        "context",
    )


def encode(
    text: EmbeddedText, weights: Weights, packed: bool = False, double: bool = False
) -> DataFrame:
    """Encode each question as the classifier's input ``features``: n-gram features followed by attention features.

    The output is an array column, or half-size binary if ``packed`` is set, for data that only the dense layers will
    read. Packing with ``double`` is lossless and still transfers to a task much faster than an array, which is copied
    element by element.
    """
    to_column, data_type = (
        (partial(to_packed, double=double), "binary")
        if packed
        else (to_lists, "array<double>")
    )

    def encode_batch(batch: TextBatch, tensors: Weights) -> pa.Array:
        return to_column(model.question_features(batch, tensors)[0])

    return _apply_stage(text, weights, encode_batch, f"features {data_type}")
