"""Network architecture. Like the layers, functions here return an ``(output, backward)`` pair."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from quillcast.network.layers import (
    LayerOutput,
    SequenceLayout,
    attention,
    convolution,
    dense,
    gru,
    sigmoid,
)
from quillcast.network.shape import Weights

# Takes activations and returns the dropout mask to multiply them by.
Dropout = Callable[[np.ndarray], "np.ndarray | int"]


class TextBatch(NamedTuple):
    """A batch of questions. The embedding of word i is ``table[ids[i]]``; ``table[0]`` is the zero vector."""

    table: np.ndarray
    ids: np.ndarray
    words: SequenceLayout
    sentences: SequenceLayout


def no_dropout(_: np.ndarray) -> int:
    return 1


def random_dropout(rate: float, seed: list[int]) -> Dropout:
    """Build inverted dropout: zero activations with probability ``rate`` and rescale the rest to preserve the mean."""
    rng = np.random.default_rng(seed)
    return lambda x: (rng.random(x.shape) >= rate).astype(x.dtype) / (1 - rate)


def ngram_features(
    embeddings: np.ndarray, ids: np.ndarray, layout: SequenceLayout, weights: Weights
) -> LayerOutput:
    """Apply every convolution in ``weights`` and concatenate the features in ascending order of filter width."""
    widths = sorted(
        int(match[1])
        for name in weights
        if (match := re.fullmatch(r"conv(\d+)_w", name))
    )
    outputs, backward_fns = zip(
        *(
            convolution(embeddings, ids, layout, weights, f"conv{width}")
            for width in widths
        )
    )

    def backward(dy: np.ndarray, gradients: Weights) -> None:
        for backward_fn, d_output in zip(
            backward_fns, np.hsplit(dy, len(backward_fns))
        ):
            backward_fn(d_output, gradients)

    return np.hstack(outputs), backward


def contexts(
    embeddings: np.ndarray,
    ids: np.ndarray,
    layout: SequenceLayout,
    weights: Weights,
    level: str,
) -> LayerOutput:
    """Run a bidirectional GRU and concatenate each item's forward and backward hidden states.

    Word embeddings are frozen, so no gradient is computed for them.
    """
    frozen = level == "word"
    fw_states, fw_backward = gru(
        embeddings, ids, layout.columns, weights, f"{level}_fw", frozen
    )
    bw_states, bw_backward = gru(
        embeddings, ids, layout.columns[::-1], weights, f"{level}_bw", frozen
    )

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray | None:
        d_fw_states, d_bw_states = np.hsplit(dy, 2)
        d_inputs = fw_backward(d_fw_states, gradients), bw_backward(
            d_bw_states, gradients
        )
        return None if frozen else np.add(*d_inputs)

    return np.hstack([fw_states, bw_states]), backward


def summaries(
    embeddings: np.ndarray,
    ids: np.ndarray,
    layout: SequenceLayout,
    weights: Weights,
    level: str,
) -> LayerOutput:
    """Encode each sequence as one vector by attention pooling over its GRU states. ``level`` is 'word' or 'sent'."""
    states, gru_backward = contexts(embeddings, ids, layout, weights, level)
    pooled, attention_backward = attention(states, layout, weights, f"{level}_att")
    return pooled, lambda dy, gradients: gru_backward(
        attention_backward(dy, gradients), gradients
    )


def question_features(
    text: TextBatch, weights: Weights, dropout: Dropout = no_dropout
) -> LayerOutput:
    """Concatenate the n-gram features, max-pooled over sentences, with the hierarchical attention features."""
    ngrams, ngram_backward = ngram_features(text.table, text.ids, text.words, weights)
    dropout_mask = dropout(ngrams)
    ngrams = ngrams * dropout_mask
    pooled = text.sentences.pool(np.maximum, ngrams)
    sentences, word_backward = summaries(
        text.table, text.ids, text.words, weights, "word"
    )
    attended, sentence_backward = summaries(
        sentences, np.arange(len(sentences)), text.sentences, weights, "sent"
    )

    def backward(dy: np.ndarray, gradients: Weights) -> None:
        d_pooled, d_attended = np.hsplit(dy, [pooled.shape[1]])
        segment_ids = text.sentences.owners
        max_mask = (ngrams == pooled[segment_ids]).astype(dy.dtype)
        ngram_backward(
            (d_pooled / text.sentences.pool(np.add, max_mask))[segment_ids]
            * max_mask
            * dropout_mask,
            gradients,
        )
        word_backward(sentence_backward(d_attended, gradients), gradients)

    return np.hstack([pooled, attended]), backward


def dense_logits(
    features: np.ndarray,
    weights: Weights,
    dropout: Dropout,
    fixed_features: bool = False,
) -> LayerOutput:
    """Compute one logit per question from its features, using two hidden layers."""
    hidden1, dense1_backward = dense(
        features, weights, "dense1", fixed_input=fixed_features
    )
    dropout_mask1 = dropout(hidden1)
    hidden2, dense2_backward = dense(hidden1 * dropout_mask1, weights, "dense2")
    dropout_mask2 = dropout(hidden2)
    logits, out_backward = dense(hidden2 * dropout_mask2, weights, "out", relu=False)

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray | None:
        d_hidden2 = out_backward(dy[:, None], gradients) * dropout_mask2
        return dense1_backward(
            dense2_backward(d_hidden2, gradients) * dropout_mask1, gradients
        )

    return logits[:, 0], backward


def text_logits(text: TextBatch, weights: Weights, dropout: Dropout) -> LayerOutput:
    """Run the full network to compute one logit per question."""
    features, features_backward = question_features(text, weights, dropout)
    logits, logits_backward = dense_logits(features, weights, dropout)
    return logits, lambda dy, gradients: features_backward(
        logits_backward(dy, gradients), gradients
    )


def log_loss(
    logits: np.ndarray, targets: np.ndarray, positive_weight: float
) -> tuple[float, np.ndarray]:
    """Return the summed class-weighted log loss and its gradient with respect to the logits."""
    sign = (1 - 2 * targets).astype(logits.dtype)
    sample_weight = np.where(targets == 1, positive_weight, 1).astype(logits.dtype)
    return float(
        sample_weight @ np.logaddexp(0, sign * logits)
    ), sample_weight * sign * sigmoid(sign * logits)
