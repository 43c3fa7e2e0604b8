"""Test each stage of the network against the reference implementation."""

import numpy as np
import pytest

from quillcast.network import model
from quillcast.network.layers import SequenceLayout, attention_weights
from quillcast.network.shape import (
    ALL_TENSORS,
    DEFAULT_SHAPE,
    NetworkShape,
    init_weights,
)
from quillcast.operators.pooling import masked_softmax
from quillcast.plans import features
from tests.plain_network import read_networks, tokenize
from tests.support import assert_rows, physical_plan, records, settings

QUERIES = [
    features.ngram_conv_features,
    features.sentence_conv_features,
    features.word_context_vectors,
    features.word_attention_weights,
    features.sentence_vectors,
    features.question_ngram_features,
    features.question_attention_features,
]


@pytest.fixture
def network(data_dir):
    return [*read_networks(data_dir).values()][-1]


@pytest.fixture
def texts(data_dir):
    return {
        row["qid"]: row["question_text"] for row in records(data_dir, "test_questions")
    }


@pytest.fixture
def sentences(texts):
    return [
        (qid, sent_pos, tokens)
        for qid, text in texts.items()
        for sent_pos, tokens in enumerate(tokenize(text))
    ]


def test_ngram_features(result_of, data_dir, network, sentences):
    expected = [
        (qid, sent_pos, network.ngrams(tokens)) for qid, sent_pos, tokens in sentences
    ]
    assert_rows(result_of(features.ngram_conv_features, data_dir), expected)


def test_sentence_conv_features(result_of, data_dir, network, texts):
    def convolve_sentences(text):
        if not tokenize(text):
            return None
        y = network.pad([network.ngrams(tokens) for tokens in tokenize(text)], 3)
        w = network.w
        pair_features = network.convolve(y, w["conv4_w"][:2], w["conv4_b"])
        return np.append(pair_features, network.convolve(y, w["conv3_w"], w["conv3_b"]))

    expected = [(qid, convolve_sentences(text)) for qid, text in texts.items()]
    assert_rows(result_of(features.sentence_conv_features, data_dir), expected)


def test_word_contexts(result_of, data_dir, network, sentences):
    expected = [
        (qid, sent_pos, token_pos, context)
        for qid, sent_pos, tokens in sentences
        for token_pos, context in enumerate(
            network.contexts(network.words(tokens), "word")
        )
    ]
    assert_rows(result_of(features.word_context_vectors, data_dir), expected)


def test_word_attention(result_of, data_dir, network, sentences):
    expected = [
        (qid, sent_pos, token_pos, tokens[token_pos], weight)
        for qid, sent_pos, tokens in sentences
        for token_pos, weight in enumerate(
            network.attention(network.words(tokens), "word")
        )
    ]
    assert_rows(result_of(features.word_attention_weights, data_dir), expected)


def test_sentence_vectors(result_of, data_dir, network, sentences):
    expected = [
        (qid, sent_pos, network.summary(network.words(tokens), "word"))
        for qid, sent_pos, tokens in sentences
    ]
    assert_rows(result_of(features.sentence_vectors, data_dir), expected)


def _reference_encodings(network, texts):
    return [
        (qid, len(tokenize(text)), network.features(text))
        for qid, text in texts.items()
    ]


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_question_features_are_independent_of_batch_size(
    spark, data_dir, network, texts, batch_rows
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_rows(
            features.encode_questions(spark, data_dir),
            _reference_encodings(network, texts),
        )


def test_question_features_when_rare_words_are_joined(
    spark, data_dir, network, texts, as_if_huge
):
    encoded_df = features.encode_questions(spark, data_dir)
    assert (
        "_rare_words" not in physical_plan(encoded_df)
        and features.read_test_text(spark, data_dir).read.files
    )
    assert_rows(encoded_df, _reference_encodings(network, texts))


def test_pooled_ngram_and_attention_features(result_of, data_dir, network, texts):
    expected = [
        (qid, vector)
        for qid, _, vector in _reference_encodings(network, texts)
        if vector is not None
    ]
    assert_rows(
        result_of(features.question_ngram_features, data_dir),
        [(qid, x[:300]) for qid, x in expected],
    )
    assert_rows(
        result_of(features.question_attention_features, data_dir),
        [(qid, x[300:]) for qid, x in expected],
    )


@pytest.mark.parametrize("mask_padding", [False, True])
def test_sentence_attention(spark, data_dir, network, texts, mask_padding):
    expected = []
    for qid, text in texts.items():
        if tokenize(text):
            weights = network.attention(network.sentence_vectors(text), "sent")
            expected += [
                (qid, *entry)
                for entry in enumerate(
                    weights / weights.sum() if mask_padding else weights
                )
            ]
    assert_rows(
        features.sentence_attention_weights(spark, data_dir, mask_padding), expected
    )


def test_embed_sentences_writes_full_matrices(
    spark, data_dir, network, sentences, tmp_path
):
    features.embed_sentences(spark, data_dir, f"{tmp_path}/matrices.parquet")
    matrices = {
        (row["qid"], row["sent_pos"]): row["matrix"]
        for row in records(str(tmp_path), "matrices")
    }
    assert len(matrices) == len(sentences)
    for qid, sent_pos, tokens in sentences:
        np.testing.assert_array_equal(
            matrices[qid, sent_pos], network.pad(network.words(tokens), 40)
        )


def test_attention_masks_zero_scores(spark):
    scores = np.array(
        [[1.0, 0.0, 1.0], [0.0, 0.0, 0.0], [-900.0, 0.0, -900.0], [900.0, 1.0, 0.0]]
    )
    expected = np.array([[0.5, 0, 0.5], [0, 0, 0], [0.5, 0, 0.5], [1, 0, 0]])
    np.testing.assert_array_equal(attention_weights(scores), expected)
    df = spark.createDataFrame(
        [(*idx, float(x)) for idx, x in np.ndenumerate(scores)],
        "g int, slot int, score double",
    )
    assert_rows(
        masked_softmax(df, "score", ["g"]).drop("score"),
        [(*idx, x) for idx, x in np.ndenumerate(expected)],
    )


def test_default_shape_matches_supplied_checkpoints(small_dir):
    checkpoint_dims = {
        row["tensor"]: tuple(row["dims"]) for row in records(small_dir, "model_weights")
    }
    assert DEFAULT_SHAPE.dims() == checkpoint_dims
    assert len(ALL_TENSORS) == 34


@pytest.mark.parametrize("dropout", [0.0, 0.5])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(3)
    dims = NetworkShape(
        5, (2, 3), filters=4, recurrent_units=3, attention_units=2, dense_units=(8, 6)
    ).dims()
    weights = {
        name: w + rng.normal(0, 0.2, w.shape)
        for name, w in init_weights(dims, 0).items()
    }
    lengths = np.array([1, 6, 3, 3, 5, 2, 4])
    targets = np.array([1, 0, 1, 0])
    token_ids = rng.integers(0, 9, lengths.sum())
    token_ids[10:13] = token_ids[7:10]
    embeddings = np.vstack([np.zeros(5), rng.normal(size=(8, 5))])
    batch = model.TextBatch(
        embeddings,
        token_ids,
        SequenceLayout(lengths, 6),
        SequenceLayout(np.array([1, 3, 2, 1]), 3),
    )

    def forward(tensors):
        logits, backward = model.text_logits(
            batch, tensors, model.random_dropout(dropout, [1])
        )
        return *model.log_loss(logits, targets, 0.25), backward

    gradients = {}
    _, logit_gradients, backward = forward(weights)
    backward(logit_gradients, gradients)
    for name, values in weights.items():
        direction = rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            forward(weights | {name: values + eps * direction})[0]
            for eps in (1e-6, -1e-6)
        )
        assert np.abs(gradients[name]).max() > 0, name
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4, abs=1e-8
        ), name
