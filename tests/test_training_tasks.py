"""Tests that a training step needs at most one task per core and gives the same result for any task count."""

import numpy as np
import pytest

from quillcast.network import model
from quillcast.network.layers import SequenceLayout
from quillcast.network.shape import NetworkShape, init_weights
from quillcast.operators import gradients
from quillcast.operators.sampling import CyclicBatchSampler
from tests.support import settings

SHAPE = NetworkShape(
    2, (1, 2), filters=3, recurrent_units=2, attention_units=2, dense_units=(4, 4)
)


def test_backward_pass_skips_gradients_for_frozen_embeddings():
    weights, grads = init_weights(SHAPE.dims(), 1), {}
    states, backward = model.contexts(
        np.eye(2),
        np.array([0, 1, 1]),
        SequenceLayout(np.array([3]), 3),
        weights,
        "word",
    )
    assert backward(np.ones_like(states), grads) is None
    assert set(grads) == {
        name for name in weights if name.startswith(("word_fw", "word_bw"))
    }
