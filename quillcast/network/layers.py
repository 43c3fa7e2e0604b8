"""Dense, convolution, GRU and attention layers.

Each returns its output and a function ``backward(d_output, gradients)``, which stores the layer's parameter
gradients in ``gradients`` and returns the input gradient if an earlier layer needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from quillcast.network.shape import Weights

BackwardFn = Callable[[np.ndarray, Weights], "np.ndarray | None"]
LayerOutput = tuple[np.ndarray, BackwardFn]


class SequenceLayout:
    """The layout of non-empty sequences stored contiguously, each logically padded to length ``slots``.

    Padding is not processed per position: its effect on convolution and attention is the same at every position.
    """

    def __init__(self, lengths: np.ndarray, slots: int):
        self.lengths, self.slots = lengths, slots
        self.starts = np.cumsum(lengths) - lengths
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.filled = np.arange(slots) < lengths[:, None]
        self.longest_first = np.argsort(-lengths, kind="stable")
        # Item indices per time step, longest sequence first, so each step's sequences are a prefix of the previous step's.
        self.columns = [
            self.starts[self.longest_first[:n]] + step
            for step, n in enumerate(self.filled.sum(0))
            if n
        ]

    def padded(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        padded_values = np.full(self.filled.shape, fill_value, values.dtype)
        padded_values[self.filled] = values
        return padded_values

    def pool(self, reduce_op: np.ufunc, items: np.ndarray) -> np.ndarray:
        """Reduce each sequence's item vectors with ``reduce_op``."""
        pooled = items[self.columns[0]]
        for indices in self.columns[1:]:
            reduce_op(
                pooled[: len(indices)], items[indices], out=pooled[: len(indices)]
            )
        return pooled[np.argsort(self.longest_first)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def dense(
    x: np.ndarray,
    weights: Weights,
    name: str,
    relu: bool = True,
    fixed_input: bool = False,
) -> LayerOutput:
    """Apply a fully connected layer. With ``fixed_input``, ``backward`` skips the input gradient."""
    w = weights[f"{name}_w"]
    y = x @ w + weights[f"{name}_b"]

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray | None:
        dy = dy * (y > 0) if relu else dy
        gradients[f"{name}_w"], gradients[f"{name}_b"] = x.T @ dy, dy.sum(0)
        return None if fixed_input else dy @ w.T

    return np.maximum(y, 0) if relu else y, backward


def convolution(
    embeddings: np.ndarray,
    ids: np.ndarray,
    layout: SequenceLayout,
    weights: Weights,
    name: str,
) -> LayerOutput:
    """Apply a 1D convolution with max-over-time pooling and ReLU to ``embeddings[ids]``.

    ``embeddings[0]`` is the all-zero padding vector.
    """
    w = weights[f"{name}_w"]
    kernel_size, _, n_filters = w.shape
    responses = embeddings @ w
    padded_ids = layout.padded(ids, 0)[layout.longest_first]

    def iter_window_scores() -> Iterator[np.ndarray]:
        """Yield scores up to each sequence's first all-padding window; later windows would score the same."""
        for start in range(min(len(layout.columns), layout.slots - kernel_size) + 1):
            windows = padded_ids[: np.count_nonzero(layout.lengths >= start), start:]
            scores = responses[0].take(windows[:, 0], 0)
            for offset in range(1, kernel_size):
                scores += responses[offset].take(windows[:, offset], 0)
            yield scores

    max_scores = np.full((len(padded_ids), n_filters), -np.inf, responses.dtype)
    for scores in iter_window_scores():
        np.maximum(max_scores[: len(scores)], scores, out=max_scores[: len(scores)])
    y = np.maximum(max_scores + weights[f"{name}_b"], 0)[
        np.argsort(layout.longest_first)
    ]

    def backward(dy: np.ndarray, gradients: Weights) -> None:
        dy = (dy * (y > 0))[layout.longest_first]
        argmax = np.zeros(max_scores.shape, np.min_scalar_type(layout.slots))
        for start, scores in enumerate(iter_window_scores()):
            argmax_view = argmax[: len(scores)]
            np.maximum(
                argmax_view,
                (scores == max_scores[: len(scores)]) * argmax_view.dtype.type(start),
                out=argmax_view,
            )
        flat_argmax = argmax + np.arange(0, padded_ids.size, layout.slots)[:, None]
        d_responses = np.empty((kernel_size, len(embeddings) * n_filters), dy.dtype)
        for offset in range(kernel_size):
            scatter_indices = padded_ids.ravel()[offset:].take(
                flat_argmax
            ) * n_filters + np.arange(n_filters)
            d_responses[offset] = np.bincount(
                scatter_indices.ravel(), dy.ravel(), len(embeddings) * n_filters
            )
        gradients[f"{name}_w"] = embeddings.T @ d_responses.reshape(responses.shape)
        gradients[f"{name}_b"] = dy.sum(0)

    return y, backward


def gru(
    embeddings: np.ndarray,
    ids: np.ndarray,
    step_indices: list[np.ndarray],
    weights: Weights,
    name: str,
    fixed_input: bool = False,
) -> LayerOutput:
    """Run a GRU over ``embeddings[ids]`` in ``step_indices`` order and return the hidden state after each item.

    With ``fixed_input``, ``backward`` skips the input gradient.
    """
    input_size = embeddings.shape[1]
    units = len(weights[f"{name}_cand_b"])
    w = np.hstack([weights[f"{name}_gate_w"], weights[f"{name}_cand_w"]])
    gate_w, cand_w = np.hsplit(w[input_size:], [2 * units])
    input_proj = embeddings @ w[:input_size] + np.append(
        weights[f"{name}_gate_b"], weights[f"{name}_cand_b"]
    )
    state_shape = max(map(len, step_indices)), units

    def iter_steps() -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's activations. The backward pass recomputes them, so inference need not store gates."""
        state = np.zeros(state_shape, input_proj.dtype)
        for indices in step_indices:
            x = input_proj.take(ids[indices], 0)
            h = state[: len(indices)].copy()
            gates = sigmoid(x[:, : 2 * units] + h @ gate_w)
            reset, update = gates[:, :units], gates[:, units:]
            candidate = np.tanh(x[:, 2 * units :] + (reset * h) @ cand_w)
            state[: len(indices)] = new_h = candidate + update * (h - candidate)
            yield indices, new_h, h, reset, update, candidate

    y = np.empty((len(ids), units), input_proj.dtype)
    for indices, new_h, *_ in iter_steps():
        y[indices] = new_h

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray | None:
        d_input_proj = np.empty((len(ids), 3 * units), dy.dtype)
        d_state = np.zeros(state_shape, dy.dtype)
        d_recurrent = np.zeros_like(w[input_size:])
        for indices, _, h, reset, update, candidate in reversed(list(iter_steps())):
            dh = d_state[: len(indices)] + dy[indices]
            d_candidate = dh * (1 - update) * (1 - candidate**2)
            d_gated = d_candidate @ cand_w.T
            d_gates = np.hstack(
                [
                    d_gated * h * reset * (1 - reset),
                    dh * (h - candidate) * update * (1 - update),
                ]
            )
            d_state[: len(indices)] = dh * update + d_gated * reset + d_gates @ gate_w.T
            d_input_proj[indices] = np.hstack([d_gates, d_candidate])
            d_recurrent += np.hstack([h.T @ d_gates, (reset * h).T @ d_candidate])
        dw = np.vstack([embeddings.take(ids, 0).T @ d_input_proj, d_recurrent])
        gradients[f"{name}_gate_w"], gradients[f"{name}_cand_w"] = np.hsplit(
            dw, [2 * units]
        )
        gradients[f"{name}_gate_b"], gradients[f"{name}_cand_b"] = np.hsplit(
            d_input_proj.sum(0), [2 * units]
        )
        return None if fixed_input else d_input_proj @ w[:input_size].T

    return y, backward


def attention_scores(
    h: np.ndarray, layout: SequenceLayout, weights: Weights, name: str
) -> LayerOutput:
    """Compute the attention score of every position, including padding, as a sequences-by-positions matrix."""
    w, u = weights[f"{name}_w"], weights[f"{name}_u"]
    h = np.vstack([h, np.zeros_like(h[0])])
    keys = np.tanh(h @ w + weights[f"{name}_b"])
    scores = keys @ u

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray:
        d_scores = np.append(dy[layout.filled], dy[~layout.filled].sum())
        d_keys = np.outer(d_scores, u) * (1 - keys**2)
        gradients.update(
            {
                f"{name}_w": h.T @ d_keys,
                f"{name}_b": d_keys.sum(0),
                f"{name}_u": d_scores @ keys,
            }
        )
        return d_keys[:-1] @ w.T

    return layout.padded(scores[:-1], scores[-1]), backward


def attention_weights(scores: np.ndarray) -> np.ndarray:
    """Apply a masked softmax to each row. Scores of exactly 0 are masked and get zero weight."""
    masked = np.where(scores != 0, scores, -np.inf)
    masked = np.exp(masked - np.nan_to_num(masked.max(1, keepdims=True)))
    return masked / np.maximum(masked.sum(1, keepdims=True), 1)


def attention(
    h: np.ndarray, layout: SequenceLayout, weights: Weights, name: str
) -> LayerOutput:
    """Compute the attention-weighted sum of each sequence's vectors. Padding receives weight but contributes zeros."""
    scores, scores_backward = attention_scores(h, layout, weights, name)
    attn_weights = attention_weights(scores)
    item_weights = attn_weights[layout.filled][:, None]

    def backward(dy: np.ndarray, gradients: Weights) -> np.ndarray:
        dy = dy[layout.owners]
        d_attn_weights = layout.padded((dy * h).sum(1), 0)
        d_scores = attn_weights * (
            d_attn_weights - (attn_weights * d_attn_weights).sum(1, keepdims=True)
        )
        return item_weights * dy + scores_backward(d_scores, gradients)

    return layout.pool(np.add, item_weights * h), backward
