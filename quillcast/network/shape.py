"""Names, shapes and initialisation of the network's tensors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quillcast.schemas import VECTOR_WIDTH

Weights = dict[str, np.ndarray]
Dims = dict[str, tuple[int, ...]]

DENSE_TENSORS = ("dense1_w", "dense1_b", "dense2_w", "dense2_b", "out_w", "out_b")


@dataclass(frozen=True)
class NetworkShape:
    """The network's layer sizes. The defaults give 34 tensors and 400 features per question."""

    vector_width: int = VECTOR_WIDTH
    filter_widths: tuple[int, ...] = (3, 4, 5)
    filters: int = 100
    recurrent_units: int = 50
    attention_units: int = 50
    dense_units: tuple[int, int] = (256, 256)

    @property
    def ngram_features(self) -> int:
        return self.filters * len(self.filter_widths)

    @property
    def attention_features(self) -> int:
        return 2 * self.recurrent_units

    def dims(self) -> Dims:
        """Return the shape of every tensor in a complete checkpoint, keyed by name."""
        dims = {}
        units = self.recurrent_units
        attention_units = self.attention_units
        for width in self.filter_widths:
            dims |= {
                f"conv{width}_w": (width, self.vector_width, self.filters),
                f"conv{width}_b": (self.filters,),
            }
        for level, input_dim in (("word", self.vector_width), ("sent", 2 * units)):
            for cell in (f"{level}_fw", f"{level}_bw"):
                dims |= {
                    f"{cell}_gate_w": (input_dim + units, 2 * units),
                    f"{cell}_gate_b": (2 * units,),
                }
                dims |= {
                    f"{cell}_cand_w": (input_dim + units, units),
                    f"{cell}_cand_b": (units,),
                }
            dims[f"{level}_att_w"] = (2 * units, attention_units)
            dims |= {
                f"{level}_att_b": (attention_units,),
                f"{level}_att_u": (attention_units,),
            }
        return dims | self.dense_dims(self.ngram_features + self.attention_features)

    def dense_dims(self, n_features: int) -> Dims:
        """Return the tensor shapes of a dense classifier with ``n_features`` inputs."""
        units1, units2 = self.dense_units
        return dict(
            zip(
                DENSE_TENSORS,
                [
                    (n_features, units1),
                    (units1,),
                    (units1, units2),
                    (units2,),
                    (units2, 1),
                    (1,),
                ],
            )
        )


DEFAULT_SHAPE = NetworkShape()
ALL_TENSORS = tuple(DEFAULT_SHAPE.dims())


def init_weights(dims: Dims, seed: int) -> Weights:
    """Initialise Glorot-uniform weights and zero biases. Gate biases start at 1 so untrained units retain state."""
    rng = np.random.default_rng(seed)

    def init_tensor(name: str, shape: tuple[int, ...]) -> np.ndarray:
        if name.endswith("_b"):
            return np.full(shape, name.endswith("gate_b"))
        fan_sum = math.prod(shape[:-2]) * (shape[-2:][0] + shape[-1])
        return rng.uniform(-1, 1, shape) * math.sqrt(6 / fan_sum)

    return {
        name: init_tensor(name, shape).astype(np.float32)
        for name, shape in dims.items()
    }
