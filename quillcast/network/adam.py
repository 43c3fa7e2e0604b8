"""Training state and the Adam optimizer update (Kingma and Ba 2015)."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

from quillcast.network.shape import Weights
from quillcast.settings import DEFAULT_SETTINGS, ModelSettings

BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class Checkpoint:
    """The weights at a training step, with each trained tensor's first and second moments after ``updates`` updates."""

    step: int
    weights: Weights
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    updates: int = 0
    settings: ModelSettings = DEFAULT_SETTINGS

    def after(self, gradients: Weights, learning_rate: float) -> Checkpoint:
        """Return the checkpoint after one bias-corrected Adam step. Tensors without a gradient are unchanged.

        If any weight or moment would become infinite or NaN, the update is skipped and only ``step`` advances.
        """
        weights = dict(self.weights)
        moments = {}
        updates = self.updates + 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments.get(name, (0, 0))
            first_moment = BETA1 * first_moment + (1 - BETA1) * gradient
            second_moment = BETA2 * second_moment + (1 - BETA2) * gradient**2
            denominator = np.sqrt(second_moment / (1 - BETA2**updates)) + EPSILON
            weights[name] = (
                weights[name]
                - learning_rate / (1 - BETA1**updates) * first_moment / denominator
            )
            moments[name] = first_moment, second_moment
            if not (
                np.isfinite(weights[name]).all() and np.isfinite(second_moment).all()
            ):
                return replace(self, step=self.step + 1)
        return Checkpoint(self.step + 1, weights, moments, updates, self.settings)
