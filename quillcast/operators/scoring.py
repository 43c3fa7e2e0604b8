"""Batch inference: logits, probabilities and predicted classes for questions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillcast.functions.numeric import sigmoid
from quillcast.functions.scores import LOGIT_THRESHOLD, predicted_class
from quillcast.network.layers import LayerOutput
from quillcast.network.model import Dropout, dense_logits, no_dropout, text_logits
from quillcast.network.shape import DENSE_TENSORS, Weights
from quillcast.operators.arrow import map_chunks, to_lists, to_matrix
from quillcast.operators.embeddings import TEXT_COLUMNS, EmbeddedText, TextReader
from quillcast.operators.encoders import broadcast_weights

# Floating-point error in matrix products varies with a row's batch position. Rounding keeps identical texts tied.
_LOGIT_DECIMALS = 10

ForwardFn = Callable[[pa.RecordBatch, Weights, Dropout], LayerOutput]


@dataclass(frozen=True)
class Examples:
    """Input rows for scoring or training: text for the full network, or features for the dense layers only."""

    rows: DataFrame
    inputs: tuple[str, ...]
    forward: ForwardFn
    tensors: tuple[str, ...] | None = None
    read: TextReader | None = None

    @classmethod
    def from_text(cls, text: EmbeddedText) -> Examples:
        read = text.read

        def forward(
            chunk: pa.RecordBatch, weights: Weights, dropout: Dropout
        ) -> LayerOutput:
            return text_logits(read(chunk, weights["out_b"].dtype), weights, dropout)

        return cls(text.rows, TEXT_COLUMNS, forward, read=read)

    @classmethod
    def from_features(cls, df: DataFrame, double: bool = False) -> Examples:
        """Build examples from ``features``, given as arrays or packed with the same ``double`` setting."""

        def forward(
            chunk: pa.RecordBatch, weights: Weights, dropout: Dropout
        ) -> LayerOutput:
            features = to_matrix(chunk["features"], double).astype(
                weights["out_b"].dtype, copy=False
            )
            return dense_logits(features, weights, dropout, fixed_features=True)

        return cls(df, ("features",), forward, DENSE_TENSORS)

    def needed(self, weights: Weights) -> Weights:
        """Return the tensors required to compute logits for these rows."""
        return {name: weights[name] for name in self.tensors or weights}

    def logits(self, weights: Weights) -> DataFrame:
        """Replace the input columns with ``logit``, which is null for a question without sentences."""
        return (
            self.logits_of_each([weights])
            .withColumn("logit", col("logits")[0])
            .drop("logits")
        )

    def logits_of_each(self, models: Sequence[Weights]) -> DataFrame:
        """Like ``logits``, but score several models in one pass. The ``logits`` array has one entry per model.

        Word vectors are looked up once per chunk of text and shared by all models.
        """
        read = self.read
        forward = text_logits if self.read else self.forward
        broadcasts = [
            broadcast_weights(self.rows.sparkSession, self.needed(weights))
            for weights in models
        ]

        def score_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
            inputs = read(chunk) if read else chunk
            logits = [
                forward(inputs, weights.value, no_dropout)[0] for weights in broadcasts
            ]
            return [to_lists(np.column_stack(logits).round(_LOGIT_DECIMALS))]

        return map_chunks(self.rows, self.inputs, score_chunk, "logits array<double>")


def with_predictions(
    scored: DataFrame, threshold: float = LOGIT_THRESHOLD
) -> DataFrame:
    """Replace ``logit`` with ``probability`` and ``prediction``. The threshold applies to the logit."""
    logit = col("logit")
    output_cols = {
        "probability": sigmoid(logit),
        "prediction": predicted_class(logit, threshold),
    }
    return scored.withColumns(output_cols).drop("logit")
