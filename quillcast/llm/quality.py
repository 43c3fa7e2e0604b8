"""Score document quality with a factorisation machine trained on labelled documents.

The features are hashed words, structural statistics and selected metadata columns. Pairwise interactions let a
feature's effect depend on context: uppercase text means something different in a title than across a whole page.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from quillcast.llm.factorisation import (
    NUM_FEATURES,
    FactorisationMachine,
    TrainingConfig,
    SparseRows,
    fit_factorisation_machine,
)
from quillcast.llm.tables import document_id, checkpoint_to_parquet, sanitised_text
from quillcast.llm.tasks import (
    WorkerSingleton,
    owners,
    raw_bytes,
    splitmix64,
    text_slices,
)
from quillcast.llm.words import split_on_whitespace
from quillcast.operators.columns import require_columns
from quillcast.operators.joins import lookup_join

MIN_QUALITY_SCORE = 0.3
MAX_EXAMPLES = 200_000

# All remaining bytes, mostly non-ASCII, form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Each statistic is in [0, 1] and is linearly interpolated between the two nearest knots, allowing a non-linear effect.
_KNOTS = 17
# Feature 0 is the bias term, followed by the knots. Words and metadata are hashed into separate index ranges.
_METADATA_FEATURE_RANGE = range(1024, 5120)
_WORD_FEATURE_RANGE = range(_METADATA_FEATURE_RANGE.stop, NUM_FEATURES)
_KEY_BITS = 40


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the ``metadata`` columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    fitting: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the full text of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    If there are more than ``max_examples`` labels, roughly that many are sampled by id hash. Numeric ``metadata``
    columns are bucketed by order of magnitude and all others are categorical; null is its own category.

    Null ids, other label values and labels with no matching document are ignored. Conflicting labels resolve to 0.
    Duplicate documents count as separate examples. With no training examples (e.g. empty tables), every text scores
    0.5. Other columns are ignored.
    """
    valid_labels = labels.select(
        document_id(), col("quality").cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    valid_labels = checkpoint_to_parquet(
        valid_labels.withColumnRenamed("doc_id", "key"), "quality-labels"
    )
    n_labels = valid_labels.count()
    sample = valid_labels.where(
        pmod(xxhash64("key"), lit(max(1, n_labels))) < max_examples
    )

    inputs = documents.select(
        document_id(), sanitised_text(), _metadata_hashes(documents, metadata)
    )
    examples = lookup_join(
        inputs.toDF("key", "text", "metadata"), sample, ["key"], "inner"
    )
    features = _make_feature_udf(SparseRows.packed, "binary")("text", "metadata").alias(
        "features"
    )
    machine = fit_factorisation_machine(
        examples.select("key", features, "label"), min(n_labels, max_examples), fitting
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality.

    The score depends only on the full text and the model's metadata columns. Null text is scored as empty text, based
    on its lack of structure. Rows are scored independently without a shuffle: duplicates are preserved, empty input
    gives empty output, and other columns pass through. An existing ``score`` column is replaced.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, keeping_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``keeping_score``, preserving all columns."""
    return documents.where(_score(documents, model) >= keeping_score)


def extract_document_features(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Extract sparse features from texts and metadata hashes shaped [text, column]. Word features are L2-normalised."""
    words = split_on_whitespace(texts)
    n_texts = len(texts)
    hashes = words.distinct_hashes()[words.codes]
    text_ids = owners(words.offsets)
    n_words = np.diff(words.offsets)
    term_text_ids, term_hashes, term_counts = _count_text_key_pairs(text_ids, hashes)
    same_text = text_ids[1:] == text_ids[:-1]
    bigram_text_ids, _, _ = _count_text_key_pairs(
        text_ids[1:][same_text], (splitmix64(hashes[:-1]) + hashes[1:])[same_text]
    )
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)

    word_counts = [
        np.bincount(term_text_ids, minlength=n_texts),
        np.bincount(bigram_text_ids, minlength=n_texts),
        max_term_counts,
    ]
    statistics = np.array(
        [
            *(word_counts / np.maximum(n_words, 1)),
            *_extract_layout_features(texts, n_words),
        ]
    ).clip(0, 1)
    positions = statistics * (_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _KNOTS - 2)
    knot_features = (
        1 + lower_knots + _KNOTS * np.arange(len(positions))[:, None]
    ).ravel()
    upper_weights = (positions - lower_knots).ravel()
    knot_text_ids = np.tile(np.arange(n_texts), len(positions))
    return SparseRows.of_entries(
        [
            (np.arange(n_texts), np.zeros(n_texts, np.int64), np.ones(n_texts)),
            (knot_text_ids, knot_features, (1 - upper_weights) / 2),
            (knot_text_ids, knot_features + 1, upper_weights / 2),
            (
                np.repeat(np.arange(n_texts), metadata.shape[1]),
                _hash_to_feature_index(_METADATA_FEATURE_RANGE, metadata.ravel()),
                np.ones(metadata.size),
            ),
            (
                term_text_ids,
                _hash_to_feature_index(_WORD_FEATURE_RANGE, term_hashes),
                np.sqrt(term_counts / n_words[term_text_ids]),
            ),
        ]
    )


def _extract_layout_features(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Compute byte-class and distinct-line ratios, and log-scaled text, mean word and mean line lengths."""
    (data, offsets), n_classes = raw_bytes(texts), len(_BYTE_CLASSES) + 1
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    n_bytes = np.diff(offsets)
    class_counts = np.array(
        [
            np.bincount(part, minlength=n_classes)
            for part in np.split(byte_classes, offsets[1:-1])
        ]
    )
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    line_codes = lines.values.dictionary_encode().indices.to_numpy()
    n_lines, (line_text_ids, _, _) = np.diff(line_offsets), _count_text_key_pairs(
        owners(line_offsets), line_codes
    )
    return [
        *np.sqrt(class_counts.T / np.maximum(n_bytes, 1)),
        np.bincount(line_text_ids, minlength=len(texts)) / n_lines,
        np.log2(1 + n_words) / 16,
        np.log2(1 + n_bytes / np.maximum(n_words, 1)) / 6,
        np.log2(1 + n_words / n_lines) / 12,
    ]


def _count_text_key_pairs(
    text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, key) pairs and their counts, truncating keys to the low ``_KEY_BITS`` bits."""
    pairs, counts = np.unique(
        text_ids << _KEY_BITS | keys.astype(np.int64) & 2**_KEY_BITS - 1,
        return_counts=True,
    )
    return pairs >> _KEY_BITS, pairs & 2**_KEY_BITS - 1, counts


def _hash_to_feature_index(feature_range: range, hashes: np.ndarray) -> np.ndarray:
    return feature_range.start + hashes % len(feature_range)


def _metadata_hashes(documents: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(f"`{name}`")
        if isinstance(documents.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(1 + F.abs(value.cast("double"))))
        return xxhash64(lit(name), value.cast("string"), value.isNull())

    require_columns(documents.columns, columns, "the documents")
    return array(*map(hash_column, columns)).cast("array<long>")


def _make_feature_udf(
    transform: Callable[[SparseRows], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build a UDF over text and metadata hashes that extracts features and applies ``transform``, slice by slice."""

    def process_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        hashes = metadata.flatten().to_numpy().reshape(len(texts), len(metadata[0]))
        return pa.concat_arrays(
            [
                transform(extract_document_features(texts[part], hashes[part]))
                for part in text_slices(texts)
            ]
        )

    return arrow_udf(process_batch, return_type)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    worker_model = WorkerSingleton(
        documents.sparkSession, FactorisationMachine, *model.machine
    )
    score_udf = _make_feature_udf(
        lambda features: pa.array(worker_model.get().probabilities(features)), "double"
    )
    return score_udf(sanitised_text(), _metadata_hashes(documents, model.metadata))
