"""Toxicity scoring from the log-likelihood ratio (LLR) between a toxic and a non-toxic Kneser-Ney model.

Each model uses word trigrams (``phrase_models``) and backs off to character n-grams (``kneser_ney``).
The LLR is normalized by text length and calibrated to a probability with a logistic curve. The curve is fitted to
the out-of-fold LLRs of the labelled texts, so it reflects how unseen texts behave.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from quillcast.llm.kneser_ney import (
    ClassPair,
    CharNgramModel,
    fit_class_models,
    count_ngrams,
    select_discriminative_ngrams,
    collect_ngram_counts,
)
from quillcast.llm.phrase_models import (
    PhraseCounts,
    PhraseModel,
    count_phrases,
    fit_phrase_models,
)
from quillcast.llm.tables import document_id, sanitised_text
from quillcast.llm.tasks import WorkerSingleton, make_text_udf, text_slices
from quillcast.llm.words import split_normalized_words
from quillcast.session import run_in_parallel, materialize

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 200_000
MAX_NGRAMS = 2_000_000
NUM_FOLDS = 4
# Smoothing term added to every word count, so that one unusual word cannot dominate a very short text's score.
PRIOR_WORDS = 50

_TEXTS_PER_TASK = 1000


class ToxicityModel(NamedTuple):
    """Character and phrase contrast models (toxic minus non-toxic), with a linear mapping from LLR to logit."""

    contrast: CharNgramModel
    phrases: PhraseModel
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.slope * log_likelihood_ratios(self.contrast, self.phrases, texts)
            + self.intercept
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Fit a model on the full texts of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    A class with more than ``max_examples`` labels is downsampled to about that many by a hash of the id. The models
    are exact for their training sample and grow with it. To keep them small enough to broadcast, the sample is halved,
    with a warning, until neither the discriminative byte n-grams nor the word n-grams exceed ``max_ngrams``.

    Null ids, other label values and labels without a document are ignored; conflicting labels resolve to toxic.
    Duplicate non-toxic texts all count, but toxic texts are deduplicated, since otherwise all of their wording would
    look toxic. If a class has no examples, every text gets the same score: near 0 without toxic examples (including
    empty input), and near 1 with only toxic ones. Other columns are ignored, regardless of name.
    """
    class_pairs = [_classes_excluding_fold(fold) for fold in (None, *range(NUM_FOLDS))]
    for toxic_df, non_toxic_df in _iter_halved_samples(documents, labels, max_examples):
        if counts := _count_discriminative_ngrams(
            toxic_df, non_toxic_df, class_pairs, max_ngrams
        ):
            break
        warnings.warn(
            f"the toxicity models need over {max_ngrams} n-grams, so half the examples are left out"
        )

    contrast, *fold_contrasts = _build_contrast_models(*counts, class_pairs)
    shared_fold_contrasts = WorkerSingleton(
        documents.sparkSession, list, fold_contrasts
    )

    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held_out_fold, fold_contrast in enumerate(shared_fold_contrasts.get()):
                rows = batch.filter(batch["group"].to_numpy() // 2 == held_out_fold)
                for chunk in text_slices(rows["text"]):
                    llrs = log_likelihood_ratios(
                        *fold_contrast, rows["text"][chunk]
                    ).round(3)
                    yield pa.record_batch(
                        {"gap": llrs, "toxic": rows["group"][chunk].to_numpy() % 2}
                    )

    scored_df = toxic_df.union(non_toxic_df).mapInArrow(
        score_out_of_fold, "gap double, toxic long"
    )
    histogram = scored_df.groupBy("gap", "toxic").count().toArrow()
    columns = histogram.sort_by([("gap", "ascending"), ("toxic", "ascending")]).columns
    return ToxicityModel(
        *contrast, *_calibrate(*(column.to_numpy() for column in columns))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic. The score depends only on the text.

    Null, empty and wordless texts are scored with an LLR of 0. Rows are scored independently, without a shuffle:
    duplicates are preserved, empty input stays empty, and other columns pass through, including nulls. An existing
    ``score`` column is replaced.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.where(_score(documents, model) < threshold)


def log_likelihood_ratios(
    char_model: CharNgramModel, phrase_model: PhraseModel, texts: pa.Array
) -> np.ndarray:
    words = split_normalized_words(texts)
    llrs = words.totals(
        char_model.log_likelihoods(words.distinct)
    ) + phrase_model.log_gains_of(words)
    return llrs / (np.diff(words.offsets) + PRIOR_WORDS)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    shared_model = WorkerSingleton(documents.sparkSession, ToxicityModel, *model)
    return make_text_udf(
        lambda texts: pa.array(shared_model.get().scores(texts)), "double"
    )(sanitised_text())


def _iter_halved_samples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> Iterator[list[DataFrame]]:
    """Yield toxic and non-toxic samples, starting at up to about ``max_examples`` per class and halving each time.

    Each sample has the columns ``text`` and ``group``, where ``group`` is ``2 * fold + label``.
    """
    labels_df = labels.select(document_id(), col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(labels_df.groupBy("toxic").count().collect())
    bucket = pmod(
        xxhash64("doc_id"),
        when(col("toxic") == 1, class_sizes.get(1, 1)).otherwise(class_sizes.get(0, 1)),
    )
    texts_df = documents.select(document_id(), sanitised_text().alias("text"))
    # Assign duplicate texts to the same fold to prevent label leakage.
    group = (2 * pmod(xxhash64("text"), lit(NUM_FOLDS)) + col("toxic")).alias("group")
    sample_size = min(max_examples, max(class_sizes.values(), default=0))
    for halvings in range(sample_size.bit_length() + 1):
        sampled = (
            labels_df.where(
                (bucket < sample_size >> halvings) & (col("toxic") == label)
            )
            for label in (1, 0)
        )
        toxic_df, non_toxic_df = (
            texts_df.join(broadcast(ids), "doc_id").select("text", group)
            for ids in sampled
        )
        n_partitions = (
            min(sample_size >> halvings, class_sizes.get(1, 0)) // _TEXTS_PER_TASK + 1
        )
        yield [materialize(toxic_df.distinct().coalesce(n_partitions)), non_toxic_df]


def _classes_excluding_fold(held_out_fold: int | None) -> ClassPair:
    non_toxic_groups = [2 * fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    return ClassPair([group + 1 for group in non_toxic_groups], non_toxic_groups)


def _count_discriminative_ngrams(
    toxic_df: DataFrame,
    non_toxic_df: DataFrame,
    class_pairs: list[ClassPair],
    max_ngrams: int,
) -> tuple[DataFrame, PhraseCounts] | None:
    """Count the discriminative byte and word n-grams. Return None if either kind exceeds ``max_ngrams``."""
    byte_ngram_job = partial(count_ngrams, toxic_df.union(non_toxic_df), 2 * NUM_FOLDS)
    word_ngram_job = partial(
        count_phrases, toxic_df, non_toxic_df, class_pairs, max_ngrams
    )
    ngrams, phrase_counts = run_in_parallel(
        toxic_df.sparkSession, lambda job: job(), [byte_ngram_job, word_ngram_job]
    )
    if phrase_counts is None:
        return None
    ngram_counts_df = select_discriminative_ngrams(
        ngrams, class_pairs, phrase_counts.last_words()
    )
    return (
        (ngram_counts_df, phrase_counts)
        if ngram_counts_df.count() <= max_ngrams
        else None
    )


def _build_contrast_models(
    ngram_counts_df: DataFrame,
    phrase_counts: PhraseCounts,
    class_pairs: list[ClassPair],
) -> Iterator[tuple[CharNgramModel, PhraseModel]]:
    ngram_counts = collect_ngram_counts(ngram_counts_df, class_pairs)
    for classes in class_pairs:
        char_models = fit_class_models(ngram_counts, classes)
        yield tuple(
            toxic - non_toxic
            for toxic, non_toxic in (
                char_models,
                fit_phrase_models(phrase_counts, classes, char_models),
            )
        )


def _calibrate(
    llrs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the coefficients finite on separable data."""
    n_toxic = counts[labels == 1].sum()
    n_non_toxic = counts[labels == 0].sum()
    if not n_toxic or not n_non_toxic:
        return 0.0, 10.0 if n_toxic else -10.0
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    design = np.column_stack([llrs, np.ones(len(llrs))])
    baseline_coef = np.array([0, np.log(n_toxic / n_non_toxic)])

    def log_loss(coef: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ coef) - targets * (design @ coef))

    coef = baseline_coef
    for _ in range(100):
        probs = _sigmoid(design @ coef)
        hessian = design.T @ (
            design * (counts * probs * (1 - probs))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
        if np.abs(step).max() < 1e-6:
            break
        coef = min((coef + step / 2**halvings for halvings in range(12)), key=log_loss)
    return tuple((coef if coef[0] > 0 else baseline_coef).tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
