"""Character-level interpolated Kneser-Ney language models for two classes with shared counts.

The models predict each UTF-8 byte of a word from up to seven preceding bytes, so they recognise inflected and misspelt
forms in any language. Words are padded with a space at each end, and each n-gram's bytes are packed into one integer.

Kneser-Ney counts are computed once over both classes. If an n-gram's frequency differs significantly between the
classes, its count is reweighted per class. All other n-grams, including all rare ones, keep the shared count in both
models. The minority class therefore models ordinary words as well as the majority class does, and those words cancel
out of the likelihood ratio.

There is no minimum frequency cutoff. All n-grams are counted into a distributed table, and only those that cancel
exactly are filtered out before the counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    explode,
    lit,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from quillcast.llm.tables import filter_by_key, checkpoint_to_parquet
from quillcast.llm.tasks import owners, positions_within_rows, raw_bytes, text_slices
from quillcast.llm.words import split_normalized_words
from quillcast.operators.arrow import chunks
from quillcast.session import materialize

ORDER = 8
DISCOUNT = 0.75
# Unseen words back off to the lowest-order n-grams, so those orders are never treated as class-specific.
SHARED_ORDERS = 3
# An n-gram is class-specific if a G-test (p = 0.001) shows it is over MIN_ODDS_RATIO times as frequent in one class.
MIN_ODDS_RATIO = 3.0
MIN_G_STATISTIC = 10.83

_MASKS = np.array([2 ** (8 * order) - 1 for order in range(ORDER + 1)], np.uint64)
_WORDS_PER_CHUNK = 10_000


class ClassPair(NamedTuple):
    """The indices of the example groups that make up each of two classes."""

    first: Sequence[int]
    second: Sequence[int]

    def totals(self, by_group: np.ndarray) -> np.ndarray:
        """Sum an array of shape [..., group] into per-class totals of shape [class, ...]."""
        return np.array([by_group[..., groups].sum(axis=-1) for groups in self])


class NgramCounts(NamedTuple):
    """Counts for n-grams in ascending order, starting with the empty n-gram.

    For each n-gram, the table also contains its suffixes and all other n-grams with the same context.

    ``counts`` holds Kneser-Ney counts: raw occurrences for the longest n-grams, and continuation counts (the number of
    distinct preceding bytes) for the rest. ``uses`` holds occurrences per group.
    """

    grams: np.ndarray
    counts: np.ndarray
    uses: np.ndarray


def count_ngrams(examples: DataFrame, groups: int) -> DataFrame:
    """Count n-gram occurrences per group from the ``text`` and ``group`` columns.

    Returns one row per ``gram``, with its next lower-order suffix in ``shorter``. Words are deduplicated within each
    text so that a single text cannot skew the counts.
    """
    count_cols = [f"uses_{group}" for group in range(groups)]
    count_schema = ", ".join(f"{name} long" for name in count_cols)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = split_normalized_words(chunk["text"])
            pair_keys = np.sort(
                words.codes.astype(np.int64) * len(chunk) + owners(words.offsets)
            )
            word_idx, text_idx = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(chunk)
            )
            vocab_size = len(words.distinct)
            occurrences = np.bincount(
                chunk["group"].to_numpy()[text_idx] * vocab_size + word_idx,
                minlength=groups * vocab_size,
            )
            yield pa.record_batch(
                [words.distinct, *occurrences.reshape(groups, vocab_size)],
                names=["word", *count_cols],
            )

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _WORDS_PER_CHUNK):
            longest, orders, word_idx = _longest_ngrams(chunk["word"])
            for order in range(1, ORDER + 1):
                grams, gram_idx = np.unique(
                    longest[orders >= order] & _MASKS[order], return_inverse=True
                )
                source_rows = word_idx[orders >= order]
                occurrences = [
                    np.bincount(gram_idx, chunk[name].to_numpy()[source_rows]).astype(
                        np.int64
                    )
                    for name in count_cols
                ]
                keys = [
                    grams.view(np.int64),
                    (grams & _MASKS[order - 1]).view(np.int64),
                ]
                yield pa.record_batch(
                    [*keys, *occurrences], names=["gram", "shorter", *count_cols]
                )

    word_counts = (
        examples.mapInArrow(count_partition_words, f"word binary, {count_schema}")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    partial_counts = word_counts.sortWithinPartitions("word").mapInArrow(
        count_partition_ngrams, f"gram long, shorter long, {count_schema}"
    )
    return checkpoint_to_parquet(
        partial_counts.groupBy("gram", "shorter").agg(*sum_exprs), "ngrams"
    )


def select_discriminative_ngrams(
    ngrams: DataFrame, class_pairs: Sequence[ClassPair], words: pa.Array | None = None
) -> DataFrame:
    """Return the subset of Kneser-Ney counts needed to preserve the likelihood ratios of each class pair.

    Two models can differ only after a context that has a reweighted context as a suffix. Evaluating them there requires
    every n-gram that extends that context or one of its suffixes. If ``words`` is given, the subset also preserves the
    absolute likelihoods of those words.
    """
    suffixes = ngrams.select(_context().alias("context")).select(
        "context", _explode_suffixes("context").alias("ending")
    )
    affected_contexts = filter_by_key(
        suffixes, col("ending"), _contexts_to_reweight(ngrams, class_pairs), "semi"
    )
    required_contexts = affected_contexts.select(_explode_suffixes("context")).union(
        ngrams.where("shorter = 0").select("shorter")
    )
    if words:
        word_contexts = np.unique(
            (_longest_ngrams(words)[0] >> np.uint64(8))[:, None] & _MASKS[1:ORDER]
        )
        required_contexts = required_contexts.union(
            ngrams.sparkSession.createDataFrame(
                pa.table({"context": word_contexts.view(np.int64)})
            )
        )
    return kneser_ney_counts(ngrams, required_contexts)


def kneser_ney_counts(
    ngrams: DataFrame, contexts: DataFrame | None = None
) -> DataFrame:
    """Compute the Kneser-Ney ``count`` and per-group occurrences of each ``gram``.

    If the single-column DataFrame ``contexts`` is given, keep only n-grams with one of those contexts.
    """
    count_cols = _occurrence_columns(ngrams)
    is_longest = _is_word_start() | (shiftrightunsigned("gram", 8 * (ORDER - 1)) > 0)
    raw_counts = ngrams.select(
        "gram",
        when(is_longest, sum(map(col, count_cols))).otherwise(0).alias("count"),
        *count_cols,
    )
    continuation_counts = ngrams.where("shorter != 0").select(
        col("shorter").alias("gram"), lit(1).alias("count")
    )
    all_counts = raw_counts.unionByName(continuation_counts, allowMissingColumns=True)
    if contexts is not None:
        all_counts = filter_by_key(all_counts, _context(), contexts, "semi")
    return materialize(
        all_counts.groupBy("gram").agg(
            *[F.sum(name).alias(name) for name in ("count", *count_cols)]
        )
    )


def collect_ngram_counts(
    counts_df: DataFrame, class_pairs: Sequence[ClassPair] = ()
) -> NgramCounts:
    """Collect Kneser-Ney counts to the driver as arrays. The caller must check the table's size first.

    Per-group occurrences make up 80% of the table, but comparing classes needs them only for unigrams and
    class-specific n-grams. If ``class_pairs`` is given, the other occurrences are not collected and default to zero.
    """
    grams, counts = (
        np.append(0, column.to_numpy())
        for column in counts_df.select("gram", "count").toArrow().columns
    )
    grams, sort_idx = np.unique(grams.view(np.uint64), return_index=True)
    occurrences_df = counts_df.drop("count")
    if class_pairs:
        occurrences_df = occurrences_df.where(_context() == 0).union(
            _filter_class_specific_ngrams(occurrences_df, class_pairs)
        )
    keys, *by_group = (column.to_numpy() for column in occurrences_df.toArrow().columns)
    occurrences = np.zeros((len(grams), len(by_group)), np.int64)
    occurrences[np.searchsorted(grams, keys.view(np.uint64))] = np.column_stack(
        by_group
    )
    return NgramCounts(grams, counts[sort_idx], occurrences)


def _filter_class_specific_ngrams(
    ngrams: DataFrame, class_pairs: Sequence[ClassPair]
) -> DataFrame:
    """Keep the n-grams that are class-specific for at least one class pair."""
    count_cols = _occurrence_columns(ngrams)
    group_sizes = np.array(
        ngrams.where(_context() == 0)
        .agg(*[zeroifnull(F.sum(name)) for name in count_cols])
        .first()
    )

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, occurrences = batch["gram"].to_numpy().view(
                np.uint64
            ), np.column_stack([batch[name] for name in count_cols])
            masks = [
                _class_specific_mask(
                    grams, pair.totals(occurrences), pair.totals(group_sizes)
                )
                for pair in class_pairs
            ]
            yield batch.filter(np.any(masks, axis=0))

    return ngrams.mapInArrow(filter_partition, ngrams.schema)


def _contexts_to_reweight(
    ngrams: DataFrame, class_pairs: Sequence[ClassPair]
) -> DataFrame:
    """Return the contexts of class-specific n-grams, plus every proper prefix of those that start a word."""
    prefixes = array(
        *[shiftrightunsigned("gram", 8 * n_dropped) for n_dropped in range(1, ORDER)]
    )
    contexts = when(_is_word_start(), array_remove(prefixes, 0)).otherwise(
        array(_context())
    )
    return _filter_class_specific_ngrams(ngrams, class_pairs).select(explode(contexts))


def _occurrence_columns(ngrams: DataFrame) -> list[str]:
    return ngrams.drop("gram", "shorter").columns


def _context() -> Column:
    return shiftrightunsigned("gram", 8)


def _explode_suffixes(context_col: str) -> Column:
    """Explode a context into one row per non-empty suffix, including the context itself."""
    return explode(
        array_distinct(
            array(
                *[
                    col(context_col).bitwiseAND(mask)
                    for mask in _MASKS[1:ORDER].tolist()
                ]
            )
        )
    )


def _is_word_start() -> Column:
    first_byte = col("gram").bitwiseXOR(col("shorter"))
    return first_byte.isin([ord(" ") << 8 * position for position in range(1, ORDER)])


def _longest_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte and trailing space of each word, with its order and word index."""
    data, offsets = raw_bytes(words)
    padded = np.concatenate(
        [np.full(ORDER - 1, ord(" "), np.uint8), np.insert(data, offsets[1:], ord(" "))]
    )
    offsets = offsets + np.arange(len(offsets))
    orders = np.minimum(positions_within_rows(offsets) + 2, ORDER)
    windows = np.ndarray(len(orders), ">u8", padded, strides=1)
    return windows & _MASKS[orders], orders, owners(offsets)


class CharNgramModel(NamedTuple):
    """A backoff language model with log-probabilities for known n-grams and log backoff weights for known contexts."""

    grams: np.ndarray
    contexts: np.ndarray
    log_probabilities: np.ndarray
    log_backoffs: np.ndarray

    def __sub__(self, other: CharNgramModel) -> CharNgramModel:
        """Return a model that scores the log-likelihood ratio of two models. Both must have the same n-grams."""
        return CharNgramModel(
            *self[:2],
            *(
                (left - right).astype(np.float32)
                for left, right in zip(self[2:], other[2:])
            ),
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        grams, orders, word_idx = _longest_ngrams(words)
        sort_idx = np.argsort(grams)
        grams = grams[sort_idx]
        orders = orders[sort_idx]
        word_idx = word_idx[sort_idx]
        totals = np.zeros(len(words))
        while len(grams):
            positions, found = find_sorted(self.grams, grams)
            totals += np.bincount(
                word_idx[found], self.log_probabilities[positions[found]], len(words)
            )
            grams = grams[~found]
            orders = orders[~found] - 1
            word_idx = word_idx[~found]
            positions, found = find_sorted(self.contexts, grams >> np.uint64(8))
            totals += np.bincount(
                word_idx[found], self.log_backoffs[positions[found]], len(words)
            )
            grams &= _MASKS[orders]
        return totals


def find_sorted(
    sorted_grams: np.ndarray, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each n-gram, returning positions and a mask of exact matches.

    ``sorted_grams`` must start with the empty n-gram.
    """
    positions = np.searchsorted(sorted_grams, grams, "right") - 1
    return positions, sorted_grams[positions] == grams


def fit_class_models(
    table: NgramCounts, class_pair: ClassPair
) -> tuple[CharNgramModel, CharNgramModel]:
    """Fit one model per class. The two models are identical if either class has no data."""
    occurrences = class_pair.totals(table.uses)
    class_sizes = occurrences[:, table.grams <= _MASKS[1]].sum(axis=1)
    if not class_sizes.all():
        return (smooth_counts(table.grams, table.counts),) * 2
    is_class_specific = _class_specific_mask(table.grams, occurrences, class_sizes)
    total_counts = occurrences.sum(axis=0)
    lifts = (
        (class_counts + prior) / (total_counts + 1) / prior
        for class_counts, prior in zip(occurrences, class_sizes / class_sizes.sum())
    )
    return tuple(
        smooth_counts(table.grams, _reweight_counts(table, is_class_specific, lift))
        for lift in lifts
    )


def _class_specific_mask(
    grams: np.ndarray, occurrences: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the n-grams specific to either class, given per-class ``occurrences`` and ``class_sizes``."""
    if not class_sizes.all():
        return np.zeros(len(grams), bool)
    masks = [
        is_overrepresented(counts, occurrences.sum(axis=0), prior)
        for counts, prior in zip(occurrences, class_sizes / class_sizes.sum())
    ]
    return np.any(masks, axis=0) & (grams > _MASKS[SHARED_ORDERS])


def _reweight_counts(
    table: NgramCounts, is_class_specific: np.ndarray, lift: np.ndarray
) -> np.ndarray:
    """Return one class's counts, with class-specific n-grams scaled by ``lift``.

    Adjustments to word-initial n-grams propagate to their prefixes, so other words lose no probability mass.
    """
    grams = table.grams
    delta = np.where(is_class_specific, table.counts * (lift - 1), 0)
    for order in range(ORDER, 2, -1):
        is_word_start = grams >> np.uint64(8 * (order - 1)) == ord(" ")
        prefix_idx = np.searchsorted(grams, grams[is_word_start] >> np.uint64(8))
        delta += (
            np.bincount(prefix_idx, delta[is_word_start], len(grams))
            * ~is_class_specific
        )
    return table.counts + delta


def is_overrepresented(
    class_counts: np.ndarray, total_counts: np.ndarray, prior: float | np.ndarray
) -> np.ndarray:
    """Use a G-test to check whether a class's observed odds exceed ``MIN_ODDS_RATIO`` times its ``prior`` odds."""
    min_share = MIN_ODDS_RATIO * prior / (MIN_ODDS_RATIO * prior + 1 - prior)
    cells = ((class_counts, min_share), (total_counts - class_counts, 1 - min_share))
    g_statistic = 2 * sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (np.maximum(total_counts, 1) * expected_share)
        )
        for observed, expected_share in cells
    )
    return (class_counts > min_share * total_counts) & (g_statistic >= MIN_G_STATISTIC)


def smooth_counts(grams: np.ndarray, counts: np.ndarray) -> CharNgramModel:
    """Build a model by applying absolute discounting to ``counts`` and interpolating with the next lower order."""
    contexts, context_idx = np.unique(grams >> np.uint64(8), return_inverse=True)
    probabilities = (
        np.maximum(counts - DISCOUNT, 0)
        / np.maximum(np.bincount(context_idx, counts), DISCOUNT)[context_idx]
    )
    backoffs = 1 - np.bincount(context_idx, probabilities)
    orders = np.searchsorted(_MASKS, grams)
    probabilities[0] = 1 / 256
    for order in range(1, ORDER + 1):
        at_order = orders == order
        suffix_idx = np.searchsorted(grams, grams[at_order] & _MASKS[order - 1])
        probabilities[at_order] += (
            backoffs[context_idx[at_order]] * probabilities[suffix_idx]
        )
    return CharNgramModel(grams, contexts, np.log(probabilities), np.log(backoffs))
