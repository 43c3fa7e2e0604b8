"""Word-level Kneser-Ney models for two classes, backing off from trigrams to bigrams to a character n-gram model.

The models detect phrases that are overrepresented in the first class even when each word is harmless on its own. Each
class keeps its own discounted count of these phrases. All other counts are pruned into their context's backoff weight
(Siivola, Hirsimäki and Virpioja, 2007), so rare phrases are smoothed through the character models' shared counts,
and every context's probabilities still sum to one.

A phrase is encoded by packing its word ids into one integer. It can only count as overrepresented if it occurs in at
least ``MIN_DOC_FREQUENCY`` texts of the first class, in which case its subphrases do too. The first class alone
therefore determines the candidate phrases to count across all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, explode, shiftright

from quillcast.llm.kneser_ney import (
    DISCOUNT,
    ClassPair,
    CharNgramModel,
    find_sorted,
    is_overrepresented,
)
from quillcast.llm.tables import filter_by_key
from quillcast.llm.tasks import WorkerSingleton, owners, text_slices
from quillcast.llm.words import Words, split_normalized_words
from quillcast.session import materialize

WORD_ORDER = 3
MIN_DOC_FREQUENCY = 8

_ID_BITS = 21
_PHRASES_PER_TASK = 25_000
_MASKS = np.array([2 ** (_ID_BITS * order) - 1 for order in range(WORD_ORDER + 1)])


class Vocabulary(NamedTuple):
    """Words and their ids. The ids are positive and sorted in ascending order."""

    spellings: pa.Array
    ids: np.ndarray

    def phrases(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the in-vocabulary n-grams of each order: their keys, text indices, and whether another word follows."""
        vocab_indices = (
            pc.index_in(words.distinct, self.spellings).fill_null(-1).to_numpy()
        )
        word_ids = np.append(np.append(self.ids, 0)[vocab_indices][words.codes], 0)
        continues_text = np.ones(len(word_ids), bool)
        continues_text[words.offsets] = False
        end_positions = np.flatnonzero(word_ids)
        text_indices = owners(words.offsets)
        keys = word_ids[end_positions]
        for _ in range(WORD_ORDER):
            yield keys, text_indices[end_positions], continues_text[end_positions + 1]
            can_extend = continues_text[end_positions + 1] & (
                word_ids[end_positions + 1] > 0
            )
            end_positions = end_positions[can_extend] + 1
            keys = keys[can_extend] << _ID_BITS | word_ids[end_positions]

    def within(self, phrases: np.ndarray) -> Vocabulary:
        is_used = np.isin(
            self.ids,
            [
                phrases >> _ID_BITS * position & _MASKS[1]
                for position in range(WORD_ORDER)
            ],
        )
        return Vocabulary(self.spellings.filter(is_used), self.ids[is_used])


class PhraseCounts(NamedTuple):
    """Per-group document frequencies (``texts``) and occurrence counts (``uses``) of phrases.

    Phrases are sorted in ascending order, starting with the empty phrase, and include all their subphrases.
    """

    vocabulary: Vocabulary
    phrases: np.ndarray
    texts: np.ndarray
    uses: np.ndarray

    def parts(self) -> np.ndarray:
        """Return the indices of each phrase's context (last word removed) and suffix (first word removed)."""
        suffixes = self.phrases & _MASKS[np.searchsorted(_MASKS, self.phrases) - 1]
        return np.searchsorted(self.phrases, [self.phrases >> _ID_BITS, suffixes])

    def typical(self, classes: ClassPair) -> np.ndarray:
        """Return a mask of the phrases that are overrepresented in the first class.

        The first class's proportion of the texts containing a phrase must clearly exceed its proportion for the
        subphrases and for all texts, so one overrepresented word is not enough for a phrase to qualify.
        """
        doc_freqs = classes.totals(self.texts)
        proportions = _first_class_proportion(doc_freqs)
        return _overrepresented_mask(
            self.phrases,
            doc_freqs,
            proportions[self.parts()].max(axis=0, initial=proportions[0]),
        )

    def last_words(self) -> pa.Array:
        """Return the last words of multi-word phrases, which the character model scores on backoff."""
        return self.vocabulary.within(
            self.phrases[self.phrases > _MASKS[1]] & _MASKS[1]
        ).spellings

    def narrowed(self, comparisons: Sequence[ClassPair]) -> PhraseCounts:
        """Keep only the phrases that are overrepresented in at least one comparison, and their subphrases."""
        keep_mask = np.any([self.phrases == 0, *map(self.typical, comparisons)], axis=0)
        subphrase_indices = self.parts()
        for _ in range(WORD_ORDER):
            keep_mask[subphrase_indices[:, keep_mask]] = True
        return PhraseCounts(
            self.vocabulary.within(self.phrases[keep_mask]),
            *(column[keep_mask] for column in self[1:]),
        )


class PhraseModel(NamedTuple):
    """Per-phrase log-likelihood adjustments for its last word (``log_gains``) and the next word (``log_backoffs``)."""

    vocabulary: Vocabulary
    phrases: np.ndarray
    log_gains: np.ndarray
    log_backoffs: np.ndarray

    def __sub__(self, other: PhraseModel) -> PhraseModel:
        """Subtract a model with the same phrases, dropping the phrases whose weights cancel out."""
        gains = self.log_gains - other.log_gains
        backoffs = self.log_backoffs - other.log_backoffs
        keep_mask = (gains != 0) | (backoffs != 0) | (self.phrases == 0)
        return PhraseModel(
            self.vocabulary.within(self.phrases[keep_mask]),
            self.phrases[keep_mask],
            gains[keep_mask],
            backoffs[keep_mask],
        )

    def log_gains_of(self, words: Words) -> np.ndarray:
        """Return each text's log-likelihood gain from word order, relative to the character model alone."""
        totals = np.zeros(len(words.offsets) - 1)
        for keys, text_indices, has_next_word in self.vocabulary.phrases(words):
            phrase_indices, is_known = find_sorted(self.phrases, keys)
            gains = (
                self.log_gains[phrase_indices]
                + has_next_word * self.log_backoffs[phrase_indices]
            )
            totals += np.bincount(text_indices[is_known], gains[is_known], len(totals))
        return totals


def count_phrases(
    first: DataFrame, second: DataFrame, comparisons: Sequence[ClassPair], most: int
) -> PhraseCounts | None:
    """Count the phrases needed for ``comparisons`` from the ``text`` and ``group`` columns of two classes.

    The first comparison must cover all groups. Return None if counting would require broadcasting more than ``most``
    words and phrases.
    """
    if (vocabulary := _build_vocabulary(first, min(most, int(_MASKS[1])))) is None:
        return None
    if (
        frequent_phrases := _collect_frequent_phrases(
            first, vocabulary, most - len(vocabulary.ids)
        )
    ) is None:
        return None
    groups = sum(map(len, comparisons[0]))
    candidates = np.concatenate([[0], vocabulary.ids, frequent_phrases.to_numpy()])
    counts = _count_phrase_occurrences(
        first.union(second), vocabulary, candidates, groups
    )
    group_sizes = np.array(
        counts.where("phrase = 0").first() or [0] * len(counts.columns)
    )
    rows = filter_by_key(
        counts,
        col("phrase"),
        _select_discriminative_phrases(counts, comparisons, group_sizes),
        "semi",
    ).toArrow()
    table = np.vstack([group_sizes, np.column_stack(rows.sort_by("phrase").columns)])
    return PhraseCounts(vocabulary, table[:, 0], *np.hsplit(table[:, 1:], 2)).narrowed(
        comparisons
    )


def fit_phrase_models(
    counts: PhraseCounts, classes: ClassPair, char_models: Sequence[CharNgramModel]
) -> list[PhraseModel]:
    """Fit a phrase model for each of the two classes, backing off to that class's model in ``char_models``."""
    phrases, overrepresented, (context, suffix) = (
        counts.phrases,
        counts.typical(classes),
        counts.parts(),
    )
    orders = np.searchsorted(_MASKS, phrases)

    def fit_class_model(
        occurrences: np.ndarray, char_model: CharNgramModel
    ) -> PhraseModel:
        discounted = (
            overrepresented
            * np.maximum(occurrences - DISCOUNT, 0)
            / np.maximum(occurrences[context], 1)
        )
        log_discounted = np.log(
            discounted, out=np.full(len(discounted), -np.inf), where=discounted > 0
        )
        backoffs = np.log1p(-np.bincount(context, discounted, len(phrases)))
        gains, log_likelihoods = np.zeros((2, len(phrases)))
        log_likelihoods[orders == 1] = char_model.log_likelihoods(
            counts.vocabulary.spellings
        )
        for order in range(2, WORD_ORDER + 1):
            order_mask = orders == order
            backed_off = (
                backoffs[context[order_mask]] + log_likelihoods[suffix[order_mask]]
            )
            gains[order_mask] = np.logaddexp(0, log_discounted[order_mask] - backed_off)
            log_likelihoods[order_mask] = backed_off + gains[order_mask]
        return PhraseModel(counts.vocabulary, phrases, gains, backoffs)

    return list(map(fit_class_model, classes.totals(counts.uses), char_models))


def _first_class_proportion(texts: np.ndarray) -> np.ndarray:
    return (texts[0] + 0.5) / (texts.sum(axis=0) + 1)


def _overrepresented_mask(
    phrases: np.ndarray, texts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return (
        (phrases > _MASKS[1])
        & (texts[0] >= MIN_DOC_FREQUENCY)
        & is_overrepresented(texts[0], texts.sum(axis=0), prior)
    )


def _slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        yield rows, split_normalized_words(rows["text"])


def _document_frequencies(
    codes: np.ndarray, texts: np.ndarray, size: int
) -> np.ndarray:
    """Count the distinct texts that contain each of the ``size`` codes."""
    pairs = np.sort(texts * size + codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % max(size, 1), minlength=size
    )


def _collect_frequent_keys(counts: DataFrame, most: int) -> pa.Array | None:
    """Collect the sorted ``key`` values whose ``texts`` sum to at least ``MIN_DOC_FREQUENCY``.

    Return None if more than ``most`` keys qualify.
    """
    totals = counts.groupBy("key").agg(F.sum("texts").alias("texts"))
    frequent = (
        totals.where(col("texts") >= MIN_DOC_FREQUENCY)
        .select("key")
        .limit(most + 1)
        .toArrow()
    )
    return frequent["key"].combine_chunks().sort() if len(frequent) <= most else None


def _build_vocabulary(texts: DataFrame, most: int) -> Vocabulary | None:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _slices(batches):
            doc_freqs = _document_frequencies(
                words.codes, owners(words.offsets), len(words.distinct)
            )
            yield pa.record_batch({"key": words.distinct, "texts": doc_freqs})

    frequent_words = _collect_frequent_keys(
        texts.mapInArrow(count_partition, "key binary, texts long"), most
    )
    return (
        None
        if frequent_words is None
        else Vocabulary(
            frequent_words.cast(pa.binary()), 1 + np.arange(len(frequent_words))
        )
    )


def _collect_frequent_phrases(
    texts: DataFrame, vocabulary: Vocabulary, most: int
) -> pa.Array | None:
    shared_vocabulary = WorkerSingleton(texts.sparkSession, Vocabulary, *vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _slices(batches):
            for keys, text_indices, _ in list(shared_vocabulary.get().phrases(words))[
                1:
            ]:
                distinct, codes = np.unique(keys, return_inverse=True)
                yield pa.record_batch(
                    {
                        "key": distinct,
                        "texts": _document_frequencies(
                            codes, text_indices, len(distinct)
                        ),
                    }
                )

    return _collect_frequent_keys(
        texts.mapInArrow(count_partition, "key long, texts long"), most
    )


def _count_phrase_occurrences(
    examples: DataFrame, vocabulary: Vocabulary, candidates: np.ndarray, groups: int
) -> DataFrame:
    """Return each candidate ``phrase`` with its per-group document frequencies, then its per-group occurrence counts.

    The empty phrase counts as present in every text.
    """
    shared_lookups = WorkerSingleton(
        examples.sparkSession, tuple, (vocabulary, candidates)
    )
    count_cols = [
        f"{measure}_{group}" for measure in ("texts", "uses") for group in range(groups)
    ]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_vocabulary, phrases = shared_lookups.get()
        doc_freqs, occurrences = np.zeros((2, len(phrases) * groups), np.int32)
        for rows, words in _slices(batches):
            group_ids = rows["group"].to_numpy()
            doc_freqs[:groups] += np.bincount(group_ids, minlength=groups)
            keys, text_indices, _ = map(
                np.concatenate, zip(*worker_vocabulary.phrases(words))
            )
            phrase_indices = (
                pc.index_in(keys, pa.array(phrases)).fill_null(0).to_numpy()
            )
            phrase_indices, text_indices = (
                phrase_indices[phrase_indices > 0],
                text_indices[phrase_indices > 0],
            )
            flat_indices = pa.array(
                phrase_indices * groups + group_ids[text_indices]
            ).dictionary_encode()
            distinct_indices = flat_indices.dictionary.to_numpy()
            codes = flat_indices.indices.to_numpy()
            doc_freqs[distinct_indices] += _document_frequencies(
                codes, text_indices, len(distinct_indices)
            )
            occurrences[distinct_indices] += np.bincount(codes)
        doc_freqs = doc_freqs.reshape(-1, groups)
        occurrences = occurrences.reshape(-1, groups)
        seen = doc_freqs.any(axis=1)
        yield pa.record_batch(
            [phrases[seen], *doc_freqs[seen].T, *occurrences[seen].T],
            names=["phrase", *count_cols],
        )

    # Cap the task count: each task emits up to one row per candidate, and the candidates already grow with the input.
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    partial_counts = coalesced.mapInArrow(
        count_partition,
        ", ".join(["phrase long", *(f"{name} int" for name in count_cols)]),
    )
    totals = partial_counts.groupBy("phrase").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return materialize(totals.coalesce(math.ceil(len(candidates) / _PHRASES_PER_TASK)))


def _select_discriminative_phrases(
    counts: DataFrame, comparisons: Sequence[ClassPair], group_sizes: np.ndarray
) -> DataFrame:
    """Select the phrases that are overrepresented in the first class of any comparison, and all their subphrases."""

    def filter_overrepresented(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack(batch.columns)
            keep_masks = [
                _overrepresented_mask(
                    table[:, 0],
                    classes.totals(table[:, 1:]),
                    _first_class_proportion(classes.totals(group_sizes[1:])),
                )
                for classes in comparisons
            ]
            yield batch.select(["phrase"]).filter(np.any(keep_masks, axis=0))

    prefixes = [
        shiftright("phrase", _ID_BITS * n_dropped) for n_dropped in range(WORD_ORDER)
    ]
    subphrases = array(
        *[
            prefix.bitwiseAND(mask)
            for prefix in prefixes
            for mask in _MASKS[1:].tolist()
        ]
    )
    return counts.mapInArrow(filter_overrepresented, "phrase long").select(
        explode(array_remove(subphrases, 0))
    )
