"""Latent semantic analysis of TF-IDF passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from quillcast.llm.tasks import (
    binary_as_matrix,
    matrix_as_binary,
    lengths_to_offsets,
    owners,
    positions_within_rows,
    text_slices,
)
from quillcast.llm.words import Words, split_search_terms
from quillcast.operators.arrow import chunks

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
NUM_HASH_BUCKETS = 4096

_OVERSAMPLING = 8
_PASSAGES_PER_CHUNK = 1024
_FIT_BATCH_SIZE = 10_000
_SUM_BATCH_SIZE = 512
# Singular values below this fraction of the largest are rounding noise from float32 sums.
_RANK_TOLERANCE = 1e-6


class Passages(NamedTuple):
    """Texts stored as rows of ``STRIDE`` term ids, padded at the end of each text. A passage is two adjacent rows."""

    strides: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray

    def terms(self) -> np.ndarray:
        return np.hstack([self.strides[self.starts], self.strides[self.starts + 1]])

    def origins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's source text index and its word offset within that text."""
        text_idx = owners(self.offsets)[self.starts]
        return text_idx, (self.starts - self.offsets[text_idx]) * STRIDE

    def of_text(self, text: int) -> np.ndarray:
        return self.strides[self.offsets[text] : self.offsets[text + 1]].ravel()[
            : self.lengths[text]
        ]

    def embedded(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first passage index, embeddings) for each chunk of passages. Each row of terms is summed only once."""
        for chunk_start in range(0, len(self.starts), _PASSAGES_PER_CHUNK):
            starts = self.starts[chunk_start : chunk_start + _PASSAGES_PER_CHUNK]
            columns = self.strides[starts[0] : starts[-1] + 2].T
            stride_sums = term_vectors.take(columns[0], axis=0)
            for column in columns[1:]:
                stride_sums += term_vectors.take(column, axis=0)
            yield chunk_start, (stride_sums[:-1] + stride_sums[1:])[starts - starts[0]]


class TermIndex(NamedTuple):
    """A mapping from words to columns of the TF-IDF matrix.

    Column 0 is padding. Vocabulary words (``listed``) get their own columns, and all other words share hash buckets.
    """

    listed: pa.Array

    @property
    def size(self) -> int:
        return 1 + NUM_HASH_BUCKETS + len(self.listed)

    def columns(self, words: Words) -> np.ndarray:
        """Return the column index of each distinct word."""
        vocab_idx = pc.index_in(words.distinct, self.listed).fill_null(-1).to_numpy()
        hash_buckets = (words.distinct_hashes() % np.uint64(NUM_HASH_BUCKETS)).astype(
            np.int32
        )
        return 1 + np.where(vocab_idx >= 0, NUM_HASH_BUCKETS + vocab_idx, hash_buckets)

    def refined(self, words: Words) -> tuple[TermIndex, np.ndarray]:
        """Return an index extended with ``words``, and a mapping from its columns to the columns of this index."""
        columns = self.columns(words)
        is_out_of_vocab = columns <= NUM_HASH_BUCKETS
        extended_index = TermIndex(
            pa.concat_arrays([self.listed, words.distinct.filter(is_out_of_vocab)])
        )
        return extended_index, np.append(np.arange(self.size), columns[is_out_of_vocab])

    def passages(self, texts: pa.Array) -> Passages:
        words = split_search_terms(texts)
        term_ids = self.columns(words)
        lengths = np.diff(words.offsets)
        n_rows = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        offsets = lengths_to_offsets(n_rows)
        strides = np.zeros((offsets[-1], STRIDE), np.int32)
        strides.ravel()[
            np.repeat(offsets[:-1] * STRIDE, lengths)
            + positions_within_rows(words.offsets)
        ] = term_ids[words.codes]
        return Passages(
            strides,
            offsets,
            lengths,
            np.flatnonzero(
                positions_within_rows(offsets) < np.repeat(n_rows - 1, n_rows)
            ),
        )


class LatentSpace(NamedTuple):
    """A term index with its IDF weights and the vector that each occurrence of a term adds to a passage embedding."""

    terms: TermIndex
    idf: np.ndarray
    term_vectors: np.ndarray


def build_term_index(texts: DataFrame, max_vocab_size: int) -> TermIndex:
    """Build a term index from the ``max_vocab_size`` most frequent words, breaking ties by ascending byte order."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = split_search_terms(chunk)
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )

    word_counts = (
        texts.select("text")
        .mapInArrow(count_words, "word binary, uses long")
        .groupBy("word")
        .sum("uses")
    )
    top_words = (
        word_counts.orderBy(desc("sum(uses)"), "word").limit(max_vocab_size).collect()
    )
    return TermIndex(pa.array([bytes(word) for word, _ in top_words], pa.binary()))


def compute_idf(texts: DataFrame, terms: TermIndex) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages of all texts, and the total passage count."""

    def count_passages_per_term(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms.size, np.int64)
        n_passages = 0
        for chunk in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            term_ids = np.sort(terms.passages(chunk).terms(), axis=1)
            term_ids[:, 1:] *= term_ids[:, 1:] != term_ids[:, :-1]
            counts += np.bincount(term_ids.ravel(), minlength=terms.size)
            n_passages += len(term_ids)
        counts[0] = n_passages
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_passages_per_term, "term long, passages long"
    )
    totals = partial_counts.groupBy("term").sum("passages").toArrow()
    counts = np.zeros(terms.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def passage_rows(texts: DataFrame, terms: TermIndex) -> DataFrame:
    """Return one row per passage, with binary-encoded ``terms`` and a ``share`` of 1 / (passages in its text)."""
    weighted_df = texts.select(
        "text", lit(1.0).alias("weight"), lit(True).alias("divided")
    )
    passages_df = weighted_df.mapInArrow(
        lambda batches: _weighted_passages(batches, terms),
        "terms binary, weight double",
    )
    return passages_df.withColumnRenamed("weight", "share")


def _weighted_passages(
    batches: Iterable[pa.RecordBatch], terms: TermIndex
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into passages that inherit its ``weight``, or an equal share of it if ``divided`` is set."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        passages = terms.passages(chunk["text"])
        text_idx, _ = passages.origins()
        divisors = np.where(
            chunk["divided"].to_numpy(zero_copy_only=False)[text_idx],
            np.bincount(text_idx)[text_idx],
            1,
        )
        weights = chunk["weight"].to_numpy()[text_idx] / divisors
        yield pa.record_batch(
            {"terms": matrix_as_binary(passages.terms()), "weight": weights}
        )


def right_singular_vectors(
    rows: DataFrame,
    idf: np.ndarray,
    rank: int,
    terms: TermIndex | None = None,
    power_steps: int = 0,
) -> np.ndarray:
    """Compute the top right singular vectors of the passage matrix A, with shape [term, rank].

    Each row of A is an L2-normalised TF-IDF vector scaled by the square root of its ``weight``.

    ``rows`` holds precomputed passages or, if ``terms`` is given, raw ``text`` with a ``weight`` that is applied to
    each passage or ``divided`` among them. Texts are split into passages by the worker that does the multiplication.
    A separate step would start a second Python worker per core, and Spark keeps those workers alive and loads the
    models of every later job into each of them.

    A single pass multiplies A^T A by a random matrix to find a subspace, and a Nystrom approximation from the same
    product ranks the directions within it. Only products the size of the result leave the executors. Each power
    iteration costs one more pass; without any, weaker components stay mixed into the subspace.
    """
    basis = np.random.default_rng(0).standard_normal(
        (len(idf), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(1 + power_steps):
        product = _gram_product(rows, idf, basis, terms)
        core = basis.T @ product
        basis, r_factor = np.linalg.qr(product)
    _, eigenvectors = np.linalg.eigh(
        r_factor
        @ np.linalg.pinv(core, rtol=_RANK_TOLERANCE, hermitian=True)
        @ r_factor.T
    )
    return (basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row's TF-IDF vector.

    Successive occurrences of a term add 1, 3, 5, ... times its squared IDF, which sums to (tf * idf)^2.
    """
    terms, positions = np.sort(terms, axis=1), np.arange(terms.shape[1], dtype=np.int8)
    run_starts = np.maximum.accumulate(
        positions * (np.diff(terms, prepend=-1) != 0), axis=1
    )
    return ((idf**2)[terms] * (2 * (positions - run_starts) + 1)).sum(axis=1)


def _sum_selected_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``vectors`` selected by each row of ``indices``, in batches small enough to fit in the CPU cache."""
    sums = np.zeros((len(indices), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(indices), _SUM_BATCH_SIZE):
        batch_sums = sums[start : start + _SUM_BATCH_SIZE]
        for column in indices[start : start + _SUM_BATCH_SIZE].T:
            batch_sums += vectors.take(column, axis=0)
    return sums


def _sums_by_term(
    terms: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and, for each, the summed vectors of the rows containing it, once per occurrence."""
    counts = np.bincount(terms.ravel())
    distinct_terms = np.flatnonzero(counts)
    counts = counts[counts > 0]
    row_idx = (
        np.argsort(
            terms.ravel().astype(np.min_scalar_type(distinct_terms[-1])), kind="stable"
        )
        // terms.shape[1]
    )
    # Pad each term's row indices to a multiple of STRIDE, using an index that points to a zero vector.
    offsets = lengths_to_offsets(-(-counts // STRIDE))
    indices = np.full((offsets[-1], STRIDE), len(vectors))
    indices.ravel()[
        np.repeat(offsets[:-1] * STRIDE, counts)
        + positions_within_rows(lengths_to_offsets(counts))
    ] = row_idx
    partial_sums = _sum_selected_vectors(
        np.vstack([vectors, np.zeros_like(vectors[0])]), indices
    )
    sums = partial_sums[offsets[:-1]]
    frequent_terms = np.flatnonzero(counts > STRIDE)
    for term_idx, start, end in zip(
        frequent_terms.tolist(),
        offsets[frequent_terms].tolist(),
        offsets[frequent_terms + 1].tolist(),
    ):
        sums[term_idx] = partial_sums[start:end].sum(axis=0)
    return distinct_terms, sums


def _gram_product(
    rows: DataFrame, idf: np.ndarray, basis: np.ndarray, terms: TermIndex | None = None
) -> np.ndarray:
    """Compute A^T A times ``basis``. Each core computes a partial product, and a shuffle sums them by column."""
    sc = rows.sparkSession.sparkContext
    vocab = None if terms is None else terms.listed
    broadcast_inputs = sc.broadcast(
        (vocab, idf, np.ascontiguousarray(basis * idf[:, None], np.float32))
    )

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocab, local_idf, scaled_basis = broadcast_inputs.value
        partial_product = np.zeros(scaled_basis.shape)
        passages = (
            batches
            if local_vocab is None
            else _weighted_passages(batches, TermIndex(local_vocab))
        )
        for chunk in chunks(passages, _FIT_BATCH_SIZE):
            term_ids = binary_as_matrix(chunk["terms"], np.int32)
            projections = _sum_selected_vectors(scaled_basis, term_ids)
            projections *= (
                chunk["weight"].to_numpy() / _squared_norms(term_ids, local_idf)
            ).astype(np.float32)[:, None]
            distinct_terms, sums = _sums_by_term(term_ids, projections)
            partial_product[distinct_terms] += sums
        if partial_product.any():
            columns = (partial_product.T * local_idf).astype(np.float32)
            yield pa.record_batch(
                {"column": np.arange(len(columns)), "values": matrix_as_binary(columns)}
            )

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = binary_as_matrix(partials["values"].combine_chunks(), np.float32).sum(
            axis=0, dtype=np.float64
        )
        return pa.table(
            {
                "column": partials["column"][:1],
                "values": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "column long, values binary"
    product = np.zeros(basis.shape)
    coalesced_df = rows.coalesce(sc.defaultParallelism)
    for column, values in (
        coalesced_df.mapInArrow(multiply_partition, schema)
        .groupBy("column")
        .applyInArrow(sum_partials, schema)
        .collect()
    ):
        product[:, column] = np.frombuffer(values, np.float32)
    broadcast_inputs.unpersist()
    return product
