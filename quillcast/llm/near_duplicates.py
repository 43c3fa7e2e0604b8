"""Near-duplicate document detection using HyperMinHash (Yu and Weber, 2017) over word shingles.

Each shingle is hashed once into one of a few hundred buckets. A 16-bit register stores the leading zero count and the
next ten bits of each bucket's minimum hash. LSH banding of the registers generates candidate pairs, which are
prefiltered by estimated Jaccard similarity and then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, when
from xxhash import xxh3_128_digest

from quillcast.llm.linking import Sketches, band_keys, cluster_duplicates
from quillcast.llm.tables import document_id, filter_by_key, sanitised_text
from quillcast.llm.tasks import (
    lengths_to_offsets,
    owners,
    positions_within_rows,
    splitmix64,
    text_slices,
)
from quillcast.llm.words import split_on_whitespace
from quillcast.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Probability that a pair exactly at the threshold shares no LSH band. It drops steeply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_MAX_LSH_BANDS = 50
_MANTISSA_BITS = 10
_FRACTION_BITS = 53
_PREFILTER_STD_DEVS = 6


def cluster_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each document is represented by its set of shingles of ``words`` words, after splitting on ASCII whitespace and
    lowercasing A-Z; a shorter document is a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is greater than or equal to ``threshold``. ``component_id`` is the smallest id in the connected
    component, and the document with that id is marked ``kept``.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are not linked either; they
    are kept with a null component. Duplicate rows are preserved, and an id with several texts may merge their clusters.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    clusters = cluster_duplicates(
        documents, HyperMinHash(words, threshold)
    ).withColumnRenamed("size", "n_shingles")
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    return clusters.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows marked ``kept`` by ``cluster_near_duplicates``, with all columns, deduplicated by id."""
    clusters = cluster_near_duplicates(documents, words, threshold).dropna(
        subset="doc_id"
    )
    id_stats = clusters.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.where("NOT kept OR rows > 1"))
    unique_docs = filter_by_key(
        documents, col("doc_id"), duplicate_ids.select("doc_id"), "anti"
    )
    repeated_ids = duplicate_ids.where("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    repeated_docs = filter_by_key(documents, col("doc_id"), repeated_ids, "semi")
    deduplicated = repeated_docs.groupBy(document_id()).agg(
        max_by(struct("*"), sanitised_text()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


class HyperMinHash:
    """Match documents by the Jaccard similarity of their word shingles.

    Uses the longest LSH bands that satisfy ``MAX_FALSE_NEGATIVE_RATE`` at the threshold.
    """

    def __init__(self, words: int, threshold: float) -> None:
        if words < 1 or not 0.25 <= threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie between 0.25 and 1"
            )
        self.words, self.threshold = words, threshold
        self._least_shared, self._out_of = Fraction(str(threshold)).as_integer_ratio()
        required_bands = {
            rows: math.log(MAX_FALSE_NEGATIVE_RATE)
            / math.log1p(-(min(threshold, 0.95) ** rows))
            for rows in range(1, 17)
        }
        self.rows = max(
            rows for rows, bands in required_bands.items() if bands <= _MAX_LSH_BANDS
        )
        self.buckets = self.rows * math.ceil(required_bands[self.rows])
        # Densification probe order: the source bucket that each empty bucket tries on each attempt.
        sort_keys = splitmix64(np.arange(self.buckets**2)).reshape(self.buckets, -1)
        self._lenders = np.argsort(sort_keys, axis=0).astype(np.uint16)

    def sketch(self, texts: pa.Array) -> Sketches:
        hashes, offsets = self.tokens(texts)
        sizes = np.diff(offsets)
        registers = self._registers(hashes, offsets)
        digests = [
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        # If one extra shingle puts a set below the threshold, it can only match exactly, so band on its digest instead.
        linkable = self._reaches(sizes, sizes + 1)
        signatures = np.repeat(
            np.frombuffer(b"".join(digests), np.uint64)[::2, None], self.buckets, axis=1
        )
        signatures[linkable] = self._densified(registers[linkable])
        return Sketches(
            sizes,
            digests,
            registers,
            band_keys(signatures.reshape(len(texts), -1, self.rows)),
        )

    def plausible(
        self, sizes: np.ndarray, sketches: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        candidates = candidates[
            self._reaches(
                np.minimum(sizes[candidates], sizes[row]),
                np.maximum(sizes[candidates], sizes[row]),
            )
        ]
        registers = sketches.view(np.uint16)
        estimates, n_occupied = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        std_dev = np.sqrt(self.threshold * (1 - self.threshold) / n_occupied) + 1 / (
            2 * n_occupied
        )
        return candidates[estimates >= self.threshold - _PREFILTER_STD_DEVS * std_dev]

    def content(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[shift:] for shift in range(min(self.words, len(words))))),
            )
        )

    def confirms(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and self._reaches(
            n_shared, len(left) + len(right) - n_shared
        )

    def loners(self, documents: DataFrame) -> DataFrame:
        """Return the ids of documents with too many unshared shingles to reach the threshold with any other."""

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_slices(batch["text"])
            ):
                hashes, offsets = self.tokens(rows["text"])
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(owners(offsets)),
                        "shingle": hashes.view("i8"),
                    }
                )

        texts = documents.select("doc_id", "text")
        by_shingle = texts.mapInArrow(
            explode_shingles, "doc_id long, shingle long"
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        ).where("holders = 1")
        sizes = documents.groupBy("doc_id").agg(
            count("*").alias("texts"), F.max("size").alias("size")
        )
        doc_stats = sizes.where("texts = 1").join(
            unshared.groupBy("doc_id").count().hint("merge"), "doc_id"
        )
        return doc_stats.where(
            ~self._reaches(col("size") - col("count"), col("size"))
        ).select("doc_id")

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(texts, self.words)

    def spent(self, size: Column, n_skipped: Column, n_remaining: Column) -> Column:
        """Return the fraction of the mismatch budget used by ``n_skipped`` shingles.

        Two sets share at most ``n_remaining`` shingles, and the threshold limits the mismatches per shared shingle.
        """
        return (
            n_skipped / n_remaining * (self.threshold / max(1 - self.threshold, 1e-12))
        )

    def _reaches(self, shared, union_size):
        return shared * self._out_of >= union_size * self._least_shared

    def _registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the register matrix, with one row per text and 0 for empty buckets."""
        scaled = (hashes >> np.uint64(64 - _FRACTION_BITS)) * np.uint64(self.buckets)
        register_indices = owners(offsets) * self.buckets + (
            scaled >> np.uint64(_FRACTION_BITS)
        ).astype(np.int64)
        min_hash_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
        mantissa, exponent = np.frexp(
            scaled[min_hash_indices] % np.uint64(2**_FRACTION_BITS) | np.uint64(1)
        )
        leading_zeros = _FRACTION_BITS - exponent
        next_bits = ((2 * mantissa - 1) * 2**_MANTISSA_BITS).astype(int)
        registers = np.zeros((len(offsets) - 1, self.buckets), np.uint16)
        registers.ravel()[register_indices[min_hash_indices]] = (
            leading_zeros + 1
        ) << _MANTISSA_BITS | next_bits
        return registers

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill empty buckets from other buckets, probed in a shared random order (Shrivastava, 2017).

        This keeps LSH banding unbiased for short texts.
        """
        labelled = np.where(
            registers > 0, registers | np.arange(self.buckets, dtype=np.uint32) << 16, 0
        )
        dense = labelled.copy()
        text_indices, buckets = np.nonzero(registers == 0)
        for source_buckets in self._lenders:
            if not len(text_indices):
                break
            dense[text_indices, buckets] = fill_values = labelled[
                text_indices, source_buckets[buckets]
            ]
            text_indices = text_indices[fill_values == 0]
            buckets = buckets[fill_values == 0]
        return dense


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.distinct_hashes()[words.codes]
    word_counts = np.diff(words.offsets)
    positions = positions_within_rows(words.offsets)
    remaining_words = np.repeat(word_counts, word_counts) - positions
    hash_sums = np.zeros(len(positions), np.uint64)
    for shift, multiplier in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        hash_sums += (
            np.roll(word_hashes, -shift) * multiplier * (remaining_words > shift)
        )
    is_shingle_start = (remaining_words >= width) | (positions == 0)
    hashes = splitmix64(hash_sums[is_shingle_start])
    offsets = lengths_to_offsets(is_shingle_start)[words.offsets]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (hashes != np.roll(hashes, 1)) | (
        positions[is_shingle_start] == 0
    )
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for expected collisions.

    Return the estimates and the number of occupied buckets that each is based on.
    """
    n_occupied = np.maximum(np.count_nonzero(other_registers | registers, axis=1), 1)
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    estimates = n_matches / n_occupied
    for _ in range(2):
        estimates = (
            n_matches
            - expected_collisions(
                size, other_sizes, np.maximum(estimates, 0), len(registers)
            )
        ) / n_occupied
    return estimates, n_occupied


def expected_collisions(
    size: int, other_sizes: np.ndarray, jaccard: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Estimate how many registers match only because different hashes compress to the same value.

    The minimum hash in a bucket of the union is approximately exponentially distributed. Hashes with the same leading
    zero count lie in one power-of-two interval, which the mantissa divides into equal bins. A collision requires the
    minimum hash to be in only one set, and the other set to have a hash in the remainder of the same bin.
    """
    union_size = np.maximum(size + other_sizes, 1) / (1 + jaccard)
    n_hash_pairs = (
        np.maximum(union_size - other_sizes, 0) * other_sizes
        + np.maximum(union_size - size, 0) * size
    )
    lower_bounds = 2.0 ** -np.arange(1, 9 + math.log2(1 + size / n_buckets))
    survival = np.exp(-np.outer(union_size / n_buckets, lower_bounds))
    return (
        n_hash_pairs
        / union_size
        * ((survival - survival**2) @ lower_bounds)
        / 2 ** (_MANTISSA_BITS + 1)
    )
