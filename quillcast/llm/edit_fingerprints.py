"""Fingerprints based on the CGK embedding of edit distance into Hamming distance.

Each random walk emits its current character, then advances or stays based on a random bit determined by the step and
the character (Chakraborty, Goldenberg and Koucky, 2016). All texts share these bits, so two walks misaligned by an edit
drift until they realign and agree from then on. A fingerprint stores a 4-bit hash for each of 32 sampled steps in each
of 8 walks. Samples span the whole text regardless of length, and texts of similar length sample mostly the same steps.

Walks take about k^2 steps to realign after k edits, so the embedding resolves up to about sqrt(n) edits in n characters.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, greatest, sqrt, when
from xxhash import xxh3_128_digest

from quillcast.llm.linking import Sketches, band_keys, cluster_duplicates
from quillcast.llm.near_duplicates import shingle_sets
from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import (
    binary_as_matrix,
    matrix_as_binary,
    lengths_to_offsets,
    raw_bytes,
    splitmix64,
    make_length_bucketed_udf,
)

NUM_WALKS = 8
SAMPLES_PER_WALK = 32
BANDS_PER_WALK = 6
SAMPLES_PER_BAND = 12
MAX_EDIT_RATIO = 0.33

_COLLISION_PROBABILITY = 1 / 16
# In the worst case an edit deletes a space, which removes two words and three word bigrams.
_WORDS_PER_EDIT, _PAIRS_PER_EDIT = 2, 3
_PERIOD = 2**16
_STRETCH = 256
# For up to this many texts, a plain loop is faster than one array operation per character.
_FEW_TEXTS = 1
_RECORDS, _MOST_STEPS = 64, 2**40
_COIN_SEED, _CHARACTER_SEED, _START_SEED, _RECORD_SEED, _BAND_SEED = range(31, 36)


def add_fingerprints(
    documents: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a 128-byte fingerprint of each full text. Fingerprints are deterministic across runs.

    Null and empty texts get an all-zero fingerprint. Rows are processed independently without a shuffle: duplicates are
    preserved, empty input gives empty output, and other columns pass through unchanged, including nulls. An existing
    column called ``name`` is overwritten.
    """
    fingerprint_udf = make_length_bucketed_udf(
        lambda texts: matrix_as_binary(compute_fingerprints(texts)), "binary"
    )
    return documents.withColumn(name, fingerprint_udf(sanitised_text(text)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of matching walk steps from two fingerprints. Return null if either is null."""

    @arrow_udf("double")
    def compare(left_fingerprints: pa.Array, right_fingerprints: pa.Array) -> pa.Array:
        match_rate = (
            _unpack_samples(_as_matrix(left_fingerprints))
            == _unpack_samples(_as_matrix(right_fingerprints))
        ).mean(axis=1)
        null_mask = pc.or_(
            left_fingerprints.is_null(), right_fingerprints.is_null()
        ).to_numpy(zero_copy_only=False)
        return pa.array(
            np.maximum(match_rate - _COLLISION_PROBABILITY, 0)
            / (1 - _COLLISION_PROBABILITY),
            mask=null_mask,
        )

    return compare(left, right)


def verified_distance(
    left: tuple[str, str],
    right: tuple[str, str],
    max_edit_ratio: float = MAX_EDIT_RATIO,
) -> Column:
    """Return the edit distance between two (text, fingerprint) column pairs.

    The result is null unless the fingerprints share an LSH band and the distance is within the edit limit.
    """
    similarity = EditSimilarity(max_edit_ratio)

    @arrow_udf("int")
    def verify(
        texts: pa.Array,
        fingerprints: pa.Array,
        other_texts: pa.Array,
        other_fingerprints: pa.Array,
    ) -> pa.Array:
        distances = [None] * len(texts)
        for row in np.flatnonzero(
            (
                _extract_bands(_as_matrix(fingerprints))
                == _extract_bands(_as_matrix(other_fingerprints))
            ).any(axis=1)
        ):
            distances[row] = similarity.distance(
                texts[row].as_py(), other_texts[row].as_py()
            )
        return pa.array(distances, pa.int32())

    # Avoid sending texts to Python when their length difference already exceeds the edit limit.
    left_text = sanitised_text(left[0])
    right_text = sanitised_text(right[0])
    length_diff = F.abs(F.length(left_text) - F.length(right_text))
    max_length = greatest(F.length(left_text), F.length(right_text))
    is_candidate = length_diff <= ceil(max_edit_ratio * sqrt(max_length))
    return when(
        is_candidate,
        verify(
            when(is_candidate, left_text).otherwise(""),
            left[1],
            when(is_candidate, right_text).otherwise(""),
            right[1],
        ),
    )


def cluster_by_edit_distance(
    documents: DataFrame, max_edit_ratio: float = MAX_EDIT_RATIO
) -> DataFrame:
    """Cluster near-duplicates by edit distance, returning ``doc_id``, ``n_chars`` and ``component_id`` per document.

    Texts that share an LSH band are linked if their edit distance is at most ``ceil(max_edit_ratio * sqrt(n))``, where
    ``n`` is the longer text's length. Every link is verified exactly; a pair near the limit shares a band about 90% of
    the time. ``component_id`` is the smallest id in the connected component.

    Null and empty texts are never linked. A row with a null id joins the cluster of an identical text, if one exists.
    Duplicate rows are preserved and empty input gives empty output. Other columns are ignored regardless of name.
    """
    return cluster_duplicates(
        documents, EditSimilarity(max_edit_ratio)
    ).withColumnRenamed("size", "n_chars")


class EditSimilarity(NamedTuple):
    """Near-duplicate criterion based on character-level Levenshtein distance."""

    reach: float = MAX_EDIT_RATIO

    def sketch(self, texts: pa.Array) -> Sketches:
        fingerprints = compute_fingerprints(texts)
        digests = list(map(xxh3_128_digest, texts.cast(pa.binary()).to_pylist()))
        return Sketches(
            pc.utf8_length(texts).to_numpy().astype(np.int64),
            digests,
            fingerprints,
            _extract_bands(fingerprints),
        )

    def plausible(
        self, sizes: np.ndarray, sketches: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        max_edits = np.ceil(
            self.reach * np.sqrt(np.maximum(sizes[candidates], sizes[row]))
        )
        return candidates[np.abs(sizes[candidates] - sizes[row]) <= max_edits]

    def content(self, text: str) -> tuple[str, set[str]]:
        return text, set(text.split())

    def confirms(self, left: tuple[str, set[str]], right: tuple[str, set[str]]) -> bool:
        (left_text, left_words), (right_text, right_words) = left, right
        is_candidate = len(left_words - right_words) <= _WORDS_PER_EDIT * self._limit(
            left_text, right_text
        )
        return is_candidate and self.distance(left_text, right_text) is not None

    def loners(self, documents: DataFrame) -> DataFrame:
        return documents.select("doc_id").limit(0)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word bigrams plus a sentinel token common to all texts, as similar short texts may share no bigram."""
        bigrams, offsets = shingle_sets(texts, 2)
        return np.insert(bigrams, offsets[:-1], 0), offsets + np.arange(len(offsets))

    def spent(self, size: Column, skipped: Column, remaining: Column) -> Column:
        """Return the fraction of a pair's mismatch budget used by the skipped tokens.

        Each text gets half the budget, which is based on the edit limit of the longest text it could match.
        """
        max_skipped = _PAIRS_PER_EDIT * ceil(self.reach * (sqrt(size) + self.reach + 1))
        return when(skipped <= max_skipped, skipped / (2 * max_skipped + 1)).otherwise(
            math.inf
        )

    def distance(self, left: str, right: str) -> int | None:
        return edit_distance(left, right, self._limit(left, right))

    def _limit(self, left: str, right: str) -> int:
        return math.ceil(self.reach * math.sqrt(max(len(left), len(right))))


def compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Return a byte matrix with one fingerprint row per text, packing two samples into each byte."""
    code_points = np.frombuffer(
        str(raw_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    step_counts = count_steps_per_character(code_points, offsets)
    sampling_steps = _build_sampling_steps()
    sample_offsets = (
        np.arange(NUM_WALKS * SAMPLES_PER_WALK).reshape(NUM_WALKS, SAMPLES_PER_WALK)
        * _MOST_STEPS
    )
    samples = np.zeros((len(texts), NUM_WALKS, SAMPLES_PER_WALK), np.uint8)
    cumulative_steps = np.zeros(len(code_points) + 1, np.int64)
    for walk in range(NUM_WALKS):
        cumulative_steps[1:] = step_counts[:, walk]
        cumulative_steps.cumsum(out=cumulative_steps)
        starts = cumulative_steps[offsets[non_empty_rows], None]
        ends = cumulative_steps[offsets[non_empty_rows + 1], None]
        selected_steps = sampling_steps[
            np.searchsorted(sampling_steps, (sample_offsets[walk] + ends - starts).T).T
            - 1
        ]
        emitted_chars = code_points[
            np.searchsorted(
                cumulative_steps,
                starts + selected_steps - sample_offsets[walk],
                "right",
            )
            - 1
        ]
        samples[non_empty_rows, walk] = splitmix64(
            splitmix64(selected_steps) + emitted_chars
        ) >> np.uint64(60)
    pairs = samples.reshape(len(texts), NUM_WALKS * SAMPLES_PER_WALK // 2, 2)
    return pairs[..., 0] << 4 | pairs[..., 1]


def random_bit_table() -> np.ndarray:
    """Return a circular table of random bits. A walk advances if the bit at start + step + character key is set."""
    bits = splitmix64(np.arange(_PERIOD), _COIN_SEED) % 2 == 1
    bits[-1] = True
    return bits


def character_keys(code_points: np.ndarray) -> np.ndarray:
    return splitmix64(
        np.arange(code_points.max(initial=0) + 1), _CHARACTER_SEED
    ).astype(np.uint16)[code_points]


def walk_starts() -> np.ndarray:
    return splitmix64(np.arange(NUM_WALKS), _START_SEED).astype(np.uint16)


def count_steps_per_character(
    code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the steps each walk spends on each character.

    The computation is vectorised across walks and texts, one character at a time. The remainder of the longest text is
    processed with a scalar loop.
    """
    set_bits = np.flatnonzero(random_bit_table())
    step_table = (
        np.repeat(set_bits, np.diff(set_bits, prepend=-1)) - np.arange(_PERIOD) + 1
    ).astype(np.uint16)
    keys = np.append(character_keys(code_points), np.uint16(0))
    padding_idx = len(code_points)
    step_counts = np.zeros(padding_idx + 1, f"V{NUM_WALKS}")

    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][longest_first]
    ends = offsets[1:][longest_first]
    steps = np.tile(walk_starts(), len(starts))
    vectorised_length = (
        math.ceil((ends - starts)[_FEW_TEXTS:].max(initial=0) / _STRETCH) * _STRETCH
    )
    for chunk_start in range(0, vectorised_length, _STRETCH):
        n_active = np.count_nonzero(ends - starts > chunk_start)
        positions = (
            starts[:n_active] + np.arange(chunk_start, chunk_start + _STRETCH)[:, None]
        )
        positions[positions >= ends[:n_active]] = padding_idx
        steps = steps[: n_active * NUM_WALKS]
        chunk_counts = np.empty((_STRETCH, n_active * NUM_WALKS), np.uint16)
        for key, counts in zip(keys[positions].repeat(NUM_WALKS, axis=1), chunk_counts):
            steps += step_table.take(steps + key, None, counts, "clip")
        step_counts[positions] = chunk_counts.astype(np.uint8).view(step_counts.dtype)

    step_counts = step_counts[:padding_idx].view(np.uint8).reshape(-1, NUM_WALKS)
    doubled_table = step_table.astype(np.uint8).tobytes() * 2
    for start, end, current_steps in zip(
        starts[:_FEW_TEXTS] + vectorised_length, ends, steps.reshape(-1, NUM_WALKS)
    ):
        _walk_single_text(
            keys[start:end],
            current_steps.tolist(),
            doubled_table,
            step_counts[start:end],
        )
    return step_counts


def _walk_single_text(
    keys: np.ndarray, steps: list[int], step_table: bytes, step_counts: np.ndarray
) -> None:
    """Fill ``step_counts`` in place for the remainder of one text, resuming the walks from ``steps``."""
    period_mask = _PERIOD - 1
    for start in range(0, len(keys), _PERIOD):
        chunk_keys = keys[start : start + _PERIOD].tolist()
        for walk, step in enumerate(steps):
            cumulative_steps = np.fromiter(
                [
                    step,
                    *[
                        step := step + step_table[step + key] & period_mask
                        for key in chunk_keys
                    ],
                ],
                np.uint16,
            )
            step_counts[start : start + _PERIOD, walk], steps[walk] = (
                np.diff(cumulative_steps),
                step,
            )


def _build_sampling_steps() -> np.ndarray:
    """Precompute the reservoir sampling replacement steps for each sample, offset into disjoint ranges.

    A step replaces the sample if its random priority beats all earlier steps. The last replacement within a walk is a
    uniformly sampled step that changes as rarely as possible with the walk's length.
    """
    uniform_draws = (
        splitmix64(
            np.arange(NUM_WALKS * SAMPLES_PER_WALK * _RECORDS), _RECORD_SEED
        ).reshape(_RECORDS, -1)
        + 1.0
    ) / 2**64
    sampling_steps = np.zeros_like(uniform_draws)
    for i in range(1, _RECORDS):
        sampling_steps[i] = np.minimum(
            np.floor((sampling_steps[i - 1] + 1) / uniform_draws[i]), _MOST_STEPS - 1
        )
    return (
        sampling_steps.astype(np.int64)
        + np.arange(NUM_WALKS * SAMPLES_PER_WALK) * _MOST_STEPS
    ).T.ravel()


def _as_matrix(fingerprints: pa.Array) -> np.ndarray:
    return binary_as_matrix(
        fingerprints.fill_null(bytes(NUM_WALKS * SAMPLES_PER_WALK // 2)), np.uint8
    )


def _unpack_samples(fingerprints: np.ndarray) -> np.ndarray:
    return np.stack([fingerprints >> 4, fingerprints & 15], axis=2).reshape(
        len(fingerprints), -1
    )


def _extract_bands(fingerprints: np.ndarray) -> np.ndarray:
    """Compute LSH band keys, each from a fixed random subset of one walk's samples, as one aligned walk is enough."""
    sort_keys = splitmix64(
        np.arange(NUM_WALKS * BANDS_PER_WALK * SAMPLES_PER_WALK), _BAND_SEED
    ).reshape(NUM_WALKS, BANDS_PER_WALK, SAMPLES_PER_WALK)
    sample_indices = (
        np.argsort(sort_keys)[..., :SAMPLES_PER_BAND]
        + SAMPLES_PER_WALK * np.arange(NUM_WALKS)[:, None, None]
    )
    return band_keys(
        np.ascontiguousarray(
            _unpack_samples(fingerprints)[
                :, sample_indices.reshape(-1, SAMPLES_PER_BAND)
            ]
        ).view(np.uint32)
    )


def edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Uses the diagonal transition algorithm, tracking the furthest row reached on each diagonal for each edit count.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous = furthest
        furthest = {}
        remaining_edits = max_edits - edits
        for diagonal in range(
            max(-edits, -len(left), target_diagonal - remaining_edits),
            min(edits, len(right), target_diagonal + remaining_edits) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            row = min(row, len(left), len(right) - diagonal)
            furthest[diagonal] = row + _common_prefix_length(
                left, row, right, row + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def _common_prefix_length(
    left: str, left_start: int, right: str, right_start: int
) -> int:
    length, stride = 0, 1
    while stride:
        chunk = left[left_start + length : left_start + length + stride]
        if len(chunk) == stride and right.startswith(chunk, right_start + length):
            length, stride = length + stride, stride * 2
        else:
            stride //= 2
    return length
