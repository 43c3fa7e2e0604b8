"""Exact phrase counts from a word suffix tree built as independent subtrees (ERA; Mansour et al., 2011).

*Vertical partitioning* splits the tree below its root. One pass computes the *weight* (estimated memory use) of the
suffixes under each first word. Prefixes that exceed the memory budget are extended by a word and re-estimated, and
those that fit are bin-packed into groups. Each group's subtrees are then built independently, down to the maximum
phrase length, and a phrase's count is the sum of the leaf counts below its node. Infrequent phrases are pruned locally.
Only the few nodes above the split points have partial counts, which a small aggregation combines.

The vocabulary is unbounded, so prefix weights are accumulated in a bounded number of hash buckets (*cells*). Hashes
are only used to route suffixes; subtrees compare the actual words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh3_64_intdigest

from quillcast.llm.tables import checkpoint_to_parquet, sanitised_text
from quillcast.llm.tasks import (
    WorkerSingleton,
    binary_column,
    lengths_to_offsets,
    raw_bytes,
    equal_key_slices,
    splitmix64,
    text_slices,
)

SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
GROUP_BYTES = 160 * 1024 * 1024
# Each level of a partition plan has at most twice this many cells, at 8 bytes per cell.
MAX_CELLS = 2**21

_MIN_CELLS = 2**16
_CELLS_PER_GROUP = 256
_GROUPS_PER_TASK = 4
_MIN_GROUP_BYTES = 8 * 1024 * 1024
# Memory needed to build a subtree, per byte of suffix text and per suffix symbol.
_MEMORY_BYTES_PER_TEXT_BYTE = 4
_BYTES_PER_SYMBOL = 24
_END_MARKER = pa.array([b" "])
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(SEGMENT_DELIMITERS),
)


class Suffixes(NamedTuple):
    """Dictionary-encoded truncated suffixes and their occurrence ``counts``.

    ``symbols[0]`` indexes into ``languages``, and the remaining rows index into ``words``, one row per word position.
    Every word has a trailing space. Word 0 is a single space, which pads a suffix past the end of its segment.
    """

    languages: pa.Array
    words: pa.Array
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, depth: int) -> Suffixes:
        """Extract the suffix starting at each word of each ``text``, truncated to ``depth`` words."""
        data, offsets = raw_bytes(batch["text"])
        data = np.frombuffer(
            np.insert(data, offsets[1:], ord("\n"))
            .tobytes()
            .translate(_NORMALISATION_TABLE),
            np.uint8,
        )
        is_delimiter = data == ord("\n")
        word_mask = ~is_delimiter & (data != ord(" "))
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        word_mask[ends] = True
        word_bytes = data[word_mask]
        word_offsets = lengths_to_offsets(ends - starts + 1)
        word_bytes[word_offsets[1:] - 1] = ord(" ")
        words, codes = _dictionary_encode(binary_column(word_bytes, word_offsets))

        is_segment_start = np.zeros(len(codes) + 1, bool)
        is_segment_start[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
        languages = batch["lang"].dictionary_encode()
        words_per_text = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        symbols = [np.repeat(languages.indices.to_numpy(), words_per_text), codes]
        while len(symbols) <= depth:
            symbols.append(np.roll(symbols[-1], -1) * ~is_segment_start[1:])
        return cls(
            languages.dictionary,
            words,
            np.stack(symbols),
            np.ones(len(codes), np.int64),
        )

    @classmethod
    def of_blocks(cls, blocks: pa.RecordBatch) -> Suffixes:
        """Deserialise suffixes from the output of the ``blocks`` method."""
        (data, _), (counts, offsets) = raw_bytes(blocks["words"]), raw_bytes(
            blocks["counts"]
        )
        words, codes = _dictionary_encode(
            binary_column(data, np.append(0, np.flatnonzero(data == ord(" ")) + 1))
        )
        languages = blocks["lang"].dictionary_encode()
        counts = counts.view(np.int64)
        lang_codes = np.repeat(
            languages.indices.to_numpy(), np.diff(offsets) // counts.itemsize
        )
        return cls(
            languages.dictionary,
            words,
            np.stack([lang_codes, *codes.reshape(len(counts), -1).T]),
            counts,
        )

    def blocks(self, group_ids: np.ndarray) -> pa.RecordBatch:
        """Serialise to one row per ``group`` and ``lang``, which shuffles much faster than one row per suffix."""
        keys = group_ids * len(self.languages) + self.symbols[0]
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        bounds = np.append(np.flatnonzero(np.diff(keys[order], prepend=-1)), len(order))
        word_bytes, offsets = raw_bytes(
            self.words.take(self.symbols[1:].take(order, axis=1).T.ravel())
        )
        return pa.record_batch(
            {
                "group": group_ids[order[bounds[:-1]]],
                "lang": self.languages.take(self.symbols[0, order[bounds[:-1]]]),
                "words": binary_column(
                    word_bytes, offsets[bounds * (len(self.symbols) - 1)]
                ),
                "counts": binary_column(
                    self.counts[order].tobytes(), bounds * self.counts.itemsize
                ),
            }
        )

    def weights(self) -> np.ndarray:
        """Estimate the memory, in bytes, that each suffix uses while its subtree is built."""
        sizes = (
            _MEMORY_BYTES_PER_TEXT_BYTE * np.diff(raw_bytes(self.words)[1])
            + _BYTES_PER_SYMBOL
        )
        return sum(sizes[codes] for codes in self.symbols[1:]) + _BYTES_PER_SYMBOL


class Subtrees:
    """Suffix subtrees stored as lexicographically sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, suffixes: Suffixes) -> None:
        order = _lexical_order(suffixes.symbols)
        self._leaves = suffixes._replace(
            symbols=suffixes.symbols.take(order, axis=1), counts=suffixes.counts[order]
        )
        self._branching = np.zeros(
            len(order), np.min_scalar_type(len(suffixes.symbols))
        )
        shares_prefix = np.ones(len(order) - 1, bool)
        for symbols in self._leaves.symbols:
            shares_prefix &= symbols[1:] == symbols[:-1]
            self._branching[1:] += shares_prefix

    def nodes(self, depth: int) -> Suffixes:
        """Return the first leaf of each node ``depth`` words deep, with the total count of that node's leaves."""
        starts = np.flatnonzero(self._branching <= depth)
        leaves = self._leaves
        return leaves._replace(
            symbols=leaves.symbols.take(starts, axis=1),
            counts=np.add.reduceat(leaves.counts, starts),
        )


class PartitionPlan(NamedTuple):
    """Assigns each suffix to one of ``groups`` groups, each expected to fit within the memory ``budget``.

    A suffix's first word hashes it to one of the ``cells`` of the first level. Each level stores a *target* and a
    *fan-out* per cell. If the fan-out is zero, the target is a group ID. Otherwise the next word is hashed to one of
    that many consecutive cells of the next level (or groups, after the last level), starting at the target.
    """

    cells: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    groups: int = 0
    budget: int = 0

    def route(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's target group or cell, and the number of words used to route it."""
        symbols = suffixes.symbols
        word_hashes = _hash_values(suffixes.words)
        hashes = splitmix64(
            splitmix64(_hash_values(suffixes.languages))[symbols[0]]
            + word_hashes[symbols[1]]
        )
        targets = (hashes % np.uint64(self.cells)).astype(np.int64)
        depths = np.ones(len(hashes), np.int32)
        pending = np.arange(len(targets))
        for depth, level in enumerate(self.levels, 2):
            targets[pending], fanouts = [column[targets[pending]] for column in level]
            pending, hashes, fanouts = (
                values[fanouts > 0] for values in (pending, hashes, fanouts)
            )
            hashes = splitmix64(hashes + word_hashes[symbols[depth, pending]])
            targets[pending] += (hashes % fanouts.astype(np.uint64)).astype(np.int64)
            depths[pending] = depth
        return targets, depths


def phrase_counts(
    documents: DataFrame, depth: int, min_count: int = 1, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the ``count`` of each ``phrase`` of up to ``depth`` words seen at least ``min_count`` times in a ``lang``.

    ASCII letters are lower-cased, texts are split into segments on ``SEGMENT_DELIMITERS``, and segments into words on
    spaces and tabs. A phrase is ``n_words`` consecutive words of a segment, joined by spaces. Overlapping occurrences
    are all counted. Each language with at least one word also gets the empty phrase, which holds its total word count.

    Null text has no words, and a null or missing ``lang`` defaults to 'und'. Duplicate rows are counted each time,
    empty input returns no rows, and other columns are ignored. ``group_bytes`` limits per-task memory and does not
    affect the result.
    """
    if depth < 2:
        raise ValueError(f"a suffix tree must be at least two words deep, not {depth}")
    language = col("lang").cast("string") if "lang" in documents.columns else lit(None)
    texts = documents.select(
        coalesce(language, lit(UNKNOWN_LANGUAGE)).alias("lang"),
        sanitised_text().alias("text"),
    )
    nodes = checkpoint_to_parquet(
        _subtree_nodes(
            texts, partition_prefixes(texts, depth, group_bytes), depth, min_count
        ),
        "phrases",
    )
    merged_counts = (
        nodes.where("partial")
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
    )
    frequent = merged_counts.where((col("count") >= min_count) | (col("n_words") == 0))
    return (
        nodes.where("NOT partial")
        .drop("partial")
        .unionByName(checkpoint_to_parquet(frequent, "frequent-prefixes"))
    )


def partition_prefixes(texts: DataFrame, depth: int, group_bytes: int) -> PartitionPlan:
    """Partition the suffix tree of (``lang``, ``text``) rows into groups, in at most ``depth`` - 1 passes.

    The memory budget is reduced when doing so gives every core a group.
    """
    n_cells = min(
        MAX_CELLS, max(_MIN_CELLS, 4 * _CELLS_PER_GROUP * texts.rdd.getNumPartitions())
    )
    weights = _compute_cell_weights(texts, PartitionPlan(n_cells), depth, n_cells)
    weight_per_core = (
        weights.sum() // texts.sparkSession.sparkContext.defaultParallelism
    )
    plan = PartitionPlan(
        n_cells, budget=int(min(group_bytes, max(weight_per_core, _MIN_GROUP_BYTES)))
    )
    cell_weight = max(plan.budget // _CELLS_PER_GROUP, weights.sum() // MAX_CELLS + 1)
    while True:
        is_oversized = weights > plan.budget
        is_last_level = len(plan.levels) == depth - 2
        group_ids = pack_by_weight(weights[~is_oversized], plan.budget)
        n_groups = plan.groups + int(group_ids.max(initial=-1)) + 1
        fanouts = is_oversized * -(
            -weights // (plan.budget if is_last_level else cell_weight)
        )
        targets = lengths_to_offsets(fanouts)[:-1] + is_last_level * n_groups
        targets[~is_oversized] = plan.groups + group_ids
        level = targets.astype(np.int32), fanouts.astype(np.int32)
        plan = plan._replace(
            levels=(*plan.levels, level),
            groups=n_groups + is_last_level * int(fanouts.sum()),
        )
        if is_last_level or not is_oversized.any():
            return plan
        weights = _compute_cell_weights(texts, plan, depth, int(fanouts.sum()))


def pack_by_weight(weights: np.ndarray, budget: int) -> np.ndarray:
    """Assign group IDs by greedy bin packing: take the largest remaining weight, then the smallest while they fit."""
    order = np.argsort(weights, kind="stable")
    group_ids = np.zeros(len(weights), np.int64)
    prefix_sums = lengths_to_offsets(weights[order])
    low, high, group_id = 0, len(weights) - 1, 0
    while low <= high:
        remaining_budget = budget - weights[order[high]]
        end = min(
            high,
            np.searchsorted(prefix_sums, prefix_sums[low] + remaining_budget, "right")
            - 1,
        )
        group_ids[order[low:end]] = group_ids[order[high]] = group_id
        low, high, group_id = end, high - 1, group_id + 1
    return group_ids


def _compute_cell_weights(
    texts: DataFrame, plan: PartitionPlan, depth: int, n_cells: int
) -> np.ndarray:
    """Sum the suffix weights in each cell of the next level to be added to ``plan``."""
    broadcast_plan = WorkerSingleton(texts.sparkSession, PartitionPlan, *plan)
    level = len(plan.levels) + 1

    def sum_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for suffixes in _iter_suffixes(batches, depth):
            targets, depths = broadcast_plan.get().route(suffixes)
            np.add.at(
                totals, targets[depths == level], suffixes.weights()[depths == level]
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "weight": totals[totals > 0]}
        )

    cell_totals = (
        texts.mapInArrow(sum_weights, "cell long, weight long")
        .groupBy("cell")
        .sum("weight")
        .toArrow()
    )
    weights = np.zeros(n_cells, np.int64)
    weights[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return weights


def _subtree_nodes(
    texts: DataFrame, plan: PartitionPlan, depth: int, min_count: int
) -> DataFrame:
    """Return the frequent nodes of all subtrees, plus ``partial`` counts for nodes above a split point."""
    spark = texts.sparkSession
    broadcast_plan = WorkerSingleton(spark, PartitionPlan, *plan)
    budget = plan.budget

    def route_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, depth):
            distinct = Subtrees(suffixes).nodes(depth)
            yield distinct.blocks(broadcast_plan.get().route(distinct)[0])

    def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in equal_key_slices(batch["group"].to_numpy())
        )
        for _, blocks in groupby(chunks, key=lambda chunk: chunk["group"][0].as_py()):
            subtrees = _merge_suffix_blocks(blocks, depth, budget)
            yield from (
                _build_phrase_batch(
                    subtrees.nodes(n), n, broadcast_plan.get(), min_count
                )
                for n in range(depth + 1)
            )
            del subtrees
            pa.default_memory_pool().release_unused()

    n_partitions = max(
        min(plan.groups, 2 * spark.sparkContext.defaultParallelism),
        -(-plan.groups // _GROUPS_PER_TASK),
    )
    return (
        texts.mapInArrow(
            route_suffixes, "group long, lang string, words binary, counts binary"
        )
        .repartitionById(n_partitions, (col("group") % n_partitions).cast("int"))
        .sortWithinPartitions("group")
        .mapInArrow(
            count_phrases,
            "lang string, phrase string, n_words int, count long, partial boolean",
        )
    )


def _merge_suffix_blocks(
    blocks: Iterable[pa.RecordBatch], depth: int, budget: int
) -> Subtrees:
    """Build a group's subtrees. Only duplicate suffixes can push it over budget, so merge them when that happens."""
    buffer, weight = [], 0
    for block in blocks:
        buffer.append(block)
        weight += _MEMORY_BYTES_PER_TEXT_BYTE * block.nbytes
        if weight > budget:
            distinct = Subtrees(Suffixes.of_blocks(pa.concat_batches(buffer))).nodes(
                depth
            )
            buffer = [
                distinct.blocks(np.zeros_like(distinct.counts)).cast(block.schema)
            ]
            weight = 0
    return Subtrees(Suffixes.of_blocks(pa.concat_batches(buffer)))


def _build_phrase_batch(
    nodes: Suffixes, n_words: int, plan: PartitionPlan, min_count: int
) -> pa.RecordBatch:
    is_partial = (
        plan.route(nodes)[1] > n_words
        if n_words <= len(plan.levels)
        else np.zeros(len(nodes.counts), bool)
    )
    is_phrase = (nodes.symbols[1 : n_words + 1] != 0).all(axis=0)
    indices = np.flatnonzero(is_phrase & (is_partial | (nodes.counts >= min_count)))
    word_bytes, offsets = raw_bytes(
        nodes.words.take(nodes.symbols[1 : n_words + 1, indices].T.ravel())
    )
    untrimmed_phrases = binary_column(
        word_bytes, offsets[n_words * np.arange(len(indices) + 1)]
    )
    return pa.record_batch(
        {
            "lang": nodes.languages.take(nodes.symbols[0, indices]),
            "phrase": pc.ascii_rtrim(untrimmed_phrases.view(pa.string()), " "),
            "n_words": np.full(len(indices), n_words, np.int32),
            "count": nodes.counts[indices],
            "partial": is_partial[indices],
        }
    )


def _iter_suffixes(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[Suffixes]:
    chunks = (
        Suffixes.of_texts(batch[rows], depth)
        for batch in batches
        for rows in text_slices(batch["text"])
    )
    return (suffixes for suffixes in chunks if len(suffixes.counts))


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays([_END_MARKER, words]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


def _lexical_order(symbols: np.ndarray) -> np.ndarray:
    """Argsort suffixes by a packed integer key, replacing keys with dense ranks when the next symbol would overflow."""
    keys = np.zeros(symbols.shape[1], np.int64)
    for row in symbols:
        radix = int(row.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + row
    return np.argsort(keys)
