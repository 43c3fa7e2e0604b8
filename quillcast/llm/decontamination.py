"""Detect verbatim and paraphrased benchmark contamination in a corpus using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and embedded in a latent space. Each corpus passage
is queried by cosine similarity against a clustered index of item passages. Candidates are then verified using the
longest common subsequence between the item and the surrounding text, and the presence of the item's answer.

A single bounded-size latent space covers the whole benchmark and takes two corpus passes to fit. The search takes one
more pass per benchmark block (about 20,000 paragraph-length items). As a result, broadcast size does not grow with the
benchmark, and the corpus is never shuffled.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from quillcast.llm.cosine_index import PROBES, CosineIndex, normalized
from quillcast.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    build_term_index,
    compute_idf,
    right_singular_vectors,
)
from quillcast.llm.tables import document_id, filter_by_key, text_digest, sanitised_text
from quillcast.llm.tasks import WorkerSingleton, make_text_udf, text_slices
from quillcast.llm.words import split_search_terms
from quillcast.operators.ordering import running_totals
from quillcast.session import materialize

_TRAILING_WORDS = 4
_ITEM_CACHE_SIZE = 2048
_MAX_REPORTED_SHORT_ITEMS = 100
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
    }
)


class ShortItemsWarning(UserWarning):
    """Some benchmark items are too short for a match to indicate contamination."""


class LeakSearchConfig(NamedTuple):
    """Latent space settings and leak detection thresholds.

    A passage is a candidate if its cosine similarity to an item passage is at least ``least_cosine`` and its projection
    onto that passage's vector is at least ``least_reach`` times the vector's norm.

    An item's *overlap* with a document window is the lower of the fraction of its words that appear in order and the
    IDF-weighted fraction that appear in any order. An item has leaked if ``least_words`` of its words (or all of them)
    appear in order and either the overlap reaches ``least_overlap``, the overlap reaches ``least_overlap_with_answer``
    with the answer nearby, or ``verbatim_words`` consecutive words match. Thresholds are inclusive. Items with fewer
    than ``shortest_item`` words are skipped with a warning, since such short phrases also occur in clean text.

    IDF is computed over all corpus passages, and the SVD is fitted on all corpus and benchmark passages. The
    benchmark's ``listed_words`` most frequent words get dedicated columns and the rest use feature hashing; candidate
    verification is unaffected by these collisions. Each search pass covers ``block_bytes`` of the benchmark.

    Each passage is compared with the item passages in ``probes`` cells of a ``CosineIndex``. The default is exhaustive
    up to about 4,000 item passages and compares about that many in larger indexes. Probing every cell makes any search
    exhaustive.
    """

    rank: int = 128
    block_bytes: int = 8 * 1024 * 1024
    least_cosine: float = 0.5
    least_reach: float = 0.25
    least_words: int = 10
    least_overlap: float = 0.6
    least_overlap_with_answer: float = 0.4
    verbatim_words: int = 13
    shortest_item: int = 5
    listed_words: int = 32_768
    probes: int = PROBES


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``overlap``, ``answer_found``, ``cosine``.

    ``benchmark`` has ``item_id``, ``text`` and, optionally, ``answer``. An item without an answer is treated as a
    completion task whose answer is its last four words. Matching ignores case and punctuation, and scripts without
    spaces are tokenised by ``split_search_terms``.

    Texts and items that are null, empty or contain no words never match. Null ids are reported as null. Duplicate
    documents are each reported, while duplicate items are deduplicated. The result is empty if either input is empty.
    Other columns are ignored regardless of name.
    """
    return _find_leak_matches(documents, benchmark, search).drop("digest")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a benchmark item, preserving all columns."""
    return filter_by_key(
        documents,
        text_digest(),
        _find_leak_matches(documents, benchmark, search).select("digest"),
        "anti",
    )


def _find_leak_matches(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    texts = documents.select(document_id(), sanitised_text().alias("text"))
    empty_matches = documents.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())

    def replace_text_with_digest(matches: DataFrame) -> DataFrame:
        return matches.withColumn("digest", text_digest()).drop("text")

    items = _prepare_benchmark_items(benchmark, search)
    block_ids = [block_id for (block_id,) in items.select("block").distinct().collect()]
    if not block_ids:
        return replace_text_with_digest(empty_matches)
    space = _fit_latent_space(texts, items, search)
    block_matches = (
        _search(texts, _collect_block(items, block_id), space, search)
        for block_id in block_ids
    )
    return reduce(
        DataFrame.union,
        (materialize(replace_text_with_digest(matches)) for matches in block_matches),
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Deduplicate items, drop short ones and assign each to a ``block`` smaller than ``block_bytes`` plus one item."""
    answer = sanitised_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitised_text().alias("text"),
        answer.alias("answer"),
    )
    count_words = make_text_udf(
        lambda texts: pa.array(np.diff(split_search_terms(texts).offsets)), "long"
    )
    size_columns = {
        "words": count_words("text"),
        "bytes": octet_length(concat("text", "answer")) + PASSAGE_WORDS,
    }
    block_id = floor((col("bytes_running") - col("bytes")) / search.block_bytes)
    totals = running_totals(
        items.distinct().withColumns(size_columns), ["bytes"], items.columns
    )
    items_with_block = materialize(
        totals.select(*items.columns, "words", block_id.alias("block"))
    )

    short_items = items_with_block.where(
        col("words").between(1, search.shortest_item - 1)
    ).select("item_id")
    if reported_ids := [
        item_id
        for (item_id,) in short_items.orderBy("item_id").take(_MAX_REPORTED_SHORT_ITEMS)
    ]:
        message = f"{short_items.count()} benchmark items are too short to search for, beginning with {reported_ids}"
        warnings.warn(message, ShortItemsWarning)
    return items_with_block.where(col("words") >= max(1, search.shortest_item))


def _collect_block(items: DataFrame, number: int) -> pa.Table:
    rows = (
        items.where(col("block") == number)
        .select("item_id", "text", "answer")
        .toArrow()
    )
    return rows.sort_by([(name, "ascending") for name in rows.column_names])


def _fit_latent_space(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> LatentSpace:
    """Fit the latent space, giving the corpus and benchmark equal total weight so items remain distinguishable."""
    terms = build_term_index(items, search.listed_words)
    idf, n_passages = compute_idf(texts, terms)
    weighted_texts = texts.select(
        "text", lit(1 / max(1, n_passages)).alias("weight"), lit(False).alias("divided")
    )
    weighted_texts = weighted_texts.union(
        items.select("text", lit(1 / items.count()), lit(True))
    )
    components = right_singular_vectors(weighted_texts, idf, search.rank, terms)
    return LatentSpace(terms, idf, np.ascontiguousarray(components * idf[:, None]))


def _search(
    texts: DataFrame, items: pa.Table, space: LatentSpace, search: LeakSearchConfig
) -> DataFrame:
    index = WorkerSingleton(texts.sparkSession, ItemIndex, items, space, search)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            if matches := index.get().leaks(rows["text"]):
                row_indices, *match_columns = map(list, zip(*matches))
                yield pa.record_batch(
                    [*rows.take(row_indices).columns, *match_columns],
                    schema=_MATCH_SCHEMA,
                )

    return texts.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))


class ItemIndex:
    """Search index over the passage embeddings of one benchmark block."""

    def __init__(self, items: pa.Table, space: LatentSpace, search: LeakSearchConfig):
        self._term_vectors = space.term_vectors
        self._search = search
        self._ids = items["item_id"].to_pylist()
        words = split_search_terms(
            pa.concat_arrays([*items["text"].chunks, *items["answer"].chunks])
        )
        self._terms, self._columns = space.terms.refined(words)
        questions, answers = (
            self._terms.passages(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        idf = space.idf[self._columns]

        @lru_cache(_ITEM_CACHE_SIZE)
        def prepare_item(item_idx: int) -> Item:
            return Item(
                questions.of_text(item_idx).tolist(),
                answers.of_text(item_idx).tolist(),
                idf,
            )

        self._prepared, (self._item, self._position) = prepare_item, questions.origins()
        vectors = np.concatenate([chunk for _, chunk in self._embedded(questions)])
        unit_vectors, self._query_lengths = normalized(vectors)
        self._index = CosineIndex(unit_vectors, search.probes)

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """Return the best match per text and item as (text index, item id, overlap, answer found, cosine)."""
        passages = self._terms.passages(texts)
        best_matches = {}
        text_indices, positions = passages.origins()
        for passage_idx, query_idx, cosines in self._candidates(passages):
            candidates = (
                text_indices[passage_idx],
                self._item[query_idx],
                positions[passage_idx] - self._position[query_idx],
                cosines,
            )
            for text_idx, item_idx, start, cosine in zip(
                *(column.tolist() for column in candidates)
            ):
                if match := self._prepared(item_idx).match(
                    passages.of_text(text_idx), start, self._search
                ):
                    best_matches[text_idx, item_idx] = max(
                        (*match, min(round(cosine, 4), 1.0)),
                        best_matches.get((text_idx, item_idx), ()),
                    )
        return [
            (text_idx, self._ids[item_idx], *match)
            for (text_idx, item_idx), match in best_matches.items()
        ]

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (text passage indices, item passage indices, cosine similarities)."""
        for offset, vectors in self._embedded(passages):
            unit_vectors, norms = normalized(vectors)
            for passage_idx, query_idx, cosines in self._index.close_pairs(
                unit_vectors, self._search.least_cosine
            ):
                # One rare word can produce a high cosine similarity, but a large projection requires many shared words.
                mask = (
                    cosines * norms[passage_idx] / self._query_lengths[query_idx]
                    >= self._search.least_reach
                )
                yield offset + passage_idx[mask], query_idx[mask], cosines[mask]

    def _embedded(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        return passages._replace(strides=self._columns[passages.strides]).embedded(
            self._term_vectors
        )


class Item:
    """A tokenised benchmark item with precomputed IDF weights and position bitmasks for matching."""

    def __init__(self, terms: list[int], answer: list[int], idf: np.ndarray) -> None:
        self._terms = terms
        self._answer = answer or terms[-_TRAILING_WORDS:]
        self._weights = {term: float(idf[term]) for term in terms}
        self._places = dict.fromkeys(terms, 0)
        for position, term in enumerate(terms):
            self._places[term] |= 1 << position

    def match(
        self, text: np.ndarray, start: int, search: LeakSearchConfig
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer found) if the item matches ``text`` near word offset ``start``, otherwise None."""
        n_terms = len(self._terms)
        padding = PASSAGE_WORDS + n_terms // 4
        window_start = max(0, start - padding)
        window_end = start + n_terms + padding
        window = text[window_start:window_end].tolist()
        lcs_length = self.common_subsequence(window)
        if lcs_length < min(n_terms, search.least_words):
            return None
        idf_coverage = sum(
            self._weights[term] for term in self._weights.keys() & window
        ) / sum(self._weights.values())
        overlap = round(min(lcs_length / n_terms, idf_coverage), 6)
        is_verbatim = lcs_length >= search.verbatim_words and _has_common_ngram(
            self._terms, window, search.verbatim_words
        )
        if not is_verbatim and overlap < min(
            search.least_overlap, search.least_overlap_with_answer
        ):
            return None
        answer_found = _has_common_ngram(
            self._answer,
            text[window_start : window_end + len(self._answer)].tolist(),
            len(self._answer),
        )
        return (
            (overlap, answer_found)
            if is_verbatim or answer_found or overlap >= search.least_overlap
            else None
        )

    def common_subsequence(self, window: Sequence[int]) -> int:
        """Return the longest common subsequence length, storing each DP row as an integer bitmask (Hyyro, 2004)."""
        unmatched = full_mask = (1 << len(self._terms)) - 1
        for position_mask in filter(None, map(self._places.get, window)):
            matching = unmatched & position_mask
            unmatched = (unmatched + matching | unmatched - matching) & full_mask
        return len(self._terms) - unmatched.bit_count()


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(terms[offset:] for offset in range(n))) for terms in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)
