"""Tests for the clustered cosine index against brute-force search."""

import numpy as np
import pyarrow as pa

from quillcast.llm.cosine_index import CosineIndex, normalized
from quillcast.llm.latent_space import TermIndex
from quillcast.llm.words import split_search_terms
from tests.llm.made_up import generate_text, replace_random_words


def embed(items, texts):
    """Return normalised passage embeddings for ``items`` and ``texts`` by randomly projecting their TF-IDF vectors."""
    terms = TermIndex(split_search_terms(pa.array(items)).distinct)
    item_passages, text_passages = (
        terms.passages(pa.array(group)) for group in (items, texts)
    )
    idf = np.log(
        len(item_passages.starts)
        * 32
        / (np.bincount(item_passages.terms().ravel(), minlength=terms.size) + 1)
    )
    vectors = np.random.default_rng(1).standard_normal((terms.size, 128)) * idf[:, None]
    vectors[0] = 0
    chunks = (
        [chunk for _, chunk in passages.embedded(vectors.astype(np.float32))]
        for passages in (item_passages, text_passages)
    )
    return [normalized(np.concatenate(parts))[0] for parts in chunks]


def search_index_pairs(index, queries, min_similarity):
    batches = index.close_pairs(queries, min_similarity)
    return sorted(
        pair
        for rows, members, _ in batches
        for pair in zip(rows.tolist(), members.tolist())
    )


def brute_force_pairs(indexed, queries, min_similarity):
    return list(map(tuple, np.argwhere(queries @ indexed.T >= min_similarity).tolist()))


def test_large_index_reaches_90_percent_recall_with_fewer_comparisons():
    items = [generate_text(seed, 20 + seed % 80) for seed in range(14_000)]
    indexed, queries = embed(
        items,
        [
            replace_random_words(text, seed, 0.15)
            for seed, text in enumerate(items[::70])
        ],
    )
    index = CosineIndex(indexed)
    expected = brute_force_pairs(indexed, queries, 0.7)
    actual = search_index_pairs(index, queries, 0.7)
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 300 and set(
        actual
    ) <= set(expected)
    n_comparisons = sum(
        len(rows) * (tile.stop - tile.start) for rows, tile in index.visits(queries)
    )
    assert n_comparisons < len(indexed) * len(queries) / 5
    assert (
        search_index_pairs(CosineIndex(indexed, probes=len(indexed)), queries, 0.7)
        == expected
    )


def test_finds_all_pairs_with_duplicate_and_zero_vectors():
    distinct = normalized(
        np.random.default_rng(0).standard_normal((3000, 32), np.float32)
    )[0]
    indexed = np.vstack(
        [distinct, distinct[:1].repeat(5000, axis=0), np.zeros((500, 32), np.float32)]
    )
    queries = np.vstack([distinct[:50], indexed[-1:]])
    assert search_index_pairs(CosineIndex(indexed), queries, 0.99) == brute_force_pairs(
        indexed, queries, 0.99
    )
    assert search_index_pairs(CosineIndex(distinct[:1]), queries, 0.99) == [(0, 0)]
