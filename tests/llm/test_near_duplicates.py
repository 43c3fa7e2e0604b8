"""Tests for HyperMinHash sketches and near-duplicate clustering."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size, split

from quillcast.llm import linking, near_duplicates, queries
from quillcast.llm.components import connected_components
from quillcast.llm.near_duplicates import (
    HyperMinHash,
    estimate_jaccard,
    cluster_near_duplicates,
)
from quillcast.session import run_in_parallel
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    reference_connected_components,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows, records


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(rows, width):
    shingle_sets = {key: shingles(text, width) for key, text in rows if key is not None}
    labels = reference_connected_components(
        shingle_sets,
        lambda a, b: bool(a)
        and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)),
    )
    return [
        (key, len(shingles(text, width)), labels.get(key), labels.get(key) == key)
        for key, text in rows
    ]


def numbered_words(prefix, numbers):
    return " ".join(f"{prefix}-{number}" for number in numbers)


def sketch_pairs(num_pairs, num_shared, num_unique):
    ranges = (
        range(num_shared + num_unique),
        range(num_unique, num_shared + 2 * num_unique),
    )
    texts = [
        numbered_words(pair_id, numbers)
        for pair_id in range(num_pairs)
        for numbers in ranges
    ]
    return HyperMinHash(1, 0.8).sketch(pa.array(texts))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a b A B a b", "É é"]
    hasher = HyperMinHash(width, 0.8)
    expected = [len(shingles(text, width)) for text in texts]
    assert (
        hasher.sketch(pa.array(texts)).sizes.tolist()
        == [len(hasher.content(text)) for text in texts]
        == expected
    )


@pytest.mark.parametrize("own", [1, 5, 40, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(own):
    sizes, _, registers, bands = sketch_pairs(min(2000, 30_000 // own), 8 * own, own)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.03)
    assert not (bands[2::2] == bands[:-2:2]).any()
    hasher = HyperMinHash(1, 0.8)
    assert all(
        len(hasher.plausible(sizes, registers, row, np.array([row + 1])))
        for row in range(0, len(sizes), 2)
    )


def test_jaccard_estimate_corrects_for_register_collisions(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MANTISSA_BITS", 1)
    for num_shared, num_unique, similarity in [(0, 2000, 0), (1000, 500, 0.5)]:
        sizes, _, registers, _ = sketch_pairs(40, num_shared, num_unique)
        pairs = zip(
            registers[::2], sizes[::2], registers[1::2, None], sizes[1::2, None]
        )
        estimates = [estimate_jaccard(*pair)[0] for pair in pairs]
        assert (registers[::2] == registers[1::2]).mean() > similarity + 0.03
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]
    edge_set = {frozenset(edge) for edge in edges}
    labels = reference_connected_components(
        {node: node for edge in edges for node in edge},
        lambda *edge: frozenset(edge) in edge_set,
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_clusters_match_brute_force_when_buckets_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 24)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", 1)
    variants = [
        replace_random_words(generate_text("family", 100), seed, seed % 13 / 100)
        for seed in range(200)
    ]
    shared_prefix_texts = [
        f"{generate_text('passage', 40)} {generate_text(seed, 2 + seed % 14)}"
        for seed in range(100)
    ]
    sliding_windows = [
        numbered_words("w", range(start, start + 100)) for start in range(0, 100, 10)
    ]
    boundary_cases = [
        "a b c d e",
        "A b c d e F",
        "g h i j",
        "g h i j k",
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 0.02),
    ]
    texts = [
        *variants,
        *shared_prefix_texts,
        *sliding_windows,
        *boundary_cases,
        *[generate_text("copied", 30)] * 150,
    ]
    random.Random(0).shuffle(texts)
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), words=2),
        reference_clusters(rows, 2),
    )


def test_templated_pages_are_pruned_without_pairwise_comparison(spark):
    pages = [
        (
            key,
            f"{numbered_words('template', range(80))} {numbered_words(key, range(key))}",
        )
        for key in range(40)
    ]
    pages_df = documents(spark, [*pages, (40, pages[39][1] + " more")]).withColumn(
        "size", size(split("text", " "))
    )
    assert_rows(
        HyperMinHash(1, 0.8).loners(pages_df), [(key,) for key in range(21, 39)]
    )


def test_near_duplicate_groups_query_and_empty_input(spark, small_dir):
    empty_df = documents(spark, [])
    jobs = [
        lambda: queries.near_duplicate_groups(spark, small_dir),
        lambda: cluster_near_duplicates(empty_df),
    ]
    groups, empty_result = run_in_parallel(spark, lambda job: job().toArrow(), jobs)
    assert_rows(
        groups,
        reference_clusters(
            [(row["doc_id"], row["text"]) for row in records(small_dir, "documents")], 2
        ),
    )
    assert empty_result.num_rows == 0
