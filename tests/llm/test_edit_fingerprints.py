"""Tests for edit distance embeddings and near-duplicate clustering."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quillcast.llm import edit_fingerprints as embedding
from quillcast.llm import queries
from quillcast.llm.tasks import lengths_to_offsets, splitmix64
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    reference_connected_components,
    reference_edit_distance,
    generate_text,
)
from tests.support import assert_rows, records


def with_typos(text, seed, n_edits):
    rng, characters = random.Random(seed), list(text)
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(characters)), rng.choice(
            [(1, ""), (0, "q"), (1, "z")]
        )
        characters[position : position + n_deleted] = inserted
    return "".join(characters)


def test_step_counts_match_sequential_random_walks():
    texts = [generate_text(1, 120), "", "😀é" * 5, generate_text(2, 30)]
    characters = np.array([ord(character) for character in "".join(texts)])
    offsets = lengths_to_offsets(list(map(len, texts)))
    bit_table = embedding.random_bit_table()
    for walk, start in enumerate(embedding.walk_starts().tolist()):
        visits = []
        for keys, offset in zip(
            np.split(embedding.character_keys(characters), offsets[1:-1]), offsets
        ):
            position = step = 0
            while position < len(keys):
                visits.append(offset + position)
                position = position + int(
                    bit_table[(start + step + int(keys[position])) % len(bit_table)]
                )
                step = step + 1
        assert (
            embedding.count_steps_per_character(characters, offsets)[:, walk].tolist()
            == np.bincount(visits).tolist()
        )


def test_fingerprint_matches_hashed_samples_of_reference_walks():
    text = generate_text(3, 40) + "😀é"
    bit_table = embedding.random_bit_table()
    expected = []
    keys = embedding.character_keys(np.array(list(map(ord, text)))).tolist()
    sampling_steps = (
        embedding._build_sampling_steps()
        .reshape(embedding.NUM_WALKS, embedding.SAMPLES_PER_WALK, -1)
        .tolist()
    )
    for start, walk_samples in zip(embedding.walk_starts().tolist(), sampling_steps):
        emitted, position = [], 0
        while position < len(text):
            emitted.append(ord(text[position]))
            position += int(
                bit_table[(start + len(emitted) - 1 + keys[position]) % len(bit_table)]
            )
        for steps in walk_samples:
            step = max(step for step in steps if step - steps[0] < len(emitted))
            expected.append(
                int(
                    splitmix64(
                        splitmix64(np.array([step]))
                        + np.uint64(emitted[step - steps[0]])
                    )[0]
                )
                >> 60
            )
    assert embedding.compute_fingerprints(pa.array([text])).tobytes().hex() == "".join(
        f"{bits:x}" for bits in expected
    )


@given(st.text("ab \n", max_size=30), st.text("ab \n", max_size=30), st.floats(0.1, 3))
def test_word_prefilter_keeps_all_pairs_within_threshold(left, right, max_edit_ratio):
    similarity = embedding.EditSimilarity(max_edit_ratio)
    within_threshold = reference_edit_distance(left, right) <= math.ceil(
        max_edit_ratio * math.sqrt(max(len(left), len(right)))
    )
    assert (
        similarity.confirms(similarity.content(left), similarity.content(right))
        == within_threshold
    )


@given(st.text("abc", max_size=14), st.text("abc", max_size=14), st.integers(0, 14))
def test_bounded_edit_distance_matches_reference(left, right, limit):
    distance = reference_edit_distance(left, right)
    assert embedding.edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@pytest.mark.parametrize("words", [15, 150, 1500])
def test_lsh_bands_reach_90_percent_recall_at_threshold_without_false_positives(words):
    texts = [generate_text(seed, words) for seed in range(150)]
    edited = [
        with_typos(text, seed, math.ceil(embedding.MAX_EDIT_RATIO * len(text) ** 0.5))
        for seed, text in enumerate(texts)
    ]
    bands, edited_bands = (
        embedding.EditSimilarity().sketch(pa.array(group)).bands
        for group in (texts, edited)
    )
    assert (bands == edited_bands).any(axis=1).mean() >= 0.9
    assert not (bands[1:] == bands[:-1]).any()


def test_similarity_tracks_text_overlap_at_any_length(spark):
    pairs = []
    for text in (generate_text("short", 60), EDGE_CASE_TEXTS[-1]):
        other = generate_text("other", 50_000)[: len(text)]
        prefix_len = len(text) * 2 // 3
        pairs += [
            (text, text, 1.0, 0),
            (text, text[:prefix_len] + other[prefix_len:], 0.7, None),
            (text, other, 0.07, None),
        ]
        pairs += [(text, text[:-1] + "!", 1.0, 1)]
    df = spark.createDataFrame(
        [*pairs, (None, "", 1.0, 0)],
        "text string, other string, share double, edits int",
    )
    df = embedding.add_fingerprints(
        embedding.add_fingerprints(df.coalesce(1)), "other", "theirs"
    )
    distance = embedding.verified_distance(("text", "fingerprint"), ("other", "theirs"))
    null_similarity = embedding.fingerprint_similarity(
        "fingerprint", lit(None).cast("binary")
    )
    actual = df.select(
        embedding.fingerprint_similarity("fingerprint", "theirs"),
        "share",
        distance,
        "edits",
        null_similarity,
    )
    for similarity, overlap, distance, edits, null_result in actual.collect():
        assert (
            similarity == pytest.approx(overlap, abs=0.1)
            and distance == edits
            and null_result is None
        )


def test_fingerprint_depends_only_on_text(spark):
    expected = [
        (key, embedding.compute_fingerprints(pa.array([text or ""])).tobytes())
        for key, text in make_edge_case_rows()
    ]
    assert_rows(
        embedding.add_fingerprints(documents(spark, make_edge_case_rows())).select(
            "doc_id", "fingerprint"
        ),
        expected,
    )
    assert (
        expected[0][1] == bytes(128)
        and len({fingerprint for _, fingerprint in expected}) == len(expected) - 2
    )
    assert embedding.add_fingerprints(documents(spark, [])).collect() == []


def test_clusters_only_near_duplicate_texts(spark):
    rows = make_edge_case_rows()
    expected = [(key, key) for key, _ in make_edge_case_rows()]
    for base_id in range(100, 200, 10):
        text = generate_text(base_id, 300)
        rows += enumerate(
            [
                text,
                text,
                with_typos(text, 1, 1),
                with_typos(text, 2, 4),
                text[:-80] + "?" * 80,
            ],
            base_id,
        )
        expected += [(key, base_id) for key in range(base_id, base_id + 4)] + [
            (base_id + 4, base_id + 4)
        ]
    assert_rows(
        embedding.cluster_by_edit_distance(documents(spark, rows)).select(
            "doc_id", "component_id"
        ),
        expected,
    )


def test_per_text_and_batched_walks_produce_identical_fingerprints(monkeypatch):
    texts = pa.array(
        [
            generate_text(n_words, n_words)
            for n_words in (12_000, 0, 900, 3, 400, 70, 150)
        ]
    )
    fingerprints = []
    for threshold in (0, 1, 3, len(texts)):
        monkeypatch.setattr(embedding, "_FEW_TEXTS", threshold)
        fingerprints.append(embedding.compute_fingerprints(texts).tobytes())
    assert len(set(fingerprints)) == 1


def test_empty_input_returns_no_clusters(spark):
    assert embedding.cluster_by_edit_distance(documents(spark, [])).collect() == []


def test_edit_distance_groups_approximates_brute_force_clustering(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in records(small_dir, "documents")
        if row["text"]
    }
    similarity = embedding.EditSimilarity()
    expected = reference_connected_components(
        texts, lambda left, right: similarity.distance(left, right) is not None
    )
    actual = {
        row.doc_id: row.component_id
        for row in queries.edit_distance_groups(spark, small_dir).collect()
    }
    assert all(expected[key] == expected[actual[key]] for key in texts)
    duplicate_ids = [key for key in texts if expected[key] != key]
    assert (
        sum(actual[key] == expected[key] for key in duplicate_ids)
        >= 0.9 * len(duplicate_ids)
        > 0
    )
