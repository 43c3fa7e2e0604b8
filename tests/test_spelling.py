"""Tests for spelling correction against a brute-force reference. The misspelt text is synthetic."""

import random
from collections import Counter
from functools import cache

import pytest

from quillcast.operators.embeddings import WordVectors, max_pooled_vectors
from quillcast.operators.spelling import (
    check_spelling,
    corrected_sentences,
    with_corrections,
)
from quillcast.plans.vocabulary import correct_spelling
from quillcast.schemas import TEST_QUESTIONS
from tests.plain_network import tokenize
from tests.support import assert_rows


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


def reference_sentences(texts: list[str | None], known_tokens: set[str]) -> list[tuple]:
    token_counts = Counter(
        token for text in texts for sentence in tokenize(text) for token in sentence
    )

    def is_word(token: str) -> bool:
        return token.isascii() and token.replace("'", "a").isalpha()

    @cache
    def correct_token(token: str) -> str:
        if token in known_tokens or not is_word(token):
            return token
        candidates = filter(is_word, known_tokens)
        distance, _, nearest = min(
            (edits(token.lower(), word.lower()), -token_counts[word], word)
            for word in candidates
        )
        return nearest if distance <= 1 else token

    rows = []
    for qid, text in enumerate(texts):
        for sentence_index, tokens in enumerate(tokenize(text)):
            corrected = list(map(correct_token, tokens))
            counts = sum(map(str.__ne__, tokens, corrected)), sum(
                token not in known_tokens for token in corrected
            )
            rows.append((str(qid), sentence_index, corrected, *counts))
    return rows


def make_input_tables(spark, texts, known_tokens):
    questions_df = spark.createDataFrame(
        [(str(qid), text) for qid, text in enumerate(texts)], TEST_QUESTIONS
    )
    return questions_df, spark.createDataFrame(
        [(token,) for token in known_tokens], "token string"
    )


@pytest.mark.parametrize("huge", [False, True])
def test_random_word_corrections_match_brute_force_reference(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(huge)

    def generate_word() -> str:
        return "".join(
            rng.choices("abcdAB'1", [4, 4, 4, 4, 2, 2, 1, 0.5], k=rng.randint(1, 6))
        )

    known_tokens = {generate_word() for _ in range(120)} | {"é", "a*", "K"}
    texts = [
        rng.choice([" ", " ", ". ", " - "]).join(
            generate_word() for _ in range(rng.randint(1, 45))
        )
        for _ in range(60)
    ]
    texts += [None, "", ". ", "k"]
    questions_df, vocabulary_df = make_input_tables(spark, texts, known_tokens)
    expected = reference_sentences(texts, known_tokens)
    assert sum(row[3] for row in expected) > 100 < sum(row[4] for row in expected)
    assert_rows(
        corrected_sentences(questions_df, check_spelling(questions_df, vocabulary_df)),
        expected,
    )


def test_candidates_are_ranked_by_edit_distance_then_frequency_then_code_point(spark):
    long_word = "ab" * 200
    texts = ["CAT cot cot cut", "cxt dg", f"{long_word}x {'z' * 20_000} ca7 tac"]
    questions_df, vocabulary_df = make_input_tables(
        spark, texts, ["cat", "cot", "cut", "dig", "Dog", long_word]
    )
    expected = [
        ("CAT", "cat", 0, 1),
        ("cxt", "cot", 1, 1),
        ("dg", "Dog", 1, 1),
        (f"{long_word}x", long_word, 1, 1),
    ]
    assert_rows(check_spelling(questions_df, vocabulary_df).corrections, expected)


def test_stored_corrections_map_misspelt_words_to_vectors(spark, small_dir, tmp_path):
    n_corrected = (
        correct_spelling(spark, small_dir, str(tmp_path))
        .groupBy()
        .sum("n_corrected")
        .first()[0]
    )
    assert (
        0
        < n_corrected
        == spark.read.parquet(str(tmp_path)).groupBy().sum("n_uses").first()[0]
    )

    rows = [("sky", 0, [1.0, 2.0]), ("new", 1, [3.0, 4.0])]
    vocabulary_df = spark.createDataFrame(
        rows, "token string, token_id long, vector array<float>"
    )
    pairs = [("skyy", "sky"), ("new", "sky"), ("gon", "gone")]
    corrections_df = spark.createDataFrame(pairs, "word string, replacement string")
    questions_df, _ = make_input_tables(spark, ["skyy", "new", "gon"], [])
    pooled_df = max_pooled_vectors(
        WordVectors(with_corrections(vocabulary_df, corrections_df), width=2).embed(
            questions_df
        )
    )
    assert_rows(pooled_df, [("0", [1.0, 2.0]), ("1", [3.0, 4.0]), ("2", [0.0, 0.0])])
