"""Tests for byte-level BPE and token counting against tiktoken and Hugging Face tokenizers."""

import base64
import hashlib
import json
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillcast.llm import queries, words
from quillcast.llm.byte_bpe import Encoder, MergeTrees, decode_ids, encode_texts
from quillcast.llm.token_counts import TokenCounter, count_merges, count_tokens
from quillcast.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    read_definition,
    read_ranks,
    get_safe_splitter,
    tokenizer_file,
)
from tests.llm.made_up import documents, make_edge_case_rows
from tests.support import assert_rows, physical_plan, records

RANKS = tokenizer_file(queries.MULTILINGUAL_RANKS)
WORD_BPE = tokenizer_file(queries.WORD_TOKENIZER)
BYTES = {bytes([byte]): byte for byte in range(256)}
PIECES = [*"  \n\t.,!?'1aAsÉß́\xa0 ", "the", "'ll", "ing", "<|endoftext|>", "Σ"]
any_texts = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(PIECES), max_size=30).map("".join)),
    min_size=1,
)


def library_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return library_encoder(read_ranks(RANKS))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(MergeTrees(read_ranks(RANKS)))


@pytest.fixture(scope="module")
def expected_count():
    tokenizer = Tokenizer.from_file(WORD_BPE)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_definition(WORD_BPE))


@settings(deadline=None)
@given(any_texts)
def test_encoding_matches_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_reproduces_merges_with_many_ties(seed):
    rng = random.Random(seed)
    ranks = dict(BYTES)
    tokens = [b"a", b"b"]
    while len(tokens) < 30:
        token = rng.choice(tokens) + rng.choice(tokens)
        if (
            count_merges(
                [bytes([byte]) for byte in token],
                lambda pair: ranks.get(b"".join(pair)),
            )
            == len(token) - 2
        ):
            ranks[token] = len(ranks)
            tokens.append(token)
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(300)]
    assert Encoder(MergeTrees(ranks)).encode(pa.array(texts)).to_pylist() == list(
        map(library_encoder(ranks), texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = BYTES | {b"abc": 256}
    texts = ["abc", "abcabc"]
    assert Encoder(MergeTrees(ranks)).encode(pa.array(texts)).to_pylist() == list(
        map(library_encoder(ranks), texts)
    )
    with pytest.raises(ValueError, match="not an order of merges"):
        MergeTrees(ranks | {b"ab": 257})


def test_encoding_time_is_linear_in_word_length(encoder):
    def time_encoding(length):
        word = "".join(random.Random(0).choices("aaabn", k=length))
        start = time.thread_time()
        encoder.encode_piece(word)
        return time.thread_time() - start

    assert time_encoding(400_000) < 60 * time_encoding(20_000)


def test_edge_case_rows_round_trip_without_shuffle(spark, expected_ids):
    result_df = decode_ids(
        encode_texts(documents(spark, make_edge_case_rows()), RANKS), RANKS
    )
    expected = [
        (key, expected_ids(text or ""), (text or "").encode(), "other")
        for key, text in make_edge_case_rows()
    ]
    assert_rows(result_df.select("doc_id", "ids", "decoded", "score"), expected)
    assert physical_plan(result_df).count("Exchange") == 1
    assert decode_ids(encode_texts(documents(spark, []), RANKS), RANKS).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark, tmp_path):
    (tmp_path / "bytes").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in BYTES.items()
        )
    )
    cases = [
        ([104, 195], b"h\xc3"),
        (None, None),
        ([], b""),
        ([104, 256], None),
        ([-1], None),
        ([None], None),
    ]
    ids_df = spark.createDataFrame(
        [case[:1] for case in cases], "ids array<int>"
    ).coalesce(1)
    assert [
        tuple(row) for row in decode_ids(ids_df, f"{tmp_path}/bytes").collect()
    ] == cases


def test_token_round_trip_query(spark, small_dir, expected_ids):
    def make_expected_row(key, text):
        ids = expected_ids(text)
        return (
            key,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (",".join(map(str, ids)), text)
            ),
        )

    expected = [
        make_expected_row(document["doc_id"], document["text"])
        for document in records(small_dir, "documents")
    ]
    assert_rows(queries.token_round_trip(spark, small_dir), expected)


def test_equal_rank_pairs_merge_left_to_right():
    ranks = {("a", "a"): 0, ("a", "b"): 1}
    assert [
        count_merges(list(word), ranks.get)
        for word in ("", "a", "aab", "aaab", "aaaab")
    ] == [0, 0, 1, 2, 2]


@settings(deadline=None)
@given(any_texts)
def test_token_counts_match_hugging_face(counter, expected_count, texts):
    assert counter.count(words.spaced_words(pa.array(texts))).tolist() == list(
        map(expected_count, texts)
    )


def test_count_tokens_handles_edge_case_rows(spark, expected_count):
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), WORD_BPE)
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(key, expected_count(text)) for key, text in make_edge_case_rows()],
    )
    assert count_tokens(documents(spark, []), WORD_BPE).collect() == []


def test_document_token_counts_query(spark, small_dir, expected_count):
    texts = {row["doc_id"]: row["text"] for row in records(small_dir, "documents")}
    counts = [
        (key, len(text.encode()), expected_count(text)) for key, text in texts.items()
    ]
    assert_rows(
        queries.document_token_counts(spark, small_dir),
        [(*row, row[2] > 2048) for row in counts],
    )


def test_unsupported_tokenizers_fall_back_to_full_text_or_raise(spark, tmp_path):
    definition = json.loads(read_definition(WORD_BPE))
    assert get_safe_splitter(json.dumps(definition)) is words.spaced_words
    assert (
        get_safe_splitter(json.dumps(definition | {"pre_tokenizer": None}))
        is words.uncut
    )
    (tmp_path / "other.json").write_text(
        json.dumps(definition | {"model": {"type": "BPE", "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), f"{tmp_path}/other.json")


def test_word_cache_stays_bounded_and_correct_when_full():
    cache = words.WordCache(8)
    assert (
        cache.results(["x" * length for length in range(100)], len) == list(range(100))
        and len(cache) <= 8
    )
