"""Tests for binary token shards and their perfect hash index."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from quillcast.llm import queries, token_store
from quillcast.llm.perfect_hash import bucket_of, find_pilots, slot_of
from quillcast.llm.token_store import open_token_store, write_token_store
from quillcast.llm.vocabularies import read_definition, tokenizer_file
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.llm.test_tokenizers import any_texts
from tests.support import assert_rows, records

BYTE_BPE = tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def word_encoder():
    return token_store._Encoder(read_definition(BYTE_BPE), "<u2", by_word=True)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(count):
    for keys in (
        np.arange(count) * 1024,
        np.random.default_rng(count).integers(-(2**63), 2**63 - 1, count),
    ):
        slots = slot_of(keys, find_pilots(keys)[bucket_of(keys, count)], count)
        assert sorted(slots) == list(range(count))


@settings(deadline=None)
@given(any_texts)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    ids, offsets = word_encoder.encode(pa.array(texts))
    assert [[*token_ids, 2] for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_edge_case_rows_are_stored_in_order_and_retrieved_by_key(
    spark, tmp_path, ids_of, as_if_huge
):
    rows = make_edge_case_rows() + [
        (key, generate_text(key, 20))
        for key in (2**63 - 1, -(2**63), *range(900, 100, -13))
    ]
    path = (tmp_path / "store").as_uri()
    store = write_token_store(
        documents(spark, rows), path, BYTE_BPE, end_id=2, keys_per_index=20
    )
    assert store._replace(path=path) == open_token_store(path)
    assert (store.n_documents, store.index_parts) == (len(rows), 4)

    sorted_docs = [
        (key, ids_of(text))
        for key, text in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ]
    shards = [
        np.fromfile(file, "<u2") for file in sorted((tmp_path / "store").glob("*.ids"))
    ]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == [
        token for _, ids in sorted_docs for token in ids
    ]

    offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    first_row_by_key = {
        key: (key, offset, len(ids), ids)
        for (key, ids), offset in reversed(list(zip(sorted_docs, offsets)))
    }
    fetched_df = store.fetch(
        documents(spark, [*rows, (50, "a key that is not stored")])
    )
    assert_rows(
        fetched_df, [first_row_by_key[key] for key, _ in rows if key is not None]
    )
    assert all(store.get(key).tolist() == ids for key, ids in sorted_docs[:-1])
    assert all(store.get(key) is None for key in range(20, 100))
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, BYTE_BPE, end_id=2)


def test_empty_store_returns_no_tokens(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), f"{tmp_path}/store", BYTE_BPE, end_id=2
    )
    assert (
        store.n_tokens == 0
        and store.get(1) is None
        and store.fetch(documents(spark, [(1, "a")])).collect() == []
    )


def test_supports_large_ids_and_tokenizers_that_require_full_text(spark, tmp_path):
    definition = json.loads(read_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    documents_df = documents(spark, [(7, "One.\nTwo")])
    store = write_token_store(
        documents_df, f"{tmp_path}/store", f"{tmp_path}/spaced.json", end_id=70_000
    )
    assert store.get(7).tolist() == [
        *Tokenizer.from_file(f"{tmp_path}/spaced.json").encode("One.\nTwo").ids,
        70_000,
    ]


def test_stored_token_ids_query(spark, small_dir, ids_of):
    encoded = sorted(
        (row["doc_id"], ids_of(row["text"])) for row in records(small_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (key, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (key, ids), offset in zip(encoded, offsets)
    ]
    assert_rows(queries.stored_token_ids(spark, small_dir), expected)


@pytest.mark.parametrize("path", ["viewfs://cluster/ids", "ofs://cluster/ids"])
def test_unsupported_filesystem_error_includes_path(path):
    with pytest.raises(ValueError, match=f"token store at {path}"):
        open_token_store(path)
