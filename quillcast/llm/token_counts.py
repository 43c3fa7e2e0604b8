"""Count BPE tokens without materialising them: a word's token count is its symbol count minus its merge count."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import WorkerSingleton, make_text_udf
from quillcast.llm.vocabularies import read_definition, get_safe_splitter
from quillcast.llm.words import WordCache, Words

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the BPE model in a ``tokenizer.json``.

    BOS and EOS tokens are not added; a special token that appears literally in a text counts as one. Null and empty
    texts have 0 tokens. Rows are processed independently, without a shuffle: duplicates are preserved, empty input
    stays empty, and other columns pass through unchanged, including nulls. An existing ``n_tokens`` column is replaced.
    """
    tokenizer_json = read_definition(tokenizer_path)
    _require_plain_bpe(json.loads(tokenizer_json))
    split_words = get_safe_splitter(tokenizer_json)
    counter = WorkerSingleton(documents.sparkSession, TokenCounter, tokenizer_json)
    count_udf = make_text_udf(
        lambda texts: pa.array(counter.get().count(split_words(texts))), "long"
    )
    return documents.withColumn("n_tokens", count_udf(sanitised_text()))


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"cannot count tokens of a {model['type']} model with options {unsupported}"
        )


def count_merges(
    symbols: list[str], get_rank: Callable[[tuple[str, str]], int | None]
) -> int:
    """Count BPE merges, merging the lowest-ranked adjacent pair first and breaking ties from left to right.

    Symbols form a linked list, and a heap holds the candidate pairs. Entries invalidated by a merge are skipped when
    popped, so a word of n symbols takes O(n log n) time. ``symbols`` is modified in place.
    """
    n_symbols, n_merges = len(symbols), 0
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    prev_links = list(range(-1, n_symbols))
    next_links = list(range(1, n_symbols + 1))
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_links[left]
        if symbols[left] != first or symbols[right] != second:
            continue
        n_merges += 1
        merged = symbols[left] = first + second
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (
            prev_index >= 0
            and (rank := get_rank(pair := (symbols[prev_index], merged))) is not None
        ):
            heappush(heap, (rank, prev_index, pair))
        if (
            next_index < n_symbols
            and (rank := get_rank(pair := (merged, symbols[next_index]))) is not None
        ):
            heappush(heap, (rank, left, pair))
    return n_merges


class TokenCounter:
    """Per-worker merge ranks and token count caches. Uses the tokenizer file's own normaliser and pre-tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rank_of = {tuple(pair): rank for rank, pair in enumerate(pairs)}.get
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }

        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, None)]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._between_special = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._words = WordCache()
        self._pieces = WordCache()

    def count(self, words: Words) -> np.ndarray:
        return words.totals(
            np.array(self._words.results(words.spellings(), self._count_word), np.int64)
        )

    def _count_word(self, word: bytes) -> int:
        segments = self._between_special(word.decode())
        pre_tokens = [
            pre_token
            for segment in segments
            for pre_token, _ in self._split(self._normalize(segment))
        ]
        return (
            len(segments) - 1 + sum(self._pieces.results(pre_tokens, self._count_piece))
        )

    def _count_piece(self, pre_token: str) -> int:
        symbols = [*pre_token[:-1], pre_token[-1:] + self._word_end]
        if not self._alphabet.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._alphabet]
        return len(symbols) - count_merges(symbols, self._rank_of)
