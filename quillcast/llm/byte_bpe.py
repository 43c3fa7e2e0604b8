"""Linear-time byte-level BPE that backtracks from the longest matches of an Aho-Corasick automaton.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, meaning that
encoding the pair's bytes in isolation yields the same two tokens. This avoids replaying merges: pick the longest token
compatible with the previous one, and backtrack if there is none. Each position is backtracked from at most once.
"""

from __future__ import annotations

import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    binary_column,
    bounded_slices,
    list_column,
    lengths_to_offsets,
    raw_bytes,
    make_text_udf,
)
from quillcast.llm.token_counts import count_merges
from quillcast.llm.vocabularies import BYTE_LEVEL_PATTERN, read_ranks
from quillcast.llm.words import WordCache, spaced_words

PAIR_CACHE_SIZE = 170_000
_NONE = -1


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add an ``ids`` column by encoding each full text with a ``.tiktoken`` rank file, without special tokens.

    Null and empty texts produce no ids. Rows are encoded independently with no shuffle: duplicates are preserved, empty
    input gives empty output, and other columns pass through, including nulls. An existing ``ids`` column is replaced.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, Encoder, MergeTrees(read_ranks(ranks_path))
    )
    encode = make_text_udf(lambda texts: encoder.get().encode(texts), "array<int>")
    return documents.withColumn("ids", encode(sanitised_text()))


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is binary because a token sequence may end mid-character.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a null or
    out-of-vocabulary id. Rows and other columns are handled as in ``encode_texts``.
    """
    decode_table = WorkerSingleton(
        df.sparkSession, _build_decode_table, read_ranks(ranks_path)
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = bounded_slices(ids.offsets.to_numpy(), SLICE_BYTES // 4)
        return pa.concat_arrays(
            [_decode(ids[chunk], decode_table.get()) for chunk in chunks]
        )

    return df.withColumn("decoded", decode("ids"))


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array with a trailing null entry for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    tokens = decode_table.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    data, byte_offsets = raw_bytes(tokens)
    invalid = ids.is_null().to_numpy(zero_copy_only=False)
    if tokens.null_count:
        invalid = invalid | (
            np.diff(
                lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                    row_offsets
                ]
            )
            > 0
        )
    return binary_column(data, byte_offsets[row_offsets]).take(
        pa.array(np.arange(len(ids)), mask=invalid)
    )


class MergeTrees:
    """Maps each token to the pair it was merged from. Tokens are Latin-1 strings, one character per byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.reachable = {
            token_str: rank
            for token_str, rank in self.ids.items()
            if len(token_str) == 1
        }
        if len(self.reachable) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token_str in sorted(self.ids, key=self.ids.get):
            if len(token_str) > 1:
                self._add(token_str)

    def _add(self, token_str: str) -> None:
        token = self.ids[token_str]
        for split_pos in range(1, len(token_str)):
            children = self.reachable.get(token_str[:split_pos]), self.reachable.get(
                token_str[split_pos:]
            )
            if None not in children and self.compatible(*children):
                (
                    self.reachable[token_str],
                    self._halves[token],
                    self._merged[children],
                ) = (token, children, token)
                return
        if (
            count_merges(list(token_str), lambda pair: self.ids.get("".join(pair)))
            == len(token_str) - 1
        ):
            raise ValueError(
                f"token {token} ranks before its own parts, so the ranks are not an order of merges"
            )

    def compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no cross-boundary merge takes priority."""
        children = self._halves
        merges = self._merged
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left in children and (left > right or right not in children):
                rank_limit, left = left, children[left][1]
            elif right in children:
                # Equal ranks merge left to right, so a cross-boundary merge also takes priority on a tie.
                rank_limit, right = right + 1, children[right][0]
            else:
                return True
        return False


class Encoder:
    """Per-worker BPE encoder with a vocabulary automaton and caches for encoded words and pair compatibility."""

    def __init__(self, trees: MergeTrees) -> None:
        self._trees = trees
        # Unlike Python's, this regex engine has the same Unicode letter and digit classes as tiktoken's.
        self._split = Split(Regex(BYTE_LEVEL_PATTERN), "isolated").pre_tokenize_str
        self._words = WordCache()
        self._pairs: dict[int, bool] = {}
        self._length = [0] * (max(trees.ids.values()) + 1)
        self._shorter = [_NONE] * len(self._length)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_str, token in trees.reachable.items():
            self._automaton.add_word(token_str, token)
            self._length[token] = len(token_str)
            prefix = token_str[:-1]
            while prefix and prefix not in trees.reachable:
                prefix = prefix[:-1]
            self._shorter[token] = trees.reachable.get(prefix, _NONE)
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = spaced_words(texts)
        data, offsets = words.joined(
            self._words.results(words.spellings(), self._encode_word)
        )
        return list_column(data.view(np.int32), offsets // 4)

    def _encode_word(self, word: bytes) -> bytes:
        pieces = self._split(word.decode())
        if len(pieces) > 1:
            return b"".join(
                self._words.results(
                    [piece.encode() for piece, _ in pieces], self._encode_word
                )
            )
        return array("i", self.encode_piece(word.decode("latin-1"))).tobytes()

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one match of the pre-tokeniser pattern, given as a Latin-1 string, into token ids."""
        if piece in self._trees.ids:
            return [self._trees.ids[piece]]
        token_lengths = self._length
        longest_prefix = self._shorter
        piece_length = len(piece)
        longest_match = [_NONE] * piece_length
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - token_lengths[token]] = token

        tokens: list[int] = []
        dead_ends = bytearray(piece_length + 1)
        position, token = 0, longest_match[0]
        while True:
            end = position + token_lengths[token]
            if not dead_ends[end] and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == piece_length:
                    return tokens
                position, token = end, longest_match[end]
                continue
            while longest_prefix[token] == _NONE:
                dead_ends[position] = True
                token = tokens.pop()
                position -= token_lengths[token]
            token = longest_prefix[token]

    def _compatible(self, left: int, right: int) -> bool:
        key = left * len(self._length) + right
        is_compatible = self._pairs.get(key)
        if is_compatible is None:
            if len(self._pairs) >= PAIR_CACHE_SIZE:
                self._pairs.clear()
            is_compatible = self._pairs[key] = self._trees.compatible(left, right)
        return is_compatible
