"""Split batches of texts into dictionary-encoded words, so that expensive work runs once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quillcast.llm.tasks import (
    binary_column,
    lengths_to_offsets,
    positions_within_rows,
    raw_bytes,
    splitmix64,
)

CACHE_MAX_ENTRIES = 260_000
CACHE_MAX_KEY_LENGTH = 48
MAX_NORMALIZED_WORD_BYTES = 60
SPLIT_CHARACTERS = " \n.,;:!?"

_CUT_CONTEXT, _CUT_SPACING = 3, 24
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_SPLIT_BOUNDARY_TABLE = np.zeros((256, 256), bool)
_SPLIT_BOUNDARY_TABLE[
    np.ix_(np.setdiff1d(range(256), _WHITESPACE_LAST_BYTES), list(b" \n"))
] = True
_SPLIT_BOUNDARY_TABLE[
    np.ix_(list(string.ascii_letters.encode()), list(SPLIT_CHARACTERS.encode()))
] = True
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Unicode blocks of scripts written without spaces, mapped to their approximate word length in characters.
_UNSPACED_BLOCKS = {
    (0x0E00, 0x0F00): 5,  # Thai and Lao
    (0x1000, 0x10A0): 5,  # Myanmar
    (0x1780, 0x1800): 5,  # Khmer
    (0x3040, 0x3100): 3,  # kana
    (0x3400, 0xA000): 2,  # Han ideographs
}
_UNIT_CHARACTERS = np.select(
    [np.isin(np.arange(0x10000), range(*block)) for block in _UNSPACED_BLOCKS],
    list(_UNSPACED_BLOCKS.values()),
).astype(np.uint8)


class Words(NamedTuple):
    """Dictionary-encoded UTF-8 words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the distinct words. Converting via NumPy is many times faster than ``to_pylist``."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def distinct_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.spellings()), np.uint64, len(self.distinct)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        totals = np.zeros(len(self.offsets) - 1, word_values.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        totals[non_empty] = np.add.reduceat(
            word_values[self.codes], self.offsets[non_empty]
        )
        return totals

    def joined(self, replacements: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its replacement and return the concatenated bytes with per-text offsets."""
        data, offsets = raw_bytes(
            pa.array(replacements, pa.large_binary()).take(self.codes)
        )
        return data, offsets[self.offsets]


def spaced_words(texts: pa.Array) -> Words:
    """Split before whitespace that follows non-whitespace, and before sentence punctuation that follows a letter.

    The split is lossless: concatenating the words reproduces the text.
    """
    data, offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data <= max(SPLIT_CHARACTERS.encode()))
    is_boundary[candidates] = _SPLIT_BOUNDARY_TABLE[
        data[candidates - 1], data[candidates]
    ]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        binary_column(data, starts), np.searchsorted(starts, offsets)
    )


def uncut(texts: pa.Array) -> Words:
    """Treat each text as a single word."""
    return _dictionary_encode(texts.cast(pa.binary()), np.arange(len(texts) + 1))


def split_on_whitespace(texts: pa.Array, max_word_bytes: int | None = None) -> Words:
    """Split texts on ASCII whitespace.

    Words longer than ``max_word_bytes`` are split into chunks of at most that size. Chunking is content-defined, so a
    substring of a long word is split the same way regardless of its position, except at its two ends.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    (data, word_offsets), text_offsets = (
        raw_bytes(word_lists.values),
        word_lists.offsets.to_numpy(),
    )
    if max_word_bytes and len(
        boundaries := _content_defined_boundaries(data, word_offsets, max_word_bytes)
    ):
        text_offsets = text_offsets + np.searchsorted(
            boundaries, word_offsets[text_offsets]
        )
        word_offsets = np.insert(
            word_offsets, np.searchsorted(word_offsets, boundaries), boundaries
        )
    max_word_bytes = max_word_bytes or len(data) + 1
    chunk_offsets = lengths_to_offsets(-(-np.diff(word_offsets) // max_word_bytes))
    starts = np.repeat(
        word_offsets[:-1], np.diff(chunk_offsets)
    ) + max_word_bytes * positions_within_rows(chunk_offsets)
    return _dictionary_encode(
        binary_column(data, np.append(starts, len(data))), chunk_offsets[text_offsets]
    )


def _content_defined_boundaries(
    data: np.ndarray, word_offsets: np.ndarray, max_word_bytes: int
) -> np.ndarray:
    """Pick character boundaries in overlong words, about ``_CUT_SPACING`` bytes apart, by hashing nearby bytes."""
    overlong = np.flatnonzero(
        np.diff(word_offsets) > max(max_word_bytes, 2 * _CUT_CONTEXT)
    )
    inner_offsets = lengths_to_offsets(
        word_offsets[overlong + 1] - word_offsets[overlong] - 2 * _CUT_CONTEXT + 1
    )
    candidates = np.repeat(
        word_offsets[overlong] + _CUT_CONTEXT, np.diff(inner_offsets)
    ) + positions_within_rows(inner_offsets)
    candidates = candidates[data[candidates] >> 6 != 0b10]
    context = np.zeros(len(candidates), np.int64)
    for shift in range(-_CUT_CONTEXT, _CUT_CONTEXT):
        context = context << 8 | data[candidates + shift]
    char_width = np.searchsorted([0, 0xC0, 0xE0, 0xF0], data[candidates], "right")
    return candidates[splitmix64(context) % _CUT_SPACING < char_width]


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, marks and digits in any script. Overlong runs are chunked."""
    return split_on_whitespace(_normalize_text(texts), MAX_NORMALIZED_WORD_BYTES)


def split_search_terms(texts: pa.Array) -> Words:
    """Split texts into position-independent terms: whole lowercase runs of letters, marks and digits.

    Scripts written without spaces are segmented into units of their typical word length. Each boundary depends only
    on a hash of the two adjacent characters, so only the units at a passage's ends depend on the surrounding text.
    """
    normalized = _normalize_text(texts)
    data, offsets = raw_bytes(normalized)
    starts = np.flatnonzero(data >> 4 == 0xE)
    byte1, byte2, byte3 = (data[starts + i].astype(np.int64) for i in range(3))
    code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    starts, code_points = (
        values[_UNIT_CHARACTERS[code_points] > 0] for values in (starts, code_points)
    )
    if not len(starts):
        return split_on_whitespace(normalized)
    is_boundary = (np.diff(starts) > 3) | (
        splitmix64(code_points[:-1] << 16 | code_points[1:])
        % _UNIT_CHARACTERS[code_points[1:]]
        == 0
    )
    boundaries = np.union1d(
        starts[np.append(True, is_boundary)], starts[np.append(is_boundary, True)] + 3
    )
    segmented = binary_column(
        np.insert(data, boundaries, ord(" ")),
        offsets + np.searchsorted(boundaries, offsets),
    )
    return split_on_whitespace(segmented.view(pa.string()))


def _normalize_text(texts: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " "))
    )
    return binary_column(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets).view(
        pa.string()
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordCache(dict):
    """A bounded cache of results for short words.

    When full, it evicts the newest quarter of its entries, since frequent words tend to be inserted early. It holds no
    reference to its owner, so both are freed as soon as the worker moves on to other work.
    """

    def __init__(self, entries: int = CACHE_MAX_ENTRIES) -> None:
        self._entries = entries

    def results(self, words: Sequence[bytes | str], compute: Callable) -> list:
        lookups = zip(words, map(self.get, words))
        return [
            self.remember(word, compute(word)) if result is None else result
            for word, result in lookups
        ]

    def remember(self, word: bytes | str, result):
        if len(word) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= self._entries:
                for _ in range(self._entries // 4):
                    self.popitem()
            self[word] = result
        return result
