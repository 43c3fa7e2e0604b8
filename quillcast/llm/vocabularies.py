"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from quillcast.llm.words import SPLIT_CHARACTERS, Words, spaced_words, uncut

# Pre-tokenization patterns for byte-level vocabularies and for vocabularies with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# tokenizer.json pipeline steps that process each word independently of its context.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPERS = ({"type": "ByteLevel", "add_prefix_space": False},)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a token-to-rank mapping. A rank is both the token id and its merge priority."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def whole_text_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from a ``tokenizer.json`` definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_safe_splitter(definition: str) -> Callable[[pa.Array], Words]:
    """Return the word splitter if it is known to preserve tokenization, otherwise one that leaves texts whole."""
    config = json.loads(definition)
    normalizers = _pipeline_steps(config["normalizer"], "normalizers")
    splitter, *remaining_steps = _pipeline_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    can_split_words = (
        all(_matches_any(step, _WORDWISE_NORMALIZERS) for step in normalizers)
        and _matches_any(splitter, _WORDWISE_SPLITTERS)
        and all(_matches_any(step, _BYTE_MAPPERS) for step in remaining_steps)
        and not any(map(_spans_words, config["added_tokens"]))
    )
    return spaced_words if can_split_words else uncut


def _spans_words(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["single_word"] or added_token["lstrip"] or added_token["rstrip"]
    )
    return is_context_sensitive or not set(added_token["content"]).isdisjoint(
        SPLIT_CHARACTERS
    )


def _pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in pattern.items())
        for pattern in patterns
    )
