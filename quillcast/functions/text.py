"""Sentence splitting and tokenisation of raw text for the network's input."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    translate,
)

# Tokenisation patterns. Checkpoints are only compatible with text tokenised using these patterns.
# In Java, \p{Alnum} is A-Z, a-z and 0-9, and matches several times faster than those ranges.
SENTENCE_DELIMITER_PATTERN = "[.?] "
WORD_DELIMITER_PATTERN = "[/ ]+"
DISALLOWED_CHARS_PATTERN = r"[^\p{Alnum}' ]+"


@dataclass(frozen=True)
class TextLimits:
    """The network's input shape: sentences per question and tokens per sentence."""

    sentences: int = 3
    tokens: int = 40


DEFAULT_LIMITS = TextLimits()


def split_sentences(text: Column) -> Column:
    """Split text on '. ' and '? ', dropping empty sentences. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), SENTENCE_DELIMITER_PATTERN), "")


def has_sentences(text: Column) -> Column:
    """Check whether the text has at least one sentence, independent of any ``TextLimits``."""
    return size(split_sentences(text)) > 0


def truncate_sentences(text: Column, limits: TextLimits = DEFAULT_LIMITS) -> Column:
    """Return the first ``limits.sentences`` sentences, without cleaning them."""
    return F.slice(split_sentences(text), 1, limits.sentences)


def clean_sentence(
    sentence: Column, disallowed_pattern: str = DISALLOWED_CHARS_PATTERN
) -> Column:
    """Collapse each run of slashes and spaces into one space, then remove disallowed characters. Does not trim."""
    return regexp_replace(
        regexp_replace(sentence, WORD_DELIMITER_PATTERN, " "), disallowed_pattern, ""
    )


def split_tokens(sentence: Column) -> Column:
    """Clean a raw sentence and split it into tokens, preserving case. A removed word leaves an empty token."""
    return split(clean_sentence(sentence), " ")


def truncate_tokens(sentence: Column, limits: TextLimits = DEFAULT_LIMITS) -> Column:
    """Return the first ``limits.tokens`` tokens of a raw sentence."""
    return F.slice(split_tokens(sentence), 1, limits.tokens)


def tokenize(text: Column, limits: TextLimits = DEFAULT_LIMITS) -> Column:
    """Return one token array per sentence, truncating both sentences and tokens to ``limits``."""
    return transform(
        truncate_sentences(text, limits),
        lambda sentence: truncate_tokens(sentence, limits),
    )


def sentence_lengths(text: Column) -> Column:
    """Return the token count of each sentence, before any truncation."""
    return transform(
        split_sentences(text), lambda sentence: size(split_tokens(sentence))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unicode case folding would, for example, map the kelvin sign to 'k'."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
