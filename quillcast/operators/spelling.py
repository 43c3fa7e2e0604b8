"""Spelling correction that replaces misspelt words with the closest words that have a vector.

Matching uses an equi-join instead of pairwise comparison. A known word is indexed by its lower-cased spelling and by
each variant with one character replaced by a wildcard. An unknown word probes every variant produced by deleting a
character, replacing one with a wildcard or inserting a wildcard. Words match exactly when their edit distance is at
most one. Only the best known word per join key is kept, so cost scales with the total length of the distinct words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    transform,
    when,
)

from quillcast.functions.text import DEFAULT_LIMITS, TextLimits, ascii_lower
from quillcast.operators.tokens import count_tokens, look_up_tokens
from quillcast.session import materialize

WORD_PATTERN = r"\A[A-Za-z']+\z"

_WILDCARD = "*"
# Length of a SHA-256 hex digest. Variants at least this long are hashed before the shuffle.
_DIGEST_CHARACTERS = 64


class SpellCheckResult(NamedTuple):
    """The ``known`` tokens that a corpus uses, and its ``corrections``.

    A correction has the unknown ``word``, its ``replacement``, the ``edits`` between them and the word's ``n_uses``.
    """

    known: DataFrame
    corrections: DataFrame


def check_spelling(
    questions: DataFrame, vocabulary: DataFrame, limits: TextLimits = DEFAULT_LIMITS
) -> SpellCheckResult:
    """Find a replacement for each out-of-vocabulary word among the distinct ``token`` values of ``vocabulary``.

    A word consists of ASCII letters and apostrophes. Its replacement is the closest vocabulary word within one
    insertion, deletion or substitution, ignoring case. Ties go to the word most frequent in the questions, then to
    the first in code point order. Other tokens, and words with no match, get no replacement.
    """
    vocab_tokens = vocabulary.select("token", lit(True).alias("known"))
    tokens = (
        count_tokens(questions, limits=limits)
        .join(vocab_tokens, "token", "full")
        .fillna({"n_uses": 0, "known": False})
    )
    tokens = materialize(tokens)
    words = tokens.where(col("token").rlike(WORD_PATTERN))
    known = words.where("known")
    unknown = words.where("NOT known")

    sort_key = struct(
        (-col("n_uses")).alias("rarity"), col("token").alias("replacement")
    )
    index_df = _generate_edit_variants(
        _filter_similar_length(known, unknown), [(1, _WILDCARD)]
    )
    index_df = index_df.groupBy("spelling").agg(F.min(sort_key).alias("best"))
    probe_df = _generate_edit_variants(
        _filter_similar_length(unknown, known),
        [(1, ""), (1, _WILDCARD), (0, _WILDCARD)],
    )
    nearest = F.min(struct("edits", "best.rarity", "best.replacement")).alias("nearest")
    best_matches = (
        probe_df.join(index_df, "spelling")
        .groupBy(col("token").alias("word"), "n_uses")
        .agg(nearest)
    )
    corrections = best_matches.select(
        "word", "nearest.replacement", "nearest.edits", "n_uses"
    )
    return SpellCheckResult(
        tokens.where("known AND n_uses > 0").select("token"), corrections
    )


def _filter_similar_length(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep words whose length is within one of a candidate's, to avoid generating variants of long junk tokens.

    There are fewer than ``sqrt(2 * total characters)`` distinct lengths, so they can be broadcast.
    """
    length = F.length("token")
    valid_lengths = candidates.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    return words.join(broadcast(valid_lengths), length == col("length"), "semi")


def _generate_edit_variants(
    words: DataFrame, edit_ops: list[tuple[int, str]]
) -> DataFrame:
    """Return each word's lower-cased ``spelling`` (``edits`` = 0) and a variant per edit and position (``edits`` = 1).

    Each edit operation is a pair of the number of characters to remove and the text to insert.
    """
    folded, pos = col("folded"), col("place")
    positions = words.withColumn("folded", ascii_lower(col("token")))
    positions = positions.withColumn(
        "place", explode(sequence(lit(0), F.length(folded) + 1))
    )
    edited = [
        when(
            pos + num_removed <= F.length(folded) + 1,
            overlay(folded, lit(text), pos, num_removed),
        )
        for num_removed, text in edit_ops
    ]
    variant = explode(
        when(pos == 0, array(folded)).otherwise(array_compact(array(*edited)))
    )
    variants = positions.select(
        "token",
        "n_uses",
        (pos > 0).cast("int").alias("edits"),
        variant.alias("spelling"),
    )
    join_key = when(
        F.length("spelling") < _DIGEST_CHARACTERS, col("spelling")
    ).otherwise(sha2("spelling", 256))
    return variants.withColumn("spelling", join_key)


def corrected_sentences(
    questions: DataFrame,
    spelling: SpellCheckResult,
    limits: TextLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per sentence with its corrected ``tokens`` and the counts ``n_corrected`` and ``n_unknown``.

    A question without sentences produces no rows. Other columns are passed through.
    """
    identity_mapping = spelling.known.select("token", col("token").alias("replacement"))
    lookup_df = identity_mapping.union(
        spelling.corrections.select("word", "replacement")
    )

    def pair_with_replacement(token: Column, replacement: Column) -> Column:
        return struct(token.alias("written"), replacement.alias("read"))

    def count_words(condition: str) -> Column:
        return expr(f"size(filter(_words, word -> {condition}))")

    sentences = look_up_tokens(
        questions, lookup_df, pair_with_replacement, "_words", limits
    ).per_sentence()
    columns = {
        "tokens": transform(
            "_words", lambda word: coalesce(word["read"], word["written"])
        ),
        "n_corrected": count_words("word.read != word.written"),
        "n_unknown": count_words("word.read IS NULL"),
    }
    return sentences.withColumns(columns).drop("_words")


def with_corrections(vocabulary: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add each misspelt ``word`` to the vocabulary with the ``token_id`` and ``vector`` of its ``replacement``.

    Training and scoring jobs then see corrected text at no per-question cost. A word that has since been added to the
    vocabulary keeps its own vector, and a correction whose replacement is no longer in the vocabulary is skipped.
    """
    vocabulary = materialize(vocabulary)
    replacements = corrections.selectExpr("word AS token", "replacement")
    still_unknown = replacements.join(vocabulary.select("token"), "token", "anti")
    aliases = still_unknown.join(
        vocabulary.withColumnRenamed("token", "replacement"), "replacement"
    )
    return vocabulary.unionByName(aliases.drop("replacement"))
