"""Tokenization of questions into DataFrames of sentences, tokens and vocabulary ids.

Each operator takes rows with a unique ``qid`` and a ``question_text``, and passes their other columns through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from quillcast.functions.arrays import collect_in_order, pad_to
from quillcast.functions.text import (
    DEFAULT_LIMITS,
    TextLimits,
    ascii_lower,
    clean_sentence,
    truncate_sentences,
    truncate_tokens,
    split_tokens,
    tokenize,
)
from quillcast.operators.joins import lookup_join, salted_join
from quillcast.operators.lookups import LookupFn, HashedLookup
from quillcast.session import materialize

MAX_INLINE_STOP_WORDS = 2_000


def _passthrough_columns(questions: DataFrame) -> list[str]:
    return [name for name in questions.columns if name != "question_text"]


def _raw_sentences(
    questions: DataFrame, limits: TextLimits, keep_empty: bool = False
) -> DataFrame:
    explode = posexplode_outer if keep_empty else posexplode
    sentences = explode(truncate_sentences(col("question_text"), limits)).alias(
        "sent_pos", "sentence"
    )
    return questions.select(*_passthrough_columns(questions), sentences)


def sentence_rows(
    questions: DataFrame, limits: TextLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per cleaned ``sentence`` within ``limits``, with ``sent_pos`` and the question's ``n_sentences``."""
    split_df = questions.withColumn(
        "_sentences", truncate_sentences(col("question_text"), limits)
    )
    # An inner explode would make Spark split every text a second time, in a filter for non-empty arrays.
    exploded = split_df.select(
        "*", posexplode_outer("_sentences").alias("sent_pos", "_raw")
    ).where(isnotnull("sent_pos"))
    return exploded.select(
        *_passthrough_columns(questions),
        "sent_pos",
        clean_sentence(col("_raw")).alias("sentence"),
        size("_sentences").alias("n_sentences"),
    )


def token_rows(
    questions: DataFrame, limits: TextLimits = DEFAULT_LIMITS, keep_empty: bool = False
) -> DataFrame:
    """Return one row per ``token`` within ``limits``. ``keep_empty`` adds a null row per question without sentences."""
    explode = posexplode_outer if keep_empty else posexplode
    tokens = explode(truncate_tokens(col("sentence"), limits)).alias(
        "token_pos", "token"
    )
    return _raw_sentences(questions, limits, keep_empty).select(
        *_passthrough_columns(questions), "sent_pos", tokens
    )


def count_tokens(
    questions: DataFrame, by: Sequence[str] = (), limits: TextLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count ``n_uses`` of each ``token`` within ``limits``. Joining counts instead of occurrences avoids key skew."""
    return (
        token_rows(questions, limits)
        .groupBy(*by, "token")
        .agg(count("*").alias("n_uses"))
    )


class TokenValues(NamedTuple):
    """Token lookup result: ``rows`` has one row per question, and column ``name`` holds a value array per sentence."""

    rows: DataFrame
    name: str

    def per_sentence(self) -> DataFrame:
        """Explode to one row per sentence, with its ``sent_pos``."""
        # An inner explode would make Spark look every token up a second time, in a filter for non-empty arrays.
        exploded = posexplode_outer(self.name).alias("sent_pos", self.name)
        return self.rows.select(*self.rows.drop(self.name).columns, exploded).where(
            isnotnull("sent_pos")
        )


def look_up_tokens(
    questions: DataFrame,
    lookup_df: DataFrame,
    convert: Callable[[Column, Column], Column],
    name: str,
    limits: TextLimits = DEFAULT_LIMITS,
) -> TokenValues:
    """Replace each token with ``convert(token, value)``, where ``lookup_df`` maps distinct tokens to values.

    The value is null for an unmatched token. If the table is small enough to broadcast (for example, the ids of two
    million words), tokens are looked up within each row, with no shuffle and without leaving the JVM. A larger table
    is joined to the exploded tokens with hot keys salted, followed by a single aggregation.
    """
    lookup_df = materialize(lookup_df.toDF("token", "_value"))

    def map_tokens(lookup_fn: LookupFn) -> Column:
        sentences = tokenize(col("question_text"), limits)
        return transform(
            sentences,
            lambda tokens: transform(
                tokens, lambda token: convert(token, lookup_fn(token))
            ),
        )

    if lookup := HashedLookup.of(lookup_df):
        return TokenValues(
            lookup.with_column(questions, name, map_tokens).drop("question_text"), name
        )
    tokens = salted_join(
        token_rows(questions, limits, keep_empty=True), lookup_df, ["token"], "left"
    )
    positions = [
        when(col("sent_pos") == slot, col("token_pos"))
        for slot in range(limits.sentences)
    ]
    slots = array(
        *[
            collect_in_order(pos, convert(col("token"), col("_value")))
            for pos in positions
        ]
    )
    non_empty = F.filter(slots, lambda values: size(values) > 0)
    return TokenValues(
        tokens.groupBy(_passthrough_columns(questions)).agg(non_empty.alias(name)), name
    )


def _look_up_token_ids(
    questions: DataFrame, vocabulary: DataFrame, unknown_id: int, limits: TextLimits
) -> TokenValues:
    ids = vocabulary.select("token", "token_id")
    return look_up_tokens(
        questions,
        ids,
        lambda _, token_id: coalesce(token_id, lit(unknown_id)),
        "_ids",
        limits,
    )


def sentence_ids(
    questions: DataFrame,
    vocabulary: DataFrame,
    unknown_id: int,
    limits: TextLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per sentence with ``n_tokens`` and its ``token_ids``, padded with ``unknown_id + 1``."""
    sentences = _look_up_token_ids(
        questions, vocabulary, unknown_id, limits
    ).per_sentence()
    padded = pad_to(col("_ids"), limits.tokens, lit(unknown_id + 1))
    return sentences.withColumns({"n_tokens": size("_ids"), "token_ids": padded}).drop(
        "_ids"
    )


def question_ids(
    questions: DataFrame,
    vocabulary: DataFrame,
    unknown_id: int,
    limits: TextLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one fixed-shape row per question: ``n_sentences``, their ``lengths`` and a padded ``token_ids`` matrix."""
    slots = pad_to(col("_ids"), limits.sentences, array().cast("array<long>"))
    return _look_up_token_ids(questions, vocabulary, unknown_id, limits).rows.select(
        *_passthrough_columns(questions),
        size("_ids").alias("n_sentences"),
        transform(slots, lambda ids: size(ids)).alias("lengths"),
        transform(
            slots, lambda ids: pad_to(ids, limits.tokens, lit(unknown_id + 1))
        ).alias("token_ids"),
    )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's English stop words, as a default for users without their own list."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")],
        "word string",
    )


def without_stop_words(
    questions: DataFrame, stop_words: DataFrame, limits: TextLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per sentence with the ``tokens`` that match no ``word`` in ``stop_words``, ignoring ASCII case.

    The token limit applies after removal, and ``n_removed`` covers the whole sentence. A list of up to
    ``MAX_INLINE_STOP_WORDS`` words is inlined as literals to avoid a shuffle; a longer one is joined.
    """
    words = stop_words.select(ascii_lower(col("word")).alias("_folded")).dropna()
    keys = [*_passthrough_columns(questions), "sent_pos"]
    sentences = _raw_sentences(questions, limits).select(
        *keys, split_tokens(col("sentence")).alias("_all")
    )

    inline_words = [row[0] for row in words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(inline_words) <= MAX_INLINE_STOP_WORDS:
        remaining = F.filter(
            "_all", lambda token: ~ascii_lower(token).isin(inline_words)
        )
        filtered = sentences.select(
            *keys, size("_all").alias("_before"), remaining.alias("_left")
        )
    else:
        tokens = sentences.select(*keys, posexplode("_all")).withColumn(
            "_folded", ascii_lower(col("col"))
        )
        flagged = lookup_join(
            tokens, words.distinct().withColumn("_stop", lit(True)), ["_folded"]
        )
        remaining = collect_in_order(when(isnull("_stop"), col("pos")), col("col"))
        filtered = flagged.groupBy(keys).agg(
            count("*").cast("int").alias("_before"), remaining.alias("_left")
        )
    num_removed = col("_before") - size("_left")
    return filtered.select(
        *keys,
        F.slice("_left", 1, limits.tokens).alias("tokens"),
        num_removed.alias("n_removed"),
    )
