"""Collocation mining: find phrases whose words are strongly associated, such as names, terms and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quillcast.llm.suffix_forest import GROUP_BYTES, phrase_counts
from quillcast.llm.tables import skew_join, checkpoint_to_parquet

SCORE_SCALE = 1_000_000
_HEATS_PER_FINAL = 64


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int | None = 2000,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` with a 1-based ``rank``, or all of them unranked if ``top`` is None.

    A candidate ``phrase`` has 2 to ``max_words`` words and ``a`` >= ``min_count`` occurrences. Each split gives a
    prefix and suffix with ``l`` and ``r`` occurrences, and an exact ``score`` of floor(1,000,000 a^2 / (l r)). The
    lowest-scoring split is used, the earliest on a tie. A candidate is dropped if a longer one contains it and has at
    least ``nested_percent`` percent of its occurrences. ``n`` is the language's total word count. Score ties are broken
    by ``a`` descending, then by the phrase's bytes.

    Full texts are split into words as in ``phrase_counts``. Null and empty texts have no words, a null or missing
    ``lang`` defaults to 'und', duplicate rows are each counted, empty input gives no rows, and other columns are ignored.
    """
    counts = phrase_counts(documents, max_words, min_count, group_bytes)
    scored = _score_candidates(counts, max_words, nested_percent)
    ranked = (
        scored
        if top is None
        else _rank_top_per_language(checkpoint_to_parquet(scored, "collocations"), top)
    )
    word_totals = counts.where("n_words = 0").select("lang", col("count").alias("n"))
    rank_cols = [] if top is None else ["rank"]
    return ranked.join(word_totals, "lang").select(
        "lang", *rank_cols, "phrase", "a", "l", "r", "n", "score"
    )


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """Compute the cohesion score of a split. Decimal arithmetic keeps it exact for counts up to 10^16."""
    a, left, right = (count.cast("decimal(19, 0)") for count in (a, left, right))
    return call_function("div", a * a * SCORE_SCALE, left * right)


def _score_candidates(
    counts: DataFrame, max_words: int, nested_percent: int
) -> DataFrame:
    """Return the non-nested candidates, each with its lowest-scoring split."""
    candidates = counts.where("n_words > 1").withColumnRenamed("count", "a")
    splits = candidates.withColumn("k", explode(sequence(lit(1), col("n_words") - 1)))
    # ``taken`` is the part's length in words: positive for a prefix, negative for a suffix.
    parts = splits.withColumn("taken", explode(array("k", col("k") - col("n_words"))))
    parts = parts.withColumn("part", expr("substring_index(phrase, ' ', taken)"))
    part_counts = counts.where(col("n_words").between(1, max_words - 1)).selectExpr(
        "lang", "phrase AS part", "count"
    )
    parts_with_counts = skew_join(parts, part_counts, ["lang", "part"], "count").drop(
        "part", "n_words"
    )

    # A phrase is at least as frequent as any phrase containing it, so only one-word extensions need checking.
    extensions = parts.where("n_words > 2 AND abs(taken) = n_words - 1")
    extensions = extensions.selectExpr("lang", "part AS phrase", "a AS longer")
    split_points = range(1, max_words)
    count_aggs = [
        expr(f"max(if(k = {k} AND taken > 0, count, NULL)) AS l{k}")
        for k in split_points
    ]
    count_aggs += [
        expr(f"max(if(k = {k} AND taken < 0, count, NULL)) AS r{k}")
        for k in split_points
    ]
    stats = parts_with_counts.unionByName(extensions, allowMissingColumns=True).groupBy(
        "lang", "phrase"
    )
    stats = stats.agg(
        F.max("a").alias("a"), zeroifnull(F.max("longer")).alias("longer"), *count_aggs
    )

    def score_split(k: int) -> Column:
        left, right = col(f"l{k}"), col(f"r{k}")
        score = cohesion(col("a"), left, right).alias("score")
        return when(
            left.isNotNull(),
            struct(score, lit(k).alias("k"), left.alias("l"), right.alias("r")),
        )

    non_nested = stats.where(
        100 * col("longer") < greatest(nested_percent * col("a"), lit(1))
    )
    scored = non_nested.select(
        "lang",
        "phrase",
        "a",
        array_min(array(*map(score_split, split_points))).alias("cut"),
    )
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _rank_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Rank with a multi-stage top-k, limiting each task to about ``_HEATS_PER_FINAL * top`` rows per language."""
    num_buckets = scored.count() // max(1, top) + 1
    while True:
        num_buckets = -(-num_buckets // _HEATS_PER_FINAL)
        bucket_cols = (
            [pmod(xxhash64("phrase"), lit(num_buckets))] if num_buckets > 1 else []
        )
        window = Window.partitionBy("lang", *bucket_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn(
            "rank", row_number().over(window).cast("long")
        ).where(col("rank") <= top)
        if num_buckets == 1:
            return scored
