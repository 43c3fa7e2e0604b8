"""Reproducible shuffles, splits and batches of labelled questions.

All randomness comes from hashing the seed with the unique ``qid`` or the step. Results are therefore independent of
row order and partitioning, and a retried task samples the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    startswith,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quillcast.functions.scores import is_labelled
from quillcast.operators.joins import lookup_join, salted_join
from quillcast.operators.ordering import with_row_number, running_totals

SEED = 42
HOLDOUT_FRACTION = 0.01
BATCH_NEGATIVES = 64
CLASSES = (0, 1)
MAX_BROADCAST_DRAWS = 500_000
_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3
_SHUFFLE_ROUNDS = 48


def filter_labelled(questions: DataFrame) -> DataFrame:
    """Return the questions whose target is 0 or 1."""
    return questions.where(is_labelled(col("target")))


def _lot(seed: int) -> Column:
    """Return a seeded hash of ``qid`` as 32 hex digits. Uses MD5 so that other tools can reproduce it."""
    return md5(concat(lit(f"{seed}:"), col("qid")))


def class_sizes(questions: DataFrame) -> DataFrame:
    """Return ``n`` and ``share`` for negative, positive, unlabelled and all questions, including empty classes."""
    target = col("target")
    classes = {
        "negative": target == 0,
        "positive": target == 1,
        "unlabelled": ~is_labelled(target),
        "all": lit(True),
    }
    counts = [count_if(condition).alias(name) for name, condition in classes.items()]
    sizes = questions.agg(count("*").alias("total"), *counts).unpivot(
        "total", list(classes), "class_name", "n"
    )
    return sizes.select("class_name", "n", try_divide("n", "total").alias("share"))


def shuffle_positions(questions: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_pos``, a random permutation of the labelled questions, and ``class_pos`` within each class."""
    labelled = filter_labelled(questions).withColumns(
        {"_lot": _lot(seed), "_negative": 1 - col("target")}
    )
    positives = col("target_running")
    negatives = col("_negative_running")
    return running_totals(labelled, ["target", "_negative"], ["_lot"]).select(
        *questions.columns,
        (positives + negatives - 1).alias("shuffle_pos"),
        (when(col("target") == 1, positives).otherwise(negatives) - 1).alias(
            "class_pos"
        ),
    )


def holdout_quotas(
    sizes: Mapping[int, int], fraction: float = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(fraction * total_rows)`` rows across classes by largest remainder. Ties go to the lower label."""
    total_rows = sum(sizes.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total_rows)
    exact_quotas = {
        label: Fraction(holdout_size * size, total_rows or 1)
        for label, size in sizes.items()
    }
    remaining = holdout_size - sum(map(math.floor, exact_quotas.values()))
    rounded_up = sorted(
        exact_quotas, key=lambda label: (-(exact_quotas[label] % 1), label)
    )[:remaining]
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in exact_quotas.items()
    }


def stratified_split(
    questions: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ('train' or 'holdout') to the labelled questions, with exact sizes stratified by class.

    The holdout contains the rows with the lowest hashes in each class. Instead of a global sort, a few counting passes
    find each class's cutoff hash, three digits at a time. The split is then a comparison, so rows are never shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {fraction}")
    labelled = filter_labelled(questions)
    hashes = labelled.select("target", _lot(seed).alias("lot"))
    cutoffs = dict.fromkeys(CLASSES, "")
    counts = _count_hash_prefixes(hashes, cutoffs)
    remaining = holdout_quotas(
        {label: sum(counts[label].values()) for label in CLASSES}, fraction
    )
    while True:
        for label, prefix_counts in counts.items():
            cutoffs[label], remaining[label] = _advance_cutoff(
                cutoffs[label], remaining[label], prefix_counts
            )
        pending = {
            label: cutoff
            for label, cutoff in cutoffs.items()
            if remaining[label] and len(cutoff) < _HASH_DIGITS
        }
        if not pending:
            break
        counts = _count_hash_prefixes(hashes, pending)
    return labelled.withColumn(
        "split_name",
        when(_lot(seed) < _per_class(cutoffs), "holdout").otherwise("train"),
    )


def _per_class(values: Mapping[int, object]) -> Column:
    return coalesce(
        *[when(col("target") == label, lit(value)) for label, value in values.items()]
    )


def _count_hash_prefixes(
    hashes: DataFrame, cutoffs: Mapping[int, str]
) -> dict[int, dict[str, int]]:
    """Count the hashes that start with their class's cutoff, grouped by the next three digits (4,096 buckets)."""
    cutoff = _per_class(cutoffs)
    digits = substring("lot", length(cutoff) + 1, _DIGITS_PER_PASS)
    counts = {label: {} for label in cutoffs}
    for label, bucket, n in (
        hashes.where(startswith("lot", cutoff))
        .groupBy("target", digits)
        .count()
        .collect()
    ):
        counts[label][bucket] = n
    return counts


def _advance_cutoff(
    cutoff: str, remaining: int, counts: Mapping[str, int]
) -> tuple[str, int]:
    """Consume whole buckets while they fit the quota, then return the extended cutoff and the remaining quota."""
    for bucket, n in sorted(counts.items()):
        if n > remaining:
            return cutoff + bucket, remaining
        remaining -= n
    return cutoff + "g", 0


class BatchSampler:
    """Samples class-balanced batches from labelled questions.

    Each class is indexed once. A step then samples indices instead of re-ranking the table, so the cost scales
    with the number of sampled rows, not with steps times questions.
    """

    def __init__(self, questions: DataFrame, seed: int = SEED):
        self._seed = seed
        self._pool = with_row_number(
            filter_labelled(questions).select("qid", "target"),
            "_pick",
            ["qid"],
            ["target"],
        )
        self.sizes = dict.fromkeys(CLASSES, 0) | dict(
            self._pool.groupBy("target").count().collect()
        )

    def steps_per_pass(self, negatives: int = BATCH_NEGATIVES) -> int:
        """Return the number of steps needed to sample as many negatives as the dataset contains."""
        return -(-self.sizes[0] // negatives)

    def draw(
        self,
        steps: range,
        negatives: int = BATCH_NEGATIVES,
        positives: int = BATCH_NEGATIVES,
    ) -> DataFrame:
        """Return ``step``, ``qid``, ``target`` and a shuffled ``batch_pos``. An undersized class is included in full.

        Sampling is uniform, without replacement within a step and independent between steps.
        """
        sample_sizes = {
            label: min(n, self.sizes[label])
            for label, n in zip(CLASSES, (negatives, positives))
        }
        size = _per_class(self.sizes).cast("long")
        sample_size = _per_class(sample_sizes)

        def sample_next(acc: Column, upper: Column) -> Column:
            """Floyd's algorithm: append a random index up to ``upper``, or ``upper`` itself on a collision."""
            index = pmod(xxhash64(lit(self._seed), "step", "target", upper), upper + 1)
            return array_append(
                acc, when(array_contains(acc, index), upper).otherwise(index)
            )

        indices = aggregate(
            sequence(size - sample_size, size - 1),
            array().cast("array<long>"),
            sample_next,
        )
        draws = (
            self._pool.sparkSession.range(steps.start, steps.stop)
            .select(
                col("id").alias("step"), explode(lit(list(CLASSES))).alias("target")
            )
            .where(sample_size > 0)
            .withColumn("_pick", explode(indices))
        )
        if len(steps) * sum(sample_sizes.values()) <= MAX_BROADCAST_DRAWS:
            sampled = self._pool.join(broadcast(draws), ["target", "_pick"])
        else:
            sampled = salted_join(draws, self._pool, ["target", "_pick"])
        window = Window.partitionBy("step").orderBy(
            xxhash64(lit(self._seed), "step", "qid"), "qid"
        )
        return sampled.select(
            "step", "qid", "target", (row_number().over(window) - 1).alias("batch_pos")
        )


class CyclicBatchSampler:
    """Samples class-balanced batches of any size by shuffling each class once and reading its rows sequentially.

    An exhausted class wraps around, so a batch never contains duplicates. Each row computes its own steps, which
    avoids a join. Rows that would not be reached within ``steps`` steps are neither shuffled nor stored.
    """

    def __init__(
        self,
        questions: DataFrame,
        sizes: Mapping[int, int],
        draws: Sequence[int],
        steps: int,
        seed: int,
    ):
        self._sizes = sizes
        self._draws = dict(zip(CLASSES, draws))
        # Rows with the lowest hashes are read first. A margin of ten standard deviations ensures enough are kept.
        fractions = {
            label: (math.sqrt(steps * n) + 5) ** 2 / max(1, sizes[label])
            for label, n in self._draws.items()
        }
        rand = shiftrightunsigned(xxhash64(lit(seed), "qid"), 11) / 2**53
        self._rows = with_row_number(
            filter_labelled(questions).where(rand < _per_class(fractions)),
            "_turn",
            [rand, "qid"],
            ["target"],
        )

    def rows(self, steps: range) -> DataFrame:
        """Return the rows sampled in ``steps`` (0-based). ``draws`` lists each ``step`` and ``batch_pos``."""
        size, per_step = (
            _per_class(counts).cast("long") for counts in (self._sizes, self._draws)
        )
        start = per_step * steps.start
        end = per_step * steps.stop
        first_position = start + pmod(col("_turn") - start, size)
        offset = col("target") * self._draws[0]

        def build_draw(position: Column) -> Column:
            step = call_function("div", position, per_step)
            return struct(
                step.alias("step"), (position % per_step + offset).alias("batch_pos")
            )

        draws = transform(sequence(first_position, end - 1, size), build_draw)
        return (
            self._rows.where(first_position < end)
            .withColumn("draws", draws)
            .drop("_turn")
        )


class IndependentBatchSampler:
    """Samples independent, class-balanced batches of any size, each uniformly and without replacement.

    Each class is indexed once. Every step takes the leading indices of its own permutation. Draws are computed
    separately, so a batch can span any number of tasks and a run can start at any step.
    """

    def __init__(
        self,
        questions: DataFrame,
        sizes: Mapping[int, int],
        draws: Sequence[int],
        seed: int,
    ):
        self._sizes = sizes
        self._draws = draws
        self._seed = seed
        self._rows = with_row_number(
            filter_labelled(questions), "_pick", ["qid"], ["target"]
        )

    def rows(self, steps: range) -> DataFrame:
        """Like ``CyclicBatchSampler.rows``, but a row appears once for each time it is sampled."""
        batch_size = sum(self._draws)
        negatives = self._draws[0]
        batch_pos = col("batch_pos")
        slots = self._rows.sparkSession.range(
            steps.start * batch_size, steps.stop * batch_size
        )
        slots = slots.selectExpr(
            f"id DIV {batch_size} AS step", f"id % {batch_size} AS batch_pos"
        )
        slots = slots.withColumn("target", (batch_pos >= negatives).cast("int"))
        key = xxhash64(lit(self._seed), "step", "target")
        size = _per_class(self._sizes).cast("long")
        index = permute_index(batch_pos - col("target") * negatives, size, key)
        draws = slots.select(
            "target",
            index.alias("_pick"),
            array(struct("step", "batch_pos")).alias("draws"),
        )
        return lookup_join(self._rows, draws, ["target", "_pick"], "inner").drop(
            "_pick"
        )


def permute_index(number: Column, size: Column, key: Column) -> Column:
    """Map ``number`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Implements the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs the indices that add up to
    a random value modulo ``size``, and a random bit per pair decides whether they swap.
    """

    def swap_or_not(index: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - index, size)
        return when(
            xxhash64(key, round_num, greatest(index, partner)) < 0, partner
        ).otherwise(index)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), number.cast("long"), swap_or_not
    )
