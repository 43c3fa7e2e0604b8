"""Unpenalised Poisson regression with a log link, fitted globally or per group.

MLlib fits one model per call, which would require a loop of jobs over an unbounded number of groups. The grouped
fit instead runs Newton's method for all groups at once. A task holds only one block of a group at a time.
Single-block groups finish in the first pass; larger ones start from the average of their per-block fits and sum
their per-block derivatives until they converge, typically in two or three more passes.

Counts must not be null or negative. A group without a unique finite fit, such as one with only zeros, gets
coefficients whose fitted counts are as close to the limit as the tolerance allows.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
    zip_with,
)

from quillcast.operators.arrow import map_chunks
from quillcast.operators.columns import cast_to_finite_doubles, build_column_exprs
from quillcast.operators.design import DesignMatrix, profile_predictors
from quillcast.operators.joins import lookup_join
from quillcast.session import cached, materialize

INTERCEPT_TERM = "intercept"
MAX_ITERATIONS = 100
_TOLERANCE = 1e-12
_MAX_LOG_RATE = 100.0
_WALD_TESTS_TYPE = pa.list_(
    pa.struct(
        {"term": pa.string()}
        | dict.fromkeys(["std_error", "z", "p_value"], pa.float64())
    )
)


class ConvergenceWarning(UserWarning):
    """A fit reached the iteration limit before converging to the maximum likelihood."""


@dataclass(frozen=True)
class PoissonModels:
    """Fitted models as a table with one row per group.

    The table has the ``by`` columns, ``intercept`` and the arrays ``slopes`` and ``means``, on the original scale
    and in the order of ``predictors``. The slope is null for a predictor that the group does not use. Newly fitted
    models also have a ``converged`` column, and fitting warns for each group that did not converge.
    """

    table: DataFrame
    predictors: tuple[str, ...]
    by: tuple[str, ...]

    def predict(
        self, df: DataFrame, name: str = "fitted", how: str = "left"
    ) -> DataFrame:
        """Add each row's expected count, imputing missing predictor values with the training mean.

        Rows in a group without a model get null, or are dropped if ``how`` is 'inner'. ``df`` may be a stream.
        """
        parameters = self.table.selectExpr(
            *build_column_exprs(self.by, "{x}"),
            "intercept AS _intercept",
            *build_column_exprs(
                self.predictors, "coalesce(slopes[{i}], 0) AS _slope_{i}"
            ),
            *build_column_exprs(
                self.predictors, "coalesce(means[{i}], 0) AS _mean_{i}"
            ),
        )
        effects = build_column_exprs(
            self.predictors,
            "_slope_{i} * if(abs(double({x})) < double('inf'), {x}, _mean_{i})",
        )
        expected_count = expr(f"exp(_intercept + {' + '.join(effects)})")
        return lookup_join(df, parameters, self.by, how).select(
            *df.columns, expected_count.alias(name)
        )

    def terms(self) -> DataFrame:
        """Return one row per group and used ``term``, with its ``coefficient`` and ``fill_value`` for imputation."""
        terms = arrays_zip(
            lit([INTERCEPT_TERM, *self.predictors]).alias("term"),
            array_prepend("slopes", col("intercept")).alias("coefficient"),
            array_prepend("means", lit(None).cast("double")).alias("fill_value"),
        )
        return self.table.select(*self.by, inline(terms)).where(
            isnotnull("coefficient")
        )

    @classmethod
    def from_terms(
        cls, terms: DataFrame, predictors: Sequence[str], by: Sequence[str] = ()
    ) -> PoissonModels:
        """Rebuild models from a stored table of ``terms``."""

        def pivot_terms(column: str, term_names: Sequence[str]) -> list[Column]:
            return [
                F.max(when(col("term") == name, col(column))) for name in term_names
            ]

        table = terms.groupBy(*by).agg(
            pivot_terms("coefficient", [INTERCEPT_TERM])[0].alias("intercept"),
            array(*pivot_terms("coefficient", predictors)).alias("slopes"),
            array(*pivot_terms("fill_value", predictors)).alias("means"),
        )
        return cls(table, tuple(predictors), tuple(by))


def fit_poisson(
    df: DataFrame, predictors: Sequence[str], count_col: str
) -> PoissonModels:
    """Fit one model of ``count_col`` with MLlib, imputing missing values with means. Empty input produces no model."""
    df = cast_to_finite_doubles(df, predictors)
    profile = materialize(profile_predictors(df, predictors))
    n_rows, means, scales = profile.first()
    used_indices = [index for index, scale in enumerate(scales) if scale is not None]
    scaled_predictors = [
        coalesce((col(predictors[index]) - means[index]) / scales[index], lit(0.0))
        for index in used_indices
    ]
    features = array_to_vector(array(*scaled_predictors).cast("array<double>"))
    beta = np.zeros(1 + len(predictors))
    converged = True
    if n_rows:
        with cached(df.select(features.alias("features"), count_col)) as training_df:
            model = GeneralizedLinearRegression(
                family="poisson", labelCol=count_col, maxIter=MAX_ITERATIONS
            ).fit(training_df)
        beta[0], beta[1:][used_indices] = model.intercept, model.coefficients.toArray()
        converged = model.summary.numIterations < MAX_ITERATIONS
    fits = profile.where("n_rows > 0").withColumns(
        {"beta": lit(beta.tolist()), "converged": lit(converged)}
    )
    _warn_unless_converged(fits, ())
    return _to_original_scale(fits, predictors, ())


def fit_poisson_by_group(design: DesignMatrix, count_col: str) -> PoissonModels:
    """Fit a model of ``count_col`` for each group in the design matrix."""
    return _to_original_scale(
        _fit_groups(design, count_col), design.predictors, design.by
    )


def summarize_poisson_by_group(design: DesignMatrix, count_col: str) -> DataFrame:
    """Fit every group and return the ``std_error``, ``z`` and two-sided ``p_value`` of each used ``term``.

    Each row also has its group's ``log_likelihood``, Pearson ``dispersion`` and ``converged`` flag. A dispersion
    well above 1 indicates overdispersion, in which case the standard errors are underestimated.
    """

    def compute_block_stats(z: np.ndarray, block: pa.Table, group: dict) -> np.ndarray:
        x = _with_intercept(z)
        y = block[count_col].to_numpy()
        beta = np.array(group["beta"])
        rate = np.exp(np.clip(x @ beta, -_MAX_LOG_RATE, _MAX_LOG_RATE))
        log_factorials = sum(
            n * math.lgamma(value + 1.0)
            for value, n in zip(*np.unique(y, return_counts=True))
        )
        log_likelihood = y @ np.log(rate) - rate.sum() - log_factorials
        return np.concatenate(
            [
                [log_likelihood, ((y - rate) ** 2 / rate).sum()],
                ((x.T * rate) @ x).ravel(),
            ]
        )

    def run_wald_tests(groups: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [_wald_tests(group, term_names) for group in groups.to_pylist()],
                _WALD_TESTS_TYPE,
            )
        ]

    term_names = (INTERCEPT_TERM, *design.predictors)
    group_stats = replace(
        design, profile=_fit_groups(design, count_col)
    ).sum_over_blocks(compute_block_stats, "sums", [count_col])
    totals = group_stats.withColumns(
        {"log_likelihood": col("sums")[0], "pearson": col("sums")[1]}
    )
    tests_schema = "tests array<struct<term: string, std_error: double, z: double, p_value: double>>"
    wald_results = map_chunks(
        totals, ["sums", "beta", "means", "scales"], run_wald_tests, tests_schema
    )
    dispersion = try_divide("pearson", col("n_rows") - size("tests")).alias(
        "dispersion"
    )
    return wald_results.select(
        *design.by, inline("tests"), "log_likelihood", dispersion, "converged"
    )


def _wald_tests(group: dict, term_names: Sequence[str]) -> list[tuple]:
    """Run a Wald test for each used term.

    The information matrix is inverted on the centred scale, where it is well conditioned, and then transformed back.
    """
    scales = np.array([1, *group["scales"]], float)
    means = np.array([0, *group["means"]], float)
    used_indices = np.flatnonzero(np.isfinite(scales))
    information = np.reshape(group["sums"][2:], (len(term_names), -1))[
        np.ix_(used_indices, used_indices)
    ]
    to_original = np.diag(1 / scales[used_indices])
    to_original[0] -= means[used_indices] / scales[used_indices]
    std_errors = np.sqrt(
        np.abs(np.diag(to_original @ _pseudo_inverse(information) @ to_original.T))
    )
    z = (
        to_original
        @ np.array(group["beta"])[used_indices]
        / np.where(std_errors > 0, std_errors, np.nan)
    )
    return list(
        zip(
            [term_names[index] for index in used_indices],
            std_errors,
            z,
            [math.erfc(abs(x) / math.sqrt(2)) for x in z],
        )
    )


def _pseudo_inverse(information: np.ndarray) -> np.ndarray:
    """Compute the pseudo-inverse, which handles unused and linearly dependent predictors without a special case."""
    scales = np.sqrt(np.diag(information))
    scales = np.outer(*[np.where(scales > 0, scales, 1)] * 2)
    return (
        np.linalg.pinv(information / scales, _TOLERANCE / 10, hermitian=True) / scales
    )


def _warn_unless_converged(fits: DataFrame, by: Sequence[str]) -> None:
    unconverged = fits.where("NOT converged").select(*by)
    for group in () if unconverged.isEmpty() else unconverged.toLocalIterator():
        warnings.warn(
            f"the Poisson fit for {group.asDict() or 'all rows'} did not converge",
            ConvergenceWarning,
        )


def _fit_groups(design: DesignMatrix, count_col: str) -> DataFrame:
    """Fit each group and return the materialised profile with ``beta`` and ``converged`` added."""

    def fit_block(z: np.ndarray, block: pa.Table, group: dict) -> np.ndarray:
        """Return the block's coefficients weighted by its share of group rows, its total count, and 1 if it converged."""
        x = _with_intercept(z)
        y = block[count_col].to_numpy()
        state = _NewtonState.start(len(y), y.sum(), x.shape[1])
        for _ in range(MAX_ITERATIONS):
            state = state.advance(_derivatives(x, y, state.beta))
            if state.done:
                break
        return np.append(
            state.accepted * len(y) / group["n_rows"], [y.sum(), state.done]
        )

    sums = design.sum_over_blocks(fit_block, "sums", [count_col])
    fit_columns = {
        "beta": F.slice("sums", 1, 1 + len(design.predictors)),
        "total": element_at("sums", -2),
    }
    fits = materialize(
        sums.withColumns(fit_columns | {"converged": element_at("sums", -1) > 0}).drop(
            "sums"
        )
    )
    if design.is_split:
        multi_block_fits = _fit_multi_block_groups(
            replace(design, profile=fits.where("n_blocks > 1")), count_col
        )
        fits = fits.where("n_blocks = 1").unionByName(multi_block_fits)
    _warn_unless_converged(fits, design.by)
    return fits


def _to_original_scale(
    fits: DataFrame, predictors: Sequence[str], by: Sequence[str]
) -> PoissonModels:
    """Build models on the original scale from a profile whose ``beta`` was fitted on centred and scaled predictors."""
    slopes = zip_with(F.slice("beta", 2, len(predictors)), "scales", try_divide)
    shifts = array_compact(
        zip_with("slopes", "means", lambda slope, mean: slope * mean)
    )
    intercept = aggregate(shifts, col("beta")[0], lambda acc, shift: acc - shift)
    table = fits.withColumn("slopes", slopes).select(
        *by, intercept.alias("intercept"), "slopes", "means", "converged"
    )
    return PoissonModels(table, tuple(predictors), tuple(by))


def _fit_multi_block_groups(design: DesignMatrix, count_col: str) -> DataFrame:
    """Run Newton's method across blocks, starting from the ``beta`` in the profile.

    Solver state is kept in a DataFrame, so the number of groups is also unbounded. Blocks are not reshuffled between
    iterations; each pass shuffles only a few values per block.
    """

    def init_states(groups: pa.RecordBatch) -> list[pa.Array]:
        return _NewtonState.to_columns(
            _NewtonState.start(
                group["n_rows"], group["total"], len(group["beta"])
            )._replace(beta=np.array(group["beta"]))
            for group in groups.to_pylist()
        )

    def compute_block_derivatives(
        z: np.ndarray, block: pa.Table, group: dict
    ) -> np.ndarray:
        return _derivatives(
            _with_intercept(z), block[count_col].to_numpy(), np.array(group["beta"])
        )

    def update_states(groups: pa.RecordBatch) -> list[pa.Array]:
        return _NewtonState.to_columns(
            _NewtonState(
                *(np.array(group[field]) for field in _NewtonState._fields)
            ).advance(np.array(group["sums"]))
            for group in groups.to_pylist()
        )

    converged_states = []
    active_states = map_chunks(
        design.profile, ["beta"], init_states, _NEWTON_STATE_SCHEMA
    )
    group_blocks = lookup_join(
        design.blocks, design.profile.select(*design.by), design.by, "inner"
    )
    with cached(
        group_blocks.repartition(*design.by, "block").sortWithinPartitions(
            *design.by, "block"
        )
    ) as blocks:
        for _ in range(MAX_ITERATIONS):
            sums = replace(
                design, blocks=blocks, profile=active_states
            ).sum_over_blocks(compute_block_derivatives, "sums", [count_col])
            updated_states = materialize(
                map_chunks(
                    sums,
                    [*_NewtonState._fields, "sums"],
                    update_states,
                    _NEWTON_STATE_SCHEMA,
                )
            )
            converged_states.append(updated_states.where("done"))
            active_states = updated_states.where("NOT done")
            if active_states.isEmpty():
                break
    results = reduce(DataFrame.unionByName, converged_states, active_states)
    return results.withColumns(
        {"beta": col("accepted"), "converged": col("done")}
    ).select(design.profile.columns)


def _with_intercept(z: np.ndarray) -> np.ndarray:
    return np.insert(z, 0, 1.0, axis=1)


def _derivatives(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Return the log-likelihood, gradient and information matrix, flattened so they can be summed across blocks."""
    log_rate = np.minimum(x @ beta, _MAX_LOG_RATE)
    rate = np.exp(log_rate)
    return np.concatenate(
        [[y @ log_rate - rate.sum()], (y - rate) @ x, ((x.T * rate) @ x).ravel()]
    )


_NEWTON_STATE_SCHEMA = (
    "beta array<double>, accepted array<double>, likelihood double, done boolean"
)


class _NewtonState(NamedTuple):
    """Damped Newton solver state: the next candidate coefficients, and the best so far with their log-likelihood."""

    beta: np.ndarray
    accepted: np.ndarray
    likelihood: float
    done: bool

    @staticmethod
    def start(n_rows: int, total_count: float, n_terms: int) -> _NewtonState:
        """Initialise the solver at the intercept-only model."""
        rate = max(total_count, _TOLERANCE) / n_rows
        beta = np.append(np.log(rate), np.zeros(n_terms - 1))
        return _NewtonState(beta, beta, total_count * beta[0] - n_rows * rate, False)

    def advance(self, derivatives: np.ndarray) -> _NewtonState:
        n_terms = len(self.beta)
        (log_likelihood,), gradient, information = np.split(
            derivatives, [1, 1 + n_terms]
        )
        if log_likelihood < self.likelihood - 1e-9 * (1 + abs(self.likelihood)):
            return _NewtonState(
                (self.beta + self.accepted) / 2,
                self.accepted,
                float(self.likelihood),
                False,
            )
        step = _pseudo_inverse(information.reshape(n_terms, n_terms)) @ gradient
        converged = bool(gradient @ step <= _TOLERANCE * (1 + information[0]))
        return _NewtonState(
            self.beta + step,
            self.beta + step if converged else self.beta,
            float(log_likelihood),
            converged,
        )

    @staticmethod
    def to_columns(states: Iterable[_NewtonState]) -> list[pa.Array]:
        return [pa.array(column) for column in zip(*states)]
