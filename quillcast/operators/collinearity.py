"""Per-group correlations, variance inflation factors (VIFs) and pruning of collinear predictors.

Each task aggregates its rows into a small cross-product matrix per group, and these partial results are summed.
All later steps use one predictors-by-predictors matrix per group and also run on the executors.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from quillcast.operators.arrow import map_chunks, to_matrix
from quillcast.operators.design import DesignMatrix
from quillcast.session import materialize

VIF_LIMIT = 10.0
INFINITE_VIF = 1e10
CONSTANT_TERM = "const"
_TIE_RELATIVE_TOLERANCE = 1e-9
_ROUNDOFF_TOLERANCE = 1e-13


def correlations(design: DesignMatrix) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair where ``feature_a < feature_b``; null if either is unused."""
    n_predictors = len(design.predictors)
    names = lit(list(design.predictors))
    variances = col("variances")
    row_index = floor(col("pos") / n_predictors).cast("int")
    column_index = col("pos") % n_predictors
    diagonal = transform(
        names, lambda _, index: col("covariance")[index * (n_predictors + 1)]
    )
    return (
        _covariances(design)
        .withColumn("variances", diagonal)
        .select(*design.by, variances, posexplode("covariance"))
        .select(
            *design.by,
            names[row_index].alias("feature_a"),
            names[column_index].alias("feature_b"),
            try_divide(
                "col", sqrt(variances[row_index] * variances[column_index])
            ).alias("correlation"),
        )
        .where("feature_a < feature_b")
    )


def variance_inflation_factors(design: DesignMatrix) -> DataFrame:
    """Compute the ``vif`` of each ``feature`` and the constant term; null if unused or above ``INFINITE_VIF``."""

    def compute_group_vifs(groups: pa.RecordBatch) -> list[pa.Array]:
        pairs = zip(
            _to_square_matrices(groups["covariance"]), to_matrix(groups["offsets"])
        )
        return [
            pa.array(
                [
                    _compute_vifs_with_constant(covariance, offsets)
                    for covariance, offsets in pairs
                ]
            )
        ]

    offsets = zip_with(
        "means",
        "scales",
        lambda mean, scale: coalesce(try_divide(mean, scale), lit(0.0)),
    )
    groups_df = _covariances(design).select(
        *design.by, "covariance", offsets.alias("offsets")
    )
    names = lit([*design.predictors, CONSTANT_TERM])
    return (
        map_chunks(
            groups_df,
            ["covariance", "offsets"],
            compute_group_vifs,
            "factors array<double>",
        )
        .select(
            *design.by,
            explode(map_from_arrays(names, "factors")).alias("feature", "vif"),
        )
        .withColumn("vif", when(col("vif") <= INFINITE_VIF, col("vif")))
    )


def drop_collinear(design: DesignMatrix, max_vif: float = VIF_LIMIT) -> DesignMatrix:
    """Drop each group's highest-VIF predictor until no VIF exceeds ``max_vif``. Ties drop the name that sorts first.

    Adds two arrays to the profile, in predictor order. ``drop_round`` is null for a retained predictor, 0 for one that
    was already unused, and otherwise the 1-based elimination round. ``final_vif`` holds the retained predictors' VIFs.
    """
    predictors = design.predictors

    def select_predictors(groups: pa.RecordBatch) -> list[pa.Array]:
        drop_rounds, final_vifs = zip(
            *(
                _eliminate_by_vif(matrix, predictors, max_vif)
                for matrix in _to_square_matrices(groups["covariance"])
            )
        )
        return [
            pa.array(drop_rounds, pa.list_(pa.int32())),
            pa.array(final_vifs, pa.list_(pa.float64())),
        ]

    selection_df = map_chunks(
        _covariances(design),
        ["covariance"],
        select_predictors,
        "drop_round array<int>, final_vif array<double>",
    )
    scales = zip_with(
        "scales",
        "drop_round",
        lambda scale, drop_round: when(drop_round.isNull(), scale),
    )
    return replace(
        design, profile=materialize(selection_df.withColumn("scales", scales))
    )


def _covariances(design: DesignMatrix) -> DataFrame:
    """Return the profile with the row-major population ``covariance`` of the scaled, mean-imputed predictors."""
    covariance = transform("covariance", lambda total: total / col("n_rows"))
    return design.cross_products("covariance").withColumn("covariance", covariance)


def _to_square_matrices(column: pa.ListArray) -> np.ndarray:
    flat = to_matrix(column)
    width = round(flat.shape[1] ** 0.5)
    return flat.reshape(-1, width, width)


def _inverse_quadratic_form(
    covariance: np.ndarray, active: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute ``d' inv(C) d`` for each row d of ``directions``, where C is the covariance of the ``active`` predictors.

    The result is infinite if d is involved in an exact linear dependence. Other directions keep their finite value.
    """
    stddevs = np.sqrt(np.diag(covariance)[active])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(active, active)] / np.outer(stddevs, stddevs)
    )
    loadings = ((directions[:, active] / stddevs) @ eigenvectors) ** 2
    is_zero = eigenvalues < _ROUNDOFF_TOLERANCE
    is_dependent = loadings[:, is_zero].sum(
        axis=1
    ) > _ROUNDOFF_TOLERANCE * loadings.sum(axis=1)
    return np.where(
        is_dependent, np.inf, loadings[:, ~is_zero] @ (1 / eigenvalues[~is_zero])
    )


def _compute_vifs(covariance: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Return the diagonal of the inverse correlation matrix, which is 1 / (1 - R^2) for each active predictor."""
    return _inverse_quadratic_form(
        covariance, active, np.diag(np.sqrt(np.diag(covariance)))[active]
    )


def _compute_vifs_with_constant(
    covariance: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    active = np.flatnonzero(np.diag(covariance))
    vifs = np.full(len(covariance), np.inf)
    vifs[active] = _compute_vifs(covariance, active)
    return np.append(
        vifs, 1 + _inverse_quadratic_form(covariance, active, offsets[None, :])
    )


def _eliminate_by_vif(
    covariance: np.ndarray, names: tuple[str, ...], max_vif: float
) -> tuple[list, list]:
    active = np.flatnonzero(np.diag(covariance))
    drop_rounds = {index: 0 for index in range(len(names)) if index not in active}
    vifs = _compute_vifs(covariance, active)
    while vifs.max(initial=0) > max_vif:
        capped = np.minimum(vifs, INFINITE_VIF)
        drop_index = min(
            active[capped >= capped.max() * (1 - _TIE_RELATIVE_TOLERANCE)],
            key=names.__getitem__,
        )
        drop_rounds[drop_index] = max(drop_rounds.values(), default=0) + 1
        active = active[active != drop_index]
        vifs = _compute_vifs(covariance, active)
    final_vifs = dict(zip(active, vifs))
    return [drop_rounds.get(index) for index in range(len(names))], [
        final_vifs.get(index) for index in range(len(names))
    ]
