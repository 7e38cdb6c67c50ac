"""Least squares regression diagnostics: coefficient uncertainty and influential observations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import weighted_sum
from pricewright.models.least_squares import NormalEquations, can_fit, compute_rmse
from pricewright.models.linear import INTERCEPT, LinearModel
from pricewright.operators.moments import Moments, compute_moments
from pricewright.schema import RecordSchema
from pricewright.support.frames import (
    limit_partitions,
    create_small_dataframe,
    with_columns_once,
)

# Leverage within this tolerance of 1 is treated as 1: the row fully determines its own fitted value.
LEVERAGE_TOLERANCE = 1e-9


def coefficient_statistics(train_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the coefficient, standard error, t-value and VIF for each unscaled feature and the intercept.

    All statistics are null if the fit is rank-deficient or has no residual degrees of freedom.
    """
    terms = [*schema.features, INTERCEPT]
    statistics = _compute_coefficient_statistics(compute_moments(train_df, schema)) or [
        (None,) * 4
    ] * len(terms)
    return create_small_dataframe(
        train_df.sparkSession,
        [(term, *values) for term, values in zip(terms, statistics)],
        "term string, coef double, std_error double, t_value double, vif double",
    )


def compute_influence(
    train_df: DataFrame, schema: RecordSchema, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``leverage`` and ``cooks_distance`` (null if undefined) for each training row.

    Both measures depend only on the row and the fit's small Gram matrix, so no pairwise comparison is needed.
    """
    moments = compute_moments(train_df, schema)
    equations = NormalEquations.of(moments)
    model = equations.least_squares()
    squared_projections = (
        F.pow(weighted_sum(schema.features, direction), 2)
        for direction in equations.whitening().T
    )
    leverage_df = model.preparation.standardize(train_df, suffix="").select(
        *passthrough_cols,
        sum(squared_projections, F.lit(1 / moments.count)).alias("leverage"),
        weighted_sum(schema.numbers, [*model.coefs, -1], model.intercept).alias(
            "error"
        ),
    )

    leverage = F.col("leverage")
    scaled_variance = (len(schema.features) + 1) * _error_variance(moments, model)
    raw_distance = F.try_divide(
        F.pow("error", 2) * leverage, scaled_variance * F.pow(1 - leverage, 2)
    )
    cooks_distance = F.when(leverage < 1 - LEVERAGE_TOLERANCE, raw_distance)
    return with_columns_once(leverage_df, {"cooks_distance": cooks_distance}).drop(
        "error"
    )


def get_most_influential_rows(
    train_df: DataFrame, schema: RecordSchema, id_col: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` rows by Cook's distance, breaking ties by lowest ID."""
    influence_df = compute_influence(train_df, schema, id_col).filter(
        F.col("cooks_distance").isNotNull()
    )
    return (
        limit_partitions(influence_df)
        .orderBy(F.desc("cooks_distance"), id_col)
        .limit(top_n)
    )


def _error_variance(moments: Moments, model: LinearModel) -> float:
    """Return the residual variance, or 0 if there are no residual degrees of freedom."""
    residual_dof = moments.count - len(model.features) - 1
    return (
        compute_rmse(moments, model) ** 2 * moments.count / residual_dof
        if residual_dof > 0
        else 0.0
    )


def _compute_coefficient_statistics(moments: Moments) -> list[tuple] | None:
    n_features = len(moments.schema.features)
    if moments.count <= n_features + 1 or not can_fit(moments):
        return None
    equations = NormalEquations.of(moments)
    whitening = equations.whitening()
    if whitening.shape[1] < n_features:
        return None

    model = equations.least_squares()
    gram_inverse = whitening @ whitening.T
    means, stds = np.array(
        [(scale.mean, scale.std) for scale in model.preparation.scales]
    ).T
    variances = [
        *(gram_inverse.diagonal() / stds**2),
        1 / moments.count + (means / stds) @ gram_inverse @ (means / stds),
    ]
    std_errors = np.sqrt(_error_variance(moments, model) * np.array(variances)).tolist()
    vifs = [*(gram_inverse.diagonal() * equations.gram.diagonal()).tolist(), None]
    return [
        (coef, std_error, coef / std_error if std_error else None, vif)
        for coef, std_error, vif in zip(
            [*model.unit_coefs, model.unit_intercept], std_errors, vifs
        )
    ]
