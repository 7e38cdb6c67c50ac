"""Robust linear regression that limits the influence of outliers such as mistyped labels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import NotConverged
from pricewright.functions.columns import weighted_sum
from pricewright.functions.metrics import mae
from pricewright.functions.numbers import nan_to_null
from pricewright.models.least_squares import NormalEquations, fit_moments, compute_rmse
from pricewright.models.linear import LinearModel
from pricewright.operators.moments import compute_moments
from pricewright.schema import RecordSchema
from pricewright.support.frames import (
    aggregate_as_rows,
    for_many_passes,
    with_columns_once,
)

# The loss is quadratic for residuals up to this many scale units and linear beyond that (Huber, 1981).
HUBER_THRESHOLD = 1.35
HUBER_TOLERANCE = 1e-10
MAX_HUBER_STEPS = 500


@dataclass(frozen=True)
class HuberFit:
    """A Huber regression model and its jointly estimated residual scale."""

    model: LinearModel
    scale: float


def fit_huber(
    train: DataFrame,
    schema: RecordSchema,
    threshold: float = HUBER_THRESHOLD,
    max_steps: int = MAX_HUBER_STEPS,
) -> HuberFit:
    """Minimise the Huber loss over the coefficients, intercept and scale using MLlib.

    MLlib only fits a correction to the least squares solution, using whitened features and residuals scaled
    to unit RMSE. This reaches the same minimum in far fewer passes. Raises ``NotConverged`` if the
    optimiser still reaches ``max_steps`` iterations.
    """
    with for_many_passes(train.select(*schema.numbers)) as numeric_df:
        moments = compute_moments(numeric_df, schema)
        equations = NormalEquations.of(moments)
        ols_model = equations.least_squares()
        rmse = compute_rmse(moments, ols_model)
        if not rmse:
            return HuberFit(ols_model, 0.0)

        whitening = equations.whitening() * math.sqrt(moments.count)
        if not whitening.size:
            whitening = np.zeros((len(schema.features), 1))
        whitened_features = [
            weighted_sum(schema.features, direction) for direction in whitening.T
        ]
        residual = F.col(schema.label) - weighted_sum(
            schema.features, ols_model.coefs, ols_model.intercept
        )
        residuals_df = ols_model.preparation.standardize(numeric_df, suffix="").select(
            array_to_vector(F.array(*whitened_features)).alias("features"),
            (residual / rmse).alias("label"),
        )
        estimator = LinearRegression(
            loss="huber", epsilon=threshold, tol=HUBER_TOLERANCE, maxIter=max_steps
        )
        fit = estimator.fit(residuals_df)
    if fit.summary.totalIterations >= max_steps:
        raise NotConverged(f"Huber's loss has not settled after {max_steps} steps")

    coefs = np.array(ols_model.coefs) + rmse * whitening @ fit.coefficients.toArray()
    model = LinearModel(
        ols_model.preparation,
        tuple(coefs.tolist()),
        ols_model.intercept + rmse * fit.intercept,
    )
    return HuberFit(model, rmse * fit.scale)


@dataclass(frozen=True)
class TrimmedFit:
    """The result of one trimming round: the model, training row count, outliers dropped and training RMSE."""

    model: LinearModel
    n_fitted: int
    n_dropped: int
    rmse: float


def fit_trimmed(
    train: DataFrame, schema: RecordSchema, cutoff: float = 3.0, max_fits: int = 10
) -> list[TrimmedFit]:
    """Refit iteratively, permanently dropping rows whose absolute residual exceeds ``cutoff`` times the RMSE.

    Stops when a fit drops no rows, or after ``max_fits``. Missing values are imputed once, from the full
    training set. Each fit takes one pass, which also counts the rows dropped by the previous fit.
    """
    fits: list[TrimmedFit] = []
    with for_many_passes(train.select(*schema.numbers)) as numeric_df:
        moments = compute_moments(numeric_df, schema)
        preparation = NormalEquations.of(moments).preparation
        # Codegen puts all the filters in one method, which the JVM only JIT-compiles while it is small.
        # Filtering on pre-imputed, non-nullable columns keeps the generated code short.
        column_fills = zip(schema.numbers, [*preparation.fills, math.nan])
        inliers_df = with_columns_once(
            numeric_df,
            {
                name: F.coalesce(nan_to_null(F.col(name)), F.lit(fill))
                for name, fill in column_fills
            },
        )
        while len(fits) < max_fits and (not fits or fits[-1].n_dropped):
            model, n_fitted = fit_moments(moments, preparation.fills), moments.count
            rmse = compute_rmse(moments, model)
            if rmse:
                residual = weighted_sum(
                    schema.numbers, [*model.unit_coefs, -1], model.unit_intercept
                )
                inliers_df = inliers_df.filter(F.abs(residual) <= cutoff * rmse)
                moments = compute_moments(
                    inliers_df, schema, like=moments, has_gaps=False
                )
            fits.append(TrimmedFit(model, n_fitted, n_fitted - moments.count, rmse))
    return fits


def build_trimming_report(
    fits: Sequence[TrimmedFit], test: DataFrame, label: str
) -> DataFrame:
    """Return one row per ``fit_trimmed`` round, with its mean absolute error on the full test set."""

    def build_report_row(round_no: int, fit: TrimmedFit) -> dict[str, Column]:
        prediction = weighted_sum(
            fit.model.features, fit.model.unit_coefs, fit.model.unit_intercept
        )
        return {
            "round_no": F.lit(round_no),
            "n_fitted": F.lit(fit.n_fitted).cast("long"),
            "n_dropped": F.lit(fit.n_dropped).cast("long"),
            "train_rmse": F.lit(fit.rmse),
            "test_mae": mae(F.col(label), prediction),
        }

    imputed_df = fits[0].model.preparation.impute(test, suffix="")
    return aggregate_as_rows(
        imputed_df,
        [build_report_row(round_no, fit) for round_no, fit in enumerate(fits, 1)],
    )
